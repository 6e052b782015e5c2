"""Invariant checks shared by several tests."""

import numpy as np


def assert_valid_spectral_embedding(ids, components, embedding, edges):
    """Assert that each component's axes are orthonormal and approximate the lowest Laplacian eigenvectors."""
    weights = np.zeros((len(ids), len(ids)))
    weights[np.searchsorted(ids, edges.id_a), np.searchsorted(ids, edges.id_b)] = (
        edges.weight
    )
    weights += weights.T
    for component in np.unique(components):
        members = np.flatnonzero(components == component)
        if len(members) <= embedding.shape[1]:
            assert not embedding[members].any()
            continue
        sqrt_degrees = np.sqrt(weights[members].sum(axis=1))
        adjacency = weights[np.ix_(members, members)]
        laplacian = np.eye(len(members)) - adjacency / np.outer(
            sqrt_degrees, sqrt_degrees
        )
        basis = np.column_stack(
            [sqrt_degrees / np.linalg.norm(sqrt_degrees), embedding[members]]
        )
        np.testing.assert_allclose(basis.T @ basis, np.eye(basis.shape[1]), atol=1e-3)
        rayleigh_quotients = np.diag(basis.T @ laplacian @ basis)
        assert (
            rayleigh_quotients
            - np.linalg.eigvalsh(laplacian)[: len(rayleigh_quotients)]
        ).max() <= 0.02
