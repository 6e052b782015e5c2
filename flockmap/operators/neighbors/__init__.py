"""Exact and approximate nearest-neighbor joins."""

from flockmap.operators.neighbors.index import NeighborIndex, SearchSizes
from flockmap.operators.neighbors.search import (
    APPROXIMATE_SLACK,
    nearest_neighbors,
    ranked_neighbors,
    search_donors,
    search_index,
)

__all__ = [
    "APPROXIMATE_SLACK",
    "NeighborIndex",
    "SearchSizes",
    "nearest_neighbors",
    "ranked_neighbors",
    "search_donors",
    "search_index",
]
