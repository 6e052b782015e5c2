"""Subqueries shared by the DuckDB reference queries.

Reference queries define each job's expected output for tests on small tables. They favor simplicity
over speed, including all-pairs joins. Each table must be registered as a view with the same name.
"""

from __future__ import annotations

from collections.abc import Sequence

from flockmap.queries.tables import FEATURES


def select_list(template: str, columns: Sequence[str] = FEATURES) -> str:
    """Build a SELECT list by substituting each column name for ``{0}`` in ``template``."""
    return ", ".join(template.format(name) for name in columns)


def cells(table: str, columns: Sequence[str] = FEATURES) -> str:
    """Build a subquery that unpivots ``table`` to ``feature`` and ``value`` rows, keeping nulls."""
    return f"(FROM {table} UNPIVOT INCLUDE NULLS (value FOR feature IN ({', '.join(columns)})))"


def nearest(
    queries: str, corpus: str, distance_expr: str, k: int, join_condition: str = "true"
) -> str:
    """Build a k-NN subquery from queries ``a`` to corpus ``b``. Both need ``id`` and ``v``."""
    return f"""(
        SELECT a.id, b.id AS neighbor_id, round({distance_expr}, 9) AS distance,
               row_number() OVER (PARTITION BY a.id ORDER BY distance, b.id)::INT AS neighbor_rank
        FROM {queries} a JOIN {corpus} b ON {join_condition}
        QUALIFY neighbor_rank <= {k})"""


def bandwidths_sql(neighbor_distances: str) -> str:
    """Build a subquery solving ``sum(exp(-lengths / sigma)) = log2(15)`` for ``sigma`` per ID."""
    return f"""(
        WITH RECURSIVE bisection(id, lengths, low, high, step) AS (
            SELECT id, lengths, -60e0, 60e0, 0 FROM {neighbor_distances}
            UNION ALL
            SELECT id, lengths, if(wide, low, middle), if(wide, middle, high), step + 1
            FROM (SELECT *, list_sum([exp(-x / exp(middle)) FOR x IN lengths]) > log2(15) AS wide
                  FROM (SELECT *, (low + high) / 2 AS middle FROM bisection WHERE step < 60)))
        SELECT id, exp(high) AS sigma FROM bisection WHERE step = 60)"""


def projection_sql(vectors: str) -> str:
    """Build a subquery that projects ``vectors`` onto the saved embedding."""
    saved_vectors = "(SELECT sample_id AS id, features AS v FROM saved_points)"
    coordinate_template = "if(min(distance) = 0, arg_min({0}, neighbor_rank), sum(weight * {0}) / sum(weight)) AS {0}"
    return f"""(
        WITH anchors AS {nearest(vectors, saved_vectors, EUCLIDEAN, 15)},
        weighted AS (
            SELECT *, if(count(*) OVER (PARTITION BY id) < 4, 1, exp(-distance / sigma)) AS weight
            FROM anchors
            JOIN {bandwidths_sql("(SELECT id, list(distance) AS lengths FROM anchors GROUP BY id)")}
            USING (id))
        SELECT id, {select_list(coordinate_template, ["umap1", "umap2", "umap3"])}
        FROM weighted JOIN saved_points ON neighbor_id = sample_id
        GROUP BY id)"""


def memberships(points: str) -> str:
    """Build a subquery that scores each point against each saved mixture component, adding
    ``probability``, ``is_likeliest`` and ``log_likelihood``."""
    return f"""(
        WITH cofactors AS (
            SELECT *, covariance AS c,
                   c[5] * c[9] - c[6] * c[6] AS xx, c[1] * c[9] - c[3] * c[3] AS yy,
                   c[1] * c[5] - c[2] * c[2] AS zz, c[3] * c[6] - c[2] * c[9] AS xy,
                   c[2] * c[6] - c[3] * c[5] AS xz, c[2] * c[3] - c[1] * c[6] AS yz,
                   c[1] * xx + c[2] * xy + c[3] * xz AS determinant
            FROM saved_mixtures),
        densities AS (
            SELECT p.*, model_id, component,
                   umap1 - center[1] AS x, umap2 - center[2] AS y, umap3 - center[3] AS z,
                   (xx * x * x + yy * y * y + zz * z * z
                    + 2 * (xy * x * y + xz * x * z + yz * y * z)) / determinant AS remoteness,
                   ln(weight) - (3 * ln(2 * pi()) + ln(determinant) + remoteness) / 2 AS density
            FROM {points} p, cofactors),
        relative AS (
            SELECT *, max(density) OVER (PARTITION BY model_id, id) AS highest FROM densities)
        SELECT *, exp(density - highest) / sum(exp(density - highest)) OVER point AS probability,
               highest + ln(sum(exp(density - highest)) OVER point) AS log_likelihood,
               row_number() OVER (point ORDER BY density DESC, component) = 1 AS is_likeliest
        FROM relative WINDOW point AS (PARTITION BY model_id, id))"""


EUCLIDEAN = "list_distance(a.v, b.v)"
CURRENT_MIXTURE = "model_id = (SELECT min(model_id) FROM saved_mixtures)"
IS_DENSE = """
    10 * count(value) OVER (PARTITION BY feature) >= 7 * count(*) OVER (PARTITION BY feature)"""

_FINITE_FEATURES = select_list("if(isfinite({0}), {0}, NULL) AS {0}")
SAMPLES = f"(SELECT DISTINCT * REPLACE ({_FINITE_FEATURES}) FROM samples)"
ARRIVALS = f"(SELECT DISTINCT * REPLACE ({_FINITE_FEATURES}) FROM new_samples)"

FEATURE_VECTORS = """(
    SELECT sample_id AS id, [x FOR x IN features IF isfinite(x)] AS v FROM feature_vectors
    WHERE len(features) = 10 AND len(v) = 10)"""
COUNT_VECTORS = """(
    SELECT sample_id AS id, counts::DOUBLE[] AS v FROM count_vectors
    WHERE len(counts) = 40 AND list_count(counts) = 40)"""
LAYOUT_POINTS = """(
    SELECT *, sample_id AS id FROM layout_points
    WHERE isfinite(umap1) AND isfinite(umap2) AND isfinite(umap3))"""
LABELLED_POINTS = """(
    SELECT sample_id AS id, outcome, umap1, umap2, umap3, cluster_label AS cluster
    FROM saved_points JOIN saved_labels USING (sample_id))"""
