"""DuckDB reference queries for the nearest-neighbor jobs."""

from flockmap.queries.tables_sql import (
    COUNT_VECTORS,
    EUCLIDEAN,
    FEATURE_VECTORS,
    bandwidths_sql,
    nearest,
)


def _neighbors_sql(vectors: str, distance_expr: str) -> str:
    pairs = nearest(vectors, vectors, distance_expr, 15, "a.id != b.id")
    return f"SELECT id AS sample_id, neighbor_rank, neighbor_id, distance FROM {pairs}"


def _elementwise_sql(template: str) -> str:
    """Build SQL that maps ``template`` over the paired elements ``{x}``, ``{y}`` of two vectors."""
    return (
        f"[{template.format(x='pair[1]', y='pair[2]')} FOR pair IN list_zip(a.v, b.v)]"
    )


_ABS_DIFFERENCES = _elementwise_sql("abs({x} - {y})")
_COSINE_DISTANCE = """CASE (list_dot_product(a.v, a.v) = 0)::INT + (list_dot_product(b.v, b.v) = 0)::INT
            WHEN 2 THEN 0 WHEN 1 THEN 1 ELSE 1 - list_cosine_similarity(a.v, b.v) END"""
_CENTERED = f"""(
    SELECT id, [if(list_min(v) = list_max(v), 0, x - list_avg(v)) FOR x IN v] AS v
    FROM {FEATURE_VECTORS})"""

EUCLIDEAN_NEIGHBORS = _neighbors_sql(FEATURE_VECTORS, EUCLIDEAN)

MANHATTAN_NEIGHBORS = _neighbors_sql(FEATURE_VECTORS, f"list_sum({_ABS_DIFFERENCES})")

COSINE_NEIGHBORS = _neighbors_sql(FEATURE_VECTORS, _COSINE_DISTANCE)

CORRELATION_NEIGHBORS = _neighbors_sql(_CENTERED, _COSINE_DISTANCE)

CHEBYSHEV_NEIGHBORS = _neighbors_sql(FEATURE_VECTORS, f"list_max({_ABS_DIFFERENCES})")

MINKOWSKI_NEIGHBORS = _neighbors_sql(
    FEATURE_VECTORS, f"cbrt(list_sum([x ** 3 FOR x IN {_ABS_DIFFERENCES}]))"
)

HAMMING_NEIGHBORS = _neighbors_sql(
    COUNT_VECTORS, f"list_avg({_elementwise_sql('({x} != {y})::INT')})"
)

JACCARD_NEIGHBORS = _neighbors_sql(
    COUNT_VECTORS,
    f"""coalesce(1 - list_sum({_elementwise_sql("({x} != 0 AND {y} != 0)::INT")})
                     / nullif(list_sum({_elementwise_sql("({x} != 0 OR {y} != 0)::INT")}), 0), 0)""",
)

BRAY_CURTIS_NEIGHBORS = _neighbors_sql(
    COUNT_VECTORS,
    f"coalesce(list_sum({_ABS_DIFFERENCES}) / nullif(list_sum({_elementwise_sql('abs({x} + {y})')}), 0), 0)",
)

CANBERRA_NEIGHBORS = _neighbors_sql(
    COUNT_VECTORS,
    f"list_sum({_elementwise_sql('if({x} = {y}, 0, abs({x} - {y}) / (abs({x}) + abs({y})))')})",
)

_KNN_EDGES = nearest(FEATURE_VECTORS, FEATURE_VECTORS, EUCLIDEAN, 14, "a.id != b.id")

_CALIBRATED = f"""
    WITH choices AS {_KNN_EDGES},
    offsets AS (
        SELECT *, [greatest(x - rho, 0) FOR x IN distances] AS lengths
        FROM (SELECT id, list(distance) AS distances,
                     coalesce(min(distance) FILTER (distance > 0), 0) AS rho
              FROM choices GROUP BY id)),
    calibration AS (
        SELECT id, rho, if(len(lengths) < 4 OR len([x FOR x IN lengths IF x = 0]) >= 4,
                           0.001 * list_avg(distances), sigma) AS sigma
        FROM offsets JOIN {bandwidths_sql("offsets")} USING (id))"""

CALIBRATION = f"""{_CALIBRATED}
    SELECT id AS sample_id, coalesce(rho, 0) AS rho, coalesce(sigma, 0) AS sigma
    FROM {FEATURE_VECTORS} LEFT JOIN calibration USING (id)"""

FUZZY_GRAPH = f"""{_CALIBRATED},
    strengths AS (
        SELECT id, neighbor_id, if(distance <= rho, 1, exp((rho - distance) / sigma)) AS strength
        FROM choices JOIN calibration USING (id)),
    pairs AS (
        SELECT least(id, neighbor_id) AS id_a, greatest(id, neighbor_id) AS id_b,
               sum(strength) - if(count(*) = 2, product(strength), 0) AS weight
        FROM strengths GROUP BY ALL)
    SELECT id_a, id_b, if(weight < 1e-12, 0, least(weight, 1)) AS weight FROM pairs"""

GRAPH_COMPONENTS = f"""
    WITH RECURSIVE choices AS {_KNN_EDGES},
    links AS (SELECT id, neighbor_id FROM choices UNION SELECT neighbor_id, id FROM choices),
    reached(id, origin) AS (
        SELECT id, id FROM {FEATURE_VECTORS}
        UNION
        SELECT neighbor_id, origin FROM reached JOIN links USING (id) WHERE origin < neighbor_id)
    SELECT id AS sample_id, min(origin) AS component_id,
           count(*) OVER (PARTITION BY min(origin)) AS component_size
    FROM reached GROUP BY id"""
