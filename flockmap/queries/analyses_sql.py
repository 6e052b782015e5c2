"""DuckDB reference queries for the deterministic pipeline stages and scoring jobs."""

from flockmap.queries.cleaning_sql import COLUMN_TYPES, LOADED_ROWS
from flockmap.queries.scaling_sql import ROBUST, STANDARD
from flockmap.queries.tables import FEATURES
from flockmap.queries.tables_sql import (
    ARRIVALS,
    CURRENT_MIXTURE,
    IS_DENSE,
    SAMPLES,
    cells,
    memberships,
    projection_sql,
)

_CANDIDATE_FEATURES = ["categorical1", "categorical2", *FEATURES, "dilution"]
STANDARDIZED_UPLOADS = f"""
    WITH filled AS (
        SELECT sample_id, feature, value,
               coalesce(value, avg(value) OVER (PARTITION BY feature)) AS x
        FROM (SELECT sample_id, feature, try_cast(value AS DOUBLE) AS value
              FROM {cells(f"({LOADED_ROWS})", _CANDIDATE_FEATURES)}
              JOIN ({COLUMN_TYPES}) ON column_name = feature AND inferred_type = 'double')
        QUALIFY {IS_DENSE})
    SELECT sample_id, feature, if(value IS NULL, 0, {STANDARD.format("x")}) AS scaled
    FROM filled WINDOW fitted AS (PARTITION BY feature)"""

ROBUSTLY_PREPARED_SAMPLES = f"""
    WITH filled AS (
        SELECT sample_id, feature, coalesce(value, median(value) OVER (PARTITION BY feature)) AS x
        FROM {cells(SAMPLES, ["categorical2", *FEATURES])}
        QUALIFY {IS_DENSE})
    SELECT sample_id, feature, {ROBUST.format("x")} AS scaled
    FROM filled WINDOW fitted AS (PARTITION BY feature)"""

_SCALED_ARRIVALS = f"""(
    SELECT arrival_id AS id,
           list((coalesce(value, fill_value) - center) / divisor ORDER BY feature[8:]::INT) AS v
    FROM {cells(ARRIVALS)} JOIN saved_scaler USING (feature) GROUP BY arrival_id)"""

SCORED_ARRIVALS = f"""
    SELECT arrival_id, sample_id, umap1, umap2, umap3, component AS cluster, probability
    FROM {memberships(projection_sql(_SCALED_ARRIVALS))} JOIN {ARRIVALS} ON id = arrival_id
    WHERE is_likeliest AND {CURRENT_MIXTURE}"""
