"""DuckDB reference queries for the scaling jobs."""

from flockmap.queries.tables import FEATURES
from flockmap.queries.tables_sql import ARRIVALS, IS_DENSE, SAMPLES, cells, select_list

# Each template scales column {0} using statistics over a window named ``fitted``.
STANDARD = """if(min({0}) OVER fitted = max({0}) OVER fitted, 0 * {0},
                 ({0} - avg({0}) OVER fitted) / stddev_pop({0}) OVER fitted)"""
MINMAX = """({0} - min({0}) OVER fitted)
            / coalesce(nullif(max({0}) OVER fitted - min({0}) OVER fitted, 0), 1)"""
ROBUST = """({0} - median({0}) OVER fitted) / coalesce(nullif(
            quantile_cont({0}, 0.75) OVER fitted - quantile_cont({0}, 0.25) OVER fitted, 0), 1)"""


def _scale_sql(formula: str) -> str:
    return f"SELECT sample_id, {select_list(formula + ' AS {0}')} FROM {SAMPLES} WINDOW fitted AS ()"


STANDARDIZED = _scale_sql(STANDARD)

MINMAX_SCALED = _scale_sql(MINMAX)

ROBUSTLY_SCALED = _scale_sql(ROBUST)

_NOT_EXCLUDED = ["categorical2", *(name for name in FEATURES if name != "feature3")]
STANDARDIZED_IN_PLACE = f"""
    SELECT * REPLACE ({select_list(STANDARD + " AS {0}", _NOT_EXCLUDED)})
    FROM (SELECT DISTINCT * REPLACE ({select_list("if(isfinite({0}), {0}, NULL) AS {0}", _NOT_EXCLUDED)})
          FROM samples)
    WINDOW fitted AS ()"""

SCALED_ARRIVALS = f"""
    WITH fitted AS (
        SELECT feature, avg(value) AS mean, stddev_pop(value) AS deviation, min(value) AS low,
               max(value) - min(value) AS width, quantile_cont(value, [0.25, 0.5, 0.75]) AS q
        FROM {cells(SAMPLES)} GROUP BY feature)
    SELECT arrival_id, feature,
           if(width = 0, value - low, (value - mean) / deviation) AS standard,
           (value - low) / if(width = 0, 1, width) AS minmax,
           (value - q[2]) / if(q[3] = q[1], 1, q[3] - q[1]) AS robust
    FROM {cells(ARRIVALS)} LEFT JOIN fitted USING (feature)"""

PREPARED_COHORT = f"""
    WITH filled AS (
        SELECT sample_id, feature, coalesce(value, if(
                   site_id IS NULL, NULL, median(value) OVER (PARTITION BY feature, site_id))) AS x
        FROM {cells(SAMPLES)} WHERE outcome = 1
        QUALIFY {IS_DENSE})
    SELECT sample_id, feature, {MINMAX.format("x")} AS scaled
    FROM filled WINDOW fitted AS (PARTITION BY feature)"""
