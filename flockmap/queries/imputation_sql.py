"""DuckDB reference queries for the imputation jobs."""

from flockmap.queries.tables import FEATURES
from flockmap.queries.tables_sql import ARRIVALS, SAMPLES, cells, select_list


def _impute_by_site_sql(agg_func: str) -> str:
    fill_expr = (
        f"if(site_id IS NULL, NULL, {agg_func}({{0}}) OVER (PARTITION BY site_id))"
    )
    return f"SELECT sample_id, site_id, {select_list(f'coalesce({{0}}, {fill_expr}) AS {{0}}')} FROM {SAMPLES}"


def _impute_knn_sql(donors: str, donor_key: str) -> str:
    squared_distance = " + ".join(
        f"coalesce((a.{name} - b.{name}) ** 2, 0)" for name in FEATURES
    )
    n_shared_features = " + ".join(
        f"(a.{name} - b.{name} IS NOT NULL)::INT" for name in FEATURES
    )
    donor_mean = (
        "list_avg(arg_min(b.{0}, (distance, donor), 5)"
        " FILTER (a.{0} IS NULL AND b.{0} IS NOT NULL)) AS {0}"
    )
    return f"""
        WITH pairs AS (
            SELECT a, b, b.{donor_key} AS donor,
                   round(sqrt(12 * ({squared_distance}) / ({n_shared_features})), 6) AS distance
            FROM {ARRIVALS} a JOIN {donors} b ON {n_shared_features} > 0
            WHERE {" + ".join(f"a.{name}" for name in FEATURES)} IS NULL),
        fills AS (SELECT a.arrival_id, {select_list(donor_mean)} FROM pairs GROUP BY 1),
        means AS (SELECT {select_list("avg({0}) AS {0}")} FROM {donors})
        SELECT arrival_id, {select_list("coalesce(arrival.{0}, fills.{0}, means.{0}) AS {0}")}
        FROM {ARRIVALS} arrival LEFT JOIN fills USING (arrival_id), means"""


MEAN_IMPUTED = f"SELECT sample_id, {select_list('coalesce({0}, avg({0}) OVER ()) AS {0}')} FROM {SAMPLES}"

MEDIAN_IMPUTED = f"""
    SELECT sample_id, {select_list("coalesce({0}, median({0}) OVER ()) AS {0}")} FROM {SAMPLES}"""

SITE_MEAN_IMPUTED = _impute_by_site_sql("avg")

SITE_MEDIAN_IMPUTED = _impute_by_site_sql("median")

MEDIAN_IMPUTED_ARRIVALS = f"""
    SELECT arrival_id, {select_list("coalesce(arrival.{0}, medians.{0}) AS {0}")}
    FROM {ARRIVALS} arrival, (SELECT {select_list("median({0}) AS {0}")} FROM {SAMPLES}) medians"""

ARRIVALS_IMPUTED_FROM_ARRIVALS = _impute_knn_sql(ARRIVALS, "arrival_id")

ARRIVALS_IMPUTED_FROM_SAMPLES = _impute_knn_sql(SAMPLES, "sample_id")

IMPUTATION_EFFECTS = f"""
    WITH candidates AS (
        SELECT feature, value,
               avg(value) OVER overall AS mean, median(value) OVER overall AS median,
               if(site_id IS NULL, NULL, avg(value) OVER site) AS group_mean,
               if(site_id IS NULL, NULL, median(value) OVER site) AS group_median
        FROM {cells(SAMPLES)}
        WINDOW overall AS (PARTITION BY feature), site AS (PARTITION BY feature, site_id)),
    filled AS (
        SELECT method, feature, value, if(value IS NULL, candidate, NULL) AS fill
        FROM candidates
        UNPIVOT INCLUDE NULLS (candidate FOR method IN (mean, median, group_mean, group_median)))
    SELECT method, feature, count(*) - count(value) AS n_missing,
           round(100 * n_missing / count(*), 2) AS pct_missing,
           round(avg(value), 4) AS original_mean,
           round(avg(coalesce(value, fill)), 4) AS imputed_mean,
           round(stddev_samp(value), 4) AS original_std,
           round(stddev_samp(coalesce(value, fill)), 4) AS imputed_std,
           round(avg(fill), 4) AS imputed_values_mean,
           round(stddev_samp(fill), 4) AS imputed_values_std
    FROM filled GROUP BY method, feature HAVING n_missing > 0"""
