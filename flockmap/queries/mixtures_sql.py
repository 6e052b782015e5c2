"""DuckDB reference queries for the jobs that use saved Gaussian mixture models."""

from flockmap.queries.reports_sql import silhouette_sql
from flockmap.queries.tables_sql import LAYOUT_POINTS, memberships

_MEMBERSHIPS = memberships(LAYOUT_POINTS)
_LABELLED = f"(SELECT *, component AS cluster FROM {_MEMBERSHIPS} WHERE is_likeliest)"

PREDICTED_CLUSTERS = f"SELECT model_id, sample_id, cluster FROM {_LABELLED}"

MEMBERSHIP_PROBABILITIES = f"""
    SELECT model_id, sample_id, component, if(probability < 1e-12, 0, probability) AS probability
    FROM {_MEMBERSHIPS}"""

INFORMATION_CRITERIA = f"""
    WITH models AS (
        SELECT model_id, covariance_type, count(*)::INT AS k,
               4 * k - 1 + CASE covariance_type WHEN 'full' THEN 6 * k WHEN 'tied' THEN 6
                                                WHEN 'diag' THEN 3 * k ELSE k END AS n_parameters
        FROM saved_mixtures GROUP BY model_id, covariance_type),
    totals AS (
        SELECT model_id, count(*) AS n, sum(log_likelihood) AS log_likelihood
        FROM {_LABELLED} GROUP BY model_id)
    SELECT model_id, covariance_type, k AS n_components, coalesce(n, 0) AS n_points, n_parameters,
           log_likelihood, -2 * log_likelihood + n_parameters * ln(n) AS bic,
           -2 * log_likelihood + 2 * n_parameters AS aic
    FROM models LEFT JOIN totals USING (model_id)"""

MIXTURE_SILHOUETTES = f"""
    SELECT *, silhouette_score IS NOT NULL AND row_number() OVER (
                  ORDER BY silhouette_score DESC NULLS LAST, model_id) = 1 AS is_best
    FROM (SELECT model_id, n_clusters, round(silhouette_score, 9) AS silhouette_score
          FROM {silhouette_sql(_LABELLED)})"""
