"""DuckDB reference queries for the reporting jobs that run on a study's saved results."""

from flockmap.queries.tables_sql import LABELLED_POINTS, select_list


def silhouette_sql(labelled_points: str) -> str:
    """Build a subquery for the mean silhouette score per ``model_id`` in ``labelled_points``."""
    return f"""(
        WITH points AS (SELECT model_id, id, cluster, [umap1, umap2, umap3] AS v FROM {labelled_points}),
        means AS (
            SELECT model_id, p.id, p.cluster, q.cluster AS other,
                   avg(list_distance(p.v, q.v)) FILTER (p.id != q.id) AS distance
            FROM points p JOIN points q USING (model_id) GROUP BY ALL),
        sides AS (
            SELECT model_id, id, cluster, min(distance) FILTER (other = cluster) AS a,
                   min(distance) FILTER (other != cluster) AS b
            FROM means GROUP BY ALL)
        SELECT model_id, count(*) AS n_points, count(DISTINCT cluster)::INT AS n_clusters,
               if(n_clusters BETWEEN 2 AND n_points - 1,
                  avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)), NULL) AS silhouette_score
        FROM sides GROUP BY model_id)"""


_OFFSETS = f"""(
    SELECT cluster, [umap1, umap2, umap3] AS v,
           [avg(umap1) OVER own, avg(umap2) OVER own, avg(umap3) OVER own] AS center,
           [avg(umap1) OVER (), avg(umap2) OVER (), avg(umap3) OVER ()] AS overall
    FROM {LABELLED_POINTS} WINDOW own AS (PARTITION BY cluster))"""
_SCORED_MIXTURES = (
    "(SELECT DISTINCT * FROM mixture_trials WHERE isfinite(silhouette_score))"
)
_SCORED_EMBEDDINGS = "(SELECT DISTINCT * FROM embedding_trials WHERE isfinite(score))"

MEAN_SILHOUETTE = f"""
    SELECT n_points, n_clusters, silhouette_score
    FROM {silhouette_sql(f"(SELECT 0 AS model_id, * FROM {LABELLED_POINTS})")}"""

SUMS_OF_SQUARES = f"""
    SELECT coalesce(sum(list_distance(v, center) ** 2), 0) AS within_ssd,
           coalesce(sum(list_distance(center, overall) ** 2), 0) AS between_ssd
    FROM {_OFFSETS}"""

CLUSTER_STATISTICS = f"""
    SELECT cluster, count(*) AS size, 100 * count(*) / sum(count(*)) OVER () AS percentage,
           avg(list_distance(v, center)) AS mean_dist_to_center
    FROM {_OFFSETS} GROUP BY cluster"""

OUTCOMES_BY_CLUSTER = f"""
    SELECT cluster, outcome, count(*) AS n_samples,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY cluster) AS pct_of_cluster,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY outcome) AS pct_of_outcome
    FROM {LABELLED_POINTS} WHERE outcome IS NOT NULL GROUP BY cluster, outcome"""

_MEAN_SCORE_BY_TYPE = (
    "avg(silhouette_score) FILTER (covariance_type = '{0}') AS score_{0}"
)
SILHOUETTE_MATRIX = f"""
    SELECT run_id, n_components, {select_list(_MEAN_SCORE_BY_TYPE, ["full", "tied", "diag", "spherical"])}
    FROM {_SCORED_MIXTURES} GROUP BY run_id, n_components"""

SEARCH_CURVES = """
    WITH trials AS (
        SELECT DISTINCT * REPLACE (if(isfinite(score), score, NULL) AS score) FROM embedding_trials)
    SELECT run_id, 'n_neighbors' AS panel, trial_no, spread AS series, n_neighbors AS x, score
    FROM trials
    UNION ALL
    SELECT run_id, 'learning_rate', trial_no, spread, learning_rate, score FROM trials
    UNION ALL
    SELECT run_id, 'spread', trial_no, n_neighbors, spread, score FROM trials
    QUALIFY dense_rank() OVER (PARTITION BY run_id ORDER BY n_neighbors) % 2 = 1"""

BEST_SETTINGS = f"""
    SELECT run_id, n_neighbors, learning_rate, spread, score,
           n_components, covariance_type, silhouette_score
    FROM (SELECT run_id FROM embedding_trials UNION SELECT run_id FROM mixture_trials)
    LEFT JOIN (SELECT DISTINCT ON (run_id) * FROM {_SCORED_EMBEDDINGS}
               ORDER BY score, trial_no) USING (run_id)
    LEFT JOIN (SELECT DISTINCT ON (run_id) * FROM {_SCORED_MIXTURES}
               ORDER BY silhouette_score DESC, trial_no) USING (run_id)"""

MEMBERSHIP_MATRIX = """
    SELECT sample_id, sample_index, generate_subscripts(probabilities, 1)::INT - 1 AS cluster,
           unnest(probabilities) AS probability
    FROM (SELECT *, row_number() OVER (ORDER BY sample_id)::INT - 1 AS sample_index
          FROM saved_labels)
    WHERE sample_index < 50"""

PLOT_TABLES = f"""
    SELECT plot, id, cluster, n_components, covariance_type, x, y, z, amount FROM (
        SELECT 'clusters_3d' AS plot, id, cluster, umap1 AS x, umap2 AS y, umap3 AS z
        FROM {LABELLED_POINTS}
        UNION ALL BY NAME
        SELECT 'clusters_2d' AS plot, id, cluster, umap1 AS x, umap2 AS y FROM {LABELLED_POINTS}
        UNION ALL BY NAME
        SELECT 'cluster_distribution' AS plot, cluster, count(*)::DOUBLE AS amount
        FROM {LABELLED_POINTS} GROUP BY cluster
        UNION ALL BY NAME
        SELECT 'silhouette_heatmap' AS plot, run_id AS id, n_components, covariance_type,
               avg(silhouette_score) AS amount
        FROM {_SCORED_MIXTURES} GROUP BY ALL)"""

EXPORTED_RESULTS = f"""
    SELECT sample_id, umap1, umap2, umap3, cluster_label AS cluster,
           {select_list("probabilities[{0} + 1] AS prob_cluster_{0}", "012345")}
    FROM saved_points FULL JOIN saved_labels USING (sample_id)"""

STUDY_SUMMARY = f"""
    SELECT cluster, cluster_size, (SELECT count(*) FROM saved_points) AS n_samples,
           (SELECT count(*)::INT FROM saved_scaler) AS n_features,
           n_neighbors, learning_rate, spread, n_components, covariance_type
    FROM (SELECT cluster_label AS cluster, count(*) AS cluster_size FROM saved_labels GROUP BY 1)
    LEFT JOIN (FROM {_SCORED_EMBEDDINGS} ORDER BY score, run_id, trial_no LIMIT 1) ON true
    LEFT JOIN (FROM {_SCORED_MIXTURES}
               ORDER BY silhouette_score DESC, run_id, trial_no LIMIT 1) ON true"""

FEATURE_PROFILES = """
    WITH scaled AS (
        SELECT cluster_label AS cluster, unnest(features) AS element,
               'feature' || generate_subscripts(features, 1) AS feature
        FROM saved_points JOIN saved_labels USING (sample_id)),
    cells AS (
        SELECT *, element * divisor + center AS value
        FROM scaled JOIN saved_scaler USING (feature)),
    study AS (
        SELECT feature, avg(value) AS level,
               if(min(value) < max(value), stddev_pop(value), NULL) AS unit
        FROM cells GROUP BY feature)
    SELECT cluster, feature, count(*) AS size, avg(value) AS mean, stddev_samp(value) AS std,
           coalesce(round((mean - level) / unit, 9), 0) AS shift
    FROM cells JOIN study USING (feature) GROUP BY cluster, feature, level, unit"""
