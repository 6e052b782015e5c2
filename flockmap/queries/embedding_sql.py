"""DuckDB reference queries for the deterministic embedding jobs."""

from flockmap.queries.tables_sql import FEATURE_VECTORS, LAYOUT_POINTS, projection_sql

PROJECTED_VECTORS = f"SELECT id AS sample_id, umap1, umap2, umap3 FROM {projection_sql(FEATURE_VECTORS)}"

TOTAL_VARIANCE = f"""
    SELECT count(*) AS n_points, var_pop(umap1) AS variance1, var_pop(umap2) AS variance2,
           var_pop(umap3) AS variance3, variance1 + variance2 + variance3 AS score
    FROM {LAYOUT_POINTS}"""
