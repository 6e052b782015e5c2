"""Compare model-based imputers before choosing one for an analysis."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockmap.functions.checks import require_choice
from flockmap.operators.imputation import fit_imputer, imputation_statistics
from flockmap.session import run_concurrently
from flockmap.sources.exports import read_csv, schema_ddl, write_csv

logger = logging.getLogger(__name__)

# The ``fit_imputer`` hyperparameter that an audit varies for each method.
PARAMETER_BY_METHOD = {"iterative": "max_iter", "knn": "n_neighbors"}


def audit_imputers(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    trials: Sequence[tuple[str, int]],
    output_dir: str,
    seed: int = 42,
) -> DataFrame:
    """Impute ``df`` once per ``(method, setting)`` and report the effect on column statistics.

    The imputed tables are exported to ``<output_dir>/<method>_<setting>``. The report is computed
    from those files and exported to ``<output_dir>/report``.
    """
    spark = df.sparkSession
    for method, _ in trials:
        require_choice("audited imputation method", method, PARAMETER_BY_METHOD)

    def export_and_reload(table: DataFrame, name: str) -> DataFrame:
        write_csv(table, f"{output_dir}/{name}")
        return read_csv(
            spark, f"{output_dir}/{name}", schema_ddl(table), free_text=True
        )

    def run_trial(method: str, setting: int) -> DataFrame:
        imputer = fit_imputer(
            df, key, columns, method, seed, **{PARAMETER_BY_METHOD[method]: setting}
        )
        imputed_df = export_and_reload(
            imputer.transform(df, key), f"{method}_{setting}"
        )
        statistics = imputation_statistics(df, imputed_df, key, columns)
        trial_columns = F.lit(method).alias("method"), F.lit(setting).alias("setting")
        return statistics.select(*trial_columns, "*")

    reports = run_concurrently(spark, *(partial(run_trial, *trial) for trial in trials))
    logger.info("The filled tables and the report are in %s", output_dir)
    return export_and_reload(reduce(DataFrame.union, reports), "report")
