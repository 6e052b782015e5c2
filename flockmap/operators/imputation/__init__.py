"""Missing value imputation. Every imputer treats null, NaN and infinite values as missing and
leaves observed values unchanged; a column with no observed values stays null."""

from flockmap.operators.imputation.constant import ConstantImputer, fit_constant_imputer
from flockmap.operators.imputation.grouped import impute_by_group
from flockmap.operators.imputation.nearest import NeighborImputer, fit_neighbor_imputer
from flockmap.operators.imputation.report import compare_fills, imputation_statistics

__all__ = [
    "ConstantImputer",
    "NeighborImputer",
    "compare_fills",
    "fit_constant_imputer",
    "fit_neighbor_imputer",
    "imputation_statistics",
    "impute_by_group",
]
