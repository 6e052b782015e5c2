"""Argument validation that fails before any Spark job starts, and the non-convergence error."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame


class ConvergenceError(RuntimeError):
    """Raised when an iterative algorithm fails to converge."""


def require_choice(param_name: str, value: object, choices: Collection[str]) -> None:
    """Raise ``ValueError`` unless ``value`` is one of ``choices``."""
    if not isinstance(value, str) or value not in choices:
        raise ValueError(
            f"Unknown {param_name} {value!r}; choose from {', '.join(choices)}"
        )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of ``columns``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"The table lacks the needed columns: {', '.join(missing)}")
