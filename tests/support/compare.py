"""Helpers to compare tables regardless of row order, with a floating-point tolerance."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(query: str, study_dir: str) -> pa.Table:
    """Run a query in DuckDB with the study's tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(study_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_matches_sql(df, query: str, study_dir: str, tolerance: float = 2e-9) -> None:
    assert_same_table(df.toArrow(), run_sql(query, study_dir), tolerance)


def assert_same_rows(actual_df, expected_df, tolerance: float = 0.0) -> None:
    """Assert that two DataFrames are equal, ignoring row order."""
    assert_same_table(actual_df.toArrow(), expected_df.toArrow(), tolerance)


def assert_same_table(actual: pa.Table, expected: pa.Table, tolerance: float) -> None:
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name, left, right in zip(actual.column_names, actual.columns, expected.columns):
        assert left.type == right.type, name
        assert left.is_null().equals(right.is_null()), name
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left, right, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert left.equals(right), name


def _sort_table(table: pa.Table) -> pa.Table:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    scalar_columns = [
        column for column in columns if not pa.types.is_nested(column.type)
    ]
    exact_columns = [
        column for column in scalar_columns if not pa.types.is_floating(column.type)
    ]
    float_columns = [
        column.to_numpy()
        for column in scalar_columns
        if pa.types.is_floating(column.type)
    ]
    rounded = [values.clip(-1e300, 1e300).round(6) for values in float_columns]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(exact_columns + rounded)}
    )
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns, table.column_names).take(order)
