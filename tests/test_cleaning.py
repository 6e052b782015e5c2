"""Tests for cleaning and profiling typed DataFrames."""

import math

import pytest

from flockmap.operators import cleaning, profiling
from tests.support.frames import shuffle_and_repartition

NAN, INF = math.nan, math.inf


@pytest.fixture(scope="module")
def mixed(spark):
    """Return 100 rows with 6 missing values in ``a`` (null, NaN, inf), 30 in ``b``, 31 in ``c``."""
    rows = [
        (
            f"s{n}",
            [None, NAN, INF][n % 3] if n < 6 else float(n),
            None if n < 30 else n,
            NAN if n < 31 else 0.5,
            "ABC"[n % 3],
            n % 2 == 0,
            None if n < 6 else n % 2,
        )
        for n in range(100)
    ]
    schema = (
        "id string, a double, b int, c double, kind string, flag boolean, outcome int"
    )
    return spark.createDataFrame(rows, schema)


def test_normalizes_column_names_and_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], [" Sample_ID ", "Dose.MG"])
    assert cleaning.normalize_column_names(df).columns == ["sample_id", "dose.mg"]
    with pytest.raises(ValueError, match="dose"):
        cleaning.normalize_column_names(df.toDF("dose", " Dose"))


def test_null_tokens_are_matched_exactly(spark):
    texts = ["NA", "NA ", "na", ".", "", None]
    df = spark.createDataFrame(
        [(text, NAN, INF) for text in texts], ["a.text", "nan", "inf"]
    )
    default_df = cleaning.normalize_nulls(df)
    custom_df = cleaning.normalize_nulls(df, ["NA"])
    assert [row[0] for row in default_df.collect()] == [
        "NA",
        "NA ",
        "na",
        None,
        None,
        None,
    ]
    assert [row[0] for row in custom_df.collect()] == [None, "NA ", "na", ".", "", None]
    assert {row[1:] for row in custom_df.collect()} == {(None, INF)}


def test_count_duplicates_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "x")], "n int, text string")
    assert set(cleaning.count_duplicates(df).collect()) == {(1, None, 2), (1, "x", 1)}


def test_row_ids_are_unique_and_content_based(spark):
    rows = [
        (None, "x"),
        ("x", None),
        (None, None),
        *((str(n), "y") for n in range(500)),
    ]
    df = spark.createDataFrame(rows, "a string, b string")
    rows_with_ids = set(cleaning.with_row_id(df).collect())
    assert rows_with_ids == set(
        cleaning.with_row_id(shuffle_and_repartition(df)).collect()
    )
    assert len({row.row_id for row in rows_with_ids}) == len(rows)


def test_features_and_metadata_share_id_column(mixed):
    features, metadata = cleaning.split_features(
        mixed, "id", "outcome", ["c", "absent", "id"]
    )
    assert (features.columns, metadata.columns) == (
        ["id", "a", "b"],
        ["id", "outcome", "c"],
    )
    assert cleaning.split_features(mixed).metadata.columns == []
    assert cleaning.select_numeric(mixed, ["b"]).columns == ["a", "c", "outcome"]
    assert cleaning.select_numeric(mixed.select("id", "flag")).columns == []


def test_drop_sparse_columns_keeps_column_at_threshold(mixed):
    df, kept_columns, dropped_columns = cleaning.drop_sparse_columns(mixed)
    assert (
        dropped_columns == ["c"] and df.columns == kept_columns and "b" in kept_columns
    )
    assert cleaning.drop_sparse_columns(mixed, ["a", "b"], 0.06).dropped == ["b"]
    assert cleaning.drop_sparse_columns(mixed.limit(0)).kept == []


@pytest.mark.parametrize(
    ("column", "options", "n_kept"),
    [
        ("outcome", {}, 94),
        ("outcome", {"value": 0}, 47),
        ("outcome", {"value": 1, "drop_missing": False}, 47),
        ("outcome", {"drop_missing": False}, 100),
        ("c", {}, 69),
        ("kind", {"value": "A"}, 34),
    ],
)
def test_outcome_filter_accounts_for_every_row(mixed, column, options, n_kept):
    filtered_df, dropped_df = cleaning.filter_by_outcome(mixed, column, **options)
    assert (filtered_df.count(), dropped_df.count()) == (n_kept, 100 - n_kept)


def test_missing_value_patterns_are_sorted_by_descending_count(spark, mixed):
    profile = profiling.count_missing_values(mixed)
    assert profile.patterns(spark).collect() == [
        ("c", 31, 31.0, "double", 1),
        ("b", 30, 30.0, "int", 2),
        ("a", 6, 6.0, "double", 3),
        ("outcome", 6, 6.0, "int", 4),
    ]
    assert profile.summary(spark).collect()[1] == (
        "a",
        "double",
        2,
        6,
        6.0,
        100,
        7,
        73,
        4,
    )


def test_percentages_round_half_to_even(spark):
    profile = profiling.MissingValueProfile(
        20_000, {"x": 3, "y": 1}, {"x": "int", "y": "int"}
    )
    assert [row.pct_missing for row in profile.patterns(spark).collect()] == [0.02, 0.0]


def test_profiles_dataframes_without_rows_or_columns(spark, mixed):
    empty_profile = profiling.count_missing_values(mixed.limit(0))
    assert {row.pct_missing for row in empty_profile.summary(spark).collect()} == {None}
    assert empty_profile.patterns(spark).isEmpty()
    assert profiling.count_missing_values(
        mixed.limit(0).select()
    ) == profiling.MissingValueProfile(0, {}, {})


@pytest.mark.parametrize("exact", [True, False])
def test_columns_are_classified_by_cardinality_not_type(spark, exact):
    edge_cases = [0.0, -0.0, NAN, INF, None]
    rows = [
        (2**62 + n % 10, n % 9, edge_cases[n % 5], ["a", "A", "a "][n % 3], None)
        for n in range(200)
    ]
    df = spark.createDataFrame(
        rows, "ten long, nine int, zero double, text string, none date"
    )
    assert sorted(
        map(tuple, profiling.classify_columns(df, exact=exact).collect())
    ) == [
        ("nine", 9, "categorical"),
        ("none", 0, "categorical"),
        ("ten", 10, "numerical"),
        ("text", 3, "categorical"),
        ("zero", 1, "categorical"),
    ]
