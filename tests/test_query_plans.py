"""Physical plan tests for lazy jobs: column pruning, predicate pushdown and no cross joins."""

import re

import pytest

from flockmap.queries import cleaning, mixtures, reports, tables


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def parse_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_deduplication_prunes_unused_columns(spark, study, capsys):
    plan = get_query_plan(
        tables.distinct_samples(spark, study).select("feature3"), capsys
    )
    assert parse_scanned_columns(plan) == [["sample_id", "feature3"]]
    assert "row_number(), 1, Partial" in plan


def test_outcome_filter_is_pushed_down(spark, study, capsys):
    plan = get_query_plan(cleaning.filter_known_outcome(spark, study), capsys)
    assert "PushedFilters: [IsNotNull(outcome)]" in plan and "Exchange" not in plan


def test_outcome_table_prunes_vector_columns(spark, study, capsys):
    plan = get_query_plan(reports.cluster_outcome_table(spark, study), capsys)
    assert parse_scanned_columns(plan) == [
        ["sample_id", "outcome"],
        ["sample_id", "cluster_label"],
    ]


def test_all_stored_mixtures_share_one_scan(spark, study, capsys):
    plan = get_query_plan(mixtures.mixture_probabilities(spark, study), capsys)
    assert len(parse_scanned_columns(plan)) == 1 and "Exchange" not in plan


@pytest.mark.parametrize("job", [cleaning.classify_columns, reports.search_curves])
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, study, capsys, job
):
    plan = get_query_plan(job(spark, study), capsys)
    assert not re.search("Cartesian|NestedLoop|SinglePartition|BatchEvalPython", plan)
