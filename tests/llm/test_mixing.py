from collections import Counter

import numpy as np
import pytest

from flockmap.llm import queries, queries_sql
from flockmap.llm.mixing import plan_mix
from flockmap.session import checkpoint
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support.compare import assert_matches_sql

# The sources have 100, 600, 9,000 and 300 words. Of the 10,000 total, "Z" is allocated 5/13 (capped at 300), the
# null source 5/8 of the remainder (capped at 900), then "a" 2/3 (capped at 1,800), leaving 7,000 for "é".
SOURCES = {"Z": 5, "a": 30, "é": 450, None: 15}
TARGETS = {"Z": 300, "a": 1800, "é": 7000, None: 900}
ROWS = [
    (1000 * source_index + doc_index, generate_text(20, doc_index), source)
    for source_index, (source, n_documents) in enumerate(SOURCES.items())
    for doc_index in range(n_documents)
]


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(create_documents_df(spark, ROWS), (5, 2, 1), block_words=16)


@pytest.fixture(scope="module")
def schedule(mix):
    return sorted(mix.schedule().collect())


def test_targets_are_capped_at_three_epochs_and_met(mix):
    usage_rows = mix.usage().collect()
    sampled_words = Counter()
    assert sorted(row.doc_id for row in usage_rows) == sorted(row[0] for row in ROWS)
    for row in usage_rows:
        assert (row.size, row.source_size) == (20, 20 * SOURCES[row.source])
        assert row.target == pytest.approx(TARGETS[row.source]) and row.taken <= 60
        sampled_words[row.source] += row.taken
    assert sampled_words == TARGETS


def test_schedule_fills_blocks_and_interleaves_sources_proportionally(schedule):
    words_by_slot, source_by_slot = Counter(), {}
    for segment in schedule:
        assert (
            segment.offset == words_by_slot[segment.slot]
            and segment.first_word + segment.n_words <= 20
        )
        assert source_by_slot.setdefault(segment.slot, segment.source) == segment.source
        words_by_slot[segment.slot] += segment.n_words
    last_slots = {source: slot for slot, source in source_by_slot.items()}
    assert all(
        n_words == 16 or slot in last_slots.values()
        for slot, n_words in words_by_slot.items()
    )
    for source in SOURCES:
        source_mask = np.array(
            [slot_source == source for slot_source in source_by_slot.values()]
        )
        assert np.abs(np.cumsum(source_mask - source_mask.mean())).max() < 5


def test_documents_are_shuffled_for_each_epoch(schedule):
    first_segments = [
        segment
        for segment in schedule
        if segment.source == "a" and segment.first_word == 0
    ]
    ids_by_epoch = [
        [segment.doc_id for segment in first_segments if segment.epoch == epoch]
        for epoch in range(3)
    ]
    assert all(sorted(ids) == list(range(1000, 1030)) != ids for ids in ids_by_epoch)
    assert ids_by_epoch[0] != ids_by_epoch[1] != ids_by_epoch[2]


def test_schedule_is_independent_of_partitioning(spark, schedule):
    repartitioned_mix = plan_mix(
        create_documents_df(spark, ROWS[::-1], 7), (5, 2, 1), block_words=16
    )
    assert sorted(repartitioned_mix.schedule().collect()) == schedule


def test_named_weights_repeat_or_exclude_whole_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(50_000, 1), "left out"),
        (2, "two words", None),
    ]
    docs_df = create_documents_df(spark, rows)
    mixed_df = plan_mix(
        docs_df, {"web": 1, "books": 1, None: 1}, max_epochs=2
    ).documents(docs_df)
    assert mixed_df.dtypes == docs_df.dtypes
    weighted_rows = [
        row for row in docs_df.collect() if row.source in ("web", "books", None)
    ]
    assert Counter(mixed_df.collect()) == Counter(
        2 * [r for r in weighted_rows if (r.text or "").strip()]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "web")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    usage_rows = plan_mix(create_documents_df(spark, rows), (5, 2, 1)).usage().collect()
    assert sorted(row[:5] for row in usage_rows) == [
        (row[0], 0, 0, 0.0, 0) for row in rows
    ]


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(create_documents_df(spark, []), (1, -1))


def test_source_mix_query_matches_reference_sql_and_meets_word_targets(spark, study):
    usage_df = checkpoint(queries.source_mix(spark, study))
    assert_matches_sql(usage_df.drop("taken"), queries_sql.SOURCE_TARGETS, study)
    assert usage_df.filter("taken > 3 * size").isEmpty()
    for _, target, sampled_words in (
        usage_df.groupBy("source", "target").sum("taken").collect()
    ):
        assert abs(sampled_words - target) <= 0.5
