import hashlib
import re
from collections import Counter, defaultdict

from flockmap.llm import queries, queries_sql
from flockmap.llm.block_naming import (
    drop_exact_duplicates,
    find_exact_duplicates,
    assign_content_ids,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    nulls_last_key,
    generate_text,
)
from tests.support.compare import assert_matches_sql


def group_ids_by_text(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {text: sorted(ids, key=nulls_last_key) for text, ids in groups.items()}


def test_duplicate_groups_match_full_text_comparison(spark):
    # With four-character blocks, these differ by one block, by block order, or by a trailing block.
    similar_texts = [
        "aaaabbbb",
        "bbbbaaaa",
        "aaaabbbbaaaa",
        "aaaabbbbaaaabbbb",
        "aaaa",
        "aaaaa",
    ]
    whitespace_variants = ["x y  z", "x\ty\r\nz", " x y z", "x y z\n", "x y z", "X y z"]
    texts = [
        *similar_texts,
        *similar_texts,
        *whitespace_variants,
        *["a third of all rows"] * 300,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = [
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in group_ids_by_text(rows).items()
        for rank, doc_id in enumerate(ids)
    ]
    actual_df = find_exact_duplicates(create_documents_df(spark, rows), block_chars=4)
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)


def test_deduplication_keeps_one_unchanged_row_per_text_of_any_length(spark):
    long_text = generate_text(60_000, 1)
    rows = [
        (1, long_text + "a"),
        (2, long_text + "b"),
        (3, long_text.replace("\n", "  ") + "a"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs_df, block_chars=150_000)
    assert deduplicated_df.dtypes == docs_df.dtypes
    actual = deduplicated_df.collect()
    assert set(actual) <= set(docs_df.collect())
    assert Counter(row.doc_id for row in actual) == Counter(
        ids[0] for ids in group_ids_by_text(rows).values()
    )


def test_content_ids_are_independent_of_partitioning_and_use_no_python_udfs(spark):
    rows = [(doc_id, generate_text(2, doc_id % 5)) for doc_id in range(400)]
    first_df, second_df = (
        assign_content_ids(create_documents_df(spark, rows, n), 16) for n in (1, 5)
    )
    assert sorted(first_df.collect()) == sorted(second_df.collect())
    assert not re.search(
        "Python|Arrow|Pandas", first_df._jdf.queryExecution().toString()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_exact_duplicates_query_matches_reference_sql(spark, study):
    assert_matches_sql(
        queries.exact_duplicates(spark, study), queries_sql.EXACT_DUPLICATES, study
    )
