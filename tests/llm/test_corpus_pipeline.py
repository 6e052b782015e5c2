from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from flockmap.llm import queries
from flockmap.session import checkpoint_parquet
from flockmap.sources.models import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text, words


def write_labels(spark, folder, labels):
    labels_df = create_small_dataframe(spark, labels, "doc_id bigint, quality int")
    labels_df.write.parquet(f"{folder}/labels.parquet")


def test_each_stage_transforms_the_previous_stage_output(spark, folder):
    clean_rows = [(n, generate_text(100, n), "abc"[n % 3]) for n in range(48)]
    # Synthetic low-quality documents and duplicates.
    low_quality_rows = [(100 + n, " ### ".join(words(60, n)), "a") for n in range(24)]
    exact_duplicate = (200, clean_rows[0][1].replace(" ", "  "), "b")
    near_duplicate = (201, clean_rows[1][1].replace("k", "K"), "c")
    input_df = create_documents_df(
        spark,
        [
            *clean_rows,
            *low_quality_rows,
            exact_duplicate,
            near_duplicate,
            *EDGE_CASE_ROWS,
        ],
    )
    high_quality_rows = [*clean_rows, near_duplicate, *EDGE_CASE_ROWS]
    write_labels(
        spark,
        folder,
        [
            *((row[0], 1) for row in high_quality_rows),
            *((row[0], 0) for row in low_quality_rows),
        ],
    )

    docs_df, id_counts = input_df, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint_parquet(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == input_df.dtypes and set(docs_df.collect()) <= set(
            input_df.collect()
        )
        id_counts.append(
            Counter(
                row.doc_id
                for row in docs_df.filter("doc_id BETWEEN 0 AND 999").collect()
            )
        )
    assert id_counts[:3] == [
        Counter([*range(48), *duplicate_ids])
        for duplicate_ids in ([200, 201], [201], [])
    ]
    source_counts = [
        sum(id_counts[3][n] for n in range(first_id, 48, 3)) for first_id in range(3)
    ]
    # Sources sort by code point as a, b, books and c, so a and c get weight 5 and b gets weight 2.
    assert source_counts == [20, 8, 20] and max(id_counts[3].values()) == 2

    reference_tokenizer = SentencePieceProcessor(
        queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).collect()
    assert Counter(
        (row.doc_id, reference_tokenizer.decode(row.ids)) for row in encoded_rows
    ) == Counter((row.doc_id, row.text) for row in docs_df.collect())


def test_pipeline_handles_empty_corpus(spark, folder):
    create_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    write_labels(spark, folder, [(1, 1)])
    assert corpus_pipeline.run(spark, folder).collect() == []
