import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from flockmap.llm import queries
from flockmap.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from flockmap.queries.tables import read_table
from flockmap.session import override_settings
from flockmap.sources.models import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    nulls_last_key,
    generate_text,
)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_radius(radius):
    for shared_mask in (0, covering_masks(2)[0]):
        masks = covering_masks(radius, shared_mask)
        assert all(
            mask & shared_mask == shared_mask != mask and -(2**63) <= mask < 2**63
            for mask in masks
        )
        free_bits = [1 << bit for bit in range(64) if not shared_mask >> bit & 1]
        for flipped_bits in combinations(free_bits, radius):
            assert any(not mask & sum(flipped_bits) for mask in masks)


@pytest.mark.parametrize("bucket_rows", [24, 256])
def test_connected_components_match_all_pairs_comparison(spark, bucket_rows):
    rng = random.Random(1)
    variable_bits = [1 << bit for bit in (*rng.sample(range(63), 17), 63)]
    hashes = {
        0x5EED5EED5EED5EED ^ sum(rng.sample(variable_bits, rng.randint(3, 8)))
        for _ in range(500)
    }
    hashes |= {
        sum(rng.sample([1 << bit for bit in range(0, 64, 7)], 5)) for _ in range(40)
    }
    fingerprints = [value - 2**63 for value in hashes]
    df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = link_fingerprints(df, 2, bucket_rows).collect()
    near_pairs = [
        (a, b) for a, b in combinations(fingerprints, 2) if distance(a, b) <= 2
    ]
    assert near_pairs and reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, near_pairs)


def test_near_duplicate_groups_match_brute_force(spark):
    edited = [
        (10 * n + i, f"{generate_text(1500, n)} edit{i}")
        for n in range(4)
        for i in range(4)
    ]
    duplicates = [(100 + i, "The SAME few\twords") for i in range(300)]
    rows = [
        *edited,
        *duplicates,
        (99, "the same few words"),
        (98, generate_text(30_000, 9)),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    near_pairs = [
        (a, b) for a, b in pairs if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    expected = []
    for row_idx, group in reference_connected_components(
        range(len(rows)), near_pairs
    ).items():
        first_idx = min(
            group, key=lambda member: (nulls_last_key(rows[member][0]), member)
        )
        fingerprint = f"{fingerprints[row_idx]:016x}"
        expected.append(
            (
                rows[row_idx][0],
                fingerprint,
                rows[first_idx][0],
                len(group),
                row_idx == first_idx,
            )
        )

    df = create_documents_df(spark, rows)
    assert Counter(map(tuple, find_near_duplicates(df).collect())) == Counter(expected)
    deduplicated = drop_near_duplicates(df).collect()
    assert set(deduplicated) <= set(df.collect())
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        row[0] for row in expected if row[4]
    )


def test_deduplication_shuffles_text_once(spark, capsys):
    df = create_small_dataframe(
        spark, [(1, "a b"), (2, "A b"), (3, "c")], "doc_id bigint, text string"
    )
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drop_near_duplicates(df).explain("formatted")
    assert len(re.findall(r"Exchange\nInput.*document#", capsys.readouterr().out)) == 1


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, study):
    documents = read_table(spark, study, "documents").collect()
    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in documents}
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert sorted(
        row[:3] for row in queries.near_duplicates(spark, study).collect()
    ) == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for doc_id, group in reference_connected_components(
            fingerprints, near_pairs
        ).items()
    )
