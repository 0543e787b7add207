"""Test SimHash fingerprints and the trie self-join against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from airshed.llm.queries import simhash_groups
from airshed.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    with_fingerprints,
)
from airshed.llm.trie_join import find_near_duplicate_edges
from tests.brute_force import find_components
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    tokenize_whitespace,
    read_column_by_id,
    make_documents_df,
    lower,
    random_prose,
    with_conflicting_columns,
)


def fingerprint(text: str | None, length: int = 3) -> int:
    words = tokenize_whitespace(lower(text))
    shingles = [
        " ".join(words[i : i + length])
        for i in range(max(len(words) - length + 1, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
    )


def group_by_hamming_distance(values: set[int], max_distance: int) -> set[frozenset]:
    return find_components(
        (a, b) for a in values for b in values if (a ^ b).bit_count() <= max_distance
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_corpus_groups_match_brute_force(spark, sample_dir):
    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items()
    }
    expected = []
    for group in group_by_hamming_distance(set(fingerprints.values()), 2):
        members = [doc_id for doc_id, value in fingerprints.items() if value in group]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(members)) for doc_id in members
        ]
    assert_rows_equal(simhash_groups(spark, sample_dir), expected)


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark, length):
    texts = [*EDGE_CASE_TEXTS, "a b c d", random_prose(random.Random(11), 4_000)]
    result = with_fingerprints(
        with_conflicting_columns(make_documents_df(spark, texts), "fingerprint"), length
    )
    assert [row.fingerprint for row in result.collect()] == [
        to_signed_int64(fingerprint(text, length)) for text in texts
    ]


@pytest.mark.parametrize(
    ("distance", "max_leaves"),
    [(0, 500), (1, 500), (2, 500), (3, 500), (6, 500), (2, 3)],
)
def test_trie_join_preserves_connected_components_at_any_traversal_depth(
    spark, distance, max_leaves
):
    rng = random.Random(12)
    values = {0, 1, 2, 3, 6, 2**63, 2**64 - 1, 2**64 - 2}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
            values.add(value)
    edges_df = find_near_duplicate_edges(
        make_df(spark, [(to_signed_int64(v),) for v in values], fingerprint="bigint"),
        distance,
        max_leaves,
    )
    edges = [(a % 2**64, b % 2**64) for a, b in edges_df.collect()]
    assert find_components(
        [*edges, *zip(values, values, strict=True)]
    ) == group_by_hamming_distance(values, distance)


def test_dense_cluster_edge_count_is_linear_not_quadratic(spark):
    values = [(value << 20,) for value in range(2**12)]
    edges = find_near_duplicate_edges(
        make_df(spark, values, fingerprint="bigint"), 2
    ).collect()
    assert len(edges) <= 2 * len(values) and [
        len(group) for group in find_components(edges)
    ] == [len(values)]


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rng = random.Random(13)
    long_text = random_prose(rng, 600)
    other_text = random_prose(rng)
    null_id_text = random_prose(rng)
    assert (
        0 <= (fingerprint(long_text) ^ fingerprint(long_text + " end")).bit_count() <= 2
    )
    rows = [
        (9, long_text),
        (4, long_text + " end"),
        (None, long_text),
        (5, other_text),
        (5, other_text),
        (None, null_id_text),
        (None, null_id_text),
    ]
    rows += [(7, None), (6, " "), (9, "unrelated to the other nine")] + [
        (100 + i, "many copies") for i in range(500)
    ]
    ids, texts = zip(*rows, strict=True)
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids),
        "fingerprint",
        "identity",
        "doc",
        "keeper",
        "rank",
    )

    components = [4, 4, 4, 5, 5, None, None, 6, 6, 9, *[100] * 500]
    assert_rows_equal(
        near_duplicate_groups(docs).drop("fingerprint"),
        zip(ids, components, strict=True),
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [rows[i] for i in (1, 3, 5, 8, 9, 10)]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
