"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Texts are split into words on ASCII whitespace, and ASCII letters are lowercased. Each shingle of consecutive words is
joined with spaces and hashed with XXH64. A fingerprint bit is 1 if it is set in more than half of the hashes. A text
shorter than the shingle size is a single shingle, and a null text or one without words has a fingerprint of zero.

Fingerprints are deduplicated before the similarity search, so exact copies add nothing to its cost.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airshed.errors import InvalidRequestError
from airshed.llm.batches import with_batch_columns
from airshed.llm.columns import sanitize_text
from airshed.llm.trie_join import find_near_duplicate_edges
from airshed.llm.words import NON_BLANK, Words, reduce_groups
from airshed.operators.components import connected_components
from airshed.operators.joins import skew_join, broadcast_if_small
from airshed.operators.ordering import top_n_per_group
from airshed.workspace import materialize

HASH_SEED = 42


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a signed 64-bit ``fingerprint`` of each ``text``, overwriting any existing column with that name."""
    if shingle_words < 1:
        raise InvalidRequestError(
            f"a shingle needs at least one word, not {shingle_words}"
        )
    return with_batch_columns(
        docs,
        partial(_fingerprint_batch, shingle_words),
        [sanitize_text()],
        "fingerprint bigint",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest id in the
    connected component. Null and empty texts form one group. ``component_id`` is null only if all ids in the group are
    null. Texts are never truncated. Duplicate rows are preserved, empty input gives empty output, and columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    groups = _cluster_by_fingerprint(docs, shingle_words, max_distance)
    return groups.select(
        "doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, from each of the ``near_duplicate_groups``, with all columns."""
    is_canonical = F.col("identity") == F.col("keeper")
    duplicate_keys = (
        _cluster_by_fingerprint(docs, shingle_words, max_distance)
        .groupBy("identity", is_canonical.alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
    )
    duplicate_keys = materialize(duplicate_keys, "near-duplicates")
    n_duplicate_keys, n_tied_keys = duplicate_keys.agg(
        F.count("*"), F.count_if("stays")
    ).first()

    keyed_docs = docs.select(F.struct("*").alias("doc"), _row_key().alias("identity"))
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys, n_duplicate_keys), "identity", "left_anti"
    )
    if n_tied_keys:
        tied_docs = keyed_docs.join(
            broadcast_if_small(duplicate_keys.filter("stays"), n_tied_keys),
            "identity",
            "left_semi",
        )
        deduplicated = deduplicated.unionByName(
            top_n_per_group(tied_docs, ["identity"], [F.to_json("doc")], 1).drop("rank")
        )
    return deduplicated.select("doc.*")


def _row_key() -> Column:
    """Build a row key that sorts by id, nulls last, and uses a text hash to distinguish null or duplicate ids."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _cluster_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (``identity``), its ``fingerprint`` and the smallest key in its cluster (``keeper``)."""
    hashed_docs = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    hashed_docs = materialize(
        hashed_docs.select(_row_key().alias("identity"), "fingerprint"), "fingerprints"
    )
    distinct = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min("identity").alias("first")),
        "distinct-fingerprints",
    )

    components = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    canonical_keys = (
        distinct.join(components, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("keeper"))
    )
    canonical_lookup = skew_join(components, canonical_keys, ["component"])
    clusters = distinct.join(canonical_lookup, "fingerprint", "left").withColumn(
        "keeper", F.coalesce("keeper", "first")
    )
    return skew_join(hashed_docs, clusters, ["fingerprint"]).select(
        "identity.doc_id", "identity", "fingerprint", "keeper"
    )


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> dict:
    hashes, bounds = _shingle_hashes(Words(texts, NON_BLANK, lower=True), shingle_words)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        fingerprints |= (
            2 * reduce_groups(hashes >> bit & 1, bounds) > np.diff(bounds)
        ).astype(np.int64) << bit
    return {"fingerprint": fingerprints}


def _shingle_hashes(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and each text's offsets into it."""
    positions = np.arange(len(words))
    n_remaining = words.bounds[words.owners + 1] - positions
    starts = np.flatnonzero(
        (n_remaining >= shingle_words) | (positions == words.bounds[words.owners])
    )
    parts = (
        words.strings.take(pa.array(starts + shift, mask=n_remaining[starts] <= shift))
        for shift in range(shingle_words)
    )
    shingles = pc.binary_join_element_wise(*parts, " ", null_handling="skip").cast(
        pa.binary()
    )
    hashes = map(
        xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(HASH_SEED)
    )
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64), np.searchsorted(
        starts, words.bounds
    )
