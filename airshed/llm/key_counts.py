"""Exact counts of integer keys extracted from blocks of token ids, robust to high cardinality and skew.

A block can produce several keys per token, too many to shuffle as individual rows. Instead, keys are hashed into
buckets and each block emits one packed row of distinct keys per bucket, so a hot key is shuffled only once per block.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.buckets import cogroup_lookup, hash_to_buckets, sort_by_bucket
from airshed.llm.packing import pack, unpack
from airshed.llm.token_blocks import map_blocks, with_packed_column
from airshed.llm.words import lengths_to_bounds

KeyExtractor = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class KeyCounts:
    """Key counts computed over ``n_tokens`` tokens. ``table`` holds packed ``keys`` and ``counts`` per ``bucket``."""

    table: DataFrame
    n_buckets: int
    n_tokens: int

    def looked_up(self, blocks: DataFrame, key_fn: KeyExtractor) -> DataFrame:
        """Add a packed ``counts`` column for the keys that ``key_fn`` extracts from each block. Unseen keys get 0."""
        n_buckets = self.n_buckets

        def align_counts(ids: np.ndarray, results: pa.Table) -> np.ndarray:
            codes, keys = pd.factorize(key_fn(ids))
            counts = np.empty(len(keys), np.int64)
            counts[sort_by_bucket(hash_to_buckets(keys, n_buckets))[0]] = unpack(
                results.sort_by("bucket")["counts"]
            )
            return counts[codes]

        # Split each bucket across several tasks when the lookup input is much larger than the counted corpus.
        n_splits = (blocks.agg(F.sum("n_tokens")).first()[0] or 0) // (
            2 * max(self.n_tokens, 1)
        ) + 1
        requests = _compute_partial_counts(blocks, key_fn, n_buckets).drop("counts")
        results = cogroup_lookup(
            requests,
            self.table,
            n_splits,
            _lookup_bucket_counts,
            "block bigint, bucket int, counts binary",
        )
        return with_packed_column(blocks, "counts", align_counts, results)


def count_keys(blocks: DataFrame, key_fn: KeyExtractor, n_buckets: int) -> DataFrame:
    """Count the keys that ``key_fn`` extracts from all blocks and return the table for ``KeyCounts``."""
    partial_counts = _compute_partial_counts(blocks, key_fn, n_buckets).drop(
        "block", "size"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        _merge_counts, partial_counts.schema
    )


def lookup_counts(
    query_keys: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the count for each of ``query_keys``, or 0 if it is missing from ``keys``, which must be distinct."""
    return np.append(counts, 0)[pd.Index(keys).get_indexer(query_keys)]


def _compute_partial_counts(
    blocks: DataFrame, key_fn: KeyExtractor, n_buckets: int
) -> DataFrame:
    def count_block_keys(ids: np.ndarray) -> dict:
        codes, keys = pd.factorize(key_fn(ids))
        order, buckets, bounds = sort_by_bucket(hash_to_buckets(keys, n_buckets))
        keys, counts = (
            pack(values[order], bounds) for values in (keys, np.bincount(codes))
        )
        return {
            "bucket": buckets,
            "size": np.diff(bounds),
            "keys": keys,
            "counts": counts,
        }

    return map_blocks(
        blocks,
        count_block_keys,
        ["ids"],
        "bucket int, size int, keys binary, counts binary",
    )


def _merge_counts(tallies: pa.Table) -> pa.Table:
    codes, keys = pd.factorize(unpack(tallies["keys"]))
    counts = np.bincount(codes, unpack(tallies["counts"])).astype(np.int64)
    return pa.table(
        {"bucket": tallies["bucket"][:1], "keys": pack(keys), "counts": pack(counts)}
    ).cast(tallies.schema)


def _lookup_bucket_counts(asked: pa.Table, known: pa.Table) -> pa.Table:
    counts = lookup_counts(
        unpack(asked["keys"]), unpack(known["keys"]), unpack(known["counts"])
    )
    counts = pack(counts, lengths_to_bounds(asked["size"].to_numpy())).cast(
        asked["keys"].type
    )
    return asked.select(["block", "bucket"]).append_column("counts", counts)
