"""Sample bounded sets of training examples. Texts stay on the executors; only keys and features are collected."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import with_batch_columns, to_list_array
from airshed.llm.columns import sanitize_text
from airshed.llm.words import NON_BLANK, Words, reduce_groups, mix64
from airshed.operators.joins import broadcast_if_small
from airshed.workspace import materialize

_N_MARKS, _MARK_WORDS = 3, 5


def sample_examples(docs: DataFrame, limit: int) -> DataFrame:
    """Return a materialised sample of at most ``limit`` rows.

    Rows are sampled by a hash of ``doc_id`` and ``text``, so the result is independent of partitioning. Exact and near
    duplicates are reduced to roughly one row. Otherwise a page that makes up a third of the corpus would also make up
    a third of the training data, and the model would treat all of its words as predictive of its label.
    """
    hashed = docs.select(
        F.struct("*").alias("doc"), "text", F.xxhash64("doc_id", "text").alias("lot")
    )
    sample = hashed.filter(F.pmod("lot", F.lit(max(docs.count(), 1))) < limit)
    sample = with_batch_columns(
        sample, _minhash_batch, [sanitize_text()], "marks array<bigint>"
    )
    # The generated id breaks ties between identical rows.
    key = F.struct("lot", F.monotonically_increasing_id().alias("serial")).alias("key")
    sample = materialize(sample.select("doc", "marks", key), "drawn-texts")

    min_key_per_hash = (
        sample.select("key", F.posexplode("marks"))
        .groupBy("pos", "col")
        .agg(F.min("key").alias("key"))
    )
    deduped = (
        min_key_per_hash.groupBy("key")
        .count()
        .filter(F.col("count") == _N_MARKS)
        .orderBy("key")
        .limit(limit)
    )
    return materialize(
        sample.join(broadcast_if_small(deduped, limit), "key", "left_semi").select(
            "doc.*"
        ),
        "examples",
    )


def collect_sample(features: DataFrame, limit: int) -> pa.RecordBatch:
    """Collect at most ``limit`` bounded-width rows for model fitting. Selection and order depend only on content."""
    hashed = features.withColumn("lot", F.xxhash64(*features.columns))
    table = hashed.orderBy("lot").limit(limit).drop("lot").toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )


def _minhash_batch(texts: pa.Array) -> dict:
    """Compute three MinHash values per text over five-word shingles. Near duplicates should share at least one."""
    words = Words(texts, NON_BLANK, lower=True)
    prefix_sums = np.cumulative_sum(words.signatures(), include_initial=True)
    shingle_ends = np.minimum(
        np.arange(len(words)) + _MARK_WORDS, words.bounds[words.owners + 1]
    )
    hashes = prefix_sums[shingle_ends] - prefix_sums[:-1]
    minhashes = []
    for _ in range(_N_MARKS):
        hashes = mix64(hashes)
        minhashes.append(reduce_groups(hashes.view(np.int64), words.bounds, np.minimum))
    return {
        "marks": to_list_array(
            np.arange(len(texts) + 1) * _N_MARKS, np.column_stack(minhashes).ravel()
        )
    }
