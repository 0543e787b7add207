"""Test shard assignment against a pure-Python cumulative sum."""

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airshed.errors import InvalidRequestError
from airshed.llm.queries import shard_manifest
from airshed.llm.sharding import assign_shards, record_size, write_shards
from airshed.session import default_settings
from tests.builders import make_df
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents_df,
    with_conflicting_columns,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def expected_shard_assignments(sizes: list[int], n_shards: int) -> list[tuple]:
    """Return the expected (size, offset, shard, slot) for each record."""
    result, offset, shard_counts = [], 0, Counter()
    for size in sizes:
        shard = min(
            (2 * offset + size) * n_shards // (2 * max(sum(sizes), 1)), n_shards - 1
        )
        result.append((size, offset, shard, shard_counts[shard]))
        offset, shard_counts[shard] = offset + size, shard_counts[shard] + 1
    return result


def test_corpus_is_split_into_contiguous_size_balanced_shards(spark, sample_dir):
    texts = {
        i: text.encode()
        for i, text in sorted(
            read_column_by_id(sample_dir, "documents", "text").items()
        )
    }
    assignments = expected_shard_assignments(
        [len(text) + 8 for text in texts.values()], 24
    )
    with default_settings(spark, NO_COALESCE_SETTINGS):
        result = shard_manifest(spark, sample_dir)
        rows = result.collect()
    expected = [
        (doc_id, size, zlib.crc32(text), "bytes", shard, slot, None, offset)
        for (doc_id, text), (size, offset, shard, slot) in zip(
            texts.items(), assignments, strict=True
        )
    ]
    assert_rows_equal(rows, expected)
    totals = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(24)
    ]
    assert max(abs(total - sum(totals) / 24) for total in totals) <= max(
        row.size for row in rows
    )
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)


@pytest.mark.parametrize(
    ("sizes", "n_shards"),
    [
        ([], 3),
        ([5, 5], 7),
        ([0, 0, 0], 2),
        ([1, 1_000, 1, 0], 4),
        ([2**58 + n for n in range(9)], 1_000_003),
    ],
)
def test_handles_extreme_record_counts_and_sizes(spark, sizes, n_shards):
    df = make_df(spark, enumerate(sizes), id="bigint", weight="bigint")
    assert_rows_equal(
        assign_shards(df, n_shards, F.col("weight"), ["id"]).drop("id", "weight"),
        expected_shard_assignments(sizes, n_shards),
    )


def test_nulls_ties_and_duplicates_get_consecutive_slots_and_preserve_columns(spark):
    rng = random.Random(8)
    texts = [*EDGE_CASE_TEXTS, "x" * 300] * 4
    ids = [rng.choice([None, 1, 2, 3]) for _ in texts]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids),
        "shard",
        "SLOT",
        "part",
        "row",
        "key",
        "rank",
    )
    with default_settings(spark, NO_COALESCE_SETTINGS):
        rows = assign_shards(docs, 5, record_size(), ["doc_id"]).collect()
    sorted_records = sorted(
        (i or 0, len((text or "").encode()) + 8)
        for i, text in zip(ids, texts, strict=True)
    )
    assert_rows_equal(
        [row[-4:] for row in rows],
        expected_shard_assignments([size for _, size in sorted_records], 5),
    )
    assert all(row.part == row.row == row.key == row.rank == "mine" for row in rows)


def test_skewed_key_is_distributed_across_partitions_deterministically(spark):
    docs = make_documents_df(spark, ["same"] * 400)
    with default_settings(spark, NO_COALESCE_SETTINGS):
        sharded_df, rerun_df = (
            assign_shards(df, 3, record_size(), ["source"])
            for df in (docs, docs.repartition(7))
        )
    assert len(sharded_df.inputFiles()) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert_rows_equal(
        sharded_df.select("size", "byte_offset", "shard", "slot"),
        expected_shard_assignments([12] * 400, 3),
    )
    assert_rows_equal(rerun_df, sharded_df.collect())


def test_write_shards_preserves_slot_order(spark, tmp_path):
    with default_settings(spark, NO_COALESCE_SETTINGS):
        sharded_df = assign_shards(
            make_documents_df(spark, ["text"] * 30), 3, record_size(), ["doc_id"]
        )
        write_shards(sharded_df, str(tmp_path / "out"))
    files = sorted((tmp_path / "out").rglob("*.parquet"))
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(range(30))
    assert {file.parent.name for file in files} == {"shard=0", "shard=1", "shard=2"}


def test_rejects_zero_shards(spark):
    with pytest.raises(InvalidRequestError):
        assign_shards(make_documents_df(spark, []), 0, record_size(), ["doc_id"])
