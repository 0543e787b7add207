"""Encode a corpus as token ids, a few megabytes of text per row, so later stages avoid tokenizing or shuffling strings.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with ``END_TOKEN_ID``. Word ids start at 1 in
descending order of frequency, and one extra id represents all out-of-vocabulary words.

Words are hash-partitioned for counting and lookup (see ``buckets``). Each row stores many words, as concatenated
bytes in ``letters`` and packed byte lengths in ``lengths``.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from airshed.llm.batches import to_list_array
from airshed.llm.buckets import cogroup_lookup, hash_to_buckets, sort_by_bucket
from airshed.llm.columns import sanitize_text
from airshed.llm.packing import pack, unpack
from airshed.llm.words import (
    NON_BLANK,
    Words,
    lengths_to_bounds,
    lookup_indices,
    expand_ranges,
    mix64,
    from_utf8_buffer,
    to_utf8_buffer,
)
from airshed.llm.workers import settle_worker
from airshed.operators.batches import Kernel, prepare_workers, to_record_batch
from airshed.operators.ordering import with_running_total
from airshed.workspace import materialize, temporary_table

END_TOKEN_ID = 0
BLOCK_BYTES = 6 * 2**20

_BLOCK_COLUMNS = ("block", "keys", "n_tokens", "ids")


@dataclass(frozen=True)
class Frequencies:
    """Run-length encoded token frequencies: ids between consecutive ``bounds`` share one entry of ``counts``.

    A corpus of N tokens has at most sqrt(2N) distinct counts, so the arrays stay small.
    """

    bounds: np.ndarray
    counts: np.ndarray

    @property
    def unknown(self) -> int:
        """The out-of-vocabulary id, which is always the highest id."""
        return int(self.bounds[-1]) - 1

    @property
    def n_tokens(self) -> int:
        """The total number of tokens."""
        return int(np.diff(self.bounds) @ self.counts)

    @property
    def n_types(self) -> int:
        """The number of distinct tokens."""
        return self.unknown if self.n_tokens else 0

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the count of each id in ``ids``."""
        dense_counts = np.repeat(
            self.counts, np.diff(np.minimum(self.bounds, len(ids)))
        )
        counts = dense_counts.take(ids, mode="clip")
        out_of_range = np.flatnonzero(ids >= len(dense_counts))
        counts[out_of_range] = self.counts[
            np.searchsorted(self.bounds, ids[out_of_range], side="right") - 1
        ]
        return counts


@dataclass(frozen=True)
class Vocabulary:
    """The word-to-id mapping of a corpus.

    ``table`` stores the words of each ``bucket`` sorted by id, with the ids encoded as ``runs`` of consecutive values.
    """

    table: DataFrame
    n_buckets: int
    frequencies: Frequencies

    @property
    def words(self) -> DataFrame:
        """The vocabulary as one row per ``word``, with its ``id``."""

        def explode_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(
                    {"word": _unpack_words(batch), "id": _expand_id_runs(batch["runs"])}
                )
                for batch in batches
            )

        return self.table.mapInArrow(explode_buckets, "word string, id bigint")

    @contextmanager
    def encoded(
        self, docs: DataFrame, key: Column, max_words_in_task: int
    ) -> Iterator[DataFrame]:
        """Yield a temporary table with one row per ``block`` of texts: its ``keys``, ``n_tokens`` and packed ``ids``.

        The most frequent words are broadcast. Every other word is looked up once per block that contains it.
        """
        unknown_id = self.frequencies.unknown
        first_rare_id = min(max(max_words_in_task, 0) + 1, unknown_id)
        frequent_words = (
            self.words.where(F.col("id") < first_rare_id).toArrow().sort_by("id")
        )
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _WordIndex(frequent_words["word"].combine_chunks())
        )

        def assign_ids(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
            ids = broadcast_index.value.places(words) + 1
            rare_indices = np.flatnonzero(ids == 0)
            ids[rare_indices] = (
                unknown_id
                if first_rare_id == unknown_id
                else first_rare_id + np.arange(len(rare_indices))
            )
            return ids, words.take(rare_indices)

        bucket_spec = get_bucket_spec(docs)
        with ExitStack() as pending_stack, ExitStack() as resolved_stack:
            blocks = pending_stack.enter_context(
                temporary_table(
                    _tokenize_into_blocks(docs, key, assign_ids), "blocks", bucket_spec
                )
            )
            broadcast_index.unpersist()
            if first_rare_id < unknown_id:
                blocks = resolved_stack.enter_context(
                    temporary_table(
                        self.resolved(blocks, first_rare_id), "blocks", bucket_spec
                    )
                )
                pending_stack.close()
            yield blocks.select(*_BLOCK_COLUMNS)

    def resolved(self, blocks: DataFrame, first_pending_id: int) -> DataFrame:
        """Replace block-local ids, which start at ``first_pending_id``, with global vocabulary ids."""
        unknown_id = self.frequencies.unknown

        def lookup_ids(requests: pa.Table, vocab_rows: pa.Table) -> pa.Table:
            indices = lookup_indices(_unpack_words(requests), _unpack_words(vocab_rows))
            ids = np.append(
                _expand_id_runs(vocab_rows["runs"].combine_chunks()), unknown_id
            )[indices]
            ids = pack(ids, lengths_to_bounds(requests["size"].to_numpy())).cast(
                requests["places"].type
            )
            return requests.select(["block", "places"]).append_column("ids", ids)

        def remap_ids(ids: np.ndarray, lookup_results: pa.Table) -> np.ndarray:
            indices = unpack(lookup_results["places"])
            global_ids = np.arange(first_pending_id + len(indices))
            global_ids[first_pending_id + indices] = unpack(lookup_results["ids"])
            return global_ids[ids]

        # Split each bucket across several tasks when lookups far outnumber the words originally counted.
        tasks_per_bucket = _estimate_bucket_count(blocks) // (2 * self.n_buckets) + 1
        requests = _bucket_pending_words(blocks, self.n_buckets)
        lookup_results = cogroup_lookup(
            requests,
            self.table,
            tasks_per_bucket,
            lookup_ids,
            "block bigint, places binary, ids binary",
        )
        return with_packed_column(
            blocks.select(*_BLOCK_COLUMNS), "ids", remap_ids, lookup_results
        )


@contextmanager
def counted_and_encoded(
    docs: DataFrame, key: Column | None = None
) -> Iterator[tuple[Vocabulary, DataFrame]]:
    """Yield the vocabulary of the ``text`` column and a temporary table of encoded blocks, scanning ``docs`` once."""
    tokenized = _tokenize_into_blocks(
        docs,
        F.lit(0) if key is None else key,
        lambda words: (np.arange(1, len(words) + 1), words),
    )
    bucket_spec = get_bucket_spec(docs)
    with ExitStack() as pending_stack:
        blocks = pending_stack.enter_context(
            temporary_table(tokenized, "blocks", bucket_spec)
        )
        vocabulary = _build_vocabulary(blocks)
        with temporary_table(
            vocabulary.resolved(blocks, 1), "blocks", bucket_spec
        ) as blocks:
            pending_stack.close()
            yield vocabulary, blocks


def get_bucket_spec(docs: DataFrame) -> tuple[int, str]:
    """Return the bucket count and column for the blocks of ``docs``, so lookup results are shuffled but ids are not."""
    max_buckets = int(
        docs.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )
    return min(2 * docs.rdd.getNumPartitions() or 1, max_buckets), "block"


def map_blocks(
    blocks: DataFrame, kernel: Kernel, packed_columns: Sequence[str], schema: str
) -> DataFrame:
    """Unpack each block's ``packed_columns``, apply ``kernel`` and tag the output rows with their ``block``."""
    schema = f"block bigint, {schema}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        for row in _iter_single_rows(batches):
            columns = kernel(*(unpack(row[name]) for name in packed_columns))
            yield to_record_batch(
                {
                    "block": pa.repeat(
                        row["block"][0], len(columns[arrow_schema[1].name])
                    ),
                    **columns,
                },
                arrow_schema,
            )

    return blocks.select("block", *packed_columns).mapInArrow(apply_kernel, schema)


def with_packed_column(
    blocks: DataFrame,
    name: str,
    compute: Callable[[np.ndarray, pa.Table], np.ndarray],
    lookup_results: DataFrame,
) -> DataFrame:
    """Set the packed column ``name`` by applying ``compute`` to each block's ids and its rows in ``lookup_results``."""
    other_columns = [column for column in blocks.columns if column != name]

    def update_block(block: pa.Table, rows: pa.Table) -> pa.Table:
        values = pack(compute(unpack(block["ids"]), rows))
        return block.select(other_columns).append_column(
            name, values.cast(block["ids"].type)
        )

    schema = blocks.select(*other_columns, F.col("ids").alias(name)).schema
    lookup_results = lookup_results.withColumnRenamed("block", "for_block")
    return (
        blocks.groupBy("block")
        .cogroup(lookup_results.groupBy("for_block"))
        .applyInArrow(update_block, schema)
    )


class _WordIndex:
    """A hash index of distinct words. Matches are verified by string comparison, so collisions never affect results."""

    def __init__(self, words: pa.Array):
        self._words = words.cast(pa.string())
        signatures = pd.Index(_signatures(words))
        is_collision = signatures.duplicated()
        self._signatures = signatures[~is_collision]
        self._clashing = np.flatnonzero(is_collision)
        self._hashed = np.flatnonzero(~is_collision).astype(np.int32)

    def places(self, words: pa.Array) -> np.ndarray:
        """Return the position of each word in the index, or -1 if it is missing."""
        indices = self._signatures.get_indexer(_signatures(words))
        hits = np.flatnonzero(indices >= 0)
        indices[hits] = self._hashed[indices[hits]]
        mismatches = hits[
            pc.not_equal(words.take(hits), self._words.take(indices[hits])).to_numpy(
                False
            )
        ]
        indices[mismatches] = np.append(self._clashing, -1)[
            lookup_indices(words.take(mismatches), self._words.take(self._clashing))
        ]
        return indices


def _signatures(words: pa.Array) -> np.ndarray:
    return Words(words, NON_BLANK).signatures().astype(np.uint32)


def _tokenize_into_blocks(
    docs: DataFrame,
    key: Column,
    number: Callable[[pa.Array], tuple[np.ndarray, pa.Array]],
) -> DataFrame:
    """Tokenize texts into blocks. ``number`` returns ids for a block's distinct words, and the words pending lookup."""

    def encode(keys: pa.Array, texts: pa.Array) -> dict:
        words = Words(texts, NON_BLANK, lower=True)
        ids, pending = number(words.vocabulary)
        return {
            "keys": to_list_array([0, len(keys)], keys),
            "n_tokens": [len(words) + len(texts)],
            "ids": pack(np.insert(ids[words.ids], words.bounds[1:], END_TOKEN_ID)),
            "pending_bytes": [pending.nbytes],
            **_pack_words(pending, np.array([0, len(pending)])),
        }

    texts = docs.select(key.alias("key"), sanitize_text().alias("text"))
    schema = StructType.fromDDL(
        "n_tokens bigint, ids binary, pending_bytes bigint, letters binary, lengths binary"
    )
    schema.add("keys", ArrayType(texts.schema[0].dataType))
    return _map_block_sized_batches(texts, encode, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _build_vocabulary(blocks: DataFrame) -> Vocabulary:
    """Count the words in ``blocks`` and assign global ids. All word ids in the input must be block-local."""

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        words = _unpack_words(partial_counts).dictionary_encode()
        counts = np.bincount(
            words.indices.to_numpy(), unpack(partial_counts["counts"])
        ).astype(np.int64)
        sorted_words = words.dictionary.take(
            np.lexsort((_hash_words(words.dictionary), -counts))
        )
        distinct_counts, sizes = np.unique(counts, return_counts=True)
        packed, ties = _pack_words(
            sorted_words, np.array([0, len(sorted_words)])
        ), to_list_array(
            [0, len(distinct_counts)], {"n": distinct_counts, "size": sizes}
        )
        packed = {
            name: column.cast(partial_counts[name].type)
            for name, column in packed.items()
        }
        return pa.table(
            {"bucket": partial_counts["bucket"][:1], **packed, "ties": ties}
        )

    n_buckets = _estimate_bucket_count(blocks)
    partial_counts = _bucket_pending_words(blocks, n_buckets, counted=True).select(
        "bucket", "letters", "lengths", "counts"
    )
    schema = "bucket int, letters binary, lengths binary, ties array<struct<n: bigint, size: bigint>>"
    with temporary_table(
        partial_counts.groupBy("bucket").applyInArrow(merge_counts, schema),
        "word-counts",
    ) as word_counts:
        ties = word_counts.select("bucket", F.inline("ties"))
        runs = with_running_total(
            ties, [], [F.desc("n"), "bucket"], F.col("size"), "last"
        )
        runs = runs.groupBy("bucket").agg(
            F.sort_array(F.collect_list(F.struct("last", "size"))).alias("runs")
        )
        table = materialize(word_counts.drop("ties").join(runs, "bucket"), "vocabulary")
        count_histogram = sorted(ties.groupBy("n").sum("size").collect(), reverse=True)
    n_texts = blocks.agg(F.sum(F.size("keys"))).first()[0] or 0
    values, sizes = zip((n_texts, 1), *count_histogram, (0, 1), strict=True)
    return Vocabulary(
        table, n_buckets, Frequencies(lengths_to_bounds(sizes), np.array(values))
    )


def _estimate_bucket_count(blocks: DataFrame) -> int:
    return (blocks.agg(F.sum("pending_bytes")).first()[0] or 0) // BLOCK_BYTES + 1


def _bucket_pending_words(
    blocks: DataFrame, n_buckets: int, counted: bool = False
) -> DataFrame:
    """Hash-partition each block's pending words, with ``counts`` if ``counted``, else local indices (``places``)."""
    value_column = "counts" if counted else "places"
    schema = f"block bigint, bucket int, size int, letters binary, lengths binary, {value_column} binary"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def split_into_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_single_rows(batches):
            words = _unpack_words(row)
            order, buckets, bounds = sort_by_bucket(
                hash_to_buckets(_hash_words(words), n_buckets)
            )
            values = np.bincount(unpack(row["ids"]))[1:][order] if counted else order
            columns = {
                "block": pa.repeat(row["block"][0], len(buckets)),
                "bucket": buckets,
                "size": np.diff(bounds),
            }
            columns |= _pack_words(words.take(order), bounds) | {
                value_column: pack(values, bounds)
            }
            yield to_record_batch(columns, arrow_schema)

    return blocks.select(
        "block", "letters", "lengths", *(["ids"] if counted else [])
    ).mapInArrow(split_into_buckets, schema)


def _hash_words(words: pa.StringArray) -> np.ndarray:
    """Hash all bytes of each word, so words with a common prefix and suffix, such as addresses, do not cause skew."""
    buffer, bounds = to_utf8_buffer(words)
    n_chunks = (np.diff(bounds) + 7) // 8
    word_indices, chunk_indices = expand_ranges(np.zeros_like(n_chunks), n_chunks)
    starts = bounds[word_indices] + 8 * chunk_indices
    chunks = np.ndarray(len(buffer), "<u8", buffer + bytes(8), strides=1)[starts]
    chunks <<= (8 * np.maximum(starts + 8 - bounds[1:][word_indices], 0)).astype(
        np.uint64
    )
    return np.add.reduceat(
        mix64(mix64(chunks) + chunk_indices.astype(np.uint64)),
        lengths_to_bounds(n_chunks)[:-1],
    )


def _pack_words(words: pa.StringArray, bounds: np.ndarray) -> dict[str, pa.BinaryArray]:
    buffer, offsets = to_utf8_buffer(words)
    lengths = pack(np.diff(offsets), bounds)
    return {
        "letters": from_utf8_buffer(buffer, offsets[bounds]).view(pa.binary()),
        "lengths": lengths,
    }


def _unpack_words(rows: pa.Table | pa.RecordBatch) -> pa.StringArray:
    return from_utf8_buffer(
        b"".join(rows["letters"].to_pylist()),
        lengths_to_bounds(unpack(rows["lengths"])),
    )


def _expand_id_runs(runs: pa.ListArray) -> np.ndarray:
    last_ids, sizes = (column.to_numpy() for column in runs.flatten().flatten())
    return expand_ranges(last_ids - sizes + 1, sizes)[1]


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _map_block_sized_batches(
    df: DataFrame, kernel: Kernel, schema: StructType
) -> DataFrame:
    """Combine Arrow batches into blocks of roughly ``BLOCK_BYTES`` and apply ``kernel`` to each."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(schema)
    block_bytes = BLOCK_BYTES

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        for first_batch in batches:
            buffered = [first_batch]
            n_bytes = first_batch.nbytes
            while n_bytes < block_bytes and (batch := next(batches, None)) is not None:
                buffered.append(batch)
                n_bytes += batch.nbytes
            columns = pa.Table.from_batches(buffered).columns
            yield to_record_batch(
                kernel(*(column.combine_chunks() for column in columns)), arrow_schema
            )

    return df.mapInArrow(apply_kernel, schema)
