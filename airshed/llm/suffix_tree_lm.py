"""A word-level variable-order language model: the probabilistic suffix tree of Ron, Singer and Tishby (1996).

Texts are split on ASCII whitespace, A to Z are lower-cased, and an end token is appended. Training counts the next
tokens of every repeated context, and retains a context only if their distribution diverges from that of its shorter
suffix. Each token is scored using the longest retained suffix of its history, smoothed by absolute discounting:

    P(w | s) = (max(c(s, w) - d, 0) + d * types(s) * P(w | parent of s)) / c(s)

The root backs off to the uniform distribution over the training vocabulary plus one unknown token.

The vocabulary, contexts and next-token counts grow with the corpus and are never truncated, so they are stored as
tables. Texts are encoded as blocks of token ids (see ``token_blocks``), and the tree is split into a trunk and branches
(see ``context_tree``). The trunk's next tokens are counted and looked up by hash (see ``key_counts``), so a frequent
context is never concentrated in one task. Branches are hash-partitioned into buckets. Each token position is shuffled
to its bucket once and processed there at all depths. Training texts can be scored in that same step, so only unseen
texts need another shuffle.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.errors import InvalidRequestError
from airshed.llm.batches import create_local_dataframe, to_list_array
from airshed.llm.buckets import hash_to_buckets, sort_by_bucket
from airshed.llm.columns import sanitize_text
from airshed.llm.context_tree import (
    ROOT,
    Level,
    TreeParams,
    Trunk,
    Window,
    compute_branch_gains,
    grow_branches,
    build_context_window,
)
from airshed.llm.key_counts import KeyCounts, count_keys
from airshed.llm.packing import pack, unpack
from airshed.llm.token_blocks import (
    END_TOKEN_ID,
    Frequencies,
    Vocabulary,
    get_bucket_spec,
    counted_and_encoded,
    map_blocks,
)
from airshed.llm.words import lengths_to_bounds, bounds_to_group_ids, reduce_groups
from airshed.operators.joins import broadcast_if_small
from airshed.session import default_settings
from airshed.workspace import materialize, temporary_table

# These limits only control how the work is partitioned and never affect results.
MAX_ENTRIES_IN_TASK = 1_000_000
BRANCH_TOKENS = 2**18
BUCKET_TOKENS = 2**19
# Shuffle buckets in several passes so that only a subset of the positions is on disk at a time.
MAX_PASSES = 3
MIN_BUCKETS_IN_PASS = 16

# Every step materializes its output, after which its shuffle files can be deleted.
_SPARK_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_GAINS_SCHEMA = "block bigint, places binary, gains array<double>"
_SCORE_SUMS_SCHEMA = "block bigint, place int, score double"


@dataclass(frozen=True)
class SuffixTreeModel:
    """A model fitted on ``n_tokens`` tokens (``n_types`` distinct), with a maximum context length of ``depth``.

    ``trunk_counts`` holds the count of each (trunk node, next token) pair, or is None if the trunk is just the root.
    ``branches`` holds one packed level per ``bucket`` and ``depth``. ``training_scores`` optionally caches the
    branches' contribution to the ``score`` of each training text, keyed by ``digest``.
    """

    vocabulary: Vocabulary
    trunk: Trunk
    trunk_counts: KeyCounts | None
    branches: DataFrame
    n_buckets: int
    depth: int
    n_tokens: int
    n_types: int
    discount: float
    training_scores: DataFrame | None = None

    @property
    def contexts(self) -> DataFrame:
        """Return each retained non-root ``context`` with its ``depth``.

        Tokens are listed most recent first, each preceded by a space. The start of a text is an empty token.
        """
        trunk, schema = self.trunk, "path array<bigint>"
        trunk_paths = [(trunk.paths[node],) for node in np.flatnonzero(trunk.retained)]
        branch_paths = self.branches.groupBy("bucket").applyInArrow(
            lambda levels: _branch_paths(trunk, levels), schema
        )
        words = F.sort_array(
            F.collect_list(
                F.struct("place", F.coalesce("word", F.lit("")).alias("word"))
            )
        )["word"]
        return (
            branch_paths.union(
                create_local_dataframe(branch_paths.sparkSession, trunk_paths, schema)
            )
            .select("path", F.posexplode("path").alias("place", "id"))
            .join(self.vocabulary.words, "id", "left")
            .groupBy("path")
            .agg(F.concat_ws(" ", F.lit(""), words).alias("context"))
            .select("context", F.size("path").alias("depth"))
        )

    def score(
        self, docs: DataFrame, max_entries_in_task: int = MAX_ENTRIES_IN_TASK
    ) -> DataFrame:
        """Score each ``text`` in full and return one row of metrics, with its ``doc_id``, per row of ``docs``.

        ``score`` is the text's log10 probability and ``perplexity`` its inverse probability per token. ``base_score``
        is a baseline log10 probability under an add-one unigram model. ``n_known`` counts how many of the ``n_tokens``
        were seen in training, and ``train_tokens`` is the training token count.

        A null or empty text counts as a single end token, and an untrained model scores 0. Long texts, duplicate rows
        and null ids are scored normally, empty input gives empty output, and extra columns are ignored.
        ``max_entries_in_task`` limits the number of words broadcast and never affects results.
        """
        has_cached_scores = self.training_scores is not None
        key = (
            F.struct("doc_id", _text_digest())
            if has_cached_scores
            else F.struct("doc_id")
        )
        with default_settings(
            docs.sparkSession, _SPARK_CONF
        ), ExitStack() as encoded_stack, ExitStack() as counts_stack:
            blocks = encoded_stack.enter_context(
                self.vocabulary.encoded(docs, key, max_entries_in_task)
            )
            blocks = _with_counts(blocks, self.trunk, self.trunk_counts)
            blocks = counts_stack.enter_context(
                temporary_table(
                    blocks,
                    "blocks",
                    get_bucket_spec(docs) if has_cached_scores else None,
                )
            )
            encoded_stack.close()
            schema = "place int, n_tokens bigint, n_known bigint, base_score double, score double"
            partial_scores = [
                map_blocks(
                    blocks,
                    partial(_score_in_trunk, self.trunk),
                    ["ids", "counts"],
                    schema,
                )
            ]
            texts = _texts(blocks).select("block", "place", "key.*")
            if has_cached_scores:
                partial_scores += counts_stack.enter_context(
                    self._reused_and_new_scores(blocks, texts)
                )
            else:
                partial_scores += self._branch_scores(blocks)
            sum_exprs = (
                F.sum(name).alias(name)
                for name in ("n_tokens", "n_known", "base_score", "score")
            )
            scores = reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), partial_scores
            )
            scores = scores.groupBy("block", "place").agg(*sum_exprs)
            scores = materialize(
                texts.drop("digest").join(scores, ["block", "place"]), "scores"
            )
        train_tokens = F.lit(self.n_tokens).cast("bigint").alias("train_tokens")
        perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias(
            "perplexity"
        )
        return scores.select(
            "doc_id",
            "n_tokens",
            "n_known",
            train_tokens,
            "base_score",
            "score",
            perplexity,
        )

    @contextmanager
    def _reused_and_new_scores(
        self, blocks: DataFrame, texts: DataFrame
    ) -> Iterator[list[DataFrame]]:
        """Yield cached branch scores for the ``texts`` seen in training and newly computed ones for the rest."""
        trunk = self.trunk
        schema = "block bigint, keys array<int>, ids binary, counts binary"
        cached_scores = materialize(
            texts.join(self.training_scores, "digest").select(
                "block", "place", "score"
            ),
            "known-texts",
        )
        unseen_blocks = (
            blocks.select("block", "ids", "counts")
            .groupBy("block")
            .cogroup(cached_scores.drop("score").groupBy("block"))
        )
        unseen_blocks = unseen_blocks.applyInArrow(
            lambda block, rows: _drop_texts(trunk, block, rows["place"].to_numpy()),
            schema,
        )
        with temporary_table(unseen_blocks, "blocks") as unseen_blocks:
            new_scores = reduce(
                DataFrame.union, self._branch_scores(unseen_blocks)
            ).join(_texts(unseen_blocks), ["block", "place"])
            yield [
                cached_scores,
                new_scores.select("block", F.col("key").alias("place"), "score"),
            ]

    def _branch_scores(self, blocks: DataFrame) -> Iterator[DataFrame]:
        """Yield each pass's branch contribution to the ``score`` of each text, keyed by ``block`` and ``place``."""
        trunk, n_buckets = self.trunk, self.n_buckets
        # The input may be far more skewed than the training data, so salt oversized buckets across several tasks.
        bucket_sizes = map_blocks(
            blocks,
            partial(_count_positions_per_bucket, trunk, n_buckets),
            ["ids"],
            "bucket int, n bigint",
        )
        salt_counts = bucket_sizes.groupBy("bucket").agg(
            F.ceil(F.sum("n") / (2 * BUCKET_TOKENS)).alias("n_shares")
        )
        salt_counts = broadcast_if_small(materialize(salt_counts, "shares"), n_buckets)
        salted_branches = self.branches.join(salt_counts, "bucket").select(
            F.col("bucket").alias("for_bucket"),
            F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1)).alias("for_share"),
            "depth",
            *Level._fields,
        )
        for buckets in _split_bucket_ranges(n_buckets):
            gains = (
                _build_packets(
                    blocks, trunk, n_buckets, buckets, last_scores=trunk.last_scores
                )
                .join(salt_counts, "bucket")
                .withColumn("share", F.pmod(F.xxhash64("block"), "n_shares"))
                .groupBy("bucket", "share")
                .cogroup(
                    salted_branches.filter(
                        F.col("for_bucket").between(buckets[0], buckets[-1])
                    ).groupBy(*salted_branches.columns[:2])
                )
                .applyInArrow(
                    lambda rows, levels: _score_bucket(
                        trunk, rows, _unpack_window(rows), _unpack_levels(levels)
                    ),
                    _GAINS_SCHEMA,
                )
            )
            text_scores = gains.groupBy("block").applyInArrow(
                _sum_by_text, _SCORE_SUMS_SCHEMA
            )
            yield materialize(text_scores, "branch-scores")


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 4,
    min_count: int = 2,
    min_divergence: float = 0.02,
    discount: float = 0.9,
    keep_scores: bool = False,
) -> SuffixTreeModel:
    """Fit a model on all tokens in the ``text`` column. Nulls are treated as empty, and rows are not deduplicated.

    Candidates are all contexts of up to ``max_depth`` tokens that occur at least ``min_count`` times. The divergence
    test is leave-one-out, so it needs at least two occurrences. A context and its suffixes are retained if the
    Kullback-Leibler divergence of its next-token distribution from its parent's is at least ``min_divergence`` nats.

    Set ``keep_scores`` if most of these texts will also be scored. It makes scoring cheaper and never affects results.
    """
    if max_depth < 0 or min_count < 2 or not 0 < discount < 1:
        raise InvalidRequestError(
            "max_depth must be at least 0, min_count at least 2, and discount between 0 and 1"
        )
    params = TreeParams(max_depth, min_count, min_divergence, discount)
    with default_settings(
        docs.sparkSession, _SPARK_CONF
    ), ExitStack() as encoded_stack, ExitStack() as counts_stack:
        vocabulary, blocks = encoded_stack.enter_context(
            counted_and_encoded(docs, _text_digest() if keep_scores else None)
        )
        n_tokens = vocabulary.frequencies.n_tokens
        n_types = vocabulary.frequencies.n_types
        n_buckets = n_tokens // BUCKET_TOKENS + 1
        trunk, trunk_counts = _count_trunk(
            blocks, vocabulary.frequencies, params, n_buckets
        )
        blocks = counts_stack.enter_context(
            temporary_table(_with_counts(blocks, trunk, trunk_counts), "blocks")
        )
        encoded_stack.close()

        pass_results = []
        schema = "bucket int, depth int, edges binary, pairs binary, counts binary, stems array<bigint>"
        trunk_stat_fns = {"last_counts": trunk.last_counts}
        if keep_scores:
            # Scoring before the trunk is pruned is safe because every ancestor of a retained branch is retained too.
            schema, trunk_stat_fns = f"{schema}, {_GAINS_SCHEMA}", trunk_stat_fns | {
                "last_scores": trunk.last_scores
            }
        for buckets in _split_bucket_ranges(n_buckets):
            packets = _build_packets(
                blocks, trunk, n_buckets, buckets, **trunk_stat_fns
            )
            packets = (
                packets if keep_scores else packets.drop("block", "size", "places")
            )
            levels = packets.groupBy("bucket").applyInArrow(
                lambda rows: _grow_bucket(trunk, rows, keep_scores), schema
            )
            pass_results.append(materialize(levels, "branches"))
        branches, training_scores = reduce(DataFrame.union, pass_results), None
        if keep_scores:
            training_scores = _scores_by_digest(
                blocks,
                branches.select("block", "places", "gains").dropna(subset="block"),
            )
            branches = branches.drop("block", "places", "gains").dropna(subset="depth")
        branch_parents = (
            branches.filter(F.length("edges") > 0)
            .select("depth", F.explode_outer("stems"))
            .distinct()
            .collect()
        )
        trunk.retain_only(
            [
                *_find_divergent_nodes(blocks, trunk),
                *(node for _, node in branch_parents if node is not None),
            ]
        )
    depth = max(
        [
            int(trunk.depths[trunk.retained].max()),
            *(depth for depth, _ in branch_parents),
        ]
    )
    return SuffixTreeModel(
        vocabulary,
        trunk,
        trunk_counts,
        branches,
        n_buckets,
        depth,
        n_tokens,
        n_types,
        discount,
        training_scores,
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256)).alias("digest")


def _texts(blocks: DataFrame) -> DataFrame:
    return blocks.select("block", F.posexplode("keys").alias("place", "key"))


def _scores_by_digest(blocks: DataFrame, gains: DataFrame) -> DataFrame:
    text_scores = (
        gains.groupBy("block")
        .applyInArrow(_sum_by_text, _SCORE_SUMS_SCHEMA)
        .join(_texts(blocks), ["block", "place"])
    )
    return materialize(
        text_scores.groupBy(F.col("key").alias("digest")).agg(
            F.min("score").alias("score")
        ),
        "training-scores",
    )


def _drop_texts(trunk: Trunk, block: pa.Table, places: np.ndarray) -> pa.Table:
    """Remove the texts at the indices in ``places`` from a block, returning an empty table if none remain.

    The output ``keys`` column holds the original indices of the remaining texts.
    """
    ids, counts = unpack(block["ids"]), unpack(block["counts"])
    lengths = np.diff(_text_bounds(ids))
    text_mask = ~np.isin(np.arange(len(lengths)), places)
    keys = np.flatnonzero(text_mask).astype(np.int32)
    token_mask = np.repeat(text_mask, lengths)
    steps = trunk.counted_walk(build_context_window(ids, trunk.rules.max_depth), counts)
    counts = np.concatenate(
        [
            counts[:0],
            *(
                step_counts[token_mask[positions]]
                for positions, _, step_counts in steps
            ),
        ]
    )
    ids, counts = (
        pack(values).cast(block["ids"].type) for values in (ids[token_mask], counts)
    )
    filtered_block = pa.table(
        {
            "block": block["block"],
            "keys": to_list_array([0, len(keys)], keys),
            "ids": ids,
            "counts": counts,
        }
    )
    return filtered_block if len(keys) else filtered_block.schema.empty_table()


def _count_trunk(
    blocks: DataFrame, frequencies: Frequencies, params: TreeParams, n_buckets: int
) -> tuple[Trunk, KeyCounts | None]:
    """Build the trunk and compute its exact next-token counts."""
    trunk = Trunk(
        (
            _find_frequent_paths(blocks, params)
            if frequencies.n_tokens > BRANCH_TOKENS
            else []
        ),
        frequencies,
        params,
    )
    if len(trunk) == 1:
        return trunk, None

    def sum_by_node(pairs: np.ndarray, counts: np.ndarray) -> dict:
        totals, types = (
            np.bincount(pairs >> trunk.bits, weights).astype(np.int64)
            for weights in (counts, None)
        )
        return {
            "node": np.flatnonzero(types),
            "total": totals[types > 0],
            "types": types[types > 0],
        }

    pair_counts = materialize(
        count_keys(blocks, trunk.pairs, n_buckets), "trunk-counts"
    )
    schema = "node bigint, total bigint, types bigint"
    partial_sums = map_blocks(
        pair_counts.withColumnRenamed("bucket", "block"),
        sum_by_node,
        ["keys", "counts"],
        schema,
    )
    for node, total, types in (
        partial_sums.groupBy("node").sum("total", "types").collect()
    ):
        trunk.totals[node], trunk.types[node] = total, types
    return trunk, KeyCounts(pair_counts, n_buckets, frequencies.n_tokens)


def _find_frequent_paths(
    blocks: DataFrame, params: TreeParams
) -> list[tuple[int, ...]]:
    """Find the contexts that occur roughly ``BRANCH_TOKENS`` times or more.

    The result only affects partitioning, so a sample is sufficient.
    """
    count_threshold = min(256, BRANCH_TOKENS)
    sample_fraction = count_threshold / BRANCH_TOKENS

    def sample_histories(ids: np.ndarray) -> dict:
        positions = np.flatnonzero(
            np.random.default_rng(ids.sum()).random(len(ids)) < sample_fraction
        )
        histories = ids.take(
            positions[:, None] - np.arange(1, params.max_depth + 1), mode="wrap"
        )
        return {
            "history": to_list_array(
                np.arange(len(positions) + 1) * params.max_depth, histories.ravel()
            )
        }

    path_counts = (
        map_blocks(blocks, sample_histories, ["ids"], "history array<bigint>")
        .select("history", F.posexplode("history"))
        .filter(~F.array_contains(F.slice("history", 1, "pos"), END_TOKEN_ID))
        .groupBy(F.slice("history", 1, F.col("pos") + 1).alias("path"))
        .count()
    )
    return [
        tuple(row.path)
        for row in path_counts.filter(F.col("count") > count_threshold).collect()
    ]


def _with_counts(
    blocks: DataFrame, trunk: Trunk, trunk_counts: KeyCounts | None
) -> DataFrame:
    """Add a ``counts`` column with the training counts of each block's (trunk node, next token) pairs."""
    return (
        trunk_counts.looked_up(blocks, trunk.pairs)
        if trunk_counts
        else blocks.withColumn("counts", F.lit(b""))
    )


def _find_divergent_nodes(blocks: DataFrame, trunk: Trunk) -> list[int]:
    """Return the trunk nodes whose next-token distribution diverges from their parent's."""
    if len(trunk) == 1:
        return []

    def sum_gains(ids: np.ndarray, counts: np.ndarray) -> dict:
        return {"node": np.arange(1, len(trunk)), "gain": trunk.gains(ids, counts)[1:]}

    gains = map_blocks(blocks, sum_gains, ["ids", "counts"], "node bigint, gain double")
    nodes, gains = (
        column.to_numpy()
        for column in gains.groupBy("node").sum("gain").toArrow().columns
    )
    return nodes[
        trunk.rules.passes(gains, trunk.totals[nodes], trunk.types[nodes])
    ].tolist()


def _split_bucket_ranges(n_buckets: int) -> list[range]:
    n_passes = max(1, min(MAX_PASSES, n_buckets // MIN_BUCKETS_IN_PASS))
    return [
        range(*bounds)
        for bounds in pairwise(n_buckets * i // n_passes for i in range(n_passes + 1))
    ]


def _count_positions_per_bucket(trunk: Trunk, n_buckets: int, ids: np.ndarray) -> dict:
    window = build_context_window(ids, trunk.rules.max_depth)
    edges, in_branch = trunk.branches(window, trunk.walk(window))
    bucket_sizes = np.bincount(hash_to_buckets(edges, n_buckets)[in_branch])
    return {"bucket": np.flatnonzero(bucket_sizes), "n": bucket_sizes[bucket_sizes > 0]}


def _build_packets(
    blocks: DataFrame,
    trunk: Trunk,
    n_buckets: int,
    buckets: range,
    **trunk_stat_fns: Callable,
) -> DataFrame:
    """Group each block's token positions into one packed row (a packet) per non-empty bucket in ``buckets``.

    A packet holds the positions' context windows, their text indices and a column for each of ``trunk_stat_fns``.
    """
    window_columns = [f"back_{lag}" for lag in range(trunk.rules.max_depth + 1)]

    def partition_block(ids: np.ndarray, counts: np.ndarray) -> dict:
        window = build_context_window(ids, trunk.rules.max_depth)
        steps = list(trunk.counted_walk(window, counts))
        edges, in_branch = trunk.branches(window, steps)
        bucket_ids = hash_to_buckets(edges, n_buckets)
        in_pass = (
            in_branch & (bucket_ids >= buckets.start) & (bucket_ids < buckets.stop)
        )
        positions, step_indices = np.flatnonzero(in_pass), [
            np.flatnonzero(in_pass[step[0]]) for step in steps
        ]
        steps = [
            [values[indices] for values in step]
            for step, indices in zip(steps, step_indices, strict=True)
        ]
        text_indices = bounds_to_group_ids(
            np.searchsorted(positions, _text_bounds(ids))
        )
        order, nonempty_buckets, bounds = sort_by_bucket(bucket_ids[positions])
        positions = positions[order]
        non_root_indices = np.flatnonzero((edges >= trunk.key(ROOT + 1, 0))[positions])
        non_root_positions = positions[non_root_indices]
        non_root_bounds = np.searchsorted(non_root_indices, bounds)
        # Downcast the ids because random access is faster with a smaller dtype.
        window = build_context_window(
            ids.astype(np.min_scalar_type(trunk.frequencies.unknown)),
            trunk.rules.max_depth,
        )
        return {
            "bucket": nonempty_buckets,
            "size": np.diff(bounds),
            "places": pack(text_indices[order], bounds),
            **{
                name: to_list_array(
                    non_root_bounds, stat_fn(ids, steps)[non_root_positions]
                )
                for name, stat_fn in trunk_stat_fns.items()
            },
            **{
                name: pack(tokens[positions], bounds)
                for name, tokens in zip(window_columns, window, strict=True)
            },
        }

    column_defs = [
        *(f"{name} array<double>" for name in trunk_stat_fns),
        *(f"{name} binary" for name in window_columns),
    ]
    schema = f"bucket int, size int, places binary, {', '.join(column_defs)}"
    return map_blocks(blocks, partition_block, ["ids", "counts"], schema)


def _text_bounds(ids: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero(ids == END_TOKEN_ID) + 1)


def _unpack_window(packets: pa.Table) -> Window:
    return [
        unpack(packets[name])
        for name in packets.column_names
        if name.startswith("back_")
    ]


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return list_column.combine_chunks().flatten().to_numpy()


def _grow_bucket(trunk: Trunk, packets: pa.Table, include_scores: bool) -> pa.Table:
    """Grow a bucket's branches and return one row per level, plus one row of gains per packet if ``include_scores``."""
    window = _unpack_window(packets)
    levels = list(
        grow_branches(trunk, window, _flatten_to_numpy(packets["last_counts"]))
    )
    parents = [level.edges >> trunk.bits for level in levels]

    def pack_arrays(arrays: Iterator[np.ndarray]) -> pa.Array:
        return pa.concat_arrays([pack(values) for values in arrays]).cast(
            packets["back_0"].type
        )

    rows = pa.table(
        {
            "bucket": pa.repeat(packets["bucket"][0], len(levels)),
            "depth": np.arange(1, len(levels) + 1, dtype=np.int32),
            # Delta-encode the sorted keys, since the deltas are smaller than the keys themselves.
            "edges": pack_arrays(np.diff(level.edges, prepend=0) for level in levels),
            "pairs": pack_arrays(np.diff(level.pairs, prepend=0) for level in levels),
            "counts": pack_arrays(level.counts for level in levels),
            "stems": pa.array(
                [np.unique(nodes[nodes < len(trunk)]) for nodes in parents],
                pa.list_(pa.int64()),
            ),
        }
    )
    if not include_scores:
        return rows
    return pa.concat_tables(
        [rows, _score_bucket(trunk, packets, window, levels)], promote_options="default"
    )


def _unpack_levels(rows: pa.Table) -> Iterator[Level]:
    for row_index in np.argsort(rows["depth"].to_numpy()):
        edge_deltas, pair_deltas, counts = (
            unpack(rows[name][row_index : row_index + 1]) for name in Level._fields
        )
        yield Level(np.cumsum(edge_deltas), np.cumsum(pair_deltas), counts)


def _branch_paths(trunk: Trunk, levels: pa.Table) -> pa.Table:
    paths, parent_paths = [], trunk.paths
    for level in _unpack_levels(levels):
        level_paths = [
            (*parent_paths[parent], token_id)
            for parent, token_id in zip(*trunk.split(level.edges), strict=True)
        ]
        paths, parent_paths = paths + level_paths, trunk.paths + level_paths
    return pa.table({"path": pa.array(paths, pa.list_(pa.int64()))})


def _score_in_trunk(trunk: Trunk, ids: np.ndarray, counts: np.ndarray) -> dict:
    steps = trunk.counted_walk(build_context_window(ids, trunk.rules.max_depth), counts)
    frequencies = trunk.frequencies
    scores = trunk.last_scores(ids, steps)
    bounds = _text_bounds(ids)
    unigram_counts = frequencies.of(ids)
    return {
        "place": np.arange(len(bounds) - 1),
        "n_tokens": np.diff(bounds),
        "n_known": reduce_groups(unigram_counts > 0, bounds),
        "base_score": reduce_groups(
            np.log10(
                (unigram_counts + 1) / (frequencies.n_tokens + frequencies.n_types + 1)
            ),
            bounds,
        ),
        "score": reduce_groups(
            np.where(np.isnan(scores), trunk.root_scores(ids), scores), bounds
        )
        / math.log(10),
    }


def _score_bucket(
    trunk: Trunk, packets: pa.Table, window: Window, levels: Iterable[Level]
) -> pa.Table:
    """Return one row per packet with the indices and total gains of the texts whose gain in this bucket is non-zero."""
    gains = compute_branch_gains(
        trunk, levels, window, _flatten_to_numpy(packets["last_scores"])
    )
    text_indices = unpack(packets["places"])
    bounds = lengths_to_bounds(packets["size"].to_numpy())
    starts = np.diff(text_indices, prepend=-1) != 0
    starts[bounds[:-1]] = True
    starts = np.flatnonzero(starts)
    text_gains = np.add.reduceat(gains, starts)
    starts = starts[text_gains != 0]
    text_gains = text_gains[text_gains != 0]
    bounds = np.searchsorted(starts, bounds)
    text_indices = pack(text_indices[starts], bounds).cast(packets["places"].type)
    return pa.table(
        {
            "block": packets["block"],
            "places": text_indices,
            "gains": to_list_array(bounds, text_gains),
        }
    )


def _sum_by_text(rows: pa.Table) -> pa.Table:
    text_gains = np.bincount(unpack(rows["places"]), _flatten_to_numpy(rows["gains"]))
    text_indices = np.arange(len(text_gains), dtype=np.int32)
    return pa.table(
        {
            "block": pa.repeat(rows["block"][0], len(text_gains)),
            "place": text_indices,
            "score": text_gains / math.log(10),
        }
    )
