"""Link 64-bit fingerprints within a small Hamming distance using a self-join on their binary trie.

Each node is a bit prefix. Starting from the root paired with itself, both nodes of a pair descend together while
accumulating their Hamming distance, and the pair is pruned once it exceeds the limit. Spark traverses the upper levels
with joins until both nodes of a pair fit in one task, going as deep as needed in dense regions of the trie. Tasks
traverse the remaining levels locally, one bit at a time.

Most candidate pairs occur near the root, where the trie is full. Two matching fingerprints have at most half of their
differing bits in the upper 32 bits, or fewer than half in the lower 32. The trie is therefore traversed twice, once
with the halves swapped, and each traversal allows only that fraction of the distance limit in its first 32 levels.
This pruning causes no false negatives.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.errors import InvalidRequestError
from airshed.llm.batches import create_local_dataframe
from airshed.operators.batches import map_batches
from airshed.operators.joins import skew_join, broadcast_if_small
from airshed.workspace import materialize

MAX_LEAVES_IN_TASK = 2**16

_BITS, _HALF = 64, 32
_LEVELS_PER_JOIN = 4
_PAIRS_PER_STEP = 2**16


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_leaves: int = MAX_LEAVES_IN_TASK
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``max_distance`` bits.

    Each task returns a spanning forest of its matches, so the edge count of a dense cluster is linear in its size
    rather than quadratic. ``max_leaves`` limits the size of a subtree sent to a task and does not affect the resulting
    connected components.
    """
    if not 0 <= max_distance < _BITS or max_leaves < 1:
        raise InvalidRequestError(
            f"cannot link within {max_distance} bits, {max_leaves} fingerprints at a time"
        )
    spark = fingerprints.sparkSession
    keys = F.array("fingerprint", _swap_halves(F.col("fingerprint")))
    leaves = fingerprints.select(F.posexplode(keys).alias("walk", "key"))
    pairs = create_local_dataframe(
        spark, [(0, 0, 0, 0), (1, 0, 0, 0)], "walk int, a bigint, b bigint, errors int"
    )
    edge_dfs = [create_local_dataframe(spark, [], "a bigint, b bigint")]
    fits_in_task = F.greatest("a_leaves", "b_leaves") <= max_leaves
    for depth in range(_LEVELS_PER_JOIN, _BITS + 1, _LEVELS_PER_JOIN):
        leaves_with_node = leaves.withColumn(
            "node", F.shiftrightunsigned("key", _BITS - depth)
        )
        pairs = materialize(
            _expand_node_pairs(
                pairs,
                leaves_with_node,
                _max_prefix_distance(F.col("walk"), depth, max_distance),
            ),
            "trie-pairs",
        )
        n_local_pairs, n_pairs = pairs.agg(
            F.count_if(fits_in_task), F.count("*")
        ).first()
        if n_local_pairs:
            edge_dfs.append(
                _join_subtrees_locally(
                    pairs.filter(fits_in_task),
                    n_local_pairs,
                    leaves_with_node,
                    depth,
                    max_distance,
                )
            )
        if n_local_pairs == n_pairs:
            break
        pairs = pairs.filter(~fits_in_task)
    return reduce(DataFrame.union, edge_dfs)


def _max_prefix_distance(
    traversal: Column | int, depth: int, max_distance: int
) -> Column | float:
    """Return the Hamming distance limit for ``depth``-bit prefixes; ``traversal`` is 1 when the halves are swapped."""
    return max_distance if depth > _HALF else (max_distance - traversal) / 2


def _swap_halves(key: Column) -> Column:
    return F.shiftleft(key, _HALF).bitwiseOR(F.shiftrightunsigned(key, _HALF))


def _expand_node_pairs(
    pairs: DataFrame, leaves: DataFrame, distance_limit: Column | float
) -> DataFrame:
    """Expand each node pair into the descendant pairs within ``distance_limit``."""
    nodes = leaves.groupBy("walk", "node").count()
    pairs = pairs.select(
        "walk", F.col("a").alias("a_parent"), F.col("b").alias("b_parent"), "errors"
    )
    for side in "ab":
        children = nodes.select(
            "walk",
            F.shiftrightunsigned("node", _LEVELS_PER_JOIN).alias(f"{side}_parent"),
            F.col("node").alias(side),
            F.col("count").alias(f"{side}_leaves"),
        )
        pairs = pairs.join(children, ["walk", f"{side}_parent"])
    new_diff_bits = (
        F.col("a").bitwiseXOR(F.col("b")).bitwiseAND(2**_LEVELS_PER_JOIN - 1)
    )
    is_symmetric_duplicate = (F.col("a_parent") == F.col("b_parent")) & (
        F.col("a") > F.col("b")
    )
    pairs = pairs.withColumn("errors", F.col("errors") + F.bit_count(new_diff_bits))
    return pairs.filter(
        ~is_symmetric_duplicate & (F.col("errors") <= distance_limit)
    ).drop("a_parent", "b_parent")


def _join_subtrees_locally(
    pairs: DataFrame, n_pairs: int, leaves: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    paired_nodes = broadcast_if_small(
        pairs.select("walk", F.explode(F.array("a", "b")).alias("node")), 2 * n_pairs
    )
    subtrees = (
        skew_join(leaves, paired_nodes, ["walk", "node"], "left_semi")
        .groupBy("walk", "node")
        .agg(F.collect_list("key"))
    )
    for side in "ab":
        pairs = pairs.join(
            subtrees.toDF("walk", side, f"{side}_keys").hint("merge"), ["walk", side]
        )
    kernel = partial(_link_subtrees, depth, max_distance)
    edges = map_batches(
        pairs,
        kernel,
        ["walk", "errors", "a_keys", "b_keys"],
        "walk int, a bigint, b bigint",
    )
    return edges.select(
        *(
            F.when(F.col("walk") == 1, _swap_halves(F.col(endpoint))).otherwise(
                F.col(endpoint)
            )
            for endpoint in "ab"
        )
    )


def _link_subtrees(depth: int, max_distance: int, *columns: pa.Array) -> dict:
    forests = []
    for traversal, distance, *subtrees in zip(*columns, strict=True):
        keys = np.unique(
            np.concatenate(
                [subtree.values.to_numpy().view(np.uint64) for subtree in subtrees]
            )
        )
        # The nodes cover the leading and trailing ranges of the sorted keys, or all keys for a self-pair.
        prefixes = keys >> np.uint64(_BITS - depth)
        a_end = np.sum(prefixes == prefixes[0])
        b_start = np.sum(prefixes != prefixes[-1])
        pair = np.array([[0], [a_end], [b_start], [len(keys)], [distance.as_py()]])
        roots = np.arange(len(keys))
        for a, b in _find_close_leaf_pairs(
            keys, pair, depth, traversal.as_py(), max_distance
        ):
            _union_sets(roots, a, b)
        non_roots = np.flatnonzero(roots != np.arange(len(keys)))
        signed_keys = keys.view(np.int64)
        forests.append(
            np.stack(
                [
                    np.full(len(non_roots), traversal.as_py()),
                    signed_keys[non_roots],
                    signed_keys[roots[non_roots]],
                ]
            )
        )
    return dict(zip(("walk", "a", "b"), np.concatenate(forests, axis=1), strict=True))


def _find_close_leaf_pairs(
    keys: np.ndarray, pairs: np.ndarray, depth: int, traversal: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse the trie below ``pairs`` and yield the indices of leaf pairs within ``max_distance``.

    The rows of ``pairs`` hold the start and end of two ranges of the sorted ``keys``, and the distance so far.
    """
    stack = [(depth, pairs)]
    while stack:
        depth, pairs = stack.pop()
        # Two single-leaf nodes cannot branch further, so compare their remaining bits in one step.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a = pairs[0, is_leaf_pair]
        b = pairs[2, is_leaf_pair]
        is_match = np.bitwise_count(keys[a] ^ keys[b]) <= max_distance
        yield a[is_match], b[is_match]
        if is_leaf_pair.all():
            continue

        a_start, a_end, b_start, b_end, distances = pairs[:, ~is_leaf_pair]
        shift = np.uint64(_BITS - 1 - depth)
        # A node's right child starts at the first key with the node's prefix followed by a 1 bit.
        a_split, b_split = np.searchsorted(
            keys, (keys[np.stack([a_start, b_start])] >> shift | 1) << shift
        )
        pairs = np.hstack(
            [
                (a_start, a_split, b_start, b_split, distances),
                (a_split, a_end, b_split, b_end, distances),
                (a_start, a_split, b_split, b_end, distances + 1),
                (a_split, a_end, b_start, b_split, distances + 1),
            ]
        )
        is_valid = (
            (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[0] <= pairs[2])
        )
        pairs = pairs[
            :,
            is_valid
            & (pairs[4] <= _max_prefix_distance(traversal, depth + 1, max_distance)),
        ]
        stack += [
            (depth + 1, pairs[:, i : i + _PAIRS_PER_STEP])
            for i in range(0, pairs.shape[1], _PAIRS_PER_STEP)
        ]


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of ``a[i]`` and ``b[i]`` in place, compressing every path to the smallest member of its set."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
