"""Hamming-distance similarity join on 64-bit fingerprints, implemented as a self-join of their binary trie.

Node pairs are traversed together, accumulating the Hamming distance between their prefixes. A pair is pruned once
that distance exceeds the budget. The trie is partitioned into subtrees of bounded size, with deeper splits where
fingerprints are dense. Spark traverses the pairs above the subtree roots, four levels per join, and each remaining
pair of subtrees is then traversed inside a task.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    conv,
    lower,
    lpad,
    sort_array,
    substring,
)

from sprintlake.llm.runtime import finish_step, prepare_python_tasks
from sprintlake.operators.joins import union_all, with_counted_lookup

SUBTREE_SIZE = 65_536
# Maximum number of node pairs that a task expands at once.
_FRONTIER_SIZE = 32_768


def to_hex(fingerprint: Column | str) -> Column:
    return lpad(lower(F.hex(fingerprint)), 16, "0")


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, subtree_size: int = SUBTREE_SIZE
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all pairs within ``max_distance`` bits.

    The values of ``fingerprint`` must be distinct. Each task returns a spanning forest of the pairs that it finds,
    so a dense cluster yields about as many edges as it has members.
    """
    spark = fingerprints.sparkSession
    prepare_python_tasks(spark)
    subtrees, depth = _partition_trie(fingerprints.select("fingerprint"), subtree_size)
    pairs = _find_candidate_subtree_pairs(subtrees.select("node"), depth, max_distance)
    pairs = pairs.repartition(spark.sparkContext.defaultParallelism, "one", "other")
    for side in ("one", "other"):
        pairs = pairs.join(subtrees.toDF(side, f"{side}_members"), side)
    members = pairs.select("one_members", "other_members")
    return members.mapInArrow(
        partial(_link_subtrees, max_distance), "one bigint, other bigint"
    )


def _partition_trie(pending: DataFrame, max_size: int) -> tuple[DataFrame, int]:
    """Return the largest subtrees with at most ``max_size`` members, keyed by hex prefix, and the maximum depth."""
    assigned = []
    for depth in count(1):
        nodes = pending.select(
            "fingerprint", substring(to_hex("fingerprint"), 1, depth).alias("node")
        )
        oversized = finish_step(
            nodes.groupBy("node").count().filter(col("count") > max_size)
        )
        if oversized.isEmpty():
            members = sort_array(collect_list("fingerprint")).alias("members")
            return (
                finish_step(union_all([*assigned, nodes]).groupBy("node").agg(members)),
                depth,
            )
        with_counts = finish_step(
            with_counted_lookup(nodes, oversized, "node", "count", "fingerprint")
        )
        assigned.append(with_counts.filter("count IS NULL"))
        pending = with_counts.filter("count IS NOT NULL")


def _find_candidate_subtree_pairs(
    nodes: DataFrame, depth: int, budget: int
) -> DataFrame:
    """Return the subtree pairs whose prefixes differ in at most ``budget`` bits, up to the shorter prefix's length."""
    pairs = nodes.sparkSession.sql("SELECT '' AS one, '' AS other, 0 AS errors")
    for level in range(1, depth + 1):
        digit = conv(substring("node", level, 1), 16, 10).cast("int")
        children = nodes.select(
            substring("node", 1, level - 1), substring("node", 1, level), digit
        ).distinct()
        for side in ("one", "other"):
            pairs = pairs.join(
                children.toDF(side, f"{side}_child", f"{side}_digit"), side
            )
        distance_expr = (
            "errors + ifnull(bit_count(one_digit ^ other_digit), 0) AS errors"
        )
        pairs = pairs.selectExpr(
            "one_child AS one", "other_child AS other", distance_expr
        )
        pairs = pairs.filter((col("errors") <= budget) & (col("one") <= col("other")))
    return pairs


def _link_subtrees(
    budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(*batch.columns):
            left, right = (
                members.values.to_numpy().view(np.uint64) for members in pair
            )
            members = left if left[0] == right[0] else np.concatenate([left, right])
            roots = np.arange(len(members))
            for endpoints in _find_leaf_pairs(left, right, budget):
                _union_sets(
                    roots,
                    *(np.searchsorted(members, endpoint) for endpoint in endpoints),
                )
            is_non_root = roots != np.arange(len(members))
            signed = members.view(np.int64)
            yield pa.record_batch(
                {"one": signed[is_non_root], "other": signed[roots[is_non_root]]}
            )


def _find_leaf_pairs(
    left: np.ndarray, right: np.ndarray, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse two tries together, yielding the pairs of distinct fingerprints within ``budget`` bits.

    A node is an index range in the sorted fingerprints, and its children split that range in two. A node pair is a
    column of five numbers: the range in ``left``, the range in ``right`` and the Hamming distance so far.
    """
    stack = [(63, np.array([[0], [len(left)], [0], [len(right)], [0]]))]
    while stack:
        bit, pairs = stack.pop()
        # Nodes with one member each no longer branch, so compare their fingerprints directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left_leaves = left[pairs[0, is_leaf_pair]]
        right_leaves = right[pairs[2, is_leaf_pair]]
        is_match = (np.bitwise_count(left_leaves ^ right_leaves) <= budget) & (
            left_leaves != right_leaves
        )
        yield left_leaves[is_match], right_leaves[is_match]
        if is_leaf_pair.all():
            continue
        pairs = pairs[:, ~is_leaf_pair]
        left_children, right_children = _split_node(left, *pairs[:2], bit), _split_node(
            right, *pairs[2:4], bit
        )
        frontier = np.hstack(
            [
                [*left_children[a], *right_children[b], pairs[4] + (a ^ b)]
                for a, b in product((0, 1), repeat=2)
            ]
        )
        frontier = frontier[
            :,
            (frontier[4] <= budget)
            & (frontier[0] < frontier[1])
            & (frontier[2] < frontier[3]),
        ]
        # Pairs within the same subtree are symmetric, so keep only one ordering.
        frontier = frontier[:, left[frontier[0]] <= right[frontier[2]]]
        stack.extend(
            (bit - 1, frontier[:, i : i + _FRONTIER_SIZE])
            for i in range(0, frontier.shape[1], _FRONTIER_SIZE)
        )


def _split_node(
    members: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    middle = np.searchsorted(members, (members[low] >> bit | 1) << bit)
    return [(low, middle), (middle, high)]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, compressing paths so that every element points to its set's minimum."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
