"""Random forest regression with deep trees for large datasets.

In Spark ML's learner every partition sends statistics for every node, and a deep forest has millions of nodes.
Here only the large nodes near the roots are split that way. The examples of every other node are shuffled to a single
task, which grows the whole subtree. The algorithm is otherwise the same: each tree trains on a Poisson bootstrap of all
examples, considers all features in 32 quantile bins, splits to maximize variance reduction, and is not pruned.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from sprintlake.ml.trees import (
    MAX_BINS,
    BINNING_SAMPLE_SIZE,
    BLOCK_SCHEMA,
    Examples,
    find_best_splits,
    compute_bin_edges,
    bin_features,
    route_to_nodes,
    goes_right,
    build_histograms,
    to_binned_blocks,
    joined,
    to_matrix,
)
from sprintlake.session import setting
from sprintlake.sources.library import ship_library
from sprintlake.sources.scratch import checkpoint, scratch_scope

# A tree uses 10 bytes for each possible leaf at its depth.
MAX_DEPTH = 16
# When interpreted as a split, both sentinel values route every example to the left child.
_UNDECIDED, _ALL_LEFT = -1, MAX_BINS - 1
# Trees are completed in batches, so that each shuffle holds about this many sampled examples, at 10 bytes each.
_SHUFFLED_DRAWS = 50_000_000


@dataclass(frozen=True)
class Forest:
    """A tree ensemble, one tree per array row. Implements the Spark ML regression model methods this library uses."""

    edges: Sequence[Sequence[float]]
    splits: np.ndarray
    leaves: np.ndarray

    def predict(self, features: Vector) -> float:
        return float(self._answers(features.toArray()[None])[0])

    def transform(self, rows: DataFrame) -> DataFrame:
        ship_library(rows.sparkSession)
        broadcast_model = rows.sparkSession.sparkContext.broadcast(self)
        predict_udf = arrow_udf(
            lambda features: pa.array(
                broadcast_model.value._answers(to_matrix(features))
            ),
            "double",
        )
        return rows.withColumn(
            self.getPredictionCol(),
            predict_udf.asNondeterministic()(vector_to_array("features")),
        )

    def getPredictionCol(self) -> str:
        return "prediction"

    def save(self, path: str) -> None:
        binary_columns = {
            "splits": [row.tobytes() for row in self.splits],
            "leaves": [row.tobytes() for row in self.leaves],
        }
        edges = pa.array(
            [self.edges] * len(self.splits), pa.list_(pa.list_(pa.float64()))
        )
        trees = pa.table(
            {"tree": np.arange(len(self.splits)), "edges": edges, **binary_columns}
        )
        SparkSession.active().createDataFrame(trees).write.parquet(path)

    @classmethod
    def load(cls, path: str) -> "Forest":
        trees = SparkSession.active().read.parquet(path).toArrow().sort_by("tree")
        splits = joined(trees["splits"], np.int16)
        leaves = joined(trees["leaves"], np.float64)
        return cls(
            trees["edges"][0].as_py(),
            splits.reshape(len(trees), -1),
            leaves.reshape(len(trees), -1),
        )

    def _answers(self, features: np.ndarray) -> np.ndarray:
        bins = bin_features(features, self.edges)
        predictions = (
            leaves.take(route_to_nodes(bins, splits))
            for splits, leaves in zip(self.splits, self.leaves)
        )
        return sum(predictions) / len(self.leaves)


@dataclass(frozen=True)
class ForestLearner:
    """Trains a :class:`Forest`. ``task_examples`` caps the examples per subtree task and does not affect the result."""

    trees: int
    depth: int
    seed: int
    task_examples: int = 500_000

    @scratch_scope()
    def fit(self, rows: DataFrame) -> Forest:
        """Fit on the ``features`` and ``label`` columns from :func:`~sprintlake.ml.model.build_training_set`."""
        ship_library(rows.sparkSession)
        examples_df = rows.select(
            vector_to_array("features").alias("features"), "label"
        )
        num_rows = rows.count()
        sample = (
            examples_df.sample(min(1.0, BINNING_SAMPLE_SIZE / num_rows), self.seed)
            .toArrow()["features"]
            .combine_chunks()
        )
        edges = [
            compute_bin_edges(*np.unique(values, return_counts=True), len(values))
            for values in to_matrix(sample).T
        ]
        blocks_df = checkpoint(to_binned_blocks(examples_df, edges))
        shape = (self.trees, 1 << self.depth)
        forest = Forest(edges, np.full(shape, _UNDECIDED, np.int16), np.zeros(shape))
        large_leaves = (
            self._split_crowded(blocks_df, forest)
            if num_rows > self.task_examples
            else {}
        )
        trees_per_batch = max(1, _SHUFFLED_DRAWS // num_rows)
        for start in range(0, self.trees, trees_per_batch):
            self._finish(
                blocks_df,
                forest,
                range(self.trees)[start : start + trees_per_batch],
                large_leaves,
            )
        return forest

    def _split_crowded(
        self, blocks_df: DataFrame, forest: Forest
    ) -> dict[int, np.ndarray]:
        """Fit the nodes too large for a single task, one level per pass. Return those that are leaves, by tree."""
        large_nodes = {tree: np.array([1]) for tree in range(self.trees)}
        for level in range(self.depth + 1):
            if not large_nodes:
                break
            compute_histograms = partial(
                _compute_large_node_histograms,
                self.seed,
                forest.splits[:, : 1 << level],
                large_nodes,
            )
            histograms_df = blocks_df.mapInArrow(
                compute_histograms, "tree bigint, sums binary"
            )
            for tree, histograms in (
                histograms_df.groupBy("tree")
                .applyInArrow(_sum_histograms, histograms_df.schema)
                .collect()
            ):
                nodes = large_nodes[tree]
                histograms = np.frombuffer(histograms, complex).reshape(
                    len(nodes), -1, MAX_BINS
                )
                if level == self.depth:
                    totals = histograms[:, 0].sum(axis=1)
                    forest.leaves[tree, nodes - (1 << level)] = (
                        totals.imag / totals.real
                    )
                else:
                    forest.splits[tree, nodes], child_stats = find_best_splits(
                        histograms
                    )
                    large_nodes[tree] = (2 * nodes[:, None] + [0, 1])[
                        child_stats.real > self.task_examples
                    ]
            large_nodes = {
                tree: nodes for tree, nodes in large_nodes.items() if len(nodes)
            }
        return large_nodes

    def _finish(
        self,
        blocks_df: DataFrame,
        forest: Forest,
        trees: range,
        large_leaves: dict[int, np.ndarray],
    ) -> None:
        """Grow the subtrees below the large nodes for a batch of trees."""
        spark = blocks_df.sparkSession
        partition_examples = partial(
            _partition_examples_by_node,
            self.seed,
            {tree: _trim_undecided_levels(forest.splits[tree]) for tree in trees},
            large_leaves,
        )
        node_blocks_df = blocks_df.mapInArrow(
            partition_examples, f"tree bigint, node bigint, {BLOCK_SCHEMA}"
        )
        groups = node_blocks_df.repartition(
            4 * spark.sparkContext.defaultParallelism, "tree", "node"
        ).groupBy("tree", "node")
        output_schema = "tree bigint, node bigint, splits binary, leaves binary"
        with setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ):
            subtrees = groups.applyInArrow(
                lambda rows: _grow_subtree(rows, self.depth), output_schema
            ).collect()
        for tree, node, splits, leaves in subtrees:
            splits = np.frombuffer(splits, np.int16)
            leaves = np.frombuffer(leaves)
            for width in 1 << np.arange(len(leaves).bit_length() - 1):
                forest.splits[tree, node * width : (node + 1) * width] = splits[
                    width : 2 * width
                ]
            start = node * len(leaves) - (1 << self.depth)
            forest.leaves[tree, start : start + len(leaves)] = leaves


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], Examples]]:
    """Yield each block with its ID, which seeds the block's bootstrap samples."""
    for batch in batches:
        for row_index, block_id in enumerate(batch["block"].to_pylist()):
            yield block_id, Examples.unpack(batch.slice(row_index, 1))


def _trim_undecided_levels(splits: np.ndarray) -> np.ndarray:
    """Truncate a tree's splits after the deepest level that has a decided node."""
    return splits[
        : 1 << int(np.flatnonzero(splits != _UNDECIDED).max(initial=0)).bit_length()
    ]


def _find_first_undecided_node(top_splits: np.ndarray, position: int) -> int:
    """Return the first undecided node on the path from the root to ``position`` in the level below ``top_splits``."""
    node = len(top_splits) + position
    while node > 1 and top_splits[node // 2] == _UNDECIDED:
        node //= 2
    return node


def _compute_large_node_histograms(
    seed: int,
    tops: np.ndarray,
    crowded: dict[int, np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    histograms, width = {}, tops.shape[1]
    for block_id, block in _iter_blocks(batches):
        for tree, nodes in crowded.items():
            sample = block.bootstrap(seed, tree, *block_id)
            index_by_position = np.full(width, -1)
            index_by_position[nodes - width] = np.arange(len(nodes))
            node_indices = index_by_position.take(
                route_to_nodes(sample.bins, tops[tree])
            )
            matched_rows = np.flatnonzero(node_indices >= 0)
            sample = sample.take(matched_rows)
            node_indices = node_indices.take(matched_rows)
            histograms[tree] = histograms.get(tree, 0) + build_histograms(
                sample.bins, sample.amounts(), node_indices, len(nodes)
            )
    if histograms:
        yield pa.record_batch(
            {
                "tree": list(histograms),
                "sums": [histogram.tobytes() for histogram in histograms.values()],
            }
        )


def _sum_histograms(rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(histogram.as_buffer()) for histogram in rows["sums"])
    return pa.table({"tree": rows["tree"][:1], "sums": [total.tobytes()]})


def _partition_examples_by_node(
    seed: int,
    tops: dict[int, np.ndarray],
    settled: dict[int, np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each tree's bootstrap sample grouped by destination node, skipping the fitted leaves in ``settled``."""
    for block_id, block in _iter_blocks(batches):
        for tree, top_splits in tops.items():
            sample = block.bootstrap(seed, tree, *block_id)
            positions = route_to_nodes(sample.bins, top_splits)
            # ``MAX_DEPTH`` keeps positions within 16 bits, which NumPy sorts in linear time.
            order, counts = np.argsort(
                positions.astype(np.uint16), kind="stable"
            ), np.bincount(positions)
            nodes = [
                _find_first_undecided_node(top_splits, position)
                for position in np.flatnonzero(counts).tolist()
            ]
            node_blocks = [
                {"tree": tree, "node": node, **sample.take(row_indices).packed()}
                for node, row_indices in zip(
                    nodes, np.split(order, counts[counts > 0].cumsum()[:-1])
                )
                if node not in settled.get(tree, ())
            ]
            if node_blocks:
                yield pa.RecordBatch.from_pylist(node_blocks)


def _grow_subtree(rows: pa.Table, tree_depth: int) -> pa.Table:
    """Grow the subtree rooted at one node of a tree of depth ``tree_depth``, indexed as a standalone tree."""
    examples = Examples.unpack(rows)
    num_levels = tree_depth + 1 - rows["node"][0].as_py().bit_length()
    splits = np.full(1 << num_levels, _ALL_LEFT, np.int16)
    row_offsets = np.arange(len(examples.bins)) * examples.bins.shape[1]
    nodes = np.array([1])
    node_indices = np.zeros(len(row_offsets), np.int64)
    example_stats = examples.amounts()
    for _ in range(num_levels):
        splits[nodes], child_stats = find_best_splits(
            build_histograms(examples.bins, example_stats, node_indices, len(nodes))
        )
        is_right = goes_right(
            examples.bins, row_offsets, splits[nodes].take(node_indices)
        )
        is_nonempty = child_stats.real > 0
        nodes = (2 * nodes[:, None] + [0, 1])[is_nonempty]
        node_indices = (np.cumsum(is_nonempty) - 1).take(2 * node_indices + is_right)
    leaves = np.zeros(1 << num_levels)
    label_sums = np.bincount(node_indices, examples.weights * examples.labels)
    leaves[nodes - (1 << num_levels)] = label_sums / np.bincount(
        node_indices, examples.weights
    )
    binary_columns = {"splits": [splits.tobytes()], "leaves": [leaves.tobytes()]}
    return pa.table(
        {"tree": rows["tree"][:1], "node": rows["node"][:1], **binary_columns}
    )
