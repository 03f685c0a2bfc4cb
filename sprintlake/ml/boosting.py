"""Gradient-boosted regression trees for large datasets.

Spark ML's learner caches several objects per example and rebuilds them for every tree. Here the executors cache blocks
of arrays that hold one byte per feature plus the residual. Each tree level still takes one pass over all examples, but
only histograms are returned to the driver. Binning and step sizes match ``GBTRegressor``, so the trees are identical,
except that ties between splits go to the first candidate, whereas in Spark ML they depend on floating-point rounding.
"""

from contextlib import closing
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row

from sprintlake.ml.forest import Forest
from sprintlake.ml.trees import (
    MAX_BINS,
    BINNING_SAMPLE_SIZE,
    Examples,
    find_best_splits,
    compute_bin_edges,
    bin_features,
    route_to_nodes,
    build_histograms,
    to_binned_blocks,
    to_matrix,
)
from sprintlake.sources.files import ManagedRddCheckpoint
from sprintlake.sources.library import ship_library
from sprintlake.sources.scratch import ensure_checkpoint_dir

# Depth is limited because every partition sends the histograms for an entire tree level.
MAX_BOOSTING_DEPTH = 8
# A larger-than-expected sample can produce one or two bins more than ``MAX_BINS``.
_BIN_CAPACITY = 2 * MAX_BINS
_TREES_PER_CHECKPOINT = 10
# Above this many partitions, histograms are pre-aggregated on the executors.
_MOST_COLLECTED = 128


class BoostedTrees(Forest):
    """A tree ensemble whose predictions are summed. Leaf values are already scaled by the learning rate."""

    def _answers(self, features: np.ndarray) -> np.ndarray:
        bins = bin_features(features, self.edges)
        return sum(
            leaves.take(route_to_nodes(bins, splits, _BIN_CAPACITY))
            for splits, leaves in zip(self.splits, self.leaves)
        )


@dataclass(frozen=True)
class BoostingLearner:
    trees: int
    depth: int
    rate: float
    seed: int

    def fit(self, rows: DataFrame) -> BoostedTrees:
        """Fit on the ``features`` and ``label`` columns from :func:`~sprintlake.ml.model.build_training_set`."""
        ship_library(rows.sparkSession)
        shape = (self.trees, 1 << self.depth)
        model = BoostedTrees(
            _compute_bin_edges(rows, self.seed),
            np.zeros(shape, np.int16),
            np.zeros(shape),
        )
        examples_df = rows.select(
            vector_to_array("features").alias("features"), "label"
        )
        with closing(
            _Residuals(to_binned_blocks(examples_df, model.edges))
        ) as residuals:
            for tree_index, (splits, leaves) in enumerate(
                zip(model.splits, model.leaves)
            ):
                if tree_index:
                    residuals.subtract(
                        model.splits[tree_index - 1], model.leaves[tree_index - 1]
                    )
                if tree_index % _TREES_PER_CHECKPOINT == 0:
                    residuals.checkpoint()
                for width in 1 << np.arange(self.depth):
                    splits[width : 2 * width], child_stats = find_best_splits(
                        residuals.histograms_below(splits[:width])
                    )
                # The first tree fits the labels; later trees fit the negative squared-error gradient (2 * residual).
                step_size = 2 * self.rate if tree_index else 1
                leaves[:] = (
                    step_size
                    * (child_stats.imag / np.maximum(child_stats.real, 1)).ravel()
                )
        return model


class _Residuals:
    """Training examples cached on the executors, labelled with the residuals of the trees fitted so far."""

    def __init__(self, blocks_df: DataFrame):
        self._spark = blocks_df.sparkSession
        self._cached: list[RDD] = []
        self._saved: ManagedRddCheckpoint | None = None
        self._keep(blocks_df.rdd.map(_unpack_block))

    def histograms_below(self, splits: np.ndarray) -> np.ndarray:
        blocks_rdd = self._cached[-1]
        reduce_depth = 1 if blocks_rdd.getNumPartitions() <= _MOST_COLLECTED else 2
        return blocks_rdd.map(partial(_compute_histograms, splits)).treeReduce(
            add, reduce_depth
        )

    def subtract(self, splits: np.ndarray, leaves: np.ndarray) -> None:
        self._keep(self._cached[-1].map(partial(_update_residuals, splits, leaves)))

    def checkpoint(self) -> None:
        """Truncate the RDD lineage, which grows with every tree."""
        ensure_checkpoint_dir(self._spark)
        previous_checkpoint, self._saved = self._saved, ManagedRddCheckpoint(
            self._spark, self._cached[-1]
        )
        if previous_checkpoint:
            previous_checkpoint.remove()

    def close(self) -> None:
        for blocks_rdd in self._cached:
            blocks_rdd.unpersist()
        if self._saved:
            self._saved.remove()

    def _keep(self, blocks_rdd: RDD) -> None:
        """Persist ``blocks_rdd``. Its parent stays cached too, because the next pass materializes it from there."""
        self._cached.append(blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK))
        if len(self._cached) > 2:
            self._cached.pop(0).unpersist()


def _compute_bin_edges(rows: DataFrame, seed: int) -> list[list[float]]:
    """Compute the same bin edges as Spark ML for each feature. Sampling runs in the JVM to reproduce its sample."""
    spark, num_rows = rows.sparkSession, rows.count()
    fraction = min(1.0, BINNING_SAMPLE_SIZE / num_rows)
    sampling_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
        seed
    ).nextInt()
    sample_jrdd = rows._jdf.javaRDD().sample(False, fraction, sampling_seed)
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_jrdd, rows._jdf.schema()), spark
    )
    features = to_matrix(
        sample_df.select(vector_to_array("features"))
        .toArrow()
        .column(0)
        .combine_chunks()
    )
    return [
        _compute_feature_edges(values, fraction * num_rows) for values in features.T
    ]


def _compute_feature_edges(values: np.ndarray, expected_count: float) -> list[float]:
    """Compute one feature's bin edges. As in Spark ML, the zero count is ``expected_count`` minus the nonzero count."""
    distinct_values, counts = np.unique(values[values != 0], return_counts=True)
    if (zero_count := expected_count - counts.sum()) > 0.5:
        zero_index = distinct_values.searchsorted(0)
        distinct_values = np.insert(distinct_values, zero_index, 0)
        counts = np.insert(counts.astype(np.float64), zero_index, zero_count)
    return compute_bin_edges(distinct_values, counts, expected_count)


def _unpack_block(block: Row) -> Examples:
    return Examples.unpack(pa.RecordBatch.from_pylist([block.asDict()]))


def _compute_histograms(splits: np.ndarray, block: Examples) -> np.ndarray:
    return build_histograms(
        block.bins,
        block.amounts(),
        route_to_nodes(block.bins, splits, _BIN_CAPACITY),
        len(splits),
        _BIN_CAPACITY,
    )


def _update_residuals(
    splits: np.ndarray, leaves: np.ndarray, block: Examples
) -> Examples:
    return block._replace(
        labels=block.labels
        - leaves.take(route_to_nodes(block.bins, splits, _BIN_CAPACITY))
    )
