"""Feature binning, histograms and split finding shared by the random forest and gradient boosting Spark tasks.

Trees are complete binary trees stored as arrays. The root is node 1, and node n has children 2n and 2n + 1. A split is
encoded as ``feature_index * bin_stride + threshold_bin``, where ``bin_stride`` is the number of bin slots per feature
(a power of two) and bins up to and including the threshold go left. A leaf above the last level routes everything left.

An *amount* packs a weight (real part) and a weighted label (imaginary part) into a complex number, so that one
addition accumulates both.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

MAX_BINS = 32
# Approximate number of examples sampled to compute bin edges, as in Spark ML.
BINNING_SAMPLE_SIZE = 10_000
BLOCK_SCHEMA = "bins binary, labels binary, weights binary"
_BLOCK_SIZE = 1 << 15
# Sized so that the split gains for one batch of nodes fit in the CPU cache.
_NODE_BATCH_SIZE = 64


class Examples(NamedTuple):
    bins: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def unpack(cls, blocks: pa.Table | pa.RecordBatch) -> "Examples":
        bins, labels, weights = map(
            joined, blocks.select(cls._fields).columns, (np.uint8, np.float64, np.uint8)
        )
        return cls(bins.reshape(len(labels), -1), labels, weights)

    def packed(self) -> dict[str, bytes]:
        return {name: values.tobytes() for name, values in self._asdict().items()}

    def take(self, indices: np.ndarray) -> "Examples":
        return Examples(*(values.take(indices, axis=0) for values in self))

    def bootstrap(self, *seed: int) -> "Examples":
        weights = (
            np.random.default_rng(seed).poisson(1, len(self.labels)).astype(np.uint8)
        )
        return self._replace(weights=weights).take(np.flatnonzero(weights > 0))

    def amounts(self) -> np.ndarray:
        amounts = np.empty(len(self.labels), complex)
        amounts.real, amounts.imag = self.weights, self.weights * self.labels
        return amounts


def joined(binaries: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(binaries.to_pylist()), kind)


def to_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def compute_bin_edges(
    distinct_values: np.ndarray, counts: np.ndarray, num_samples: float
) -> list[float]:
    """Return bin edges at the midpoints between adjacent distinct values.

    With at most ``MAX_BINS`` values, every midpoint is used. Otherwise, edges are placed about every
    ``num_samples / MAX_BINS`` examples.
    """
    edge_indices = np.arange(len(distinct_values) - 1)
    if len(distinct_values) > MAX_BINS:
        edge_indices, target = [], num_samples / MAX_BINS
        cumulative_counts = counts.cumsum()
        for index, (current_count, next_count) in enumerate(
            zip(cumulative_counts, cumulative_counts[1:])
        ):
            if abs(current_count - target) < abs(next_count - target):
                edge_indices.append(index)
                target += num_samples / MAX_BINS
    return ((distinct_values[:-1] + distinct_values[1:]) / 2)[edge_indices].tolist()


def bin_features(features: np.ndarray, edges: Sequence[Sequence[float]]) -> np.ndarray:
    return np.column_stack(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, features.T)
        ]
    ).astype(np.uint8)


def to_binned_blocks(
    examples: DataFrame, edges: Sequence[Sequence[float]]
) -> DataFrame:
    """Bin the ``features`` arrays and pack them with their ``label`` into one row per block, each with a unique ID."""
    return examples.mapInArrow(
        partial(_pack_blocks, edges), f"block array<bigint>, {BLOCK_SCHEMA}"
    )


def _pack_blocks(
    edges: Sequence[Sequence[float]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if binned_batches := [
        (bin_features(to_matrix(batch["features"]), edges), batch["label"].to_numpy())
        for batch in batches
    ]:
        bins, labels = map(np.concatenate, zip(*binned_batches))
        examples = Examples(
            bins, labels.astype(np.float64), np.ones(len(labels), np.uint8)
        )
        for start in range(0, len(labels), _BLOCK_SIZE):
            block = examples.take(
                np.arange(start, min(start + _BLOCK_SIZE, len(labels)))
            )
            yield pa.RecordBatch.from_pylist(
                [{"block": [TaskContext.get().partitionId(), start], **block.packed()}]
            )


def goes_right(
    bins: np.ndarray,
    row_offsets: np.ndarray,
    splits: np.ndarray,
    bin_stride: int = MAX_BINS,
) -> np.ndarray:
    """Return whether each example goes right at its own split. ``row_offsets`` index into the flattened ``bins``."""
    return bins.take(row_offsets + splits // bin_stride, mode="wrap") > (
        splits & (bin_stride - 1)
    )


def route_to_nodes(
    bins: np.ndarray, splits: np.ndarray, bin_stride: int = MAX_BINS
) -> np.ndarray:
    """Return the zero-based index of the node each example reaches on the level below the last one in ``splits``."""
    nodes = np.ones(len(bins), np.int64)
    row_offsets = np.arange(0, bins.size, bins.shape[1])
    for _ in range(len(splits).bit_length() - 1):
        is_right = goes_right(
            bins, row_offsets, splits.take(nodes, mode="wrap"), bin_stride
        )
        nodes += nodes
        nodes += is_right
    return nodes - len(splits)


def build_histograms(
    bins: np.ndarray,
    amounts: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    bin_stride: int = MAX_BINS,
) -> np.ndarray:
    """Sum ``amounts`` by zero-based node index, feature and bin."""
    histograms = np.zeros(num_nodes * bins.shape[1] * bin_stride, complex)
    node_offsets = nodes * (bins.shape[1] * bin_stride)
    for feature, feature_bins in enumerate(bins.T):
        np.add.at(
            histograms[feature * bin_stride :], node_offsets + feature_bins, amounts
        )
    return histograms.reshape(num_nodes, -1, bin_stride)


def find_best_splits(histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split by variance reduction and its left and right amounts. Ties go to the first."""
    batch_results = [
        _find_best_splits_batch(histograms[start : start + _NODE_BATCH_SIZE])
        for start in range(0, len(histograms), _NODE_BATCH_SIZE)
    ]
    return tuple(map(np.concatenate, zip(*batch_results)))


def _find_best_splits_batch(histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    cumulative = histograms.cumsum(axis=2)
    left = cumulative.reshape(len(histograms), -1)
    right = (cumulative[..., -1:] - cumulative).reshape(len(histograms), -1)
    gains = (left.imag * right.real - right.imag * left.real) ** 2 / np.maximum(
        left.real * right.real, 1
    )
    best_gains = gains.max(axis=1)
    nodes = np.arange(len(gains))
    all_left_split = histograms.shape[2] - 1
    # Compare with a tolerance so that floating-point error, which depends on row order, does not break ties.
    splits = np.where(
        best_gains > 0,
        (gains >= best_gains[:, None] * (1 - 1e-9)).argmax(axis=1),
        all_left_split,
    )
    return splits, np.column_stack([left[nodes, splits], right[nodes, splits]])
