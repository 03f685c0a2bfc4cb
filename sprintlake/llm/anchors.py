"""Find candidate duplicate windows in a corpus without shuffling its text.

A window's *anchor* is its minimizer, the minimum hash of its k-grams, so equal windows have equal anchors. Adjacent
windows usually share an anchor and form a *run*, which is a *candidate* if its anchor occurs elsewhere in the corpus.

A run is far smaller than Spark's per-row overhead, so runs are packed into one row per source batch and bucket. They
are shuffled by anchor, and the candidates are then shuffled by document. Each batch sends an anchor to its bucket
only once, which prevents skew even if a single passage makes up a third of the corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlake.llm.arrays import (
    GOLDEN_RATIO,
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    mix64,
    is_run_start,
    to_struct_array,
)
from sprintlake.llm.documents import KEY, KEY_SCHEMA
from sprintlake.llm.runtime import finish_step, choose_group_count, group_by_bucket_id

RUNS_PER_BUCKET = 500_000

# Anchors are computed for 2 ** _BLOCK_BITS windows at a time so that the arrays fit in the CPU cache.
_BLOCK_BITS = 16
# Approximate number of runs that start within one window length.
_RUNS_PER_WINDOW = 3
_RUN_DTYPE = np.dtype(
    [
        *((key, "<i8") for key in KEY),
        ("start", "<i4"),
        ("end", "<i4"),
        ("anchor", "<i8"),
        ("suspect", "?"),
    ]
)
_PACKED_SCHEMA = "bucket int, runs binary"
_CANDIDATES_SCHEMA = (
    f"{KEY_SCHEMA}, suspects array<struct<start: int, end: int, anchor: bigint>>"
)


def suspect_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return the ``KEY`` and candidate runs (``suspects``) of each document that has any.

    ``texts`` must have the ``KEY`` columns and a binary ``text``. A run covers the ``length``-byte windows that
    start in ``[start, end)``. Runs may overlap if their document appears more than once in the input.
    """
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = choose_group_count(
        texts.sparkSession, _RUNS_PER_WINDOW * total_bytes // length, RUNS_PER_BUCKET
    )
    # Bucket assignment depends on batch boundaries. Materialize the runs so that a task retry cannot reassign them.
    by_anchor = finish_step(
        texts.select(*KEY, "text").mapInArrow(
            partial(_partition_runs, length, buckets), _PACKED_SCHEMA
        )
    )
    by_document = group_by_bucket_id(by_anchor, "bucket", buckets).applyInArrow(
        lambda bucket: _repartition_candidates(buckets, bucket), _PACKED_SCHEMA
    )
    return group_by_bucket_id(by_document, "bucket", buckets).applyInArrow(
        _group_by_document, _CANDIDATES_SCHEMA
    )


def _compute_anchors(content: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the k-gram hash at every position, and the position of the leftmost minimum hash in each window.

    k is the largest power of two that fits in a third of a window: long enough for a k-gram to be rare, and short
    enough for many windows to share it.
    """
    hashes, k = content.astype(np.uint64), 1
    while 6 * k <= length:
        hashes = hashes[:-k] * np.uint64(pow(int(GOLDEN_RATIO), k, 2**64)) + hashes[k:]
        k *= 2
    hashes = mix64(hashes)
    position_bits = ((1 << _BLOCK_BITS) + length).bit_length()
    minima = hashes << position_bits | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, length - k + 1 - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return hashes.view(np.int64), (minima & ((1 << position_bits) - 1)).view(np.int64)


def _iter_runs(docs: pa.RecordBatch, length: int) -> Iterator[np.ndarray]:
    """Yield the runs in a batch of documents, one block of windows at a time."""
    content, offsets = to_byte_buffer(docs["text"])
    for block_start in range(0, len(content) - length + 1, 1 << _BLOCK_BITS):
        hashes, anchor_positions = _compute_anchors(
            content[block_start : block_start + (1 << _BLOCK_BITS) + length - 1], length
        )
        is_start = is_run_start(anchor_positions)
        is_start[
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [block_start, block_start + len(anchor_positions)]
                    )
                )
            ]
            - block_start
        ] = True
        starts = np.flatnonzero(is_start)
        doc_indices = np.searchsorted(offsets, block_start + starts, side="right") - 1
        ends = np.minimum(
            block_start + np.append(starts[1:], len(anchor_positions)),
            offsets[doc_indices + 1] - length + 1,
        )
        runs = np.zeros(len(starts), _RUN_DTYPE)
        for key in KEY:
            runs[key] = docs[key].take(doc_indices)
        runs["start"], runs["end"] = (
            block_start + starts - offsets[doc_indices],
            ends - offsets[doc_indices],
        )
        runs["anchor"] = hashes[anchor_positions[starts]]
        yield runs.compress(runs["start"] < runs["end"])


def _partition_runs(
    length: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket each anchor's first run in a batch by anchor. Scatter the rest, already candidates, to avoid skew."""
    for batch in batches:
        _, unique_indices = np.unique(
            np.column_stack([batch[key] for key in KEY]), axis=0, return_index=True
        )
        if blocks := list(_iter_runs(batch.take(unique_indices), length)):
            runs = np.concatenate(blocks)
            is_first, runs["suspect"] = _flag_first_and_repeated(runs["anchor"])
            yield _pack_runs(
                runs,
                np.where(is_first, runs["anchor"], runs["row_hash"] ^ runs["start"]),
                buckets,
            )


def _repartition_candidates(buckets: int, bucket: pa.Table) -> pa.Table:
    runs = _unpack_runs(bucket)
    _, is_repeated = _flag_first_and_repeated(runs["anchor"])
    candidates = _sort_and_deduplicate(runs.compress(runs["suspect"] | is_repeated))
    return pa.table(_pack_runs(candidates, candidates["row_hash"], buckets))


def _group_by_document(bucket: pa.Table) -> pa.Table:
    runs = _sort_and_deduplicate(_unpack_runs(bucket))
    doc_starts = np.flatnonzero(is_run_start(*(runs[key] for key in KEY)))
    candidates = to_struct_array(
        start=runs["start"], end=runs["end"], anchor=runs["anchor"]
    )
    keys = {key: runs[key][doc_starts] for key in KEY}
    return pa.table(
        {
            **keys,
            "suspects": to_list_array(candidates, np.append(doc_starts, len(runs))),
        }
    )


def _flag_first_and_repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the first occurrence of each value, and all values that occur more than once."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return is_run_start(np.maximum.accumulate(codes)), np.bincount(codes)[codes] > 1


def _sort_and_deduplicate(runs: np.ndarray) -> np.ndarray:
    """Sort runs by document and position, dropping duplicates caused by repeated input documents."""
    sort_keys = [*KEY, "start", "end"]
    runs = runs.take(np.lexsort([runs[name] for name in reversed(sort_keys)]))
    return runs.compress(is_run_start(*(runs[name] for name in sort_keys)))


def _pack_runs(runs: np.ndarray, hashes: np.ndarray, buckets: int) -> pa.RecordBatch:
    # Use the narrowest dtype, since NumPy uses radix sort for small integer types.
    bucket_ids = (hashes % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_starts = np.flatnonzero(is_run_start(bucket_ids[order]))
    packed = to_binary_array(
        runs.take(order).view(np.uint8),
        np.append(bucket_starts, len(runs)) * _RUN_DTYPE.itemsize,
    )
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[bucket_starts]].astype(np.int32),
            "runs": packed.cast(pa.binary()),
        }
    )


def _unpack_runs(bucket: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(bucket["runs"].to_pylist()), _RUN_DTYPE)
