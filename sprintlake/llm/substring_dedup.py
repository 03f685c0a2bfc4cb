"""Exact substring deduplication: use suffix sorting to remove all but the first occurrence of long passages.

A *window* is ``min_length`` consecutive bytes of one document. A byte is removed if it is covered by a window that
also occurs earlier in the corpus. Windows are compared on the unmodified input, and may overlap their earlier
occurrence.

A suffix array of the whole corpus would not fit in one task, and building it column by column would take one round
per byte of the longest document. The documents are therefore split into short, overlapping pieces that can be
sorted in independent shards without missing a match:

1. A window's *anchor* (its minimizer) is the smallest hash of its short substrings, so equal windows have equal
   anchors. Adjacent windows usually share an anchor, and such a run is a *piece* (:mod:`sprintlake.llm.anchors`).
2. A piece whose anchor is unique in the corpus contains no duplicates. The remaining pieces are deduplicated and
   sharded by anchor. To avoid skew, the pieces of a hot anchor are redistributed as individual windows.
3. Each shard builds the Burrows-Wheeler transform and longest common prefix (LCP) array of its pieces
   (:mod:`sprintlake.llm.collection_bwt`). Equal windows sort next to each other, and the earliest is the original.
4. Every candidate window from step 2 that is not an original is removed from its document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from sprintlake.llm.anchors import suspect_runs
from sprintlake.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    offsets_to_slice_ids,
    is_run_start,
    to_struct_array,
)
from sprintlake.llm.collection_bwt import sort_long_suffixes
from sprintlake.llm.documents import KEY, KEY_SCHEMA, select_keyed_texts
from sprintlake.llm.runtime import (
    make_arrow_udf,
    finish_step,
    materialize_final_step,
    choose_group_count,
    group_by_bucket_id,
    prepare_python_tasks,
)
from sprintlake.operators.joins import with_counted_lookup
from sprintlake.sources.scratch import scratch_folder

MIN_LENGTH = 100
PIECES_PER_SHARD = 40_000

# A run is the windows of one document whose start offsets are in the half-open range [start, end).
_RUN_SCHEMA = f"{KEY_SCHEMA}, start int, end int"


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    pieces_per_shard: int = PIECES_PER_SHARD,
    work_dir: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the remaining bytes (``kept``) for each row.

    Spans are maximal and use zero-based byte offsets. A span may end inside a multi-byte character, so use
    ``make_valid_utf8(cast(kept AS string))`` to get text. Texts shorter than ``min_length`` are unchanged, and
    copies of the same row are not treated as duplicates of each other. Each shard writes its per-round files under
    ``work_dir``, which can be any URI that PyArrow can open on the executors. By default they are written under
    the shared checkpoint directory.
    """
    if min_length < 1:
        raise ValueError(f"a passage must be at least one byte long, not {min_length}")
    spark = docs.sparkSession
    prepare_python_tasks(spark)
    texts = materialize_final_step(partial(_with_candidate_runs, docs, min_length))
    pieces = _split_crowded(
        _extract_distinct_pieces(texts, min_length), min_length, pieces_per_shard
    )
    num_shards = choose_group_count(spark, pieces.count(), pieces_per_shard)
    pieces = pieces.withColumn(
        "shard", pmod(xxhash64("anchor"), lit(num_shards)).cast("int")
    )
    find_originals = partial(
        _find_first_occurrence_runs,
        min_length,
        work_dir or scratch_folder(spark, "rounds"),
    )
    originals = group_by_bucket_id(pieces, "shard", num_shards).applyInArrow(
        lambda shard: find_originals(shard), _RUN_SCHEMA
    )
    originals_by_doc = finish_step(
        originals.groupBy(*KEY).agg(
            collect_list(struct("start", "end")).alias("originals")
        )
    )
    remove_spans_udf = make_arrow_udf(
        partial(_remove_duplicate_spans, min_length),
        "spans array<struct<start: bigint, end: bigint>>, kept binary",
    )
    deduplicated = texts.join(originals_by_doc, KEY, "left").withColumn(
        "cut", remove_spans_udf("text", "suspects", "originals")
    )
    return deduplicated.select(
        "doc_id", F.length("text").cast("bigint").alias("n_bytes"), "cut.*"
    )


def _with_candidate_runs(docs: DataFrame, length: int) -> DataFrame:
    """Return each row's text as bytes, with the runs whose anchor occurs more than once in the corpus."""
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    return texts.join(
        materialize_final_step(partial(suspect_runs, texts, length)), KEY, "left"
    )


def _keep_first_occurrences(pieces: DataFrame) -> DataFrame:
    earliest = pieces.groupBy("anchor", "piece").agg(
        F.min(struct(*KEY, "start")).alias("place")
    )
    return finish_step(earliest.select("anchor", "piece", "place.*"))


def _extract_distinct_pieces(texts: DataFrame, length: int) -> DataFrame:
    runs = texts.select(*KEY, "text", inline("suspects"))
    piece = substring("text", col("start") + 1, col("end") - col("start") + length - 1)
    return _keep_first_occurrences(runs.withColumn("piece", piece))


def _split_crowded(pieces: DataFrame, length: int, max_pieces: int) -> DataFrame:
    """Split the pieces of anchors with over ``max_pieces`` pieces into single windows, each anchored by its hash."""
    hot_anchors = finish_step(
        pieces.groupBy("anchor").count().filter(col("count") > max_pieces)
    )
    if hot_anchors.isEmpty():
        return pieces
    flagged = with_counted_lookup(pieces, hot_anchors, "anchor", "count", "piece")
    window_offset = explode(sequence(lit(0), F.length("piece") - length))
    window = substring("piece", col("skip") + 1, length)
    window_cols = {
        "piece": window,
        "anchor": xxhash64(window),
        "start": col("start") + col("skip"),
    }
    windows = (
        flagged.filter("count IS NOT NULL")
        .withColumn("skip", window_offset)
        .withColumns(window_cols)
    )
    return (
        flagged.filter("count IS NULL")
        .drop("count")
        .unionByName(_keep_first_occurrences(windows))
    )


def _find_first_occurrence_runs(
    length: int, work_dir: str, pieces: pa.Table
) -> pa.Table:
    """Return the runs of windows in one shard that have no earlier occurrence."""
    pieces = pieces.sort_by([(key, "ascending") for key in KEY])
    is_doc_start = is_run_start(*(pieces[key].to_numpy() for key in KEY))
    # Pack each position into one integer: the document's first row index in the high 32 bits, byte offset in the low.
    positions = (
        np.flatnonzero(is_doc_start)[np.cumsum(is_doc_start) - 1] << 32
        | pieces["start"].to_numpy()
    )
    _, anchor_ids, anchor_counts = np.unique(
        pieces["anchor"], return_inverse=True, return_counts=True
    )
    # Windows within a piece are all distinct, so a piece with a unique anchor can skip the sort.
    is_singleton = anchor_counts[anchor_ids] == 1
    contents = pieces["piece"].combine_chunks()
    windows = sort_long_suffixes(
        *to_byte_buffer(contents.filter(~is_singleton)), length, work_dir
    )
    window_positions = positions[~is_singleton][windows.string] + windows.start
    first_positions = np.minimum.reduceat(
        window_positions, np.flatnonzero(windows.shared < length)
    )
    piece_ends = positions + pc.binary_length(contents).to_numpy() - length + 1
    starts, ends = merge_spans(
        np.append(first_positions, positions[is_singleton]),
        np.append(first_positions + 1, piece_ends[is_singleton]),
    )
    keys = {key: pieces[key].take(starts >> 32) for key in KEY}
    return pa.table(
        {**keys, "start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    )


def _runs_to_batch_spans(
    runs: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert each document's runs to merged spans with offsets into the batch's byte buffer."""
    base_offsets = np.repeat(
        offsets[:-1], pc.list_value_length(runs).fill_null(0).to_numpy()
    )
    return merge_spans(
        *(
            runs.flatten().field(bound).to_numpy() + base_offsets
            for bound in ("start", "end")
        )
    )


def _remove_duplicate_spans(
    length: int, texts: pa.Array, suspects: pa.ListArray, originals: pa.ListArray
) -> pa.StructArray:
    content, offsets = to_byte_buffer(texts)
    # The originals are a subset of the candidate runs, so the sorted bounds of both alternate between the start
    # and end of a duplicate run.
    starts, ends = (
        np.sort(
            np.concatenate(
                [
                    *_runs_to_batch_spans(suspects, offsets),
                    *_runs_to_batch_spans(originals, offsets),
                ]
            )
        )
        .reshape(-1, 2)
        .T
    )
    starts, ends = starts[starts < ends], ends[starts < ends] + length - 1
    # Shift spans by their document index so that they cannot merge across document boundaries.
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    starts, ends = merge_spans(starts + doc_indices, ends + doc_indices)
    span_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    doc_indices = offsets_to_slice_ids(span_offsets)
    starts, ends = starts - doc_indices, ends - doc_indices
    kept_bytes = np.concatenate(
        [content[low:high] for low, high in zip([0, *ends], [*starts, len(content)])]
    )
    return to_struct_array(
        spans=to_list_array(
            to_struct_array(
                start=starts - offsets[doc_indices], end=ends - offsets[doc_indices]
            ),
            span_offsets,
        ),
        kept=to_binary_array(
            kept_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ).cast(pa.binary()),
    )
