"""Benchmark decontamination: find and remove training documents that contain benchmark text.

Each batch of whole documents is a shard with its own word-level suffix array, built without shuffling the text.
Every suffix of every benchmark item is binary-searched in every shard to find its longest verbatim match. If that
is at least one *window* long, all occurrences of the window are listed. Only these matches are shuffled.

Words are runs of ASCII letters, digits and any other script's characters, with A to Z lower-cased. An item shorter
than a window counts as one window, and an item without words has none. Matches never cross document boundaries.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    lit,
    min_by,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from sprintlake.llm.arrays import (
    to_list_array,
    merge_spans,
    offsets_to_slice_ids,
    concat_ranges,
    to_struct_array,
)
from sprintlake.llm.documents import (
    KEY,
    KEY_SCHEMA,
    select_keyed_texts,
    text_or_empty,
    exclude_documents,
)
from sprintlake.llm.runtime import broadcast_if_small, finish_step, prepare_python_tasks
from sprintlake.llm.suffix_array import SuffixArray
from sprintlake.llm.words import ASCII_NON_ALPHANUMERICS, TokenizedTexts, split_words
from sprintlake.operators.joins import union_all

WINDOW_WORDS = 10
# The benchmark is broadcast in blocks of roughly this size, and each block takes one pass over the corpus.
BLOCK_BYTES = 8 << 20

_MATCH_SCHEMA = "struct<first_word: bigint, end_word: bigint, item_id: string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (matched words), sorted ``item_ids`` and ``matches`` for each row.

    ``benchmark`` must have ``item_id`` and ``text``. A match is a maximal span of words (zero-based) covered by
    windows of one item. Benchmark rows that share an id are listed once. Items with a null id still count towards
    ``n_hit``, but are omitted from ``item_ids``.
    """
    result, *other_blocks = _match_blocks(docs, benchmark, window, block_bytes)
    if other_blocks:
        other_matches = union_all(other_blocks).select(
            *KEY, explode("matches").alias("match")
        )
        result = result.join(
            other_matches.groupBy(*KEY).agg(collect_set("match").alias("more")),
            KEY,
            "left",
        )
        result = result.withColumn(
            "matches", concat("matches", coalesce("more", array()))
        )
    return result.withColumn("matches", sort_array("matches")).select(
        "doc_id",
        "n_words",
        _count_covered_words(col("matches")).alias("n_hit"),
        sort_array(array_distinct(array_compact("matches.item_id"))).alias("item_ids"),
        "matches",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that contain a window of any benchmark item, and return the rest unchanged."""
    matched = union_all(_match_blocks(docs, benchmark, window, block_bytes)).filter(
        size("matches") > 0
    )
    contaminated_keys = finish_step(matched.select(*KEY).distinct())
    return exclude_documents(
        docs, broadcast_if_small(contaminated_keys, contaminated_keys.count())
    )


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the longest verbatim match of each ``item_id`` that shares at least one word with the corpus.

    The match is ``n_words`` long and starts at ``item_word`` in the item and ``doc_word`` in ``doc_id``. Ties are
    broken by the earliest position in the item, then in the corpus.
    """
    schema = f"item_id string, n_words bigint, item_word bigint, {KEY_SCHEMA}, doc_word bigint, doc_id bigint"
    candidates = union_all(
        _search_blocks(docs, benchmark, block_bytes, _Shard.longest_per_item, schema)
    )
    match = struct("n_words", "item_word", "doc_id", "doc_word")
    best_match = min_by(match, struct(-col("n_words"), "item_word", *KEY, "doc_word"))
    return (
        candidates.groupBy("item_id")
        .agg(best_match.alias("best"))
        .select("item_id", "best.*")
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words in the union of the match spans, which must be sorted by start."""

    def add_span(acc: Column, match: Column) -> Column:
        end = greatest(acc[1], match.end_word)
        return array(acc[0] + end - greatest(acc[1], match.first_word), end)

    return aggregate(matches, lit([0, 0]).cast("array<bigint>"), add_span)[0]


def _match_blocks(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> list[DataFrame]:
    schema = (
        f"doc_id bigint, {KEY_SCHEMA}, n_words bigint, matches array<{_MATCH_SCHEMA}>"
    )
    return _search_blocks(
        docs,
        benchmark,
        block_bytes,
        partial(_Shard.matches_per_document, window=window),
        schema,
    )


def _search_blocks(
    docs: DataFrame,
    benchmark: DataFrame,
    block_bytes: int,
    report: Callable[["_Shard"], pa.RecordBatch],
    schema: str,
) -> list[DataFrame]:
    """Apply ``report`` to every shard of the corpus, returning one DataFrame per benchmark block."""
    spark = docs.sparkSession
    prepare_python_tasks(spark)
    texts = select_keyed_texts(docs).withColumn("doc_id", col("doc_id").cast("bigint"))
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    item_bytes = octet_length("text") + octet_length(coalesce("item_id", lit("")))
    num_blocks = (items.agg(F.sum(item_bytes)).first()[0] or 0) // block_bytes + 1
    reports = []
    for block_id in range(num_blocks):
        block = (
            items.filter(pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id)
            .distinct()
            .toArrow()
        )
        words = split_words(block["text"].combine_chunks(), ASCII_NON_ALPHANUMERICS)
        broadcast_items = spark.sparkContext.broadcast(
            (block["item_id"].combine_chunks(), words)
        )
        reports.append(
            finish_step(
                texts.mapInArrow(
                    partial(_search_shards, broadcast_items, report), schema
                )
            )
        )
        broadcast_items.destroy()
    return reports


def _search_shards(
    items: Broadcast,
    report: Callable[["_Shard"], pa.RecordBatch],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (report(_Shard(batch, *items.value)) for batch in batches if batch.num_rows)


class _Shard:
    """A batch of documents indexed by a suffix array, with the longest match length for every item suffix."""

    def __init__(self, docs: pa.RecordBatch, item_ids: pa.Array, items: TokenizedTexts):
        self.docs = docs.sort_by([(key, "ascending") for key in KEY])
        self.item_ids = item_ids
        self.item_offsets = items.offsets
        words = split_words(self.docs["text"], ASCII_NON_ALPHANUMERICS)
        # Each document ends in a unique terminator. Words outside the shard's vocabulary are -1 in the patterns.
        terminators = len(words.vocabulary) + np.arange(docs.num_rows)
        self.index = SuffixArray(np.insert(words.ids, words.offsets[1:], terminators))
        self.doc_offsets = words.offsets + np.arange(docs.num_rows + 1)
        self.patterns = (
            pc.index_in(items.vocabulary, words.vocabulary)
            .fill_null(-1)
            .to_numpy()[items.ids]
        )
        self.item_of = offsets_to_slice_ids(items.offsets)
        suffixes = np.arange(len(items.ids))
        self.longest = self.index.longest_matches(
            self.patterns, suffixes, items.offsets[self.item_of + 1] - suffixes
        )

    def matches_per_document(self, window: int) -> pa.RecordBatch:
        window_sizes = np.minimum(np.diff(self.item_offsets), window)
        matched_suffixes = np.flatnonzero(self.longest >= window_sizes[self.item_of])
        low, high = self.index.occurrences(
            self.patterns,
            matched_suffixes,
            window_sizes[self.item_of[matched_suffixes]],
        )
        items, first_indices = np.unique(
            self.item_of[matched_suffixes], return_index=True
        )
        spans = [np.zeros((3, 0), np.int64)]
        for item, lows, highs in zip(
            items, np.split(low, first_indices[1:]), np.split(high, first_indices[1:])
        ):
            lows, unique_indices = np.unique(lows, return_index=True)
            positions = self.index.positions[
                concat_ranges(lows, highs[unique_indices] - lows)
            ]
            starts, ends = merge_spans(positions, positions + window_sizes[item])
            spans.append([starts, ends, np.full(len(starts), item)])
        spans = np.hstack(spans)
        starts, ends, items = spans[:, np.argsort(spans[0])]
        offsets = np.searchsorted(starts, self.doc_offsets)
        doc_starts = self.doc_offsets[offsets_to_slice_ids(offsets)]
        matches = to_struct_array(
            first_word=starts - doc_starts,
            end_word=ends - doc_starts,
            item_id=self.item_ids.take(items),
        )
        word_counts = self.docs.select(["doc_id", *KEY]).append_column(
            "n_words", pa.array(np.diff(self.doc_offsets) - 1)
        )
        return word_counts.append_column("matches", to_list_array(matches, offsets))

    def longest_per_item(self) -> pa.RecordBatch:
        by_length = np.argsort(-self.longest, kind="stable")[
            : np.count_nonzero(self.longest)
        ]
        items, first_indices = np.unique(self.item_of[by_length], return_index=True)
        suffixes = by_length[first_indices]
        ranges = zip(
            *self.index.occurrences(self.patterns, suffixes, self.longest[suffixes])
        )
        positions = np.array(
            [self.index.positions[low:high].min() for low, high in ranges], np.int64
        )
        doc_indices = np.searchsorted(self.doc_offsets, positions, side="right") - 1
        return pa.record_batch(
            {
                "item_id": self.item_ids.take(items),
                "n_words": self.longest[suffixes],
                "item_word": suffixes - self.item_offsets[items],
                **{key: self.docs[key].take(doc_indices) for key in KEY},
                "doc_word": positions - self.doc_offsets[doc_indices],
                "doc_id": self.docs["doc_id"].take(doc_indices),
            }
        )
