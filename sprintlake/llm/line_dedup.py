"""Remove near-duplicates of earlier lines in the corpus, using an exact set-similarity join.

Each line is treated as a set of tokens, split on ASCII whitespace with A to Z lowercased. With tokens ordered by
ascending frequency, two sets can reach the Jaccard threshold only if their short *prefixes* share a token. Lines are
therefore joined only on prefix tokens, and candidate pairs must pass the length and positional filters of PPJoin
(Xiao et al., 2008) and a bitmap bound on their difference. The remaining pairs are verified on the actual tokens.

A line needs only one earlier match, so the join runs in rounds. The first round generates a few candidates per line,
from one block of each hot token. Later rounds generate more for unresolved lines only, until none remain. This
resolves a large cluster of near-duplicates without enumerating all of its pairs, and without missing any match.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    floor,
    get,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    spark_partition_id,
    split,
    struct,
    transform,
    xxhash64,
)

from sprintlake.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_slice_ids,
    concat_ranges,
    reduce_slices,
    is_run_start,
)
from sprintlake.llm.documents import KEY, KEY_SCHEMA, select_keyed_texts
from sprintlake.llm.runtime import (
    broadcast_if_small,
    finish_step,
    choose_group_count,
    prepare_python_tasks,
)
from sprintlake.llm.words import WHITESPACE, hash_words
from sprintlake.operators.joins import union_all, with_counted_lookup, with_lookups

THRESHOLD = 0.8
# Tokens are counted in this many hash slots, which bounds the broadcast size. Any token order gives the same result.
FREQUENCY_SLOTS = 1 << 21
# Longer posting lists (hot tokens) are split into blocks of this size. A task holds a few blocks and many short lists.
LINES_PER_BLOCK = 20_000
POSTINGS_PER_TASK = 400_000
# Candidate limit per line and token in the first round, and its growth factor per round.
FIRST_CANDIDATES = 4
CANDIDATE_GROWTH = 128

_STRIPE_SIZE = 1 << 15
_TASKS_PER_SUBTOTAL = 1024
_PROBE_BATCH_SIZE = 1 << 13
_PAIR_BATCH_SIZE = 1 << 16
_LINE_KEY = [*KEY, "line_no"]
_SKETCH_COLUMNS = ["size", "low_bits", "high_bits"]
# Spark has per-field overhead, so a posting's small fields are packed into one integer. Values are (bit offset, width).
_BIT_FIELDS = {
    "size": (0, 30),
    "position": (30, 30),
    "probes": (60, 1),
    "indexed": (61, 1),
    "partial": (62, 1),
}


def remove_similar_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed``, zero-based ``removed_lines`` and the remaining ``text`` per row.

    A line is removed if its Jaccard similarity to any earlier line (in a document with a smaller id, or earlier in
    the same document) is at least ``threshold``, even if that line is also removed. Lines are split on line feeds.
    Lines without tokens are always kept, so a null or empty text counts as one retained line. Duplicate input rows
    are not matched against each other.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    prepare_python_tasks(docs.sparkSession)
    texts = select_keyed_texts(docs).withColumn("text", make_valid_utf8("text"))
    token_sets = _deduplicate_token_sets(texts, exact_threshold)
    retained = token_sets.join(
        _find_similar_lines(token_sets, texts, exact_threshold), "line", "left_anti"
    )
    retained_by_doc = finish_step(
        retained.groupBy(*KEY).agg(collect_list("line_no").alias("staying"))
    )
    doc_lines = texts.join(retained_by_doc, KEY, "left").select(
        "doc_id", "staying", split("text", "\n").alias("lines")
    )
    removal_candidates = array_except(
        sequence(lit(0), F.size("lines") - 1), coalesce("staying", array())
    )
    flagged = doc_lines.withColumn(
        "removed_lines",
        F.filter(removal_candidates, lambda i: get("lines", i).rlike(r"[^ \t-\r]")),
    )
    retained_indices = array_except(
        sequence(lit(0), F.size("lines") - 1), "removed_lines"
    )
    return flagged.select(
        "doc_id",
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size("removed_lines").cast("bigint").alias("n_removed"),
        "removed_lines",
        concat_ws("\n", transform(retained_indices, lambda i: get("lines", i))).alias(
            "text"
        ),
    )


def _count_token_frequencies(texts: DataFrame) -> np.ndarray:
    """Count the tokens in each hash slot across the whole corpus.

    Tasks emit only nonzero slots, one stripe per row, and a two-level aggregation limits the fan-in of each reducer.
    """
    schema = "stripe bigint, slots binary, counts binary"
    partial_counts = texts.select("text").mapInArrow(_count_tokens, schema)
    bucketed = partial_counts.withColumn(
        "senders", floor(spark_partition_id() / _TASKS_PER_SUBTOTAL)
    )
    subtotals = bucketed.groupBy("stripe", "senders").applyInArrow(_sum_stripes, schema)
    counts = np.zeros((FREQUENCY_SLOTS // _STRIPE_SIZE, _STRIPE_SIZE), np.float32)
    for row in (
        subtotals.groupBy("stripe")
        .applyInArrow(_sum_stripes, schema)
        .toArrow()
        .to_pylist()
    ):
        _accumulate_stripe(counts[row["stripe"]], row)
    return counts.ravel()


def _deduplicate_token_sets(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the first occurrence of each distinct token set, with a ``line`` id that increases in corpus order."""
    counts = texts.sparkSession.sparkContext.broadcast(_count_token_frequencies(texts))
    build_sketches = partial(_build_line_sketches, counts, threshold, LINES_PER_BLOCK)
    sketch_schema = "digest bigint, size int, low_bits bigint, high_bits bigint, prefix array<bigint>, common array<bigint>"
    lines = texts.select(*KEY, "text").mapInArrow(
        build_sketches, f"{KEY_SCHEMA}, line_no int, {sketch_schema}"
    )
    first_occurrences = lines.groupBy(
        "digest", *_SKETCH_COLUMNS, "prefix", "common"
    ).agg(F.min(struct(*_LINE_KEY)).alias("place"))
    flattened = first_occurrences.select(
        "place.*", *_SKETCH_COLUMNS, "prefix", "common"
    )
    ordered = flattened.repartitionByRange(*_LINE_KEY).sortWithinPartitions(*_LINE_KEY)
    return finish_step(ordered.withColumn("line", monotonically_increasing_id()))


def _find_similar_lines(
    token_sets: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``line`` id of every token set that is similar to an earlier one."""
    postings = token_sets.select(
        "line", *_SKETCH_COLUMNS, posexplode("prefix").alias("position", "token")
    )
    common_tokens = token_sets.select(explode("common").alias("token"))
    hot_tokens = finish_step(
        common_tokens.groupBy("token").count().filter(col("count") > LINES_PER_BLOCK)
    )
    num_blocks = coalesce(ceil(col("count") / LINES_PER_BLOCK), lit(1))
    postings = with_counted_lookup(
        postings, hot_tokens, "token", "count", "line"
    ).withColumn("blocks", num_blocks)
    postings = postings.withColumn("block", pmod(xxhash64("line"), "blocks"))
    prefix_size = floor(col("size") * float(1 - threshold)) + 1
    tasks = choose_group_count(
        token_sets.sparkSession,
        token_sets.agg(F.sum(prefix_size)).first()[0] or 0,
        POSTINGS_PER_TASK,
    )

    flags = {"probes": lit(True), "indexed": lit(True), "partial": col("blocks") > 1}
    round_postings = postings.withColumns(flags)
    max_candidates = FIRST_CANDIDATES
    matches = []
    while True:
        candidates = finish_step(
            _generate_candidate_pairs(round_postings, tasks, threshold, max_candidates)
        )
        matches.append(
            finish_step(
                _verify_candidate_pairs(
                    candidates.filter("earlier IS NOT NULL"),
                    token_sets,
                    texts,
                    threshold,
                )
            )
        )
        unresolved = finish_step(
            candidates.filter("earlier IS NULL").select("line").subtract(matches[-1])
        )
        if not (num_unresolved := unresolved.count()):
            return union_all(matches)
        round_postings = _build_second_pass_postings(
            postings, broadcast_if_small(unresolved, num_unresolved)
        )
        max_candidates = max_candidates * CANDIDATE_GROWTH


def _build_second_pass_postings(
    postings: DataFrame, unresolved: DataFrame
) -> DataFrame:
    """Replicate unresolved lines as probes to every block of their tokens, and add those tokens' indexed postings."""
    probes = finish_step(postings.join(unresolved, "line", "left_semi"))
    tokens = broadcast_if_small(probes.select("token").distinct(), probes.count())
    replicated_probes = probes.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    join_sides = replicated_probes.withColumn("probes", lit(True)), postings.join(
        tokens, "token", "left_semi"
    )
    combined = union_all(join_sides).fillna({"probes": False})
    return combined.withColumns({"indexed": ~col("probes"), "partial": lit(False)})


def _generate_candidate_pairs(
    postings: DataFrame, tasks: int, threshold: Fraction, width: int
) -> DataFrame:
    """Return (``line``, ``earlier``) pairs that pass the filters. A null ``earlier`` means more candidates may exist."""
    packed_fields = sum(
        shiftleft(col(name).cast("bigint"), bit_offset)
        for name, (bit_offset, _) in _BIT_FIELDS.items()
    )
    group = xxhash64("token", "block").alias("group")
    partitioned = postings.select(
        group, packed_fields.alias("fields"), "line", "low_bits", "high_bits"
    ).repartition(tasks, "group")
    return partitioned.mapInArrow(
        partial(_probe_partition, threshold, width), "line bigint, earlier bigint"
    ).distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, token_sets: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the lines with a pair that meets the threshold. Only lines in a candidate pair are extracted from the texts."""
    line_ids = pairs.select(explode(array("line", "earlier")).alias("line")).distinct()
    locations = finish_step(
        token_sets.select("line", *_LINE_KEY).join(line_ids, "line", "left_semi")
    )
    lines_by_doc = locations.groupBy(*KEY).agg(
        collect_list(struct("line", "line_no")).alias("wanted")
    )
    candidate_docs = texts.join(
        broadcast_if_small(lines_by_doc, locations.count()), KEY
    )
    extraction_input = candidate_docs.select(
        col("text").cast("binary"), "wanted.line", "wanted.line_no"
    )
    line_tokens = finish_step(
        extraction_input.mapInArrow(
            _extract_line_tokens, "line bigint, own string"
        ).distinct()
    )
    lookups = {"line": line_tokens, "earlier": line_tokens.toDF("earlier", "other")}
    joined = with_lookups(
        pairs.withColumn("pair", xxhash64("line", "earlier")), lookups, "pair"
    )
    tokens = joined.select(
        "line", *(split(side, " ").alias(side) for side in ("own", "other"))
    )
    overlap = F.size(array_intersect("own", "other")).cast("bigint")
    is_similar = (
        overlap * threshold.denominator
        >= (F.size("own") - overlap + F.size("other")) * threshold.numerator
    )
    return (
        tokens.groupBy("line")
        .agg(bool_or(is_similar).alias("similar"))
        .filter("similar")
        .select("line")
    )


def _extract_line_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the distinct tokens of each requested line as a space-separated string."""
    for batch in batches:
        token_strings = []
        for text, line_numbers in zip(
            batch["text"].to_pylist(), batch["line_no"].to_pylist()
        ):
            lines = text.split(b"\n")
            token_strings.extend(
                b" ".join(dict.fromkeys(lines[line_no].lower().split()))
                for line_no in line_numbers
            )
        yield pa.record_batch(
            {
                "line": batch["line"].flatten(),
                "own": pa.array(token_strings, pa.string()),
            }
        )


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (FREQUENCY_SLOTS - 1)


def _build_token_sets(
    lines: pa.Array, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct token hashes in ascending frequency order, and the line offsets."""
    hashes, offsets = hash_words(lines, WHITESPACE)
    encoded = pa.array(hashes).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    frequency_order = np.lexsort((distinct, counts[_hash_to_slots(distinct)]))
    ranks = np.zeros(len(distinct), np.int64)
    ranks[frequency_order] = np.arange(len(distinct))
    ranked = np.sort(offsets_to_slice_ids(offsets) << 32 | ranks[encoded.indices])
    ranked = ranked[is_run_start(ranked)]
    return distinct[frequency_order][ranked & 0xFFFFFFFF], np.searchsorted(
        ranked, np.arange(len(offsets)) << 32
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(FREQUENCY_SLOTS, np.int64)
    for batch in batches:
        hashes, _ = hash_words(batch["text"], WHITESPACE)
        np.add.at(counts, _hash_to_slots(hashes), 1)
    if counts.any():
        yield pa.RecordBatch.from_pylist(
            [
                _encode_stripe(*stripe)
                for stripe in enumerate(counts.reshape(-1, _STRIPE_SIZE))
            ]
        )


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_STRIPE_SIZE)
    for batch in batches:
        for row in batch.to_pylist():
            _accumulate_stripe(total, row)
    yield pa.RecordBatch.from_pylist([_encode_stripe(row["stripe"], total)])


def _encode_stripe(stripe: int, counts: np.ndarray) -> dict:
    nonzero_slots = np.flatnonzero(counts).astype(np.uint16)
    return {
        "stripe": stripe,
        "slots": nonzero_slots.tobytes(),
        "counts": counts[nonzero_slots].astype(np.float32).tobytes(),
    }


def _accumulate_stripe(stripe: np.ndarray, row: dict) -> None:
    stripe[np.frombuffer(row["slots"], np.uint16)] += np.frombuffer(
        row["counts"], np.float32
    )


def _build_line_sketches(
    counts: Broadcast,
    threshold: Fraction,
    block_lines: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the token set's size, digest, 128-bit XOR bitmap and prefix for each line that has tokens.

    ``common`` lists the prefix tokens that occur more than ``block_lines`` times; only these can be hot tokens.
    """
    for batch in batches:
        lines = pc.split_pattern(batch["text"], "\n")
        tokens, offsets = _build_token_sets(lines.flatten(), counts.value)
        sizes = np.diff(offsets)
        prefix_sizes = np.minimum(sizes, sizes - _ceil_fraction(sizes, threshold) + 1)
        bits = np.uint64(1) << (tokens >> 58)
        is_high = tokens >> 57 & 1
        prefixes = tokens[concat_ranges(offsets[:-1], prefix_sizes)].view(np.int64)
        prefix_offsets = lengths_to_offsets(prefix_sizes)
        common_indices = np.flatnonzero(
            counts.value[_hash_to_slots(prefixes)] > block_lines
        )
        line_offsets = lines.offsets.to_numpy()
        doc_indices = offsets_to_slice_ids(line_offsets)
        sketches = {
            **{key: batch[key].take(doc_indices) for key in KEY},
            "line_no": (np.arange(len(doc_indices)) - line_offsets[doc_indices]).astype(
                np.int32
            ),
            "digest": reduce_slices(np.add, mix64(tokens), offsets).view(np.int64),
            "size": sizes.astype(np.int32),
            "low_bits": reduce_slices(
                np.bitwise_xor, bits * (1 - is_high), offsets
            ).view(np.int64),
            "high_bits": reduce_slices(np.bitwise_xor, bits * is_high, offsets).view(
                np.int64
            ),
            "prefix": to_list_array(prefixes, prefix_offsets),
            "common": to_list_array(
                prefixes[common_indices],
                np.searchsorted(common_indices, prefix_offsets),
            ),
        }
        yield pa.record_batch(sketches).filter(sizes > 0)


def _ceil_fraction(counts: np.ndarray, fraction: Fraction) -> np.ndarray:
    """Compute ``ceil(counts * fraction)`` in integer arithmetic to avoid floating-point error."""
    return (
        counts * fraction.numerator + fraction.denominator - 1
    ) // fraction.denominator


def _probe_partition(
    threshold: Fraction, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if input_batches := list(batches):
        yield from _probe_postings(
            _sort_postings(pa.Table.from_batches(input_batches)), threshold, width
        ).to_batches()


def _sort_postings(postings: pa.Table) -> dict[str, np.ndarray]:
    """Return the posting columns sorted by a ``key`` that packs 32 bits of the group hash above the set size.

    Collisions on those bits within a task only produce extra candidates. Ties are broken by corpus order, so a line
    gets mostly the same few candidates for all of its tokens.
    """
    keys = postings["group"].to_numpy() << 32 | _extract_bit_field(
        postings["fields"].to_numpy(), "size"
    )
    order = np.lexsort((postings["line"].to_numpy(), keys))
    columns = {
        name: postings[name].to_numpy()[order]
        for name in ("fields", "line", "low_bits", "high_bits")
    }
    packed_fields = columns.pop("fields")
    return {
        "key": keys[order],
        **columns,
        **{name: _extract_bit_field(packed_fields, name) for name in _BIT_FIELDS},
    }


def _extract_bit_field(packed_fields: np.ndarray, name: str) -> np.ndarray:
    bit_offset, width = _BIT_FIELDS[name]
    values = packed_fields >> bit_offset & (1 << width) - 1
    return values.astype(bool) if width == 1 else values


def _probe_postings(
    postings: dict[str, np.ndarray], threshold: Fraction, width: int
) -> pa.Table:
    """Find up to ``width`` earlier candidate lines in the same group for each probe."""
    line_ids = postings["line"]
    indexed = np.flatnonzero(postings["indexed"])
    all_probes = np.flatnonzero(postings["probes"])
    keys = postings["key"][indexed]
    candidate_counts = np.zeros(len(line_ids), np.int64)
    pairs = [np.zeros((2, 0), np.int64)]
    for probes in np.array_split(all_probes, len(all_probes) // _PROBE_BATCH_SIZE + 1):
        min_keys, max_keys = _length_filter_bounds(postings, probes, threshold)
        low = np.searchsorted(keys, min_keys)
        high = np.searchsorted(keys, max_keys, side="right")
        while len(
            active := np.flatnonzero((low < high) & (candidate_counts[probes] <= width))
        ):
            probes = probes[active]
            low = low[active]
            high = high[active]
            steps = np.minimum(high - low, 1 + _PAIR_BATCH_SIZE // len(probes))
            own, other = _filter_candidate_pairs(
                postings,
                np.repeat(probes, steps),
                indexed[concat_ranges(low, steps)],
                threshold,
            )
            low += steps
            within_limit = (
                candidate_counts[own] + np.arange(len(own)) - np.searchsorted(own, own)
                < width
            )
            pairs.append([line_ids[own[within_limit]], line_ids[other[within_limit]]])
            np.add.at(candidate_counts, own, 1)
    later, earlier = np.hstack(pairs)
    incomplete_lines = line_ids[(candidate_counts > width) | postings["partial"]]
    earlier = pa.concat_arrays(
        [pa.array(earlier), pa.nulls(len(incomplete_lines), pa.int64())]
    )
    return pa.table(
        {"line": np.concatenate([later, incomplete_lines]), "earlier": earlier}
    )


def _length_filter_bounds(
    postings: dict[str, np.ndarray], probes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return the minimum and maximum candidate key that the length filter allows for each probe.

    A longer candidate requires a larger overlap, which can only come from the probe's tokens at or after this position.
    """
    size = postings["size"][probes]
    group = postings["key"][probes] - size
    suffix_size = size - postings["position"][probes]
    overlap_ratio = threshold / (1 + threshold)
    max_size = np.clip(
        suffix_size * overlap_ratio.denominator // overlap_ratio.numerator - size,
        0,
        2**31,
    )
    return group | _ceil_fraction(size, threshold), group | max_size


def _filter_candidate_pairs(
    postings: dict[str, np.ndarray],
    own: np.ndarray,
    other: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that pass the bitmap and positional filters and in which ``other`` is the earlier line."""
    line_ids = postings["line"]
    size = postings["size"]
    position = postings["position"]
    low_bits = postings["low_bits"].view(np.uint64)
    high_bits = postings["high_bits"].view(np.uint64)
    # Each differing bit implies a token that is in only one of the sets. The low 64 bits alone prune most pairs.
    hamming_distance = np.bitwise_count(low_bits[own] ^ low_bits[other])
    max_diff_ratio = 1 / threshold - 1
    within_bound = np.flatnonzero(
        hamming_distance
        <= size[own] * max_diff_ratio.numerator // max_diff_ratio.denominator
    )
    own = own[within_bound]
    other = other[within_bound]
    hamming_distance = hamming_distance[within_bound] + np.bitwise_count(
        high_bits[own] ^ high_bits[other]
    )
    total_size = size[own] + size[other]
    min_overlap = _ceil_fraction(total_size, threshold / (1 + threshold))
    # If this is the first shared token, both suffixes must be long enough to contain the entire overlap.
    min_suffix_size = np.minimum(
        size[own] - position[own], size[other] - position[other]
    )
    passed = (
        (line_ids[other] < line_ids[own])
        & (min_suffix_size >= min_overlap)
        & (hamming_distance <= total_size - 2 * min_overlap)
    )
    return own[passed], other[passed]
