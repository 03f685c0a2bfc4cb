"""Detect license notices anywhere in a text, using only Spark SQL.

Texts are split into sliding windows of word shingles with 50% overlap, and templates into chunks of half a window,
so every chunk of a quoted template is fully contained in some window. MinHash LSH bands retrieve the candidate
chunks for each window. Each candidate template is then verified against the text span where it would have to
occur, using exact containment: the fraction of its shingles that appear in the span.

Words are lowercased runs of letters and digits, so case, punctuation, comment markers and line breaks are ignored.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from random import Random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    min_by,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sprintlake.llm.documents import KEY, select_keyed_texts
from sprintlake.llm.license_templates import TEMPLATES
from sprintlake.llm.runtime import broadcast_if_small, finish_step, create_literal_df

SHINGLE_WORDS = 3
# Shingles per template chunk, and the step between window starts. A window holds twice as many shingles.
STRIDE = 4
MIN_CONTAINMENT = 0.8


@dataclass(frozen=True)
class Bands:
    """LSH banding parameters: a window and a chunk collide if all ``rows`` MinHashes match in any of ``count`` bands."""

    count: int
    rows: int

    @classmethod
    def guaranteeing(
        cls, similarity: float, miss_probability: float, rows: int
    ) -> "Bands":
        """Return the fewest bands whose false negative rate at this Jaccard similarity is at most ``miss_probability``."""
        return cls(
            math.ceil(math.log(miss_probability) / math.log1p(-(similarity**rows))),
            rows,
        )

    def collision_probability(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.count


def min_jaccard_similarity(template_shingles: int, min_containment: float) -> float:
    """Return a lower bound on the Jaccard similarity between a matching template's best chunk and its window."""
    chunk_size = min(template_shingles, STRIDE)
    # The last chunk overlaps the previous one, so a missing shingle can count against two chunks.
    num_chunks = math.ceil(template_shingles / STRIDE)
    max_missing = int(template_shingles * (1 - min_containment) + 1e-9)
    chunk_missing = min(
        chunk_size - 1,
        (max_missing + min(max_missing, num_chunks * chunk_size - template_shingles))
        // num_chunks,
    )
    return (chunk_size - chunk_missing) / (2 * STRIDE + chunk_missing)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = 1e-4,
    rows_per_band: int = 1,
) -> DataFrame:
    """Return ``doc_id``, the sorted distinct ``licenses`` detected and the matching ``notices`` for each row.

    ``templates`` holds (license, text) pairs, each text at least three words long. A notice has its zero-based
    ``first_word`` and ``end_word`` offsets, its ``license`` and its ``containment``. The LSH bands are chosen so
    that a notice that preserves its template's word order is missed with at most ``miss_probability``. Overlapping
    notices are resolved by highest containment, then longest span, then license name. Texts that are null, empty
    or shorter than one shingle have no notices.
    """
    templates_df, sizes = _prepare_templates(docs.sparkSession, templates)
    min_similarity = min(
        min_jaccard_similarity(size, min_containment) for size in sizes
    )
    bands = Bands.guaranteeing(min_similarity, miss_probability, rows_per_band)
    texts = select_keyed_texts(docs)
    signatures = broadcast_if_small(
        _build_template_signatures(templates_df, bands),
        bands.count * sum(size // STRIDE + 1 for size in sizes),
    )
    candidate_spans = finish_step(
        _find_candidate_spans(texts, signatures, bands, min_containment)
    )
    matches = _compute_containment(
        texts, candidate_spans, broadcast_if_small(templates_df, sum(sizes))
    )
    notices = _resolve_overlapping_matches(
        matches.filter(col("containment") >= min_containment)
    )
    result = texts.select("doc_id", *KEY).join(notices, KEY, "left")
    result = result.withColumn("notices", coalesce("notices", array()))
    return result.select(
        "doc_id",
        sort_array(array_distinct("notices.license")).alias("licenses"),
        "notices",
    )


def _words(text_col: str) -> Column:
    return array_remove(split(lower(text_col), r"[^\p{L}\p{N}]+"), "")


def _last_shingle_index() -> Column:
    return F.size("words") - SHINGLE_WORDS


def _shingle_words(start: Column) -> list[Column]:
    return [get("words", start + offset) for offset in range(SHINGLE_WORDS)]


def _shingles(first: Column, last: Column) -> Column:
    return transform(
        sequence(first, last), lambda start: concat_ws(" ", *_shingle_words(start))
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> tuple[DataFrame, list[int]]:
    """Return a DataFrame of the templates with their ids, words and shingles, and each template's shingle count."""
    template_rows = (
        (template_id, *template) for template_id, template in enumerate(templates)
    )
    templates_df = create_literal_df(
        spark, template_rows, "template int, license string, text string"
    )
    templates_df = templates_df.withColumn("words", _words("text"))
    sizes = [
        size for (size,) in templates_df.select(_last_shingle_index() + 1).collect()
    ]
    if not sizes or any(size is None or size < 1 for size in sizes):
        raise ValueError(
            f"there must be templates, each of at least {SHINGLE_WORDS} words"
        )
    return (
        templates_df.select(
            "template",
            "license",
            "words",
            _shingles(lit(0), _last_shingle_index()).alias("wording"),
        ),
        sizes,
    )


def _explode_window_starts() -> Column:
    return explode(
        when(
            _last_shingle_index() >= 0,
            sequence(lit(0), _last_shingle_index(), lit(STRIDE)),
        )
    )


def _with_minhash_signatures(
    rows: DataFrame, width: int, bands: Bands, keep_cols: Sequence[str]
) -> DataFrame:
    """Emit one row per band with the MinHash ``signature`` of the ``width`` shingles of ``words`` beginning at ``start``.

    Shingles are hashed once, to 31 bits. Each MinHash function multiplies those hashes by an odd number modulo 2 ** 32.
    """
    positions = (
        least(col("start") + offset, _last_shingle_index()) for offset in range(width)
    )
    hashes = {
        f"hash_{i}": shiftrightunsigned(xxhash64(*_shingle_words(pos)), 33)
        for i, pos in enumerate(positions)
    }
    # A single-row generator forces the hashes to be evaluated here, so they are not recomputed for every band.
    hashed = rows.select(
        *keep_cols,
        inline(array(struct(*(value.alias(name) for name, value in hashes.items())))),
    )
    rng = Random(0)
    multipliers = [
        lit([rng.getrandbits(32) | 1 for _ in range(bands.count)])
        for _ in range(bands.rows)
    ]
    banded = hashed.withColumn("band", explode(sequence(lit(0), lit(bands.count - 1))))
    banded = banded.withColumns(
        {
            f"factor_{row}": get(values, col("band"))
            for row, values in enumerate(multipliers)
        }
    )
    minhashes = (
        least(
            *(
                (col(name) * col(f"factor_{row}")).bitwiseAND(0xFFFFFFFF)
                for name in hashes
            )
        )
        for row in range(bands.rows)
    )
    return banded.select(*keep_cols, xxhash64("band", *minhashes).alias("signature"))


def _build_template_signatures(templates_df: DataFrame, bands: Bands) -> DataFrame:
    chunks = templates_df.select(
        "template",
        "words",
        (_last_shingle_index() + 1).alias("length"),
        _explode_window_starts().alias("start"),
    )
    clamped = chunks.withColumn(
        "start", greatest(lit(0), least("start", col("length") - STRIDE))
    )
    return _with_minhash_signatures(
        clamped, STRIDE, bands, ["template", "length", "start"]
    ).withColumnRenamed("start", "offset")


def _find_candidate_spans(
    texts: DataFrame,
    template_signatures: DataFrame,
    bands: Bands,
    min_containment: float,
) -> DataFrame:
    """Return the spans, from shingle ``first`` to ``last``, that may contain a template, padded to allow insertions."""
    windows = texts.select(*KEY, _words("text").alias("words")).withColumn(
        "start", _explode_window_starts()
    )
    collisions = _with_minhash_signatures(
        windows, 2 * STRIDE, bands, [*KEY, "start"]
    ).join(template_signatures, "signature")
    template_start = col("start") - col("offset")
    padding = ceil(col("length") * (1 - min_containment)) + STRIDE
    first = greatest(template_start - padding, lit(0))
    last = template_start + col("length") + STRIDE + padding
    bounds = first.cast("int").alias("first"), last.cast("int").alias("last")
    return collisions.select(*KEY, "template", *bounds).distinct()


def _compute_containment(
    texts: DataFrame, candidate_spans: DataFrame, templates_df: DataFrame
) -> DataFrame:
    """Compute each template's ``containment`` in its candidate span, and the word range of the match."""

    def with_shingles(span: Column) -> Column:
        shingles = _shingles(span["first"], least(span["last"], _last_shingle_index()))
        return span.withField("shingles", shingles)

    spans_by_doc = candidate_spans.groupBy(*KEY).agg(
        collect_list(struct("template", "first", "last")).alias("stretches")
    )
    candidate_docs = texts.join(
        broadcast_if_small(spans_by_doc, candidate_spans.count()), KEY
    ).withColumn("words", _words("text"))
    pairs = candidate_docs.select(
        *KEY, inline(transform("stretches", with_shingles))
    ).join(templates_df.drop("words"), "template")
    containment = F.size(array_intersect("wording", "shingles")) / F.size(
        array_distinct("wording")
    )

    # Each shared shingle implies a template start offset. Outliers far from the median come from unrelated text.
    def align_shingle(shingle: Column, index: Column) -> Column:
        template_pos = array_position("wording", shingle)
        return when(
            template_pos > 0,
            struct(
                (index - template_pos).alias("origin"),
                (col("first") + index).alias("at"),
            ),
        )

    alignments = sort_array(array_compact(transform("shingles", align_shingle)))
    aligned = pairs.select(
        *KEY, "license", containment.alias("containment"), alignments.alias("common")
    )
    median = get("common", shiftright(F.size("common"), 1))["origin"]
    positions = F.filter(
        "common",
        lambda shingle: F.abs(shingle["origin"] - median) <= F.size("common") / 2,
    )["at"]
    word_range = array_min(positions).alias("first_word"), (
        array_max(positions) + SHINGLE_WORDS
    ).alias("end_word")
    return finish_step(
        aligned.select(*KEY, *word_range, "license", "containment").distinct()
    )


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(*KEY).orderBy(
        "first_word", "end_word", "license", "containment"
    )
    prev_max_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.withColumn(
        "opens", col("first_word") >= coalesce(prev_max_end, lit(0))
    )
    clustered = flagged.withColumn("cluster", count_if("opens").over(doc_window))
    notice = struct("first_word", "end_word", "license", "containment")
    rank = struct(
        -col("containment"),
        col("first_word") - col("end_word"),
        "license",
        "first_word",
    )
    best_matches = clustered.groupBy(*KEY, "cluster").agg(
        min_by(notice, rank).alias("notice")
    )
    return best_matches.groupBy(*KEY).agg(
        sort_array(collect_list("notice")).alias("notices")
    )
