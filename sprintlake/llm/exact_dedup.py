"""Exact deduplication of a corpus that arrives in batches.

Each batch is deduplicated and its distinct texts are written as an immutable *snapshot*, with one binary fuse
filter per bucket of digests. A later batch probes those filters, shuffling only its digests and not its texts.
Only the filter hits are joined to the snapshot's stored texts and compared byte for byte, so neither false
positives nor digest collisions affect the result.

Texts are equal if they are identical after lower-casing A to Z. Null is treated as an empty string.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from sprintlake.llm.documents import (
    KEY,
    select_keyed_texts,
    lower_ascii,
    select_one_row_per_key,
)
from sprintlake.llm.fuse_filter import FuseFilter
from sprintlake.llm.runtime import broadcast_if_small, finish_step, prepare_python_tasks
from sprintlake.operators.joins import union_all, with_counted_lookup
from sprintlake.sources.scratch import scratch_folder

Digest = Callable[[Column], Column]

TEXTS_PER_BUCKET = 50_000

_TEXTS_SCHEMA = "entry bigint, key bigint, digest string, text string, copies bigint, last_id bigint"
_FILTERS_SCHEMA = "bucket bigint, seed bigint, segment_length bigint, slots binary"


def sha256(text: Column) -> Column:
    return sha2(text, 256)


class Snapshot:
    """The distinct normalised texts of one batch and their filters, stored in an immutable directory."""

    def __init__(self, spark: SparkSession, location: str):
        prepare_python_tasks(spark)
        self.texts = spark.read.schema(_TEXTS_SCHEMA).parquet(f"{location}/texts")
        self._filters = spark.read.schema(f"{_FILTERS_SCHEMA}, buckets int").parquet(
            f"{location}/filters"
        )

    @classmethod
    def seal(
        cls, docs: DataFrame, location: str, digest: Digest = sha256
    ) -> "Snapshot":
        """Deduplicate a batch and write it as a snapshot. Fails if ``location`` already contains one."""
        spark = docs.sparkSession
        prepare_python_tasks(spark)
        groups = _with_digest(docs, digest).groupBy("digest", "text")
        texts = groups.agg(
            count("*").alias("copies"), F.max("doc_id").cast("bigint").alias("last_id")
        )
        entries = texts.withColumns(
            {"entry": monotonically_increasing_id(), "key": xxhash64("digest")}
        )
        entries.write.parquet(f"{location}/texts", compression="zstd")
        keys = spark.read.schema("key bigint").parquet(f"{location}/texts")
        num_buckets = keys.count() // TEXTS_PER_BUCKET + 1
        filters = _group_by_bucket(keys, num_buckets).applyInArrow(
            _build_filter, _FILTERS_SCHEMA
        )
        filters.withColumn("buckets", lit(num_buckets)).write.parquet(
            f"{location}/filters"
        )
        return cls(spark, location)

    @cached_property
    def _buckets(self) -> int:
        return self._filters.agg(F.max("buckets")).first()[0] or 1

    def screen(self, texts: DataFrame) -> DataFrame:
        """Return the ``key`` of each text that may be in this snapshot (no false negatives, 0.4% false positives)."""
        cogrouped = _group_by_bucket(texts.select("key"), self._buckets).cogroup(
            self._filters.groupBy("bucket")
        )
        return cogrouped.applyInArrow(_probe_bucket_filter, "key bigint")


def link_snapshots(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Map each text (``batch``, ``entry``) that is also in an earlier snapshot to its first occurrence, ``origin``.

    Batches are numbered by their index in ``snapshots``.
    """
    spark = snapshots[0].texts.sparkSession
    links = [
        spark.sql(
            "SELECT 0 AS batch, 0L AS entry, struct(0 AS batch, 0L AS entry) AS origin LIMIT 0"
        )
    ]
    for batch, incoming in enumerate(snapshots):
        for earlier_batch, stored in enumerate(snapshots[:batch]):
            origin = struct(lit(earlier_batch).alias("batch"), "entry").alias("origin")
            candidate_keys = finish_step(stored.screen(incoming.texts))
            candidate_keys = broadcast_if_small(candidate_keys, candidate_keys.count())
            incoming_candidates, stored_candidates = (
                side.texts.join(candidate_keys, "key", "left_semi")
                for side in (incoming, stored)
            )
            duplicates = incoming_candidates.join(
                stored_candidates.select("key", "text", origin), ["key", "text"]
            )
            links.append(
                duplicates.select(lit(batch).alias("batch"), "entry", "origin")
            )
    return (
        union_all(links).groupBy("batch", "entry").agg(F.min("origin").alias("origin"))
    )


def find_exact_duplicates(
    docs: DataFrame,
    history: Sequence[Snapshot] = (),
    batches: int = 2,
    digest: Digest = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (largest id with the same text), ``group_size``, ``kept`` and ``digest`` per row.

    The input is split into ``batches`` batches, each checked against the earlier ones and against the snapshots
    in ``history``, whose documents count towards ``keep_id`` and ``group_size``. The result does not depend on
    ``batches``. Identical rows are all counted, and are all ``kept`` if their id is the largest. A row with a null
    id is kept only if all of its duplicates have null ids too.
    """
    return _mark_duplicates(docs, history, batches, digest).select(
        "doc_id", "keep_id", "group_size", "kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, history: Sequence[Snapshot] = (), batches: int = 2
) -> DataFrame:
    """Return exactly one unchanged row, the one with the largest id, for each text that is not in ``history``."""
    new_docs = _mark_duplicates(docs, history, batches, sha256).filter(
        col("kept") & (col("origin.batch") >= len(history))
    )
    keys_to_keep = new_docs.groupBy("origin", "doc_order").agg(
        F.min("row_hash").alias("row_hash")
    )
    return select_one_row_per_key(docs, finish_step(keys_to_keep.select(*KEY)))


def _with_digest(docs: DataFrame, digest: Digest) -> DataFrame:
    normalised = select_keyed_texts(docs).withColumn("text", lower_ascii(col("text")))
    return normalised.withColumn("digest", digest(col("text")))


def _mark_duplicates(
    docs: DataFrame, history: Sequence[Snapshot], batches: int, digest: Digest
) -> DataFrame:
    snapshot_dir = scratch_folder(docs.sparkSession, "snapshots")
    batch_col = (pmod(xxhash64("doc_id"), lit(batches)) + len(history)).cast("int")
    snapshots = list(history)
    for batch_id in range(len(history), len(history) + batches):
        snapshots.append(
            Snapshot.seal(
                docs.filter(batch_col == batch_id), f"{snapshot_dir}/{batch_id}", digest
            )
        )
    texts = union_all(
        snapshot.texts.withColumn("batch", lit(batch_id))
        for batch_id, snapshot in enumerate(snapshots)
    )
    # Rows join to their entry on batch and digest. The text joins the key only if digests collide within a batch.
    has_collisions = (
        not texts.groupBy("batch", "digest").count().filter("count > 1").isEmpty()
    )
    join_key = concat_ws(" ", "batch", "digest", *["text"] * has_collisions).alias(
        "address"
    )
    linked = texts.join(link_snapshots(snapshots), ["batch", "entry"], "left")
    # Each window partition has at most one entry per snapshot.
    origin_window = Window.partitionBy("origin")
    entries = linked.withColumn(
        "origin", coalesce("origin", struct("batch", "entry"))
    ).select(
        join_key,
        "origin",
        "copies",
        F.max("last_id").over(origin_window).alias("keep_id"),
        F.sum("copies").over(origin_window).alias("group_size"),
    )
    rows = (
        _with_digest(docs, digest)
        .withColumn("batch", batch_col)
        .select("doc_id", *KEY, "digest", join_key)
    )
    joined = with_counted_lookup(
        rows, finish_step(entries), "address", "copies", "row_hash"
    )
    return joined.withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))


def _group_by_bucket(keys: DataFrame, num_buckets: int):
    return keys.withColumn("bucket", pmod("key", lit(num_buckets))).groupBy("bucket")


def _build_filter(keys: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.of(keys["key"].to_numpy())
    return pa.Table.from_pylist(
        [{"bucket": keys["bucket"][0].as_py(), **fuse_filter._asdict()}]
    )


def _probe_bucket_filter(keys: pa.Table, filters: pa.Table) -> pa.Table:
    if not filters.num_rows:
        return keys.select(["key"]).slice(0, 0)
    fuse_filter = FuseFilter(
        *(filters[field][0].as_py() for field in FuseFilter._fields)
    )
    return keys.select(["key"]).filter(fuse_filter.may_contain(keys["key"].to_numpy()))
