"""Spark execution helpers for the corpus operators: Python tasks, intermediate tables and broadcasts."""

from collections.abc import Callable, Iterable, Sequence
from contextvars import copy_context

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import array, arrow_udf, broadcast, inline, lit, struct

from sprintlake.session import setting
from sprintlake.sources.library import ship_library
from sprintlake.sources.scratch import materialize, scratch_scope

# Keep batches small: a task's working arrays use tens of times as much memory as the text in its current batch.
BATCH_BYTES = 8 << 20
MOST_BROADCAST_ROWS = 200_000

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_python_tasks(spark: SparkSession) -> None:
    """Ship the library to the executors and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    ship_library(spark)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF, marked nondeterministic so the optimizer never duplicates it into a filter."""
    return arrow_udf(lambda *columns: func(*columns), return_type).asNondeterministic()


def finish_step(rows: DataFrame) -> DataFrame:
    """Materialize a step's result to shared storage and clean up its shuffle files.

    Losing an executor then only requires recomputing the current step, and shuffle files do not accumulate on disk.
    """
    with (
        setting(
            rows.sparkSession,
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
            "true",
        ),
        setting(rows.sparkSession, "spark.sql.parquet.compression.codec", "zstd"),
    ):
        return materialize(rows)


def materialize_final_step(run_steps: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``run_steps`` with :func:`finish_step`, then clean up its intermediate tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(finish_step, run_steps())


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a join side with ``count`` narrow entries if it is within the broadcast limit."""
    return broadcast(rows) if count <= MOST_BROADCAST_ROWS else rows


def choose_group_count(spark: SparkSession, rows: int, rows_per_group: int) -> int:
    """Return the number of hash groups needed for each group to fit in a task while keeping all cores busy."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // rows_per_group))


def group_by_bucket_id(
    rows: DataFrame, bucket_col: str, num_buckets: int
) -> GroupedData:
    """Group by an integer column that identifies ``num_buckets`` buckets of roughly equal size.

    Buckets are assigned to partitions round-robin. Hash partitioning so few keys would cause skew and leave tasks idle.
    """
    spark = rows.sparkSession
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartitionById(min(num_buckets, max_partitions), bucket_col).groupBy(
        bucket_col
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame of config rows from literals, so executors need no Python workers to read it."""
    values = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(values.cast(f"array<struct<{schema}>>"))
    )
