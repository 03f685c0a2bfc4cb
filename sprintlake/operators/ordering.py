"""Row numbers, ranks and running aggregates over data that may be too large for a single task.

A window function processes each group, or the whole table if unpartitioned, in a single task. These operators
range-partition the rows instead, spreading a large group over many partitions (identified by the ``slice``
column). Each partition is processed locally, and only per-partition summaries are exchanged.

Every ``order`` must end in a unique column, so that the ordering is deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from sprintlake.sources.scratch import materialize

Order = Sequence[Column | str]

# Maximum number of rows that a top-k selection gathers into a single partition.
MOST_TOP_ROWS = 10_000
_SALT_BUCKETS_PER_GROUP = 256


def top_rows(rows: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows in ``order``, with a 1-based ``position``."""
    if limit > MOST_TOP_ROWS:
        top_k = number_rows(rows, order).filter(col("position") <= limit)
        return top_k.select(*rows.columns, col("position").cast("int"))
    top_k = rows.orderBy(*order).limit(limit)
    return top_k.withColumn("position", row_number().over(Window.orderBy(*order)))


def top_rows_per_group(
    rows: DataFrame, within: str, order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group in ``order``, with a 1-based ``position``.

    A large group is never shuffled to one task in full. Spark keeps only ``limit`` rows per group in each input
    partition before the shuffle; above the threshold for that optimization, the limit is first applied per
    salt bucket.
    """

    def limit_per_group(rows: DataFrame, *group_keys: Column | str) -> DataFrame:
        position = row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
        return rows.withColumn("position", position).filter(col("position") <= limit)

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = limit_per_group(
            rows, within, pmod(xxhash64(*rows.columns), lit(_SALT_BUCKETS_PER_GROUP))
        )
    return limit_per_group(rows, within)


def last_rows_per_group(
    rows: DataFrame, within: str, order: Sequence[str], limit: int
) -> DataFrame:
    """Return the last ``limit`` rows of each group by ascending ``order``, with a 1-based ``from_end`` position."""
    return top_rows_per_group(
        rows, within, list(map(desc, order)), limit
    ).withColumnRenamed("position", "from_end")


def number_rows(rows: DataFrame, order: Order, within: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``position`` and the row count ``list_length``, per group of the ``within`` columns."""
    numbered, row_count = _number_rows_globally(rows, [*within, *order])
    if not within:
        return numbered.select(
            *rows.columns,
            "position",
            lit(row_count).cast("bigint").alias("list_length"),
        )
    position = col("position") - col("run_start") + 1
    return _with_run_lengths(numbered, within).select(
        *rows.columns,
        position.alias("position"),
        col("run_length").alias("list_length"),
    )


def rank_rows(rows: DataFrame, score: str, tiebreaker: str) -> DataFrame:
    """Add ``rank`` (ties share a rank, leaving gaps) and a unique ``position``, by descending ``score``."""
    numbered, _ = _number_rows_globally(rows, [desc(score), tiebreaker])
    return _with_run_lengths(numbered, [score]).select(
        *rows.columns, col("run_start").alias("rank"), "position"
    )


def with_preceding_max(
    rows: DataFrame, name: str, value_col: str, order: Order, within: Sequence[str]
) -> DataFrame:
    """Add column ``name`` with the maximum ``value_col`` over the group's preceding rows, null for its first row."""
    partitioned = materialize(
        rows.repartitionByRange(*within, *order).withColumn(
            "slice", spark_partition_id()
        )
    )
    partitioned = partitioned.withColumn("run", struct(*within))
    preceding_partitions = (
        Window.partitionBy("run")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy("slice", "run")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier partition, so this has at most one row per partition.
    prefix_max = (
        partitioned.groupBy("slice", "run")
        .agg(F.max(value_col).alias("greatest"))
        .select(
            "slice",
            "run",
            F.max("greatest").over(preceding_partitions).alias("carried"),
        )
        .filter(col("carried").isNotNull())
    )
    return partitioned.join(broadcast(prefix_max), ["slice", "run"], "left").select(
        *rows.columns,
        greatest(F.max(value_col).over(preceding_rows), "carried").alias(name),
    )


def _number_rows_globally(rows: DataFrame, order: Order) -> tuple[DataFrame, int]:
    """Return ``rows`` with their partition id (``slice``) and global ``position``, and the total row count."""
    # Range boundaries are sampled, so materialize the rows before counting to keep the partitioning stable.
    id_columns = {
        "slice": spark_partition_id(),
        "ticket": monotonically_increasing_id(),
    }
    partitioned = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(id_columns)
    )
    partition_stats = sorted(
        partitioned.groupBy("slice").agg(F.min("ticket"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1].slice + 1 if partition_stats else 1)
    row_count = 0
    for partition_id, first_row_id, partition_size in partition_stats:
        offsets[partition_id] = row_count + 1 - first_row_id
        row_count += partition_size
    position = expr(f"ticket + array({', '.join(map(str, offsets))})[slice]")
    return partitioned.withColumn("position", position), row_count


def _with_run_lengths(numbered: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add ``run_start`` and ``run_length`` for each run of consecutive rows with equal ``key_columns``."""
    keyed = numbered.withColumn("run", struct(*key_columns))
    run_window = Window.partitionBy("run")
    local_window = Window.partitionBy("slice", "run")
    # Only a partition's first and last runs can cross a boundary, so this has at most two rows per partition.
    boundary_runs = (
        keyed.groupBy("slice", "run")
        .agg(F.min("position").alias("start"), count("*").alias("part"))
        .withColumns(
            {
                "start": F.min("start").over(run_window),
                "length": F.sum("part").over(run_window),
            }
        )
        .filter(col("length") > col("part"))
    )
    return keyed.join(broadcast(boundary_runs), ["slice", "run"], "left").withColumns(
        {
            "run_start": coalesce("start", F.min("position").over(local_window)),
            "run_length": coalesce("length", count("*").over(local_window)),
        }
    )
