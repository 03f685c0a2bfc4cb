"""Job that mirrors the tracker database to the store and records a change log."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, unhex, when

from sprintlake.functions.values import row_digest
from sprintlake.operators.joins import union_all
from sprintlake.session import run_in_parallel, empty_dataframe
from sprintlake.sources.schemas import ENTITY_TABLES, SCHEMAS
from sprintlake.sources.store import Draft, Store
from sprintlake.sources.tables import Tables, read_source

CHANGE_LOG = "mirror_changes"
CHANGE_TYPES = ("inserted", "updated", "deleted")


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``id`` and ``change`` type of rows that differ in any column. Shuffles only ids and row hashes."""
    old_hashes, new_hashes = (
        df.select("id", unhex(row_digest(*after.columns))) for df in (before, after)
    )
    changed = (
        old_hashes.toDF("id", "old")
        .join(new_hashes.toDF("id", "new"), "id", "full")
        .filter("NOT old <=> new")
    )
    change_type = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .otherwise("updated")
    )
    return changed.select("id", change_type.alias("change"))


def mirror_tracker(spark: SparkSession, source: str | Tables, store: str) -> DataFrame:
    """Mirror the eight source tables to the store, append the changes to ``CHANGE_LOG``, and return change counts.

    If the source uses custom table names, pass ``open_tables(spark, url, names)``. Each source table is read
    once. The tables and the log are committed atomically, so a failed run is safe to retry.
    """
    tables = dict(zip(ENTITY_TABLES, read_source(spark, source, *ENTITY_TABLES)))
    with Store(spark, store).commit() as draft:
        reports = run_in_parallel(
            spark, [partial(_mirror_table, draft, *entry) for entry in tables.items()]
        )
    return union_all(reports)


def _mirror_table(draft: Draft, table: str, rows: DataFrame) -> DataFrame:
    """Copy one table and log its changes. Counts are observed during the writes, so the report needs no scan."""
    spark = rows.sparkSession
    copy_metrics = Observation()
    change_metrics = Observation()
    before = (
        draft.read(table)
        if draft.has(table)
        else empty_dataframe(spark, SCHEMAS[table])
    )
    draft.replace(table, rows.observe(copy_metrics, F.count("*").alias("row_count")))
    version = draft.version + 1
    name_col = lit(table).alias("table_name")
    changes = diff_snapshots(before, draft.read(table)).select(
        lit(version).alias("store_version"), name_col, "id", "change"
    )
    count_exprs = [
        count_if(col("change") == change_type).alias(change_type)
        for change_type in CHANGE_TYPES
    ]
    draft.put(
        CHANGE_LOG, changes.observe(change_metrics, *count_exprs), f"{version} {table}"
    )
    row_count = copy_metrics.get["row_count"]
    counts = change_metrics.get
    summary = counts | {
        "unchanged": row_count - counts["inserted"] - counts["updated"],
        "row_count": row_count,
    }
    columns = (
        lit(count).cast("bigint").alias(column) for column, count in summary.items()
    )
    return spark.range(1, numPartitions=1).select(name_col, *columns)
