"""Jobs that load tables into the store and export them over JDBC."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from sprintlake.operators.joins import union_all
from sprintlake.sources.jdbc import write_jdbc
from sprintlake.sources.schemas import ENTITY_TABLES
from sprintlake.sources.store import Store
from sprintlake.sources.tables import Tables, read_source


def load_entity_tables(
    spark: SparkSession, source: str | Tables, store: str
) -> DataFrame:
    """Load the eight tracker tables into the store, overwriting any earlier load; return row counts and id ranges.

    A missing column or type mismatch fails the job before anything is written.
    """
    tables = dict(zip(ENTITY_TABLES, read_source(spark, source, *ENTITY_TABLES)))
    with Store(spark, store).commit() as draft:
        draft.replace_all(tables)
    stats = (
        count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    return union_all(
        draft.read(table).select(lit(table).alias("table_name"), *stats)
        for table in tables
    )


def export_tables(
    spark: SparkSession,
    store: str,
    url: str,
    tables: Sequence[str],
    mode: str = "overwrite",
    options: Mapping[str, str] | None = None,
) -> None:
    """Export tables from a single store snapshot to database tables with the same names."""
    snapshot = Store(spark, store).snapshot()
    for table, df in [(table, snapshot.read(table)) for table in tables]:
        write_jdbc(df, url, table, mode, options=options)
