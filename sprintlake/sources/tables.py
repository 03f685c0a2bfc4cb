"""Read input tables using their declared schemas."""

from collections.abc import Mapping
from functools import lru_cache, partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from sprintlake.session import run_in_parallel
from sprintlake.sources.files import Folder, stream_files
from sprintlake.sources.jdbc import JdbcTables
from sprintlake.sources.schemas import SCHEMAS, SchemaError, validate_schema
from sprintlake.sources.store import Store


class Tables(Protocol):
    """A source of input tables: a Parquet folder, a database or a store snapshot."""

    def read(self, table: str) -> DataFrame: ...


class ParquetTables:
    """A folder with one file or subfolder ``<table>.parquet`` per table. Timezone-naive timestamps are read as UTC.

    ``names`` maps table names to their names in the source, where they differ.
    """

    def __init__(
        self, spark: SparkSession, folder: str, names: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._names = names or {}

    def read(self, table: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[table]).parquet(
            self._folder / self._checked_file(table)
        )

    def stream(self, table: str, **options: object) -> DataFrame:
        """Stream the table's files, which may not exist yet. ``options`` are passed to Spark's file source."""
        file_name = (
            self._checked_file(table)
            if self._folder.children(self._file(table))
            else self._file(table)
        )
        # The file source rejects a path to a single file, but accepts a glob that matches only that file.
        return stream_files(
            self._spark, self._folder / f"{{{file_name}}}", SCHEMAS[table], **options
        )

    def _file(self, table: str) -> str:
        return f"{self._names.get(table, table)}.parquet"

    def _checked_file(self, table: str) -> str:
        """Return the table's file name after validating its schema, as Spark would read a missing column as nulls."""
        file_name = self._file(table)
        if not self._folder.exists(file_name):
            raise SchemaError(
                f"table {table} is missing: there is no {self._folder / file_name}"
            )
        _validate_parquet_schema(
            self._spark, self._folder / file_name, table, self._folder.stamp(file_name)
        )
        return file_name


@lru_cache(maxsize=256)
def _validate_parquet_schema(
    spark: SparkSession, location: str, table: str, stamp: tuple[int, int]
) -> None:
    """Validate the table's Parquet schema. This runs a Spark job, so success is cached until ``stamp`` changes."""
    validate_schema(table, spark.read.parquet(location).schema)


def open_tables(
    spark: SparkSession, source: str | Tables, names: Mapping[str, str] | None = None
) -> Tables:
    """Open the tables at a JDBC URL, in a store or in a Parquet folder. An open source is returned unchanged.

    ``names`` maps table names to their names in the database or folder, such as ``{"tasks": "tracker_task"}``.
    """
    if unknown_tables := sorted(set(names or ()) - set(SCHEMAS)):
        raise ValueError(f"unknown tables: {', '.join(unknown_tables)}")
    if not isinstance(source, str):
        return source
    if source.startswith("jdbc:"):
        return JdbcTables(spark, source, names)
    snapshot = Store(spark, source).snapshot()
    return snapshot if snapshot.version else ParquetTables(spark, source, names)


def read_source(
    spark: SparkSession, source: str | Tables, *tables: str
) -> list[DataFrame]:
    """Read the named tables from a job's source, validating them against their declared schemas."""
    reader = open_tables(spark, source)
    return run_in_parallel(spark, [partial(reader.read, table) for table in tables])


def read_tables(
    spark: SparkSession, source: str | Tables, *tables: str
) -> list[DataFrame]:
    """Read the named tables from a Parquet folder or an already open source."""
    reader = ParquetTables(spark, source) if isinstance(source, str) else source
    return [reader.read(table) for table in tables]


def read_table(spark: SparkSession, source: str | Tables, table: str) -> DataFrame:
    return read_tables(spark, source, table)[0]


def stream_table(
    spark: SparkSession, source: str | Tables, table: str, **options: object
) -> DataFrame:
    """Read one table from a Parquet folder as a file stream."""
    reader = ParquetTables(spark, source) if isinstance(source, str) else source
    if not isinstance(reader, ParquetTables):
        raise ValueError("only the tables of a Parquet folder can be read as streams")
    return reader.stream(table, **options)
