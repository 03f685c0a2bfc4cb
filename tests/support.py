"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from sprintlake.plans.catalog import sql_definitions
from sprintlake.session import setting
from sprintlake.sources.files import Folder
from sprintlake.sources.schemas import SCHEMAS, column_types

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def to_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema of ``table``. Omitted columns are null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types(table).items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark: SparkSession, table: str, rows: Iterable[dict] = ()) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows))


def write_tables(source_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every declared table as Parquet and return the source directory.

    Tables not passed in are empty. Timestamps are timezone-naive to match the tracker's.
    """
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        arrow_table = to_arrow_table(name, tables.get(name, ()))
        naive_fields = [
            f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
            for f in arrow_table.schema
        ]
        pq.write_table(
            arrow_table.cast(pa.schema(naive_fields)), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


@contextmanager
def taking_the_large_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths on small data: no auto-broadcast, no partition coalescing, and salted join keys."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        pytest.MonkeyPatch.context() as monkeypatch,
    ):
        monkeypatch.setattr("sprintlake.operators.joins.ROWS_PER_PIECE", 5)
        yield


@contextmanager
def stopping_before_commit(
    surfaces_as: type[Exception] = ConnectionError,
) -> Iterator[None]:
    """Make the enclosed job fail after writing its files but before committing them."""

    def fail_commit(*_: object) -> None:
        raise ConnectionError("stopped before the commit")

    with (
        pytest.MonkeyPatch.context() as monkeypatch,
        pytest.raises(surfaces_as, match="before the commit"),
    ):
        monkeypatch.setattr(Folder, "move", fail_commit)
        yield


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (value is not None, type(value).__name__, value) for value in floats_last
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        to_sorted_tuples(rows) if isinstance(rows, DataFrame) else _sort_rows(rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-10)
    return got == wanted


def _execute_duckdb_sql(
    source_dir: Path | str, sql: str
) -> tuple[dict[str, str], list[tuple]]:
    """Run SQL in DuckDB over the tables in ``source_dir``. Return the schema (as Spark types) and the rows."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            parquet_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{parquet_glob}')"
            )
        duckdb_schema = [
            (name, str(dtype))
            for name, dtype, *_ in connection.execute(sql).description
        ]
        return {
            name: _SPARK_TYPES.get(dtype, dtype.lower())
            for name, dtype in duckdb_schema
        }, connection.fetchall()


def run_reference_query(source_dir: Path | str, query_name: str) -> list[dict]:
    """Run a query's reference SQL in DuckDB and return the rows as dicts."""
    schema, rows = _execute_duckdb_sql(source_dir, sql_definitions()[query_name])
    return [dict(zip(schema, row)) for row in rows]


def assert_matches_sql(actual: DataFrame, source_dir: Path | str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    schema, rows = _execute_duckdb_sql(source_dir, sql)
    assert actual.dtypes == list(schema.items())
    assert_same_rows(actual, rows)
