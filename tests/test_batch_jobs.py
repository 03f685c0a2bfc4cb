"""Tests for batch job output, including reruns and failures before commit."""

from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from sprintlake.jobs import audit, load, marts, mirror
from sprintlake.plans import SNAPSHOT_DAY, SNAPSHOT_TIME
from sprintlake.plans.catalog import sql_definitions
from sprintlake.sources.schemas import ENTITY_TABLES, SCHEMAS, SchemaError
from sprintlake.sources.store import Snapshot, Store
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    stopping_before_commit,
    to_sorted_tuples,
    write_tables,
)


def assert_tables_match_sql(
    spark, store: str, source: str, expected_table_count: int
) -> None:
    snapshot = Store(spark, store).snapshot()
    assert len(snapshot.tables) == expected_table_count
    for table in snapshot.tables:
        assert_matches_sql(snapshot.read(table), source, sql_definitions()[table])


def test_load_preserves_values_and_overwrites_previous_load(
    spark, awkward_dir, data_dir, tmp_path
):
    for source in (str(data_dir / "sf0.001"), awkward_dir):
        load.load_entity_tables(spark, source, str(tmp_path))
    for table in ENTITY_TABLES:
        assert_matches_sql(
            Store(spark, str(tmp_path)).read(table),
            awkward_dir,
            f"SELECT * FROM {table}",
        )


def test_load_with_missing_column_writes_nothing(spark, tmp_path):
    source = write_tables(tmp_path / "source")
    pq.write_table(
        to_arrow_table("bugs", []).drop_columns("steps"), f"{source}/bugs.parquet"
    )
    with pytest.raises(SchemaError, match="bugs.steps is missing"):
        load.load_entity_tables(spark, source, str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()


def test_training_examples_are_appended_once_per_committed_run(
    spark, awkward_dir, tmp_path
):
    def refresh_marts(run_id: str | None = None) -> dict[str, int]:
        report_df = marts.refresh_full_marts(
            spark, awkward_dir, str(tmp_path), SNAPSHOT_DAY, run_id
        )
        return dict(to_sorted_tuples(report_df, "mart", "row_count"))

    initial_counts = refresh_marts()
    with stopping_before_commit():
        refresh_marts()
    assert refresh_marts() == initial_counts | {
        "training_examples": 2 * initial_counts["training_examples"]
    }
    assert (
        refresh_marts("nightly")
        == refresh_marts("nightly")
        == initial_counts
        | {"training_examples": 3 * initial_counts["training_examples"]}
    )


def test_mirror_logs_each_change_exactly_once(spark, tmp_path):
    def run_mirror(dir_name: str, *tasks: tuple) -> tuple:
        rows = [
            dict(zip(("id", "name", "description", "created_at"), task))
            for task in tasks
        ]
        report_df = mirror.mirror_tracker(
            spark,
            write_tables(tmp_path / dir_name, tasks=rows),
            str(tmp_path / "store"),
        )
        return tuple(report_df.filter("table_name = 'tasks'").first())[1:]

    later_time = SNAPSHOT_TIME + timedelta(microseconds=1)
    assert run_mirror(
        "old", (1, "a"), (2, "a"), (3, "a", None), (4, "a", "", SNAPSHOT_TIME), (5,)
    ) == (5, 0, 0, 0, 5)
    new_tasks = (1, "a"), (2, "a", ""), (3, None, "a"), (4, "a", "", later_time), (6,)
    with stopping_before_commit():
        run_mirror("new", *new_tasks)
    assert (run_mirror("new", *new_tasks), run_mirror("new", *new_tasks)) == (
        (1, 3, 1, 1, 5),
        (0, 0, 0, 5, 5),
    )
    change_log_df = (
        Store(spark, str(tmp_path / "store"))
        .read(mirror.CHANGE_LOG)
        .filter("store_version > 1")
    )
    assert to_sorted_tuples(change_log_df, "id", "change") == [
        *((n, "updated") for n in (2, 3, 4)),
        (5, "deleted"),
        (6, "inserted"),
    ]


def test_mirror_reads_stored_tables_only_for_diff(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def spy_read(snapshot: Snapshot, table: str, *partitions):
        tables_read.append(table)
        return original_read(snapshot, table, *partitions)

    tables_read, original_read = [], Snapshot.read
    load.load_entity_tables(spark, awkward_dir, str(tmp_path))
    monkeypatch.setattr(Snapshot, "read", spy_read)
    report_df = mirror.mirror_tracker(spark, awkward_dir, str(tmp_path))
    assert (
        Counter(tables_read) == dict.fromkeys(ENTITY_TABLES, 2)
        and not report_df.inputFiles()
    )


def test_mirror_counts_handle_null_ids_duplicate_ids_and_tables_without_files(
    spark, tmp_path
):
    def run_mirror(source: str) -> tuple:
        report_df = mirror.mirror_tracker(spark, source, str(tmp_path / "store"))
        assert report_df.dtypes[1:] == [
            (name, "bigint")
            for name in (*mirror.CHANGE_TYPES, "unchanged", "row_count")
        ]
        counts = {row.table_name: row[1:] for row in report_df.collect()}
        assert counts["bugs"] == (0, 0, 0, 0, 0)
        return counts["tasks"]

    tasks = [
        {"id": task_id, "name": name}
        for task_id, name in [(None, "a"), (1, "a"), (1, "a"), (2, "a"), (2, None)]
    ]
    source = write_tables(tmp_path / "source", tasks=tasks)
    empty_source = str(tmp_path / "blank")
    Store(spark, empty_source).create_missing(SCHEMAS)
    assert [run_mirror(source), run_mirror(source), run_mirror(empty_source)] == [
        (5, 0, 0, 0, 5),
        (1, 2, 1, 2, 5),
        (0, 0, 5, 0, 0),
    ]


def test_mirror_compares_row_hashes_as_binary(spark):
    before_df, after_df = (
        spark.range(3).selectExpr("id", f"IF(id = {empty_name_id}, '', NULL) AS name")
        for empty_name_id in (0, 1)
    )
    changes_df = mirror.diff_snapshots(before_df, after_df)
    assert "unhex(sha2(" in changes_df._jdf.queryExecution().optimizedPlan().toString()
    assert to_sorted_tuples(changes_df) == [(0, "updated"), (1, "updated")]


def test_audit_findings_match_source_values(spark, awkward, awkward_dir, tmp_path):
    summary_df = audit.audit_quality(spark, awkward_dir, str(tmp_path))
    findings = to_sorted_tuples(Store(spark, str(tmp_path)).read(audit.FINDINGS))
    source_rows = {
        (table, row["id"]): row for table in ENTITY_TABLES for row in awkward[table]
    }
    assert all(
        str(source_rows[table, row_id][column]) == value
        for table, row_id, column, value in findings
    )
    counts_by_column = Counter(f"{table}.{column}" for table, _, column, _ in findings)
    assert (
        counts_by_column
        == Counter(dict(to_sorted_tuples(summary_df, "column_name", "bad_count")))
        and len(counts_by_column) == 14
    )
