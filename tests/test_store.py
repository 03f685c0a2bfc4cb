from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from sprintlake.sources.append_table import AppendTable
from sprintlake.sources.files import Folder
from sprintlake.sources.store import Store
from tests.support import to_sorted_tuples


def ids(df) -> list[int]:
    return [row_id for row_id, in to_sorted_tuples(df, "id")]


def put(store: Store, df) -> None:
    with store.commit() as txn:
        txn.replace("numbers", df)


def test_interrupted_commit_leaves_store_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    put(store, spark.range(2))
    with pytest.raises(KeyboardInterrupt), store.commit() as txn:
        txn.replace_all({"numbers": spark.range(5), "more": spark.range(1)})
        txn.notes["progress"] = 1
        assert ids(txn.read("numbers")) == [0, 1, 2, 3, 4] and ids(
            store.read("numbers")
        ) == [0, 1]
        raise KeyboardInterrupt
    snapshot = Store(spark, str(tmp_path)).snapshot()
    assert (
        ids(snapshot.read("numbers")) == [0, 1]
        and not snapshot.has("more")
        and not snapshot.notes
    )


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    put(store, spark.range(3))
    original_df = store.read("numbers")
    put(store, original_df.selectExpr("id * 10 AS id"))
    assert ids(original_df) == [0, 1, 2] and ids(store.read("numbers")) == [0, 10, 20]


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    with pytest.raises(FileExistsError), Store(
        spark, str(tmp_path)
    ).commit() as stale_txn:
        stale_txn.replace("numbers", spark.range(1))
        put(Store(spark, str(tmp_path)), spark.range(2))
    assert ids(Store(spark, str(tmp_path)).read("numbers")) == [0, 1]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(LookupError, match="no table numbers"):
        Store(spark, str(tmp_path)).read("numbers")


def test_merge_rewrites_only_affected_partitions_and_can_empty_one(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    partition_expr = col("id") % 3
    with store.commit() as txn:
        txn.replace("numbers", spark.range(6), partition_expr)
    snapshot_before = store.snapshot()
    with store.commit() as txn:
        deletes_df = spark.range(5).filter("id IN (0, 1, 3)")
        txn.merge(
            "numbers",
            deletes_df,
            partition_expr,
            lambda target_df, source_df: target_df.join(source_df, "id", "left_anti"),
        )
    assert ids(store.read("numbers")) == [2, 4, 5]
    unchanged_paths = set(snapshot_before.locations("numbers")) & set(
        store.snapshot().locations("numbers")
    )
    assert list(unchanged_paths) == snapshot_before.locations("numbers", ["2"])


def test_append_keeps_directory_count_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("sprintlake.sources.store._MOST_FOLDERS", 3)
    store = Store(spark, str(tmp_path))
    for row_id in range(8):
        with store.commit() as txn:
            txn.append("numbers", spark.range(row_id, row_id + 1), lit("one"))
        assert len(store.snapshot().locations("numbers")) <= 3
    assert ids(store.read("numbers")) == list(range(8))


def test_cleanup_deletes_only_superseded_directories_from_current_run(spark, tmp_path):
    (tmp_path / "keep-me").mkdir()
    put(Store(spark, str(tmp_path)), spark.range(1))
    (previous_run_dir,) = tmp_path.glob("numbers-*")
    store = Store(spark, str(tmp_path), keep_seconds=0)
    for row_count in (2, 3, 4):
        put(store, spark.range(row_count))
    assert (
        len(list(tmp_path.glob("numbers-*"))) == 2 and (tmp_path / "keep-me").exists()
    )
    assert list(map(Path, store.unused_folders())) == [previous_run_dir]
    assert ids(store.read("numbers")) == [0, 1, 2, 3]


def test_append_retry_after_partial_failure_is_idempotent(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path), "id bigint", "parity")
    df = spark.range(4).selectExpr("id", "IF(id % 2 = 0, 'even', 'odd') AS parity")
    original_move = Folder.move

    def fail_on_odd_partition(folder, name, target):
        if "odd" in target:
            raise OSError("disk gone")
        original_move(folder, name, target)

    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(Folder, "move", fail_on_odd_partition)
        table.append(df, "first")
    assert ids(table.read()) == [0, 2]
    table.append(df, "first")
    table.append(df, "first")
    assert ids(table.read()) == ids(spark.read.parquet(str(tmp_path))) == [0, 1, 2, 3]
    table.append(df, "second")
    assert ids(table.read(["odd", "missing"])) == [1, 1, 3, 3]
    assert not list(tmp_path.glob("_staging*"))
