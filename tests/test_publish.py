"""Test publishing to topics and incremental sync across restarts."""

import json
from datetime import date, datetime

import pytest

from sprintlake.jobs import publish
from sprintlake.plans import SNAPSHOT_TIME
from sprintlake.plans.feed import queries
from sprintlake.sources.store import Store
from sprintlake.sources.topics import RECORD_KEY_COLUMNS, FolderTopics
from tests.support import to_sorted_tuples, write_tables

FEED_QUERIES = {
    "tasks": "enrich_tasks",
    "bugs": "enrich_bugs",
    "projects": "project_rollup",
    "events": "recent_task_events",
}


def to_json_value(value: object) -> object:
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S}"
    return value.isoformat() if isinstance(value, date) else value


def write_tracker_tables(output_dir, task_ids, bug_ids=()) -> str:
    tasks = [
        {"id": task_id, "name": "t", "project_id": 1, "created_at": SNAPSHOT_TIME}
        for task_id in task_ids
    ]
    bugs = [{"id": bug_id, "title": "b"} for bug_id in bug_ids]
    return write_tables(
        output_dir, projects=[{"id": 1, "name": "Relay"}], tasks=tasks, bugs=bugs
    )


def keys(topics: FolderTopics, topic: str) -> list[int]:
    return sorted(
        int(key)
        for name, key in to_sorted_tuples(topics.read(), "topic", "msg_key")
        if name == topic
    )


def test_snapshot_reports_counts_and_is_idempotent_per_delivery_id(spark, tmp_path):
    source = write_tracker_tables(tmp_path / "source", [1, 2, 3])
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    for delivery_id in ("monday", "monday", None):
        report = publish.publish_snapshot(spark, source, topics, delivery=delivery_id)
        assert report == {"tasks": 3, "bugs": 0, "projects": 1, "events": 3, "total": 7}
    record_keys = to_sorted_tuples(topics.read(), *RECORD_KEY_COLUMNS)
    assert len(record_keys) == len(set(record_keys)) == 14


def test_empty_tracker_publishes_nothing(spark, tmp_path):
    assert (
        publish.publish_snapshot(
            spark, write_tables(tmp_path / "source"), str(tmp_path / "topics")
        )["total"]
        == 0
    )


def test_sync_sends_full_load_then_only_new_ids(spark, tmp_path):
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    store_dir = str(tmp_path / "store")
    initial_source = write_tracker_tables(tmp_path / "early", [-4, 0])
    updated_source = write_tracker_tables(
        tmp_path / "late", [-4, 0, 2**40], bug_ids=[-1]
    )
    reports = [
        publish.sync_round(spark, source, topics, store_dir)
        for source in (initial_source, updated_source, updated_source)
    ]
    assert [report["marks"] for report in reports] == [
        {"tasks": 0},
        *[{"tasks": 2**40, "bugs": -1}] * 2,
    ]
    assert [(report["round"], report["sent"]["total"]) for report in reports] == [
        (1, 3),
        (2, 3),
        (3, 1),
    ]
    assert [keys(topics, topic) for topic in ("tasks", "bugs", "projects")] == [
        [-4, 0, 2**40],
        [-1],
        [1, 1, 1],
    ]


@pytest.mark.parametrize("delivered", [False, True])
def test_sync_delivers_exactly_once_after_failure_before_or_after_send(
    spark, tmp_path, delivered
):
    class FailingTopics(FolderTopics):
        def send(self, messages, delivery):
            if delivered:
                super().send(messages, delivery)
            raise ConnectionError("stopped")

    topics_dir = str(tmp_path / "topics")
    store_dir = str(tmp_path / "store")
    with pytest.raises(ConnectionError):
        publish.sync_round(
            spark,
            write_tracker_tables(tmp_path / "early", [1, 2]),
            FailingTopics(spark, topics_dir),
            store_dir,
        )
    assert Store(spark, store_dir).snapshot().notes["sync"]["marks"] == {}

    updated_source = write_tracker_tables(tmp_path / "late", [1, 2, 3])
    high_water_marks = [
        publish.sync_round(spark, updated_source, topics_dir, store_dir)["marks"]
        for _ in range(2)
    ]
    assert high_water_marks == [{"tasks": 2}, {"tasks": 3}]
    assert keys(FolderTopics(spark, topics_dir), "tasks") == [1, 2, 3]


def test_sync_resends_rows_when_high_water_marks_are_lost(spark, tmp_path):
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    publish.sync_round(
        spark,
        write_tracker_tables(tmp_path / "early", [1]),
        topics,
        str(tmp_path / "old-store"),
    )
    publish.sync_round(
        spark,
        write_tracker_tables(tmp_path / "late", [1, 2]),
        topics,
        str(tmp_path / "new-store"),
    )
    assert keys(topics, "tasks") == [1, 1, 2]


def test_end_to_end_sync_counts_each_row_once_across_runs(spark, tmp_path):
    topics_dir = str(tmp_path / "topics")
    store_dir = str(tmp_path / "store")
    initial_source = write_tracker_tables(tmp_path / "early", [1, 2], [1])
    updated_source = write_tracker_tables(tmp_path / "late", [1, 2, 3], [1])
    for source, task_count in (
        (initial_source, 2),
        (initial_source, 2),
        (updated_source, 3),
    ):
        counters = publish.sync_to_counters(
            spark, source, topics_dir, store_dir, SNAPSHOT_TIME
        )
        counts = to_sorted_tuples(
            counters, "topic", "hour", "project_id", "total_count"
        )
        assert counts == [
            ("bugs", SNAPSHOT_TIME, 0, 1),
            ("tasks", SNAPSHOT_TIME, 1, task_count),
        ]
        assert FolderTopics(spark, topics_dir).read().count() == task_count + 1
