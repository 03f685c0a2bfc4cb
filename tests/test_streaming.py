"""Test that streaming jobs match batch results regardless of arrival order, micro-batch size and failures."""

import json
import os
import time
from datetime import datetime, timedelta
from functools import partial
from itertools import product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter
from sprintlake.sources.store import Snapshot, Store
from sprintlake.sources.tables import read_table, stream_table
from sprintlake.streaming import (
    live_health,
    task_changes,
    transitions,
    triage,
)
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    frame,
    stopping_before_commit,
    to_sorted_tuples,
)

NOON = datetime(2025, 6, 30, 12)


class FileStreamSource:
    """File-based streaming source for tests, with one Parquet file per micro-batch and an output directory."""

    def __init__(self, spark, base_dir: Path, table: str = "topic_records"):
        self.spark = spark
        self.table = table
        self.files = base_dir / f"{table}.parquet"
        self.files.mkdir()
        self.output = str(base_dir / "output")

    def deliver(self, *batches: list[dict]) -> None:
        for rows in batches:
            pq.write_table(
                to_arrow_table(self.table, rows),
                self.files / f"{len(list(self.files.iterdir()))}.parquet",
            )

    def stream(self):
        return stream_table(
            self.spark, str(self.files.parent), self.table, maxFilesPerTrigger=1
        )

    def run(self, start, *batches: list[dict]) -> None:
        self.deliver(*batches)
        start(self.stream(), self.output).awaitTermination()

    def run_and_lose_the_acknowledgement(self, start) -> None:
        """Write one micro-batch to the sink, then fail before Spark commits it to the checkpoint."""
        original_foreach_batch = DataStreamWriter.foreachBatch

        def failing_foreach_batch(writer, process_batch):
            def process_batch_then_fail(batch_df, batch_id):
                process_batch(batch_df, batch_id)
                raise ConnectionError("stopped after storing")

            return original_foreach_batch(writer, process_batch_then_fail)

        with pytest.MonkeyPatch.context() as patcher, pytest.raises(
            StreamingQueryException, match="after storing"
        ):
            patcher.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            self.run(start)

    def run_with_interruptions(self, start, rows: list[dict]) -> None:
        self.run(start, rows[0::4])
        with stopping_before_commit(StreamingQueryException):
            self.run(start, rows[1::4])
        self.run_and_lose_the_acknowledgement(start)
        self.run(start, rows[2::4], [], rows[3::4])

    def stored_rows_moved(self, start, rows: list[dict]) -> tuple[int, int]:
        """Run one micro-batch and return the row counts of the store locations it reads and writes."""

        def list_all_locations() -> set[str]:
            snapshot = self.store.snapshot()
            return {
                location
                for table in snapshot.tables
                for location in snapshot.locations(table)
            }

        def spy_locations(*args) -> list[str]:
            read_paths.update(locations := original_locations(*args))
            return locations

        paths_before = list_all_locations()
        read_paths = set()
        original_locations = Snapshot.locations
        with pytest.MonkeyPatch.context() as patcher:
            patcher.setattr(Snapshot, "locations", spy_locations)
            self.run(start, rows)
        return tuple(
            sum(pq.read_table(path).num_rows for path in paths)
            for paths in (read_paths, list_all_locations() - paths_before)
        )

    @property
    def store(self) -> Store:
        return Store(self.spark, self.output)


def make_message(
    offset: int, minutes: float, topic: str = "tasks", **fields: object
) -> dict:
    sent_at = NOON + timedelta(minutes=minutes)
    return {
        "topic": topic,
        "partition_no": 0,
        "offset_no": offset,
        "msg_value": json.dumps(fields),
        "sent_at": sent_at,
    }


def parse_json_object(record: dict) -> dict | None:
    try:
        value = json.loads(record["msg_value"])
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture
def feed(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path)


@pytest.fixture
def work_records(awkward) -> list[dict]:
    return [
        record
        for record in awkward["topic_records"]
        if record["topic"] in ("tasks", "bugs")
    ]


def test_triage_without_model_scores_each_record_exactly_once_with_keyword_rules(
    spark, feed, tmp_path, work_records
):
    feed.run_with_interruptions(
        partial(triage.start_bug_triage, models=str(tmp_path / "no-models")),
        work_records,
    )
    titles_by_offset = {
        record["offset_no"]: (
            title
            if isinstance(title := parse_json_object(record).get("title"), str)
            else None
        )
        for record in work_records
        if record["topic"] == "bugs" and parse_json_object(record) is not None
    }
    expected = [
        (offset, title, "keyword_rules" if title else "default")
        for offset, title in titles_by_offset.items()
    ]
    assert_same_rows(
        triage.triage_table(spark, feed.output)
        .read()
        .select("offset_no", "title", "method"),
        expected,
    )


def test_task_changes_batch_does_not_read_or_rewrite_stored_tasks(
    spark, tmp_path, awkward, awkward_dir
):
    feed = FileStreamSource(spark, tmp_path, "change_requests")
    start = partial(
        task_changes.start_task_changes, tasks=read_table(spark, awkward_dir, "tasks")
    )
    feed.run(start)
    request = {
        "seq": 1,
        "entity": "task",
        "op": "update",
        "changed_at": NOON,
        "body": '{"status": "paused"}',
    }
    assert feed.stored_rows_moved(
        start, [request | {"item_id": task["id"]} for task in awkward["tasks"][:3]]
    ) == (0, 3)


@pytest.mark.parametrize(
    "start",
    [
        transitions.start_status_transitions,
        partial(live_health.start_live_health, ids_per_partition=2),
    ],
)
def test_batch_io_is_independent_of_store_size(spark, tmp_path_factory, start):
    def measure_batch_io(days: int) -> tuple[int, int]:
        feed = FileStreamSource(spark, tmp_path_factory.mktemp("feed"))
        event_times = enumerate(product(range(days), (0, 10, 20)))
        feed.run(
            start,
            [
                make_message(
                    n, minute - 1440 * day, id=day, project_id=day, status="todo"
                )
                for n, (day, minute) in event_times
            ],
        )
        late_message = make_message(900, 5, id=0, project_id=0, status="done")
        in_order_message = make_message(901, 30, id=1, status="done")
        return feed.stored_rows_moved(start, [late_message, in_order_message])

    assert measure_batch_io(days=2) == measure_batch_io(days=20)


def test_late_message_corrects_adjacent_transitions(feed):
    def read_transition_counts() -> list[tuple]:
        return [
            (hour_start.hour, *rest)
            for hour_start, *rest in to_sorted_tuples(
                feed.store.read(transitions.TRANSITION_TABLE)
            )
        ]

    start = transitions.start_status_transitions
    feed.run(
        start,
        [
            make_message(1, -5000, id=1, status="todo"),
            make_message(2, 130, id=1, status="done"),
        ],
    )
    assert read_transition_counts() == [(14, "todo", "done", 1)]
    feed.run(start, [make_message(3, 70, id=1, status="doing")])
    assert read_transition_counts() == [
        (13, "todo", "doing", 1),
        (14, "doing", "done", 1),
    ]
    feed.run(
        start,
        [make_message(4, 190, id=1, status="closed")],
        [make_message(5, 140, id=1, status="done")],
    )
    assert read_transition_counts() == [
        (13, "todo", "doing", 1),
        (14, "doing", "done", 1),
        (15, "done", "closed", 1),
    ]


def test_transitions_keep_bounded_state_without_pandas_udfs(feed):
    def run_batch(offsets: range):
        feed.deliver(
            [
                make_message(n, n / 100, id=1, status=("todo", "done")[n % 2])
                for n in offsets
            ]
        )
        query = transitions.start_status_transitions(feed.stream(), feed.output)
        query.awaitTermination()
        return query

    queries = run_batch(range(100)), run_batch(range(100, 5000))
    plan = queries[1]._jsq.explainInternal(False)
    assert "StateStoreSave" in plan and "Pandas" not in plan
    small_batch_bytes, large_batch_bytes = (
        query.lastProgress.stateOperators[0].customMetrics["rocksdbTotalBytesWritten"]
        for query in queries
    )
    assert 0 < large_batch_bytes <= small_batch_bytes
    transition_counts = to_sorted_tuples(feed.store.read(transitions.TRANSITION_TABLE))
    assert transition_counts == [
        (NOON, "done", "todo", 2499),
        (NOON, "todo", "done", 2500),
    ]


def test_slightly_late_message_does_not_read_stored_history(feed):
    start = transitions.start_status_transitions
    feed.run(start, [make_message(n, 10 * n, id=1, status="todo") for n in range(40)])
    late_message = make_message(40, 375, id=1, status="done")
    in_order_message = make_message(41, 5000, id=1, status="done")
    assert feed.stored_rows_moved(start, [late_message, in_order_message]) == (0, 5)


def test_late_message_does_not_revert_project_reassignment(feed):
    for offset, (minutes, project_id) in enumerate([(0, 10), (9, 20), (5, 10)]):
        feed.run(
            live_health.start_live_health,
            [make_message(offset, minutes, id=1, project_id=project_id)],
        )
    assert to_sorted_tuples(
        feed.store.read(live_health.HEALTH_TABLE), "project_id", "task_total"
    ) == [(20, 1)]


def test_item_state_is_bucketed_with_bucket_count_fixed_by_first_run(feed):
    items = list(enumerate(product(("tasks", "bugs"), range(100))))
    feed.deliver(
        [
            make_message(n, 0, topic, id=item_id, project_id=1)
            for n, (topic, item_id) in items
        ]
    )
    query = live_health.start_live_health(feed.stream(), feed.output, item_buckets=4)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 4
    reassignments = [
        make_message(200 + n, 1 if n < 130 else -1, topic, id=item_id, project_id=2)
        for n, (topic, item_id) in items
    ]
    feed.run(partial(live_health.start_live_health, item_buckets=9), reassignments)
    counts = to_sorted_tuples(
        feed.store.read(live_health.HEALTH_TABLE),
        "project_id",
        "task_total",
        "bug_total",
    )
    assert counts == [(1, 0, 70), (2, 100, 30)]


def test_health_table_is_evenly_partitioned_with_sparse_project_ids(feed):
    start = partial(live_health.start_live_health, ids_per_partition=10)
    project_ids = [n << 40 for n in range(-20, 20)]
    messages = [
        make_message(n, 0, id=n, project_id=project_id)
        for n, project_id in enumerate(project_ids)
    ]
    feed.run(start, messages[::2], messages[1::2])
    snapshot = feed.store.snapshot()
    assert [
        pq.read_table(path).num_rows
        for path in snapshot.locations(live_health.HEALTH_TABLE)
    ] == [10] * 4
    assert to_sorted_tuples(
        snapshot.read(live_health.HEALTH_TABLE), "project_id", "task_total"
    ) == [(n, 1) for n in project_ids]
