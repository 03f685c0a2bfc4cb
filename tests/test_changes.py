"""Tests for the change job, checked against a sequential reference replay of the change log."""

import json
import re
from datetime import date, datetime

import pytest

from sprintlake.changes.entities import ENTITIES, OPERATIONS, EntitySpec
from sprintlake.jobs import changes
from sprintlake.jobs.load import load_entity_tables
from sprintlake.sources.store import Store
from sprintlake.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    frame,
    stopping_before_commit,
    to_sorted_tuples,
    write_tables,
)


def coerce_value(value: object, dtype: str) -> object:
    if value is None:
        return None
    if (
        dtype == "date"
        and type(value) is str
        and re.fullmatch(r"\d{4}-\d\d-\d\d", value)
    ):
        return date.fromisoformat(value)
    if type(value) in {
        "string": (str,),
        "bigint": (int,),
        "int": (int,),
        "double": (int, float),
    }.get(dtype, ()):
        return float(value) if dtype == "double" else value
    raise ValueError(f"{value!r} is no {dtype}")


def parse_request_values(entity: EntitySpec, request: dict) -> dict | None:
    """Return the column values set by a create or update request, or None if the request is invalid."""
    try:
        body = json.loads(request["body"])
        supplied_fields = body.keys() & entity.body_fields(request["op"])
        values = {
            name: coerce_value(body[name], entity.types[name])
            for name in supplied_fields
        }
    except (TypeError, ValueError, AttributeError):
        return None
    if request["op"] == "create":
        values = (
            dict.fromkeys(entity.required)
            | values
            | {name: request[name] for name in entity.from_request}
        )
    return (
        None
        if any(values.get(name, "kept") is None for name in entity.required)
        else values
    )


class ReferenceReplay:
    def __init__(self, source_tables: dict[str, list[dict]]):
        self.rows = {
            name: {row["id"]: dict(row) for row in source_tables[e.table]}
            for name, e in ENTITIES.items()
        }
        self.original_ids = {name: set(rows) for name, rows in self.rows.items()}
        self.last_id = {name: max(rows, default=0) for name, rows in self.rows.items()}
        requests_by_seq = {
            request["seq"]: request for request in source_tables["change_requests"]
        }
        self.outcomes = {
            seq: self.apply(requests_by_seq[seq]) for seq in sorted(requests_by_seq)
        }

    def apply(self, request: dict) -> str:
        entity = ENTITIES.get(request["entity"])
        op = request["op"]
        if entity is None or op not in OPERATIONS or not entity.supports(op):
            return "unsupported"
        rows = self.rows[entity.name]
        target_id = request[entity.target]
        if op != "create" and (
            target_id not in rows or target_id not in self.original_ids[entity.name]
        ):
            return "not_found"
        if op == "delete":
            del rows[target_id]
            return "applied"
        values = parse_request_values(entity, request)
        if values is None:
            return "invalid"
        if op == "create":
            return self.create(entity, request, values)
        rows[target_id] |= values | {"updated_at": request["changed_at"]}
        for timestamp_col, status in entity.stamps.items():
            if (
                values.get("status") == status
                and rows[target_id][timestamp_col] is None
            ):
                rows[target_id][timestamp_col] = request["changed_at"]
        return "applied"

    def create(self, entity: EntitySpec, request: dict, values: dict) -> str:
        rows = self.rows[entity.name]
        if entity.unique and any(
            row[entity.unique] == values[entity.unique] for row in rows.values()
        ):
            return "duplicate"
        self.last_id[entity.name] += 1
        new_id = self.last_id[entity.name]
        changed_at = request["changed_at"]
        non_null_values = {
            name: value for name, value in values.items() if value is not None
        }
        system_fields = {
            "id": new_id,
            "created_by": request["user_id"],
            "created_at": changed_at,
            "updated_at": changed_at,
        }
        rows[new_id] = {**entity.defaults, **non_null_values, **system_fields}
        return "applied"


def assert_matches_replay(snapshot, replay: ReferenceReplay) -> None:
    assert (
        dict(to_sorted_tuples(snapshot.read(changes.OUTCOMES), "seq", "outcome"))
        == replay.outcomes
    )
    for name, entity in ENTITIES.items():
        expected = [
            [row.get(column) for column in entity.types]
            for row in replay.rows[name].values()
        ]
        assert snapshot.read(entity.table).dtypes == list(entity.types.items())
        assert_same_rows(snapshot.read(entity.table), expected)
    rejected = to_sorted_tuples(
        snapshot.read(changes.REJECTED_REQUESTS), "seq", "reason"
    )
    assert [seq for seq, _ in rejected] == [
        seq for seq, outcome in replay.outcomes.items() if outcome != "applied"
    ]
    assert all(reason for _, reason in rejected)


def test_batch_apply_matches_sequential_replay(
    spark, awkward, awkward_dir, tmp_path, as_if_large
):
    replay = ReferenceReplay(awkward)
    requests_df = read_table(spark, awkward_dir, "change_requests")
    assert set(replay.outcomes.values()) == {
        "applied",
        "unsupported",
        "not_found",
        "invalid",
        "duplicate",
    }
    for _ in range(2):
        assert_matches_replay(
            changes.apply_change_log(spark, awkward_dir, requests_df, str(tmp_path)),
            replay,
        )


def test_in_place_apply_is_atomic_and_idempotent(spark, awkward, awkward_dir, tmp_path):
    store = str(tmp_path)
    requests_path = f"{awkward_dir}/change_requests.parquet"
    load_entity_tables(spark, awkward_dir, store)
    with stopping_before_commit():
        changes.apply_change_log(spark, store, requests_path, store)
    assert_same_rows(
        Store(spark, store).read("tasks"), read_table(spark, awkward_dir, "tasks")
    )
    for _ in range(2):
        assert_matches_replay(
            changes.apply_change_log(spark, store, requests_path, store),
            ReferenceReplay(awkward),
        )


def make_task_request(
    seq: int, op: str, item_id: int | None = None, **body: object
) -> dict:
    request = {
        "seq": seq,
        "entity": "task",
        "op": op,
        "item_id": item_id,
        "project_id": 1,
        "user_id": 9,
    }
    return request | {"changed_at": datetime(2025, 7, seq), "body": json.dumps(body)}


def test_rejected_requests_include_reason(spark, tmp_path):
    source = write_tables(
        tmp_path / "source", tasks=[{"id": 1, "name": "Draft", "project_id": 1}]
    )
    change_log = [
        make_task_request(1, "update", 1, name=None),
        make_task_request(2, "update", 1, consumed="n/a"),
        make_task_request(3, "create", name="Ship", deadline="2025-02-30"),
        make_task_request(4, "update", 1) | {"body": "[]"},
        make_task_request(5, "delete", 1),
        make_task_request(6, "delete", 1),
        make_task_request(7, "delete", 2),
        make_task_request(8, "archive", 1),
    ]
    requests_df = frame(spark, "change_requests", change_log)
    snapshot = changes.apply_change_log(
        spark, source, requests_df, str(tmp_path / "store"), ["task"]
    )
    assert to_sorted_tuples(
        snapshot.read(changes.REJECTED_REQUESTS), "seq", "reason"
    ) == [
        (1, "name is required"),
        (2, "consumed is not of type double"),
        (3, "deadline is not of type date"),
        (4, "body is not a JSON object"),
        (6, "already deleted"),
        (7, "unknown id"),
        (8, "unsupported operation"),
    ]


def test_applies_log_incrementally_without_reusing_deleted_ids(spark, tmp_path):
    store = str(tmp_path / "store")
    load_entity_tables(spark, write_tables(tmp_path / "source"), store)
    change_log = [
        make_task_request(1, "create", name="First"),
        make_task_request(2, "create", name="Second"),
        make_task_request(3, "update", 1, status="done"),
        make_task_request(4, "delete", 2),
        make_task_request(5, "create", name="Third"),
    ]
    for num_requests in (2, 4, 5):
        snapshot = changes.apply_change_log(
            spark,
            store,
            frame(spark, "change_requests", change_log[:num_requests]),
            store,
            ["task"],
        )
    assert to_sorted_tuples(
        snapshot.read("tasks"), "id", "name", "status", "finished_date"
    ) == [
        (1, "First", "done", datetime(2025, 7, 3)),
        (3, "Third", "todo", None),
    ]
    assert to_sorted_tuples(snapshot.read(changes.CREATED)) == [
        (1, "task", 1),
        (2, "task", 2),
        (5, "task", 3),
    ]


@pytest.mark.parametrize(
    "entities, operations", [(["epic"], None), (["user"], ["delete"])]
)
def test_unsupported_entity_or_operation_raises(
    spark, awkward_dir, tmp_path, entities, operations
):
    requests_df = frame(spark, "change_requests")
    with pytest.raises(ValueError):
        changes.apply_change_log(
            spark, awkward_dir, requests_df, str(tmp_path), entities, operations
        )
