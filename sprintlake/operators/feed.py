"""Encode tracker rows as feed messages and parse messages back into typed columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, format_string, lit, struct, to_json

from sprintlake.functions import json_fields
from sprintlake.operators.distributions import normalize_severity
from sprintlake.operators.joins import with_lookups
from sprintlake.operators.ordering import top_rows

WORK_TOPICS = ("tasks", "bugs")
# Sort key that orders the messages for a work item chronologically.
MESSAGE_ORDER = ("sent_at", "partition_no", "offset_no")
# The type that consumers parse each message field as; see json_fields for the supported types.
MESSAGE_FIELDS = {
    "id": "bigint",
    "project_id": "bigint",
    "title": "string",
    "status": "string",
    "priority": "code",
    "severity": "code",
    "start_date": "string",
}
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}


def _with_display_names(
    work_items: DataFrame, projects: DataFrame, users: DataFrame
) -> DataFrame:
    name_lookups = {
        "project_id": projects.selectExpr("id AS project_id", "name AS project_name"),
        "assigned_to": users.selectExpr(
            "id AS assigned_to", "realname AS assignee_name"
        ),
    }
    return with_lookups(work_items, name_lookups)


def enrich_tasks(tasks: DataFrame, projects: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``project_name`` and ``assignee_name`` to ``tasks``; each is null if its lookup has no match."""
    return _with_display_names(tasks, projects, users)


def enrich_bugs(bugs: DataFrame, projects: DataFrame, users: DataFrame) -> DataFrame:
    """Add project and assignee names to ``bugs`` and normalize severity, mapping unrecognized values to normal."""
    return normalize_severity(
        _with_display_names(bugs, projects, users), unknown="normal"
    )


def recent_task_events(tasks: DataFrame, limit: int = 50) -> DataFrame:
    """Return the ``limit`` most recently created tasks as events."""
    return top_rows(tasks, [desc("created_at"), desc("id")], limit).select(
        col("id").alias("entity_id"),
        "position",
        lit("task").alias("event_type"),
        format_string("Task #%d: %s", "id", "name").alias("title"),
        "status",
        "created_at",
    )


def encode_records(
    rows: DataFrame,
    topic: str,
    sent_at: Column,
    id_column: str = "id",
    key_prefix: str = "",
) -> DataFrame:
    """Serialize each row as a message keyed by its id, with all columns (including nulls) as a JSON object."""
    return rows.select(
        lit(topic).alias("topic"),
        col(id_column).alias("entity_id"),
        concat(lit(key_prefix), id_column).alias("msg_key"),
        to_json(struct(*rows.columns), _JSON_OPTIONS).alias("msg_value"),
        sent_at.alias("sent_at"),
    )


def with_message_fields(
    records: DataFrame, field_types: Mapping[str, str]
) -> DataFrame:
    """Add one column per entry in ``field_types``, plus ``readable``: whether the message value is a JSON object.

    A missing or mistyped field is null and does not affect the others. Supports batch and streaming DataFrames.
    """
    field_exprs = [
        f"{json_fields.get_value(name, field_type)} AS `{name}`"
        for name, field_type in field_types.items()
    ]
    parsed = json_fields.with_json_object(records, "msg_value", field_types)
    return parsed.selectExpr(
        *records.columns, f"{json_fields.IS_OBJECT} AS readable", *field_exprs
    )


def read_messages(
    records: DataFrame, topics: tuple[str, ...], *fields: str
) -> DataFrame:
    """Parse the given ``MESSAGE_FIELDS`` from the records in ``topics``, dropping malformed records and raw JSON."""
    topic_records = records.filter(col("topic").isin(*topics))
    decoded = with_message_fields(
        topic_records, {name: MESSAGE_FIELDS[name] for name in fields}
    )
    return decoded.filter("readable").drop("msg_key", "msg_value", "readable")


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each ``topic`` and ``id``.

    Uses an aggregate instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    payload_columns = messages.drop("topic", "id", *MESSAGE_ORDER).columns
    return (
        messages.filter(col("id").isNotNull())
        .groupBy("topic", "id")
        .agg(F.max(struct(*MESSAGE_ORDER, *payload_columns)).alias("latest"))
        .select("topic", "id", "latest.*")
    )
