"""Job that rebuilds the task, bug and project tables and their marts by replaying the topics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct

from sprintlake.operators import distributions, health, trends
from sprintlake.operators.feed import MESSAGE_ORDER, with_message_fields
from sprintlake.sources.schemas import column_types
from sprintlake.sources.scratch import materialize, scratch_scope
from sprintlake.sources.store import Snapshot, Store

REBUILT_TABLES = ("projects", "tasks", "bugs")
MESSAGE_COUNTS = "rebuilt_from"


def get_latest_states(records: DataFrame) -> DataFrame:
    """Return the distinct record count and the latest timestamp and payload for each ``topic`` and ``id``."""
    subscribed = records.filter(col("topic").isin(*REBUILT_TABLES))
    keyed_records = with_message_fields(subscribed, {"id": "bigint"}).dropna(
        subset="id"
    )
    grouped = keyed_records.groupBy("topic", "id").agg(
        count_distinct("partition_no", "offset_no").alias("message_count"),
        F.max(struct(*MESSAGE_ORDER, "msg_value")).alias("latest"),
    )
    return grouped.selectExpr(
        "topic",
        "id",
        "message_count",
        "latest.sent_at AS last_sent_at",
        "latest.msg_value",
    )


def _parse_table_rows(states: DataFrame, table: str) -> DataFrame:
    fields = {
        name: "code" if data_type == "string" else data_type
        for name, data_type in column_types(table).items()
    }
    return with_message_fields(
        states.filter(col("topic") == table).select("msg_value"), fields
    ).select(*fields)


@scratch_scope()
def rebuild_from_topics(records: DataFrame, store: str, run_date: date) -> Snapshot:
    """Overwrite ``REBUILT_TABLES`` and three marts in the store, using the latest message for each entity.

    Malformed messages and those without an id are skipped. Fields that are missing or of the wrong type are null.
    ``MESSAGE_COUNTS`` records the number of messages per row. Only the latest message is fully parsed.
    """
    states = materialize(get_latest_states(records).sortWithinPartitions("topic"))
    with Store(records.sparkSession, store).commit() as draft:
        tables = {table: _parse_table_rows(states, table) for table in REBUILT_TABLES}
        draft.replace_all(tables | {MESSAGE_COUNTS: states.drop("msg_value")})
        projects, tasks, bugs = map(draft.read, REBUILT_TABLES)
        draft.replace_all(
            {
                "project_health": health.project_health(
                    projects, tasks, bugs, run_date
                ),
                "bug_severity_stats": distributions.bug_severity_stats(bugs),
                "weekly_trends": trends.weekly_trends(tasks, bugs),
            }
        )
    return draft
