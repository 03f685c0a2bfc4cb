"""Feed ingestion: parse records into typed rows, quarantine malformed ones, and route records by topic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from sprintlake.functions.json_fields import sql_type
from sprintlake.operators.feed import WORK_TOPICS, with_message_fields
from sprintlake.session import run_in_parallel
from sprintlake.sources.schemas import SCHEMAS
from sprintlake.sources.scratch import materialize
from sprintlake.sources.store import Draft
from sprintlake.sources.topics import FolderTopics
from sprintlake.streaming.sinks import RecordTable, for_each_batch, keep_current

TOPIC_COUNT_TABLE = "topic_counts"
_COUNT_SCHEMA = "topic string, message_count bigint, first_sent_at timestamp, last_sent_at timestamp"
# The JSON fields to extract and the type that each is parsed as; see json_fields for the supported types.
LANDED_FIELDS = {
    "id": "bigint",
    "name": "code",
    "status": "code",
    "priority": "code",
    "severity": "code",
    "project_id": "bigint",
    "assigned_to": "bigint",
    "estimate": "double",
    "consumed": "double",
    "created_at": "code",
}


def decoded_table(spark: SparkSession, output: str) -> RecordTable:
    """Return the table of parsed records, with ``LANDED_FIELDS`` in place of the raw JSON."""
    fields_ddl = ", ".join(
        f"{name} {sql_type(field_type)}" for name, field_type in LANDED_FIELDS.items()
    )
    schema = f"topic string, partition_no bigint, offset_no bigint, msg_key string, sent_at timestamp, {fields_ddl}"
    return RecordTable(spark, f"{output}/decoded", schema)


def quarantine_table(spark: SparkSession, output: str) -> RecordTable:
    """Return the table of raw records whose value is not a complete JSON object."""
    return RecordTable(spark, f"{output}/quarantine", SCHEMAS["topic_records"])


def start_decoding(
    records: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append each task and bug record exactly once to either :func:`decoded_table` or :func:`quarantine_table`."""
    spark = records.sparkSession
    decoded_sink = decoded_table(spark, output)
    quarantine_sink = quarantine_table(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("readable")
        staged_df = materialize(
            batch_df.withColumn("msg_value", when(~is_valid, col("msg_value")))
        )
        dfs_by_sink = {
            decoded_sink: staged_df.filter(is_valid),
            quarantine_sink: staged_df.filter(~is_valid),
        }
        run_in_parallel(
            spark, [partial(sink.add, df, batch_id) for sink, df in dfs_by_sink.items()]
        )

    parsed_df = with_message_fields(
        records.filter(col("topic").isin(*WORK_TOPICS)), LANDED_FIELDS
    )
    return for_each_batch(parsed_df, output, "decoding", write_batch, interval)


def routed_topics(spark: SparkSession, output: str) -> FolderTopics:
    """Return the routed task and bug topics, each stored in its own subfolder."""
    return FolderTopics(spark, f"{output}/feeds")


def start_routing(
    records: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Forward task and bug records unchanged to :func:`routed_topics`, maintaining totals in ``TOPIC_COUNT_TABLE``."""
    output_topics = routed_topics(records.sparkSession, output)

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        output_topics.forward(batch_df, str(draft.notes["routing"]))
        increments = batch_df.selectExpr(
            "topic",
            "1L AS message_count",
            "sent_at AS first_sent_at",
            "sent_at AS last_sent_at",
        )
        totals = (
            increments.union(draft.read(TOPIC_COUNT_TABLE))
            .groupBy("topic")
            .agg(
                F.sum("message_count").alias("message_count"),
                F.min("first_sent_at").alias("first_sent_at"),
                F.max("last_sent_at").alias("last_sent_at"),
            )
        )
        draft.replace(TOPIC_COUNT_TABLE, totals)

    work_records = records.filter(col("topic").isin(*WORK_TOPICS))
    return keep_current(
        work_records,
        output,
        "routing",
        {TOPIC_COUNT_TABLE: _COUNT_SCHEMA},
        process_batch,
        interval,
    )
