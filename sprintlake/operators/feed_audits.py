"""Data quality audits for the message feed: late records and drift from the tracker tables."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from sprintlake.functions.times import SECOND, micros_between
from sprintlake.operators.feed import WORK_TOPICS, get_latest_messages, read_messages
from sprintlake.operators.joins import union_all
from sprintlake.operators.ordering import with_preceding_max


def late_record_audit(
    records: DataFrame, lateness: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return the records that a watermark delay of ``lateness`` would drop.

    A record is late when an earlier offset in its partition was sent more than ``lateness`` after it.
    Topic partitions are few and very large, so the running maximum is computed over smaller range partitions.
    """
    deduped = records.select("topic", "partition_no", "offset_no", "sent_at").distinct()
    with_max = with_preceding_max(
        deduped,
        "newest_before",
        "sent_at",
        ["offset_no"],
        within=["topic", "partition_no"],
    )
    with_delay = with_max.withColumn(
        "late_seconds", micros_between("sent_at", "newest_before") / SECOND
    )
    return with_delay.filter(col("late_seconds") > lateness.total_seconds())


def feed_drift(records: DataFrame, tasks: DataFrame, bugs: DataFrame) -> DataFrame:
    """Compare the latest message for each task and bug with the tracker and label it current, stale or deleted.

    The sync only publishes inserts, so later updates and deletes appear as drift.
    """
    tracker_rows = union_all(
        df.select(
            lit(topic).alias("topic"),
            "id",
            col("status").alias("table_status"),
            lit(True).alias("kept"),
        )
        for topic, df in zip(WORK_TOPICS, (tasks, bugs))
    )
    drift = (
        when(col("kept").isNull(), "deleted")
        .when(col("status").eqNullSafe(col("table_status")), "current")
        .otherwise("stale")
    )
    latest_messages = get_latest_messages(
        read_messages(records, WORK_TOPICS, "id", "status")
    )
    return latest_messages.join(tracker_rows, ["topic", "id"], "left").select(
        "topic",
        "id",
        col("sent_at").alias("last_sent_at"),
        col("status").alias("feed_status"),
        "table_status",
        drift.alias("drift"),
    )
