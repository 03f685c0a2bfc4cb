"""Queries for the records of the four topics and the job that publishes them."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, from_json, inline, lit

from sprintlake.jobs import publish, rebuild
from sprintlake.operators import feed, rollups
from sprintlake.operators.joins import union_all
from sprintlake.plans import SNAPSHOT_DAY, SNAPSHOT_TIME
from sprintlake.sources.scratch import scratch_folder
from sprintlake.sources.tables import read_table, read_tables
from sprintlake.sources.topics import FolderTopics


def enrich_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each task with its project and assignee names."""
    return feed.enrich_tasks(*read_tables(spark, folder, "tasks", "projects", "users"))


def enrich_bugs(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each bug with its project and assignee names, and normalize its severity."""
    return feed.enrich_bugs(*read_tables(spark, folder, "bugs", "projects", "users"))


def project_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each project with its task and bug counts."""
    return rollups.project_rollup(
        *read_tables(spark, folder, "projects", "tasks", "bugs")
    )


def recent_task_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 most recent tasks as events."""
    return feed.recent_task_events(read_table(spark, folder, "tasks"))


def publish_snapshot(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish all four topics and return each stored message with its main fields parsed from the JSON payload."""
    topics = FolderTopics(spark, scratch_folder(spark, "topics"))
    publish.publish_snapshot(spark, folder, topics, as_of)
    schema = "title string, name string, status string, created_at string, project_name string, assignee_name string"
    parsed_df = topics.read().select(
        "topic", "msg_key", "msg_value", inline(array(from_json("msg_value", schema)))
    )
    return parsed_df.withColumn("title", coalesce("title", "name")).drop("name")


def rebuild_from_topics(
    spark: SparkSession, folder: str, run_date: date = SNAPSHOT_DAY
) -> DataFrame:
    """Rebuild tasks, bugs and projects from their latest messages, and return them with their message counts."""
    records = read_table(spark, folder, "topic_records")
    snapshot = rebuild.rebuild_from_topics(
        records, scratch_folder(spark, "store"), run_date
    )
    rebuilt_df = union_all(
        snapshot.read(table)
        .withColumnRenamed("name", "title")
        .withColumn("topic", lit(table))
        for table in rebuild.REBUILT_TABLES
    )
    text_cols = ("title", "description", "status", "severity")
    foreign_keys = ("project_id", "product_id", "assigned_to")
    selected_df = rebuilt_df.select(
        "topic",
        "id",
        *text_cols,
        *foreign_keys,
        "estimate",
        "consumed",
        "start_date",
        "created_at"
    )
    return snapshot.read(rebuild.MESSAGE_COUNTS).join(selected_df, ["topic", "id"])
