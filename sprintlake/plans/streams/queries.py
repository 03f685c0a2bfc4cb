"""Queries that run each streaming job to completion and return its output, plus batch backfills of the counts."""

import re
from collections.abc import Callable
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sprintlake.jobs import publish
from sprintlake.jobs.training import train_models
from sprintlake.ml import severity
from sprintlake.operators.joins import union_all
from sprintlake.plans import SNAPSHOT_TIME
from sprintlake.sources.scratch import scratch_folder
from sprintlake.sources.store import Store
from sprintlake.sources.tables import read_table, stream_table
from sprintlake.streaming import (
    bug_flow,
    landing,
    live_health,
    task_changes,
    transitions,
    triage,
)


def _run_stream_to_completion(
    spark: SparkSession,
    folder: str,
    start_job: Callable[..., StreamingQuery],
    table: str = "topic_records",
    **kwargs
) -> str:
    """Run a streaming job over all of ``table`` and return its output path."""
    output_path = scratch_folder(spark, "stream")
    start_job(
        stream_table(spark, folder, table), output_path, **kwargs
    ).awaitTermination()
    return output_path


def sync_to_counters(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the end-to-end pipeline: publish tracker tables to topics, then aggregate them into hourly counters."""
    topics_path = scratch_folder(spark, "topics")
    store_path = scratch_folder(spark, "store")
    return publish.sync_to_counters(spark, folder, topics_path, store_path, as_of)


def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Decode task and bug records into a typed table, quarantining malformed records."""
    return landing.decoded_table(
        spark, _run_stream_to_completion(spark, folder, landing.start_decoding)
    ).read()


def route_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Route one subscription into separate task and bug feeds, and return the running counts."""
    return Store(
        spark, _run_stream_to_completion(spark, folder, landing.start_routing)
    ).read(landing.TOPIC_COUNT_TABLE)


def bug_flow_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct bugs found and resolved in each five-minute sliding window."""
    return Store(
        spark, _run_stream_to_completion(spark, folder, bug_flow.start_bug_flow_rates)
    ).read(bug_flow.RATE_TABLE)


def task_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count task status transitions per hour."""
    output_path = _run_stream_to_completion(
        spark, folder, transitions.start_status_transitions
    )
    return Store(spark, output_path).read(transitions.TRANSITION_TABLE)


def live_project_health(spark: SparkSession, folder: str) -> DataFrame:
    """Compute project health from the latest message for each task and bug."""
    return Store(
        spark, _run_stream_to_completion(spark, folder, live_health.start_live_health)
    ).read(live_health.HEALTH_TABLE)


def stream_bug_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the severity model, then score every bug message with it."""
    registry_path = scratch_folder(spark, "models")
    train_models(spark, folder, registry_path, [severity.NAME])
    output_path = _run_stream_to_completion(
        spark, folder, triage.start_bug_triage, models=registry_path
    )
    return triage.triage_table(spark, output_path).read().drop("topic", "sent_at")


def stream_task_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply streamed updates and deletes to the task table and return the result."""
    tasks = read_table(spark, folder, "tasks")
    output_path = _run_stream_to_completion(
        spark, folder, task_changes.start_task_changes, "change_requests", tasks=tasks
    )
    return task_changes.read_live_tasks(Store(spark, output_path))
