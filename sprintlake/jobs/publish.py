"""Jobs that publish tracker rows to topics, as a full snapshot or incrementally."""

import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit

from sprintlake.functions.times import timestamp_literal
from sprintlake.operators import feed
from sprintlake.operators.joins import union_all
from sprintlake.operators.rollups import project_rollup
from sprintlake.sources.store import Store
from sprintlake.sources.tables import Tables, read_source
from sprintlake.sources.topics import Topics, open_topics
from sprintlake.streaming.counters import read_hourly_counters, start_hourly_counters

log = logging.getLogger(__name__)

SYNCED_TOPICS = (*feed.WORK_TOPICS, "projects")
_SYNC_METADATA_KEY = "sync"
_ENRICHERS = {"tasks": feed.enrich_tasks, "bugs": feed.enrich_bugs}
_SOURCE_TABLES = ("tasks", "bugs", "projects", "users")


def _publish_feeds(
    topics: Topics,
    feeds: Mapping[str, DataFrame],
    delivery: str,
    now: datetime | None,
    backdate: bool,
) -> dict[str, int]:
    """Encode and publish all feeds in a single write, and return the message counts observed during it."""
    publish_time = timestamp_literal(now or datetime.now(UTC))
    sent_at = coalesce("created_at", publish_time) if backdate else publish_time
    key_options = {"events": {"id_column": "entity_id", "key_prefix": "task_"}}
    messages = union_all(
        feed.encode_records(df, name, sent_at, **key_options.get(name, {}))
        for name, df in feeds.items()
    )
    metrics = Observation()
    topics.send(
        messages.observe(
            metrics, *(count_if(col("topic") == name).alias(name) for name in feeds)
        ),
        delivery,
    )
    counts = metrics.get | {"total": sum(metrics.get.values())}
    log.info("messages in delivery %s: %s", delivery, counts)
    return counts


def publish_snapshot(
    spark: SparkSession,
    source: str | Tables,
    topics: str | Topics,
    now: datetime | None = None,
    delivery: str | None = None,
) -> dict[str, int]:
    """Publish all tasks, bugs and projects and the latest task events; return per-topic and total message counts.

    Pass ``delivery`` as an idempotency key so that a failed run can be retried without publishing duplicates.
    """
    tasks, bugs, projects, users = read_source(spark, source, *_SOURCE_TABLES)
    feeds = {
        "tasks": feed.enrich_tasks(tasks, projects, users),
        "bugs": feed.enrich_bugs(bugs, projects, users),
        "projects": project_rollup(projects, tasks, bugs),
        "events": feed.recent_task_events(tasks),
    }
    return _publish_feeds(
        open_topics(spark, topics),
        feeds,
        delivery or f"snapshot-{uuid4().hex}",
        now,
        backdate=False,
    )


def incremental_extract(
    df: DataFrame, start_id: int | None, end_id: int | None = None
) -> DataFrame:
    """Return rows with ``start_id < id <= end_id``. A bound of None leaves that side unbounded."""
    df = df if start_id is None else df.filter(col("id") > start_id)
    return df if end_id is None else df.filter(col("id") <= end_id)


def _compute_high_watermarks(
    tables: Mapping[str, DataFrame], watermarks: Mapping[str, int]
) -> dict[str, int]:
    """Return the maximum id per table, keeping the previous watermark for tables with no new rows."""
    new_ids = union_all(
        incremental_extract(df, watermarks.get(topic)).select(
            lit(topic).alias("topic"), "id"
        )
        for topic, df in tables.items()
    )
    return {**watermarks, **dict(new_ids.groupBy("topic").max("id").collect())}


def sync_round(
    spark: SparkSession,
    source: str | Tables,
    topics: str | Topics,
    store: str,
    now: datetime | None = None,
    only: Sequence[str] = SYNCED_TOPICS,
    backdate: bool = False,
) -> dict:
    """Publish tasks and bugs above their high watermarks, and all projects; return the round, watermarks and counts.

    The first sync has no watermarks and publishes everything. Only new ids are detected, not updates or deletes.
    Each sync checkpoints its pending id range, publishes it, and only then advances the watermarks. If it
    fails in between, the next call retries the same delivery, which file-based topics deduplicate.
    With ``backdate``, file-based topics use each row's ``created_at`` as the record timestamp, for backfills.
    """
    tasks, bugs, projects, users = read_source(spark, source, *_SOURCE_TABLES)
    incremental_tables = {
        topic: df for topic, df in zip(feed.WORK_TOPICS, (tasks, bugs)) if topic in only
    }
    state_store = Store(spark, store)
    state = state_store.snapshot().notes.get(
        _SYNC_METADATA_KEY, {"round": 0, "marks": {}}
    )
    round_number = state["round"] + 1
    watermarks = state["marks"]
    if "under_way" not in state:
        state["under_way"] = {
            "delivery": f"sync-{round_number}-{uuid4().hex}",
            "marks": _compute_high_watermarks(incremental_tables, watermarks),
        }
        with state_store.commit() as draft:
            draft.notes[_SYNC_METADATA_KEY] = state
    delivery = state["under_way"]["delivery"]
    next_watermarks = state["under_way"]["marks"]

    feeds = {
        topic: _ENRICHERS[topic](
            incremental_extract(df, watermarks.get(topic), next_watermarks[topic]),
            projects,
            users,
        )
        for topic, df in incremental_tables.items()
        if next_watermarks.get(topic) != watermarks.get(topic)
    }
    if "projects" in only:
        feeds["projects"] = project_rollup(projects, tasks, bugs)
    sent_counts = (
        _publish_feeds(open_topics(spark, topics), feeds, delivery, now, backdate)
        if feeds
        else {"total": 0}
    )
    with state_store.commit() as draft:
        draft.notes[_SYNC_METADATA_KEY] = {
            "round": round_number,
            "marks": next_watermarks,
        }
    return draft.notes[_SYNC_METADATA_KEY] | {"sent": sent_counts}


def sync_to_counters(
    spark: SparkSession,
    source: str | Tables,
    topics: str,
    store: str,
    now: datetime | None = None,
) -> DataFrame:
    """Publish new tasks and bugs with their creation timestamps, consume them, and return the hourly counters."""
    sync_round(spark, source, topics, store, now, only=feed.WORK_TOPICS, backdate=True)
    start_hourly_counters(
        open_topics(spark, topics).stream(), store, period="month"
    ).awaitTermination()
    return read_hourly_counters(Store(spark, store).snapshot())
