"""Incrementally maintain project health from the latest message for each task and bug."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    pandas_udf,
    percentile_approx,
    pmod,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sprintlake.operators.feed import MESSAGE_ORDER, WORK_TOPICS, read_messages
from sprintlake.operators.health import health_score, is_overdue, risk_level
from sprintlake.sources.library import ship_library
from sprintlake.sources.scratch import materialize
from sprintlake.sources.store import Draft, Store
from sprintlake.streaming.sinks import add_counts, keep_current

HEALTH_TABLE = "live_project_health"
_HEALTH_SCHEMA = """
    project_id bigint, task_total bigint, task_done bigint, overdue_tasks bigint, bug_total bigint,
    bug_resolved bigint, health_score double, risk_level string"""
_ITEM_KEY_COLUMNS = ["is_task", "id"]
_COUNT_COLUMNS = [
    "task_total",
    "task_done",
    "overdue_tasks",
    "bug_total",
    "bug_resolved",
]
_DELTA_COLUMNS = ["project_id", *_COUNT_COLUMNS]
# In the pandas functions and the state store, each message is encoded as an int64 row with these columns.
_ENTRY_COLUMNS = [*_ITEM_KEY_COLUMNS, *MESSAGE_ORDER, *_DELTA_COLUMNS]
_MIN_ID = -(1 << 63)


def _extract_contributions(records: DataFrame) -> DataFrame:
    """Return each message's item key, ordering columns and contribution to project counts (zero without a project)."""
    is_task = col("topic") == "tasks"
    is_bug = col("topic") == "bugs"
    status = col("status")
    conditions = (
        is_task,
        is_task & (status == "done"),
        is_task & is_overdue(),
        is_bug,
        is_bug & (status == "resolved"),
    )
    indicators = [
        when(isnotnull("project_id") & condition, 1).otherwise(0).alias(name)
        for name, condition in zip(_COUNT_COLUMNS, conditions)
    ]
    messages = read_messages(
        records, WORK_TOPICS, "id", "project_id", "status", "start_date"
    ).dropna(subset="id")
    numeric_df = messages.withColumns(
        {"is_task": is_task.cast("int"), "sent_at": unix_micros("sent_at")}
    )
    return numeric_df.select(
        *_ITEM_KEY_COLUMNS, *MESSAGE_ORDER, "project_id", *indicators
    ).fillna(0)


def _latest_entry_indices(entries: np.ndarray) -> np.ndarray:
    """Return the row index of each item's latest entry."""
    sort_indices = np.lexsort(entries.T[::-1])
    item_keys = entries[sort_indices, : len(_ITEM_KEY_COLUMNS)]
    is_last = np.ones(len(sort_indices), bool)
    is_last[:-1] = (item_keys[1:] != item_keys[:-1]).any(axis=1)
    return sort_indices[is_last]


def _deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Serialize the latest entry per item in each batch, which reduces skew from hot keys before the shuffle."""
    for pdf in batches:
        entries = pdf[_ENTRY_COLUMNS].to_numpy("<i8")
        latest_indices = _latest_entry_indices(entries)
        yield pdf[["bucket"]].iloc[latest_indices].assign(
            entry=[entry.tobytes() for entry in entries[latest_indices]]
        )


def _unpack_entries(packed_entries: bytes) -> np.ndarray:
    return np.frombuffer(packed_entries, "<i8").reshape(-1, len(_ENTRY_COLUMNS))


def _update_bucket_state(
    _: tuple, messages: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Keep the latest entry per item in a bucket, emitting positive deltas for new entries and retracting old ones."""
    state_entries = _unpack_entries(state.get[0] if state.exists else b"")
    for pdf in messages:
        entries = np.concatenate(
            [state_entries, _unpack_entries(b"".join(pdf["entry"]))]
        )
        latest_indices = _latest_entry_indices(entries)
        signs = np.zeros(len(entries), np.int64)
        signs[latest_indices] += 1
        signs[: len(state_entries)] -= 1
        state_entries = entries[latest_indices]
        entries[:, -len(_COUNT_COLUMNS) :] *= signs[:, None]
        yield pd.DataFrame(
            entries[signs != 0, -len(_DELTA_COLUMNS) :], columns=_DELTA_COLUMNS
        )
    state.update((state_entries.tobytes(),))


def _apply_health_deltas(health_df: DataFrame, deltas: DataFrame) -> DataFrame:
    counts = add_counts(["project_id"], health_df, deltas)
    return counts.withColumn("health_score", health_score()).withColumn(
        "risk_level", risk_level(col("health_score"))
    )


def _range_start(range_starts: Sequence[int]) -> Column:
    """Return the lower bound of the range that contains each row's project id. ``range_starts`` must be sorted."""
    bounds = np.array(range_starts, np.int64)
    return pandas_udf(
        lambda ids: pd.Series(bounds[bounds.searchsorted(ids, "right") - 1]), "bigint"
    )("project_id")


def _split_crowded(
    range_starts: list[int], health_df: DataFrame, max_size: int
) -> list[int]:
    """Return ``range_starts`` plus split points for ranges with more than ``max_size`` projects in ``health_df``."""
    project_ranges = health_df.select(
        "project_id", _range_start(range_starts).alias("start")
    )
    oversized_ranges = dict(
        project_ranges.groupBy("start").count().where(col("count") > max_size).collect()
    )
    if not oversized_ranges:
        return range_starts
    num_projects = sum(oversized_ranges.values())
    num_partitions = -(-num_projects // max_size)
    quantiles = [
        (i * num_projects // num_partitions + 0.5) / num_projects
        for i in range(1, num_partitions)
    ]
    split_points = percentile_approx("project_id", quantiles, 1000 * num_partitions)
    return sorted(
        {
            *range_starts,
            *project_ranges.where(col("start").isin(*oversized_ranges))
            .agg(split_points)
            .first()[0],
        }
    )


def start_live_health(
    records: DataFrame,
    output: str,
    interval: str | None = None,
    ids_per_partition: int = 1 << 14,
    item_buckets: int = 1 << 15,
) -> StreamingQuery:
    """Maintain ``HEALTH_TABLE`` in the store at ``output``.

    Spark's state store holds the latest message for each item. Every state key costs a Python call, so items are
    hashed into ``item_buckets`` keys; this number is fixed by the first run. A batch rewrites every bucket that it
    affects, so choose enough buckets to keep each to a few thousand items at most.

    Counts are updated incrementally: a newer message retracts its item's previous contribution and adds the new
    one, which also handles items that move between projects. The table is range-partitioned by project id, and a
    partition is split once it has more than ``ids_per_partition`` projects. This keeps the data rewritten per batch
    independent of the table size, and avoids writing one file per id when ids are sparse.
    """
    spark = records.sparkSession
    ship_library(spark)
    num_buckets = (
        Store(spark, output).snapshot().notes.get("item_buckets", item_buckets)
    )
    contributions = _extract_contributions(records).withColumn(
        "bucket", pmod(xxhash64(*_ITEM_KEY_COLUMNS), lit(num_buckets))
    )
    by_bucket = contributions.mapInPandas(
        _deduplicate_batches, "bucket bigint, entry binary"
    ).groupBy("bucket")
    delta_schema = ", ".join(f"{name} bigint" for name in _DELTA_COLUMNS)
    delta_stream = by_bucket.applyInPandasWithState(
        _update_bucket_state,
        delta_schema,
        "entries binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        deltas = materialize(
            batch_df.groupBy("project_id").agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
            )
        )
        range_starts = draft.notes.get("range_starts", [_MIN_ID])
        affected_partitions = draft.touched(
            HEALTH_TABLE, deltas, _range_start(range_starts)
        )
        health_df = materialize(
            _apply_health_deltas(draft.read(HEALTH_TABLE, affected_partitions), deltas)
        )
        range_starts = _split_crowded(range_starts, health_df, ids_per_partition)
        draft.replace_partitions(
            HEALTH_TABLE, affected_partitions, health_df, _range_start(range_starts)
        )
        draft.notes.update(item_buckets=num_buckets, range_starts=range_starts)

    return keep_current(
        delta_stream,
        output,
        HEALTH_TABLE,
        {HEALTH_TABLE: _HEALTH_SCHEMA},
        process_batch,
        interval,
    )
