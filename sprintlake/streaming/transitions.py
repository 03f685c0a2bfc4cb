"""Hourly counts of task status transitions, derived from consecutive messages for the same task.

A late message is ordered between existing ones and can invalidate a transition that was already counted. Each
micro-batch therefore looks up the stored reports adjacent to its new reports, subtracts their transitions, and adds
the transitions recomputed over the stored and new reports together.

A streaming aggregation stores each task's most recent reports and the hours in which it has reports. For most messages,
the adjacent reports are in that state. Very late messages and bursts need a history lookup for the surrounding hours.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    col,
    collect_set,
    explode,
    inline,
    isnotnull,
    lit,
    size,
    struct,
)
from pyspark.sql.internal import InternalFunction
from pyspark.sql.streaming import StreamingQuery

from sprintlake.functions.times import HOUR, floor_time, utc_date
from sprintlake.operators.feed import MESSAGE_ORDER, read_messages
from sprintlake.operators.ordering import with_preceding_max
from sprintlake.session import run_in_parallel
from sprintlake.sources.scratch import materialize
from sprintlake.sources.store import Draft
from sprintlake.streaming.sinks import add_counts, keep_current

TRANSITION_TABLE = "task_status_transitions"
HISTORY_TABLE = "task_status_history"
# Reports kept in state per task. A shorter list is treated as complete, so do not change this for an existing checkpoint.
_MAX_RECENT_REPORTS = 16
_SCHEMAS = {
    TRANSITION_TABLE: "hour timestamp, from_status string, to_status string, transition_count bigint",
    HISTORY_TABLE: "id bigint, sent_at timestamp, partition_no bigint, offset_no bigint, status string",
}
_TRANSITION_KEY_COLUMNS = ("hour", "from_status", "to_status")
_REPORT_COLUMNS = [*MESSAGE_ORDER, "status"]


def extract_status_reports(records: DataFrame) -> DataFrame:
    """Extract the task ID, ordering columns and status from each task message, dropping rows with nulls."""
    return (
        read_messages(records, ("tasks",), "id", "status")
        .select("id", *_REPORT_COLUMNS)
        .dropna()
    )


def count_transitions(reports: DataFrame) -> DataFrame:
    """Count status transitions per hour and status pair, weighting each by the report's ``weight``.

    Reports with different weights are treated as separate histories. To handle skew, a task with many messages is not
    sorted in a single partition.
    """
    report_structs = reports.select(
        "weight", "id", struct(*_REPORT_COLUMNS).alias("report")
    )
    with_previous = with_preceding_max(
        report_structs, "previous", "report", ["report"], within=["weight", "id"]
    )
    status_pairs = with_previous.selectExpr(
        "*", "previous.status AS from_status", "report.status AS to_status"
    )
    transitions = status_pairs.filter("from_status != to_status").withColumn(
        "hour", floor_time("report.sent_at", HOUR)
    )
    return transitions.groupBy(*_TRANSITION_KEY_COLUMNS).agg(
        F.sum("weight").alias("transition_count")
    )


def _with_task_state(reports: DataFrame) -> DataFrame:
    """Union the report stream with the updated state of its tasks. Only state rows have a null ``status``."""
    tasks = reports.groupBy("id").agg(
        # Slicing collect_list would still keep every report in state, and Spark has no public bounded equivalent.
        InternalFunction.collect_top_k(
            struct(*_REPORT_COLUMNS), _MAX_RECENT_REPORTS, reverse=False
        ).alias("newest"),
        collect_set(floor_time("sent_at", HOUR)).alias("hours"),
    )
    return reports.unionByName(tasks, allowMissingColumns=True)


def _get_lookup_hours(new_reports: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the ``id`` and ``hour`` pairs to look up in the history table.

    These cover the hour of each new report whose predecessor may have been evicted from state, plus the previous and
    next hours in which the task has reports.
    """
    tasks_at_capacity = tasks.filter(size("newest") == _MAX_RECENT_REPORTS)
    task_hours = tasks_at_capacity.select(
        "id",
        array_min("newest.sent_at").alias("kept_since"),
        explode("hours").alias("hour"),
    )
    earliest_per_hour = new_reports.groupBy(
        "id", floor_time("sent_at", HOUR).alias("hour")
    ).agg(F.min("sent_at").alias("earliest"))
    adjacent_window = Window.partitionBy("id").orderBy("hour").rowsBetween(-1, 1)
    needs_lookup = bool_or(col("earliest") <= col("kept_since")).over(adjacent_window)
    return (
        task_hours.join(earliest_per_hour, ["id", "hour"], "left")
        .select("id", "hour", needs_lookup.alias("needed"))
        .filter("needed")
    )


def _read_adjacent_reports(
    new_reports: DataFrame, tasks: DataFrame, draft: Draft
) -> DataFrame:
    """Return reports from earlier batches, including the stored predecessor and successor of each new report."""
    lookup_hours = _get_lookup_hours(new_reports, tasks)
    history = draft.read(
        HISTORY_TABLE, draft.touched(HISTORY_TABLE, lookup_hours, utc_date("hour"))
    )
    matched_history = history.withColumn("hour", floor_time("sent_at", HOUR)).join(
        lookup_hours, ["id", "hour"], "left_semi"
    )
    return (
        tasks.select("id", inline("newest"))
        .exceptAll(new_reports)
        .union(matched_history.drop("hour"))
    )


def _get_new_and_stored_reports(
    batch_df: DataFrame, draft: Draft
) -> tuple[DataFrame, DataFrame]:
    """Return the batch's reports and the stored reports adjacent to them. Skip the lookup if there is no history yet."""
    is_report = isnotnull("status")
    if draft.is_blank(HISTORY_TABLE):
        new_reports = materialize(
            batch_df.filter(is_report).select("id", *_REPORT_COLUMNS)
        )
        return new_reports, new_reports.limit(0)
    materialized_batch = materialize(batch_df)
    new_reports = materialized_batch.filter(is_report).select("id", *_REPORT_COLUMNS)
    return new_reports, _read_adjacent_reports(
        new_reports, materialized_batch.filter(~is_report), draft
    )


def start_status_transitions(
    records: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``TRANSITION_TABLE`` in the store at ``output``, handling arbitrarily late messages."""

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        new_reports, adjacent_reports = _get_new_and_stored_reports(batch_df, draft)
        weighted_reports = adjacent_reports.withColumn("weight", explode(lit([-1, 1])))
        count_deltas = materialize(
            count_transitions(
                weighted_reports.union(new_reports.withColumn("weight", lit(1)))
            )
        )
        merge_deltas = partial(
            draft.merge,
            TRANSITION_TABLE,
            count_deltas,
            utc_date("hour"),
            partial(add_counts, _TRANSITION_KEY_COLUMNS),
        )
        run_in_parallel(
            batch_df.sparkSession,
            [
                merge_deltas,
                partial(draft.append, HISTORY_TABLE, new_reports, utc_date("sent_at")),
            ],
        )

    return keep_current(
        _with_task_state(extract_status_reports(records)),
        output,
        TRANSITION_TABLE,
        _SCHEMAS,
        process_batch,
        interval,
    )
