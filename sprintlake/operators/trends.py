"""Time series reports on work items.

Each report unions its inputs as rows of boolean flags and counts them in a single aggregation. Empty periods
are filled with rows that count as zero, which avoids outer joins between the inputs and range joins on time.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    max_by,
    sequence,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
)

from sprintlake.functions.times import (
    DAY,
    end_of_day,
    micros_between,
    timestamp_literal,
    month_start,
    utc_date,
    format_utc,
    week_start,
)
from sprintlake.operators.joins import union_all


def _select_flags(
    rows: DataFrame, *keys: Column | str, **marks: Column | bool
) -> DataFrame:
    return rows.select(*keys, *(lit(flag).alias(name) for name, flag in marks.items()))


def _count_flags(dfs: list[DataFrame], *keys: str) -> DataFrame:
    union_df = union_all(dfs)
    return union_df.groupBy(*keys).agg(
        *(count_if(name).alias(name) for name in union_df.drop(*keys).columns)
    )


def _creation_trends(
    tasks: DataFrame, bugs: DataFrame, period_name: str, period: Column
) -> DataFrame:
    keys = (
        period.alias(period_name),
        coalesce("project_id", lit(0)).alias("project_id"),
    )
    flag_dfs = [
        _select_flags(
            tasks, *keys, tasks_created=True, tasks_done=col("status") == "done"
        ),
        _select_flags(
            bugs, *keys, bugs_found=True, bugs_resolved=col("status") == "resolved"
        ),
    ]
    return _count_flags(flag_dfs, period_name, "project_id")


def weekly_trends(tasks: DataFrame, bugs: DataFrame) -> DataFrame:
    """Count created and currently finished items per project (0 if null) and creation week (starting Sunday)."""
    return _creation_trends(tasks, bugs, "week_start", week_start("created_at"))


def monthly_trends(tasks: DataFrame, bugs: DataFrame) -> DataFrame:
    """Like :func:`weekly_trends`, but grouped by calendar month."""
    return _creation_trends(tasks, bugs, "month_start", month_start("created_at"))


def daily_throughput(
    tasks: DataFrame, bugs: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Count finished tasks and resolved bugs in each of the ``days`` 24-hour buckets leading up to ``as_of``.

    Counts use timestamps rather than status, so items that were later reopened stay in their bucket.
    """
    start = timestamp_literal(as_of - timedelta(days=days))
    end = timestamp_literal(as_of)

    def bucket_completions(
        rows: DataFrame, timestamp_col: str, flag_name: str
    ) -> DataFrame:
        bucket = (
            floor(micros_between(start, timestamp_col) / DAY)
            .cast("int")
            .alias("bucket")
        )
        return _select_flags(
            rows.filter((col(timestamp_col) >= start) & (col(timestamp_col) < end)),
            bucket,
            **{flag_name: True}
        )

    all_buckets = tasks.sparkSession.range(0, days, 1, 1).select(
        col("id").cast("int").alias("bucket")
    )
    flag_dfs = [
        bucket_completions(tasks, "finished_date", "tasks_done"),
        bucket_completions(bugs, "resolved_at", "bugs_resolved"),
    ]
    bucket_start = timestamp_micros(unix_micros(start) + col("bucket") * DAY)
    return _count_flags([*flag_dfs, all_buckets], "bucket").select(
        "bucket",
        bucket_start.alias("bucket_start"),
        format_utc(bucket_start, "MM-dd").alias("label"),
        "tasks_done",
        "bugs_resolved",
    )


def throughput_summary(throughput: DataFrame) -> DataFrame:
    """Summarize :func:`daily_throughput` in one row: total finished tasks and the latest bucket's counts."""
    return throughput.agg(
        F.sum("tasks_done").alias("week_tasks_done"),
        max_by("label", "bucket").alias("last_label"),
        max_by("tasks_done", "bucket").alias("last_tasks_done"),
        max_by("bugs_resolved", "bucket").alias("last_bugs_resolved"),
    )


def _filter_created_through(
    rows: DataFrame, end_date: date, min_date: date
) -> DataFrame:
    """Keep rows created through ``end_date`` and add their creation ``day``, clamped to at least ``min_date``."""
    day = greatest(utc_date("created_at"), lit(min_date))
    return rows.filter(col("created_at") < end_of_day(end_date)).withColumn("day", day)


def snapshot_deltas(
    projects: DataFrame,
    tasks: DataFrame,
    bugs: DataFrame,
    end_date: date,
    days: int = 30,
) -> DataFrame:
    """Return each project's daily task and bug totals and day-over-day deltas for the last ``days`` days.

    The first day is compared with 0, so its delta includes everything created up to that day.
    """
    start_date = end_date - timedelta(days=days - 1)
    flag_dfs = [
        _select_flags(
            _filter_created_through(tasks, end_date, start_date),
            "project_id",
            "day",
            task_delta=True,
        ),
        _select_flags(
            _filter_created_through(bugs, end_date, start_date),
            "project_id",
            "day",
            bug_delta=True,
        ),
    ]
    # A project has at most one entry per day, so exploding the date range can wait until after the last shuffle.
    entry = struct("day", struct("task_delta", "bug_delta"))
    deltas_by_project = (
        _count_flags(flag_dfs, "project_id", "day")
        .groupBy("project_id")
        .agg(map_from_entries(collect_list(entry)).alias("by_day"))
    )
    day_deltas = try_element_at("by_day", col("snapshot_day"))
    delta_cols = {
        name: coalesce(day_deltas[name], lit(0)) for name in ("task_delta", "bug_delta")
    }
    cumulative_window = (
        Window.partitionBy("project_id")
        .orderBy("snapshot_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        projects.select(col("id").alias("project_id"))
        .repartition("project_id")
        .join(deltas_by_project, "project_id", "left")
        .withColumn("snapshot_day", explode(sequence(lit(start_date), lit(end_date))))
        .withColumns(delta_cols)
        .select(
            "project_id",
            "snapshot_day",
            F.sum("task_delta").over(cumulative_window).alias("task_total"),
            F.sum("bug_delta").over(cumulative_window).alias("bug_total"),
            "task_delta",
            "bug_delta",
            (col("task_delta") + col("bug_delta") > 0).alias("changed"),
        )
    )


def cumulative_growth(
    tasks: DataFrame,
    bugs: DataFrame,
    stories: DataFrame,
    activities: DataFrame,
    end_date: date,
    days: int = 30,
) -> DataFrame:
    """Count new work items and activities on each of the last ``days`` days, with all-time running totals."""
    baseline_date = end_date - timedelta(days=days)
    flag_dfs = [
        _select_flags(
            _filter_created_through(rows, end_date, baseline_date),
            "day",
            new_records=True,
        )
        for rows in (tasks, bugs, stories)
    ]
    flag_dfs.append(
        _select_flags(
            _filter_created_through(activities, end_date, baseline_date),
            "day",
            new_calls=True,
        )
    )
    flag_dfs.append(
        tasks.sparkSession.tvf.explode(
            sequence(lit(baseline_date), lit(end_date))
        ).toDF("day")
    )
    # The unpartitioned window only processes one row per day; the baseline row holds the starting totals.
    cumulative_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        _count_flags(flag_dfs, "day")
        .select(
            col("day").alias("growth_day"),
            "new_records",
            "new_calls",
            F.sum("new_records").over(cumulative_window).alias("data_volume"),
            F.sum("new_calls").over(cumulative_window).alias("api_calls"),
        )
        .filter(col("growth_day") > baseline_date)
    )
