"""Summary metrics and project panels for the team dashboard."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, when

from sprintlake.functions.numbers import percent, format_percent
from sprintlake.functions.times import format_utc
from sprintlake.functions.values import count_status
from sprintlake.operators.joins import union_all
from sprintlake.operators.ordering import top_rows
from sprintlake.operators.rollups import project_task_progress, with_counts
from sprintlake.vocabulary import ACTIVE_STORY_STATUSES

BOARD_COLUMNS = ("todo", "doing", "done", "closed")
# Percentages at which a progress bar changes colour on the detailed (fine) and compact (coarse) pages.
FINE_PROGRESS_THRESHOLDS = (20, 50, 80)
COARSE_PROGRESS_THRESHOLDS = (25, 50)


def _aggregate_counts(df: DataFrame, **counts: Column) -> DataFrame:
    return df.agg(*(count.alias(name) for name, count in counts.items()))


def _merge_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    unioned = union_all(single_row_dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def dashboard_totals(
    projects: DataFrame,
    tasks: DataFrame,
    bugs: DataFrame,
    stories: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Return the ten dashboard totals in one row, scanning each table once."""
    total = F.count("*")
    return _merge_single_rows(
        _aggregate_counts(projects, total_projects=total),
        _aggregate_counts(
            tasks,
            total_tasks=total,
            active_tasks=count_status("doing"),
            completed_tasks=count_status("done"),
        ),
        _aggregate_counts(
            bugs,
            total_bugs=total,
            active_bugs=count_status("active"),
            resolved_bugs=count_status("resolved"),
        ),
        _aggregate_counts(
            stories,
            total_stories=total,
            active_stories=count_status(*ACTIVE_STORY_STATUSES),
        ),
        _aggregate_counts(users, total_users=total),
    )


def portfolio_summary(
    projects: DataFrame, tasks: DataFrame, bugs: DataFrame
) -> DataFrame:
    """Summarize the portfolio in one row, for use as context for the assistant."""
    total = F.count("*")
    counts = _merge_single_rows(
        _aggregate_counts(projects, total_projects=total),
        _aggregate_counts(tasks, total_tasks=total, done_tasks=count_status("done")),
        _aggregate_counts(bugs, total_bugs=total, active_bugs=count_status("active")),
    )
    completion = when(
        col("total_tasks") > 0, format_percent(percent("done_tasks", "total_tasks"))
    ).otherwise("0%")
    return counts.select(
        "total_projects",
        "total_tasks",
        "done_tasks",
        completion.alias("completion_text"),
        "total_bugs",
        "active_bugs",
    )


def progress_bucket(progress: Column, thresholds: Sequence[float]) -> Column:
    """Return the bucket index of ``progress``: the number of ``thresholds`` it meets or exceeds."""
    return sum((progress >= threshold).cast("int") for threshold in thresholds)


def open_project_progress(projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return progress bar data for non-closed projects. A project with no tasks is shown with one remaining task."""
    total = greatest("task_count", lit(1))
    return project_task_progress(
        projects.filter(col("status") != "closed"), tasks
    ).select(
        col("id").alias("project_id"),
        "name",
        "status",
        total.alias("total"),
        col("task_done").alias("done"),
        (total - col("task_done")).alias("remaining"),
        "progress",
        progress_bucket(col("progress"), FINE_PROGRESS_THRESHOLDS).alias("fine_band"),
        progress_bucket(col("progress"), COARSE_PROGRESS_THRESHOLDS).alias(
            "coarse_band"
        ),
    )


def task_status_counts(projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Count each project's tasks for every status in ``BOARD_COLUMNS``. Paused tasks are excluded."""
    counts = {status: count_status(status) for status in BOARD_COLUMNS}
    return with_counts(
        projects.select("id"), tasks, "project_id", **counts
    ).withColumnRenamed("id", "project_id")


def recent_activity(activities: DataFrame, limit: int = 20) -> DataFrame:
    """Return the ``limit`` most recent audit log entries."""
    return top_rows(activities, [desc("created_at"), desc("id")], limit).select(
        "id",
        "position",
        "action",
        "object_type",
        "object_name",
        format_utc("created_at", "MM-dd HH:mm").alias("created_text"),
    )
