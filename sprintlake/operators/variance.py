"""Planned vs. actual reports: estimate accuracy and schedule variance."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, when

from sprintlake.functions.numbers import clamp, percent, round_half_away
from sprintlake.functions.values import count_status
from sprintlake.operators.rollups import with_counts, with_aggregates

FINISHED_STATUSES = ("done", "closed")
# An estimate counts as met if the hours spent are within this relative tolerance.
ESTIMATE_TOLERANCE = 0.25


def estimate_accuracy(users: DataFrame, tasks: DataFrame) -> DataFrame:
    """Compute estimate accuracy per user, over finished tasks with positive estimated and spent hours.

    ``bias_percent`` is the net overrun and ``error_percent`` the total absolute error, both relative to the
    estimated hours. A user whose overestimates and underestimates cancel out has no bias but a large error.
    """
    timed_tasks = tasks.filter(
        col("status").isin(*FINISHED_STATUSES)
        & (col("estimate") > 0)
        & (col("consumed") > 0)
    )
    overrun = col("consumed") - col("estimate")
    within_tolerance_count = count_if(
        F.abs(overrun) <= ESTIMATE_TOLERANCE * col("estimate")
    )
    metrics_df = with_aggregates(
        users.select("id", "realname"),
        timed_tasks,
        "assigned_to",
        timed_tasks=count("*"),
        estimated_hours=F.sum("estimate"),
        spent_hours=F.sum("consumed"),
        bias_percent=percent(F.sum(overrun), F.sum("estimate")),
        error_percent=percent(F.sum(F.abs(overrun)), F.sum("estimate")),
        met_percent=percent(within_tolerance_count, count("*")),
    )
    return metrics_df.filter(col("timed_tasks") > 0).withColumnRenamed("id", "user_id")


def schedule_variance(
    projects: DataFrame, tasks: DataFrame, run_date: date
) -> DataFrame:
    """Compare the percentage of tasks finished with the percentage of time elapsed for each unfinished project.

    ``variance_points`` is the difference, negative when the project is behind schedule. It is null if the project
    has no tasks or no start date before its end date. Unlike the health score, this report is date-based: a task
    is late when it is unfinished and its deadline is before ``run_date``.
    """
    is_unfinished = col("status").isNull() | ~col("status").isin(*FINISHED_STATUSES)
    days_late = when(
        is_unfinished & (col("deadline") < run_date),
        datediff(lit(run_date), "deadline"),
    )
    counts_df = with_counts(
        projects.filter(is_unfinished),
        tasks,
        "project_id",
        task_total=count("*"),
        finished=count_status(*FINISHED_STATUSES),
        late_tasks=count(days_late),
        most_days_late=F.max(days_late),
    )
    planned_days = datediff("end_date", "start_date")
    elapsed_days = datediff(lit(run_date), "start_date")
    percent_cols = {
        "elapsed_percent": when(
            planned_days > 0, clamp(percent(elapsed_days, planned_days), 0, 100)
        ),
        "finished_percent": when(
            col("task_total") > 0, percent("finished", "task_total")
        ),
    }
    return counts_df.withColumns(percent_cols).select(
        col("id").alias("project_id"),
        "name",
        *percent_cols,
        round_half_away(col("finished_percent") - col("elapsed_percent"), 1).alias(
            "variance_points"
        ),
        "task_total",
        "late_tasks",
        "most_days_late",
    )
