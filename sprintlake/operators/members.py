"""Workload and efficiency metrics per member, keyed by user id so users with the same name are not merged."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct, desc, lit, when

from sprintlake.functions.numbers import ratio, round_half_away
from sprintlake.functions.times import week_start
from sprintlake.functions.values import count_status
from sprintlake.operators.ordering import rank_rows, top_rows
from sprintlake.operators.rollups import with_counts, with_aggregates
from sprintlake.vocabulary import OPEN_TASK_STATUSES

# Dashboard placeholder for a member with an empty name (Chinese for "unknown").
UNKNOWN_NAME = "未知"


def _compute_efficiency(
    users: DataFrame, tasks: DataFrame, bugs: DataFrame
) -> DataFrame:
    metrics = with_aggregates(
        users,
        tasks,
        "assigned_to",
        tasks_total=count("*"),
        tasks_done=count_status("done"),
        avg_estimate=avg("estimate"),
        avg_consumed=avg("consumed"),
    )
    metrics = with_aggregates(
        metrics,
        bugs,
        "assigned_to",
        bugs_assigned=count("*"),
        bugs_fixed=count_status("resolved"),
    )
    score = 60 * ratio("tasks_done", "tasks_total") + 40 * ratio(
        "bugs_fixed", "bugs_assigned"
    )
    return metrics.select(
        col("id").alias("user_id"),
        "realname",
        "tasks_total",
        "tasks_done",
        "bugs_fixed",
        "bugs_assigned",
        "avg_estimate",
        "avg_consumed",
        when(col("tasks_total") > 0, score).otherwise(0.0).alias("efficiency_score"),
    )


def member_performance(
    users: DataFrame, tasks: DataFrame, bugs: DataFrame, run_date: date
) -> DataFrame:
    """Score each user's efficiency: up to 60 points for done tasks and 40 for fixed bugs, or 0 without tasks.

    Counts are null if a user has no tasks or no bugs. Unassigned work is excluded.
    """
    return _compute_efficiency(users, tasks, bugs).withColumn(
        "updated_at", lit(run_date)
    )


def member_ranking(users: DataFrame, tasks: DataFrame, bugs: DataFrame) -> DataFrame:
    """Rank all users by efficiency. Scores are rounded to 8 decimals so floating-point error does not break ties."""
    scores = _compute_efficiency(users, tasks, bugs).select(
        "user_id",
        "realname",
        round_half_away(col("efficiency_score"), 8).alias("efficiency_score"),
    )
    return rank_rows(scores, "efficiency_score", "user_id").withColumnRenamed(
        "rank", "efficiency_rank"
    )


def tasks_by_user(users: DataFrame, tasks: DataFrame) -> DataFrame:
    """Count total and done tasks per user, including users with no tasks."""
    display_name = when(col("realname") == "", UNKNOWN_NAME).otherwise(col("realname"))
    task_counts = with_counts(
        users, tasks, "assigned_to", total=count("*"), done=count_status("done")
    )
    return task_counts.select(
        col("id").alias("user_id"), display_name.alias("name"), "total", "done"
    )


def workload_leaderboard(
    users: DataFrame, tasks: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the top ``limit`` users by task count, descending."""
    users_with_tasks = with_aggregates(
        users, tasks, "assigned_to", total=count("*")
    ).filter(col("total") > 0)
    task_counts = users_with_tasks.select(
        col("id").alias("user_id"), "realname", "total"
    )
    return top_rows(task_counts, [desc("total"), "user_id"], limit)


def with_open_work(users: DataFrame, tasks: DataFrame, bugs: DataFrame) -> DataFrame:
    """Add the ``my_tasks`` (to do or in progress) and ``my_bugs`` (active) counts to ``users``."""
    open_tasks = tasks.filter(col("status").isin(*OPEN_TASK_STATUSES))
    active_bugs = bugs.filter(col("status") == "active")
    task_counts = with_counts(users, open_tasks, "assigned_to", my_tasks=count("*"))
    return with_counts(task_counts, active_bugs, "assigned_to", my_bugs=count("*"))


def open_work_by_user(users: DataFrame, tasks: DataFrame, bugs: DataFrame) -> DataFrame:
    """Return each user's open task and active bug counts for the "my work" panel."""
    return with_open_work(users, tasks, bugs).select(
        col("id").alias("user_id"), "my_tasks", "my_bugs"
    )


def weekly_active_members(activities: DataFrame) -> DataFrame:
    """Count activities and distinct active users per week, with weeks starting on Sunday.

    Partial aggregation reduces each partition to one row per week and user, so a high-volume service account
    causes no skew and the distinct count can be exact.
    """
    return (
        activities.filter(col("created_at").isNotNull())
        .groupBy(week_start("created_at").alias("week_start"))
        .agg(
            count("*").alias("activity_count"),
            count_distinct("user_id").alias("active_members"),
        )
    )
