"""Project health scores.

All scores allocate 40 points to task completion and 30 to bug resolution. They differ in the remaining
30 points, and each variant has downstream consumers, so they are implemented separately:

* :func:`project_health` deducts them in proportion to overdue tasks;
* :func:`project_health_simple` always awards them;
* :func:`project_risk_heuristic` deducts 2 for every unfinished task.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, count_if, greatest, lit, when

from sprintlake.functions.numbers import band, percent, ratio, round_half_away
from sprintlake.functions.values import count_status
from sprintlake.operators.rollups import project_counts, with_aggregates

# Minimum health score for each risk level; anything lower is critical.
RISK_THRESHOLDS = {"low": 75, "medium": 50, "high": 25}
RISK_LEVELS = (*RISK_THRESHOLDS, "critical")
WORK_COUNT_COLUMNS = ("task_total", "task_done", "bug_total", "bug_resolved")


def risk_level(score: Column) -> Column:
    """Map a health score to a risk level, rounding first so floating-point error cannot push it below a threshold."""
    return band(round_half_away(score, 8), RISK_THRESHOLDS, RISK_LEVELS[-1])


def completion_rate() -> Column:
    return ratio("task_done", "task_total")


def bug_resolve_rate() -> Column:
    return ratio("bug_resolved", "bug_total")


def delivery_points(completion: Column, resolution: Column) -> Column:
    """Compute the 70-point component common to all health scores."""
    return 40 * completion + 30 * resolution


def is_overdue() -> Column:
    """Return whether a task has a start date and is not done. The deadline is not considered."""
    return col("start_date").isNotNull() & (col("status") != "done")


def health_score() -> Column:
    """Compute the 0-100 health score from ``WORK_COUNT_COLUMNS`` and ``overdue_tasks``."""
    on_time_rate = 1 - ratio("overdue_tasks", "task_total")
    return delivery_points(completion_rate(), bug_resolve_rate()) + 30 * on_time_rate


def project_health(
    projects: DataFrame, tasks: DataFrame, bugs: DataFrame, run_date: date
) -> DataFrame:
    """Compute each project's health score and risk level, with the underlying counts and rates.

    Counts are null if a project has no tasks or no bugs, to distinguish having no work from completing none.
    """
    counts = with_aggregates(
        projects,
        tasks,
        "project_id",
        task_total=count("*"),
        task_done=count_status("done"),
        overdue_tasks=count_if(is_overdue()),
    )
    counts = with_aggregates(
        counts,
        bugs,
        "project_id",
        bug_total=count("*"),
        bug_resolved=count_status("resolved"),
    )
    scored = counts.select(
        col("id").alias("project_id"),
        col("name").alias("project_name"),
        *WORK_COUNT_COLUMNS,
        "overdue_tasks",
        completion_rate().alias("completion_rate"),
        bug_resolve_rate().alias("bug_resolve_rate"),
        (100 * ratio("overdue_tasks", "task_total")).alias("overdue_penalty"),
        health_score().alias("health_score"),
    )
    return scored.withColumns(
        {"risk_level": risk_level(col("health_score")), "updated_at": lit(run_date)}
    )


def project_health_simple(
    projects: DataFrame, tasks: DataFrame, bugs: DataFrame
) -> DataFrame:
    """Compute a simplified score from rates rounded to two decimals. It is at least 30, so never critical."""
    rates = {
        "completion_rate": round_half_away(completion_rate(), 2),
        "bug_resolve_rate": round_half_away(bug_resolve_rate(), 2),
    }
    score = delivery_points(col("completion_rate"), col("bug_resolve_rate")) + 30
    return (
        project_counts(projects, tasks, bugs)
        .withColumns(rates)
        .withColumn("health_score", round_half_away(score, 1))
        .select(
            "id",
            "name",
            "health_score",
            risk_level(col("health_score")).alias("risk_level"),
            "task_total",
            "task_done",
            "completion_rate",
            "bug_total",
            "bug_resolved",
            "bug_resolve_rate",
        )
    )


def with_risk_assessment(counts: DataFrame) -> DataFrame:
    """Add rule-based ``health_score``, ``risk_level`` and ``risk_factors`` to rows with ``WORK_COUNT_COLUMNS``."""
    completion = completion_rate()
    resolution = bug_resolve_rate()
    unfinished_tasks = col("task_total") - col("task_done")
    score = delivery_points(completion, resolution) + greatest(
        lit(0), 30 - 2 * unfinished_tasks
    )
    risk_factors = concat_ws(
        ",",
        when(completion < 0.5, "low_completion"),
        when(resolution < 0.5, "low_bug_resolution"),
        when(unfinished_tasks > 10, "task_backlog"),
        when(col("bug_total") - col("bug_resolved") > 5, "many_unresolved_bugs"),
    )
    return counts.withColumns(
        {
            "health_score": round_half_away(score, 1),
            "risk_level": risk_level(score),
            "risk_factors": risk_factors,
        }
    )


def project_risk_heuristic(
    projects: DataFrame, tasks: DataFrame, bugs: DataFrame
) -> DataFrame:
    """Compute each project's rule-based risk level and contributing factors. Rates are percentages."""
    return with_risk_assessment(project_counts(projects, tasks, bugs)).select(
        col("id").alias("project_id"),
        col("name").alias("project_name"),
        *WORK_COUNT_COLUMNS,
        percent("task_done", "task_total").alias("completion_rate"),
        percent("bug_resolved", "bug_total").alias("bug_resolve_rate"),
        "health_score",
        "risk_level",
        "risk_factors",
        lit("heuristic").alias("method"),
    )
