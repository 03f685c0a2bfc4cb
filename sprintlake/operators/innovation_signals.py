"""Innovation scores derived from tracker data, for projects that have not been scored manually.

Each dimension is the mean of three *signals* between 0 and 1, scaled to the scorecard's range. A signal is
either a ratio or a metric normalized so that a typical value maps to 0.5. The normalization parameters are
fixed, so a project's score does not depend on other projects.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from sprintlake.functions.numbers import ratio, round_half_away
from sprintlake.functions.severity import severity_code
from sprintlake.functions.times import DAY, micros_between, timestamp_literal, utc_date
from sprintlake.functions.values import count_status
from sprintlake.operators.distributions import resolution_hours
from sprintlake.operators.joins import union_all, with_lookups
from sprintlake.operators.rollups import with_aggregates
from sprintlake.operators.scorecards import INNOVATION, unpivot_scores

RECENT_DAYS = 90


def _normalize_higher_is_better(metric: Column, typical: float) -> Column:
    return metric / (metric + typical)


def _normalize_lower_is_better(metric: Column, typical: float) -> Column:
    return typical / (metric + typical)


def _build_signals() -> dict[str, list[Column]]:
    """Build each dimension's signals from the columns of :func:`compute_project_metrics`; null means no data."""
    return {
        "tech_complexity": [
            _normalize_higher_is_better(col("tasks"), typical=20),
            _normalize_higher_is_better(col("mean_estimate"), typical=12),
            _normalize_higher_is_better(
                try_divide(zeroifnull("bugs"), "tasks"), typical=0.5
            ),
        ],
        "rd_activity": [
            try_divide("tasks_done", "tasks"),
            _normalize_higher_is_better(col("recently_finished"), typical=5),
            1 - try_divide("busiest_member_items", "member_items"),
        ],
        "quality_level": [
            try_divide("tasks", col("tasks") + zeroifnull("active_bugs")),
            1 - try_divide("severe_bugs", "bugs"),
            _normalize_lower_is_better(col("mean_resolve_hours"), typical=72),
        ],
        "efficiency": [
            try_divide("tasks_on_time", "tasks_due"),
            _normalize_lower_is_better(col("mean_cycle_days"), typical=14),
            col("estimate_fit"),
        ],
        "team_capability": [
            _normalize_higher_is_better(col("members"), typical=5),
            _normalize_higher_is_better(try_divide("tasks_done", "members"), typical=3),
            _normalize_higher_is_better(col("mean_tenure_days"), typical=730),
        ],
        "achievement_value": [
            try_divide("stories_delivered", "stories"),
            _normalize_higher_is_better(col("stories_delivered"), typical=5),
            _normalize_higher_is_better(col("tasks_done"), typical=15),
        ],
    }


def _mean_duration(duration: Column) -> Column:
    return avg(when(duration >= 0, duration))


def _get_project_members(
    tasks: DataFrame, bugs: DataFrame, users: DataFrame
) -> DataFrame:
    """Return one row per project and assignee, excluding assignees missing from ``users``."""
    assignments = union_all(
        df.select("project_id", "assigned_to") for df in (tasks, bugs)
    )
    assignment_counts = (
        assignments.dropna()
        .groupBy("project_id", "assigned_to")
        .agg(count("*").alias("items"))
    )
    user_lookup = users.selectExpr(
        "id AS assigned_to", "created_at AS joined_at", "true AS known"
    )
    return with_lookups(
        assignment_counts, {"assigned_to": user_lookup}, row_id="project_id"
    ).filter("known")


def _get_linked_stories(tasks: DataFrame, stories: DataFrame) -> DataFrame:
    """Return one row per project and story referenced by its tasks, excluding ids missing from ``stories``."""
    project_stories = tasks.select("project_id", "story_id").dropna().distinct()
    story_lookup = stories.selectExpr("id AS story_id", "status", "true AS known")
    return with_lookups(
        project_stories, {"story_id": story_lookup}, row_id="project_id"
    ).filter("known")


def compute_project_metrics(
    projects: DataFrame,
    tasks: DataFrame,
    bugs: DataFrame,
    stories: DataFrame,
    users: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Compute the input metrics for the signals, one row per project."""
    now = timestamp_literal(as_of)
    finished_at = col("finished_date")
    is_due = col("deadline").isNotNull() & (
        finished_at.isNotNull() | (col("deadline") < utc_date(now))
    )
    min_effort = least("estimate", "consumed")
    max_effort = greatest("estimate", "consumed")
    is_done_with_effort = (
        (col("status") == "done") & (col("estimate") > 0) & (col("consumed") > 0)
    )
    metrics = with_aggregates(
        projects.select("id"),
        tasks,
        "project_id",
        tasks=count("*"),
        tasks_done=count_status("done"),
        recently_finished=count_if(
            finished_at.between(
                timestamp_literal(as_of - timedelta(days=RECENT_DAYS)), now
            )
        ),
        tasks_due=count_if(is_due),
        tasks_on_time=count_if(utc_date(finished_at) <= col("deadline")),
        mean_estimate=avg(when(col("estimate") > 0, col("estimate"))),
        mean_cycle_days=_mean_duration(micros_between("created_at", finished_at) / DAY),
        estimate_fit=avg(when(is_done_with_effort, min_effort / max_effort)),
    )
    metrics = with_aggregates(
        metrics,
        bugs,
        "project_id",
        bugs=count("*"),
        active_bugs=count_status("active"),
        severe_bugs=count_if(severity_code("severity") <= 2),
        mean_resolve_hours=_mean_duration(resolution_hours()),
    )
    metrics = with_aggregates(
        metrics,
        _get_project_members(tasks, bugs, users),
        "project_id",
        members=count("*"),
        member_items=F.sum("items"),
        busiest_member_items=F.max("items"),
        mean_tenure_days=_mean_duration(micros_between("joined_at", now) / DAY),
    )
    metrics = with_aggregates(
        metrics,
        _get_linked_stories(tasks, stories),
        "project_id",
        stories=count("*"),
        stories_delivered=count_status("done", "closed"),
    )
    return metrics.withColumnRenamed("id", "project_id")


def derive_innovation_dimensions(
    projects: DataFrame,
    tasks: DataFrame,
    bugs: DataFrame,
    stories: DataFrame,
    users: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Derive the six dimension scores for each project, using the innovation scorecard schema.

    Null signals are excluded from the mean. A dimension whose signals are all null gets the minimum score.
    """
    scores = {}
    for dimension, signals in _build_signals().items():
        non_null_count = sum(signal.isNotNull().cast("int") for signal in signals)
        mean = ratio(
            sum(coalesce(signal, lit(0.0)) for signal in signals), non_null_count
        )
        scores[dimension] = round_half_away(
            INNOVATION.lowest + (INNOVATION.highest - INNOVATION.lowest) * mean, 1
        )
    scored = compute_project_metrics(
        projects, tasks, bugs, stories, users, as_of
    ).withColumns(scores)
    return unpivot_scores(
        scored.withColumn("total_score", INNOVATION.total()), INNOVATION
    )
