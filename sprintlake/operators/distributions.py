"""Status and severity distributions of tasks and bugs, and bug resolution times."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, percentile_approx

from sprintlake.functions.severity import severity_code, severity_label
from sprintlake.functions.times import HOUR, micros_between
from sprintlake.functions.values import count_status, recode
from sprintlake.operators.joins import union_all

# Display names for the severity labels on the dashboard.
SEVERITY_DISPLAY_NAMES = {
    "fatal": "致命",
    "serious": "严重",
    "normal": "一般",
    "minor": "轻微",
    "suggestion": "建议",
}
RESOLUTION_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def resolution_hours() -> Column:
    """Return the fractional hours from a bug's creation to its resolution."""
    return micros_between("created_at", "resolved_at") / HOUR


def normalize_severity(bugs: DataFrame, unknown: str | None = "normal") -> DataFrame:
    """Add ``severity_label`` and ``severity_code``, mapping unrecognized severities to ``unknown``."""
    return bugs.withColumns(
        {
            "severity_label": severity_label("severity", unknown),
            "severity_code": severity_code("severity", unknown),
        }
    )


def task_status_distribution(tasks: DataFrame) -> DataFrame:
    """Count tasks by raw status value."""
    return tasks.groupBy("status").agg(count("*").alias("task_count"))


def severity_label_distribution(bugs: DataFrame) -> DataFrame:
    """Count bugs by severity label. This report treats unrecognized severities as minor."""
    label = severity_label("severity", unknown="minor").alias("severity_label")
    return (
        bugs.groupBy("severity")
        .count()
        .groupBy(label)
        .agg(F.sum("count").alias("bug_count"))
    )


def bug_severity_stats(bugs: DataFrame) -> DataFrame:
    """Return the bug count, resolved count and mean resolution hours by project and raw severity."""
    return bugs.groupBy("project_id", "severity").agg(
        count("*").alias("bug_count"),
        count_status("resolved").alias("resolved_count"),
        avg(resolution_hours()).alias("avg_resolve_hours"),
    )


def open_bug_severity(bugs: DataFrame) -> DataFrame:
    """Count non-closed bugs, including resolved ones, by raw severity and add a display label."""
    display_label = recode("severity", SEVERITY_DISPLAY_NAMES, default=col("severity"))
    counts = bugs.filter(col("status") != "closed").groupBy("severity").count()
    return counts.select(
        "severity",
        display_label.alias("display_label"),
        col("count").alias("bug_count"),
    )


def resolve_time_percentiles(bugs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return approximate percentiles of bug resolution hours per product, excluding negative durations.

    The percentiles come from a mergeable sketch, so a product's bugs are never shuffled to one partition. Each
    is a duration observed for that product, with a relative rank error of at most ``1 / accuracy``.
    """
    durations = bugs.select("product_id", resolution_hours().alias("hours")).filter(
        col("hours") >= 0
    )
    product_stats = durations.groupBy("product_id").agg(
        count("*").alias("bug_count"),
        percentile_approx("hours", list(RESOLUTION_QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantiles = [
        col("quantiles")[index].alias(name)
        for index, name in enumerate(RESOLUTION_QUANTILES)
    ]
    return product_stats.select("product_id", "bug_count", *quantiles)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_all(
        df.select(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def data_insights(
    tasks: DataFrame,
    bugs: DataFrame,
    projects: DataFrame,
    users: DataFrame,
    products: DataFrame,
    stories: DataFrame,
) -> DataFrame:
    """Profile the tracker data with three histograms of raw values and three table row counts."""
    histograms = {
        "task_distribution": (tasks, "status"),
        "bug_severity_distribution": (bugs, "severity"),
        "project_status": (projects, "status"),
    }
    value_counts = [
        df.groupBy(col(column).alias("label"))
        .count()
        .select(lit(section), "label", "count")
        for section, (df, column) in histograms.items()
    ]
    totals = table_row_counts(
        {"total_users": users, "total_products": products, "total_stories": stories}
    )
    sections = [*value_counts, totals.select("table_name", lit("all"), "row_count")]
    return union_all(
        section.toDF("section", "label", "row_count") for section in sections
    )
