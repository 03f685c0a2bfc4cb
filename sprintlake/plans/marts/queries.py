"""Queries for individual marts and for the batch jobs that materialize them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sprintlake.jobs import load, marts
from sprintlake.ml import features
from sprintlake.operators import distributions, health, members, trends, variance
from sprintlake.plans import SNAPSHOT_DAY
from sprintlake.sources.scratch import scratch_folder
from sprintlake.sources.tables import read_table, read_tables


def load_entity_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the eight tracker tables into a store and report the row count and ID range of each."""
    return load.load_entity_tables(spark, folder, scratch_folder(spark, "store"))


def refresh_full_marts(
    spark: SparkSession, folder: str, run_date: date = SNAPSHOT_DAY
) -> DataFrame:
    """Run the full batch job and report row and work item counts for each of its five marts."""
    return marts.refresh_full_marts(
        spark, folder, scratch_folder(spark, "store"), run_date
    )


def refresh_light_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the lightweight batch job and return the health mart it writes."""
    return marts.refresh_light_marts(spark, folder, scratch_folder(spark, "store"))


def project_health(
    spark: SparkSession, folder: str, run_date: date = SNAPSHOT_DAY
) -> DataFrame:
    """Compute each project's health score and risk level from completed tasks, resolved bugs and overdue work."""
    return health.project_health(
        *read_tables(spark, folder, "projects", "tasks", "bugs"), run_date
    )


def project_health_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a simplified health score for each project, ignoring overdue work."""
    return health.project_health_simple(
        *read_tables(spark, folder, "projects", "tasks", "bugs")
    )


def member_performance(
    spark: SparkSession, folder: str, run_date: date = SNAPSHOT_DAY
) -> DataFrame:
    """Compute each member's efficiency and mean estimated and actual hours."""
    return members.member_performance(
        *read_tables(spark, folder, "users", "tasks", "bugs"), run_date
    )


def member_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all members by efficiency."""
    return members.member_ranking(*read_tables(spark, folder, "users", "tasks", "bugs"))


def estimate_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare actual and estimated hours on each member's completed tasks."""
    return variance.estimate_accuracy(*read_tables(spark, folder, "users", "tasks"))


def schedule_variance(
    spark: SparkSession, folder: str, run_date: date = SNAPSHOT_DAY
) -> DataFrame:
    """Report schedule variance and overdue tasks for each unfinished project."""
    return variance.schedule_variance(
        *read_tables(spark, folder, "projects", "tasks"), run_date
    )


def bug_severity_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bug count, resolved count and mean resolution time in hours, by project and severity."""
    return distributions.bug_severity_stats(read_table(spark, folder, "bugs"))


def resolve_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute percentiles of bug resolution time in hours, by product."""
    return distributions.resolve_time_percentiles(read_table(spark, folder, "bugs"))


def weekly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Count tasks and bugs created per project and week, and how many of them are now complete."""
    return trends.weekly_trends(*read_tables(spark, folder, "tasks", "bugs"))


def monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Count tasks and bugs created per project and month, and how many of them are now complete."""
    return trends.monthly_trends(*read_tables(spark, folder, "tasks", "bugs"))


def training_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Combine task and bug training examples and their targets into one table."""
    return features.training_examples(*read_tables(spark, folder, "tasks", "bugs"))


def normalize_severity(
    spark: SparkSession, folder: str, unknown: str | None = None
) -> DataFrame:
    """Map each bug's severity to the canonical scale. Unrecognized values become null by default."""
    return distributions.normalize_severity(
        read_table(spark, folder, "bugs").select("id", "severity"), unknown
    )


def severity_label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count bugs by normalized severity label."""
    return distributions.severity_label_distribution(read_table(spark, folder, "bugs"))


def task_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count tasks by status."""
    return distributions.task_status_distribution(read_table(spark, folder, "tasks"))
