"""Queries for individual dashboard panels and reports, and for the refresh job that writes them."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from sprintlake.jobs import dashboard as dashboard_job
from sprintlake.operators import dashboard, departments, distributions, members, trends
from sprintlake.plans import SNAPSHOT_DAY, SNAPSHOT_TIME
from sprintlake.sources.scratch import scratch_folder
from sprintlake.sources.tables import read_table, read_tables


def refresh_dashboard(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write every panel and return the stored summary counts."""
    return dashboard_job.refresh_dashboard(
        spark, folder, scratch_folder(spark, "store"), as_of
    )


def dashboard_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's ten summary counts."""
    return dashboard.dashboard_totals(
        *read_tables(spark, folder, "projects", "tasks", "bugs", "stories", "users")
    )


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row counts of the five main tables."""
    tables = ("users", "products", "projects", "tasks", "bugs")
    return distributions.table_row_counts(
        {table: read_table(spark, folder, table) for table in tables}
    )


def data_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Return status and severity histograms along with user, product and story counts."""
    tables = read_tables(
        spark, folder, "tasks", "bugs", "projects", "users", "products", "stories"
    )
    return distributions.data_insights(*tables)


def open_bug_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Count bugs that are not closed, by severity."""
    return distributions.open_bug_severity(read_table(spark, folder, "bugs"))


def portfolio_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize all projects, tasks and bugs in one row."""
    return dashboard.portfolio_summary(
        *read_tables(spark, folder, "projects", "tasks", "bugs")
    )


def tasks_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and done tasks per user."""
    return members.tasks_by_user(*read_tables(spark, folder, "users", "tasks"))


def workload_leaderboard(spark: SparkSession, folder: str, size: int = 20) -> DataFrame:
    """Return the top ``size`` users by task count."""
    return members.workload_leaderboard(
        *read_tables(spark, folder, "users", "tasks"), size
    )


def open_work_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Count open tasks and active bugs per user."""
    return members.open_work_by_user(
        *read_tables(spark, folder, "users", "tasks", "bugs")
    )


def department_workload_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count members and open work items per department, including all descendant departments."""
    return departments.department_workload_rollup(
        *read_tables(spark, folder, "departments", "users", "tasks", "bugs")
    )


def weekly_active_members(spark: SparkSession, folder: str) -> DataFrame:
    """Count activities and distinct active members per week."""
    return members.weekly_active_members(read_table(spark, folder, "activities"))


def open_project_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return progress, remaining tasks and progress bands for projects that are not closed."""
    return dashboard.open_project_progress(
        *read_tables(spark, folder, "projects", "tasks")
    )


def task_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each project's tasks by task board status."""
    return dashboard.task_status_counts(
        *read_tables(spark, folder, "projects", "tasks")
    )


def recent_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most recent audit trail entries."""
    return dashboard.recent_activity(read_table(spark, folder, "activities"))


def daily_throughput(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count finished tasks and resolved bugs in each of the last seven 24-hour buckets."""
    return trends.daily_throughput(*read_tables(spark, folder, "tasks", "bugs"), as_of)


def throughput_summary(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count tasks finished in the last week, and tasks finished and bugs resolved in the last 24 hours."""
    return trends.throughput_summary(daily_throughput(spark, folder, as_of))


def snapshot_deltas(
    spark: SparkSession, folder: str, run_date: date = SNAPSHOT_DAY, days: int = 30
) -> DataFrame:
    """Return day-over-day changes in each project's task and bug totals."""
    return trends.snapshot_deltas(
        *read_tables(spark, folder, "projects", "tasks", "bugs"), run_date, days
    )


def cumulative_growth(
    spark: SparkSession, folder: str, run_date: date = SNAPSHOT_DAY, days: int = 30
) -> DataFrame:
    """Return daily running totals of the tracker's work items and activities."""
    tables = read_tables(spark, folder, "tasks", "bugs", "stories", "activities")
    return trends.cumulative_growth(*tables, run_date, days)
