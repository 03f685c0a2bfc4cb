"""Queries that produce rule-based predictions and inputs for the assistant."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sprintlake.jobs.assistant import write_prompts
from sprintlake.operators import assistant, forecast, health, logs, rules
from sprintlake.plans import SNAPSHOT_DAY
from sprintlake.sources.scratch import scratch_folder
from sprintlake.sources.tables import read_table, read_tables


def keyword_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each bug's severity from keywords in its title."""
    return rules.keyword_severity(read_table(spark, folder, "bugs"))


def duration_heuristic(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each task's duration in hours, with lower and upper bounds, from its estimate and priority."""
    return rules.duration_heuristic(read_table(spark, folder, "tasks"))


def project_risk_heuristic(spark: SparkSession, folder: str) -> DataFrame:
    """Assess each project's risk from completion, bug resolution and backlog, and list the contributing factors."""
    return health.project_risk_heuristic(
        *read_tables(spark, folder, "projects", "tasks", "bugs")
    )


def sales_rule_estimate(
    spark: SparkSession, folder: str, run_date: date = SNAPSHOT_DAY
) -> DataFrame:
    """Compute a rule-based estimate of each deal's amount."""
    return rules.sales_rule_estimate(read_table(spark, folder, "deals"), run_date)


def explain_predictions(
    spark: SparkSession, folder: str, run_date: date = SNAPSHOT_DAY
) -> DataFrame:
    """Classify each deal's estimated amount as a trend, with a text explanation and recommendation."""
    return rules.explain_predictions(sales_rule_estimate(spark, folder, run_date))


def forecast_series(
    spark: SparkSession, folder: str, run_date: date = SNAPSHOT_DAY, horizon: int = 30
) -> DataFrame:
    """Forecast each product's daily sales for the next ``horizon`` days."""
    deals = read_table(spark, folder, "deals")
    return forecast.forecast_series(
        deals, "product_id", "sold_on", "total_amount", run_date, horizon
    )


def classify_log_lines(spark: SparkSession, folder: str, lines: int = 80) -> DataFrame:
    """Classify the most recent build log lines from each source as error, warning or normal."""
    return logs.classify_log_lines(read_table(spark, folder, "activities"), lines)


def analysis_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a table with one LLM prompt per bug and per project."""
    return write_prompts(spark, folder, scratch_folder(spark, "store"))


def conversation_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last ten messages of each conversation, preceded by a system message."""
    return assistant.conversation_context(read_table(spark, folder, "conversations"))
