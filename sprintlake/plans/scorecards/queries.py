"""Queries for the innovation and technology-transfer scorecards and the data asset catalogue."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from sprintlake.operators import assets, innovation_signals, scorecards
from sprintlake.plans import SNAPSHOT_DAY, SNAPSHOT_TIME
from sprintlake.sources.tables import read_table, read_tables


def innovation_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Combine each project's six latest innovation scores into a weighted index and a level."""
    return scorecards.innovation_scorecard(
        read_table(spark, folder, "dimension_scores")
    )


def weakest_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each project's three weakest innovation dimensions, with a priority and recommendation."""
    return scorecards.weakest_dimensions(read_table(spark, folder, "dimension_scores"))


def score_trend(
    spark: SparkSession, folder: str, run_date: date = SNAPSHOT_DAY
) -> DataFrame:
    """Compute the change in each project's innovation index over the last 7 and 30 days."""
    return scorecards.score_trend(
        read_table(spark, folder, "dimension_scores"), run_date
    )


def innovation_overview(
    spark: SparkSession, folder: str, run_date: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return each project's innovation index, level and week-over-week change."""
    return scorecards.innovation_overview(
        read_table(spark, folder, "dimension_scores"), run_date
    )


def transfer_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Grade each project's technology-transfer potential and benchmark it against the industry."""
    return scorecards.transfer_scorecard(read_table(spark, folder, "dimension_scores"))


def rank_transfer_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each project's commercialization paths, most suitable first."""
    return scorecards.rank_transfer_paths(read_table(spark, folder, "dimension_scores"))


def derive_innovation_dimensions(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Derive each project's six innovation scores from its tasks, bugs, stories and team."""
    tables = read_tables(spark, folder, "projects", "tasks", "bugs", "stories", "users")
    return innovation_signals.derive_innovation_dimensions(*tables, as_of)


def tracker_asset_catalogue(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Catalogue the tracker tables as data assets, with volume, quality and growth metrics."""
    tables = {
        table: read_table(spark, folder, table) for table in assets.TRACKER_ASSETS
    }
    return assets.tracker_asset_catalogue(tables, as_of)
