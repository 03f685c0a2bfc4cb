"""Data asset catalogue.

A catalogue has one row per asset: ``asset_key``, ``name``, ``category``, ``value_level`` (1 to 5),
``quality_score`` (0 to 100) and ``data_volume``.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from sprintlake.functions.numbers import percent, round_half_away
from sprintlake.functions.times import timestamp_literal
from sprintlake.operators.joins import union_all
from sprintlake.operators.listings import filter_by_values
from sprintlake.operators.quality import build_table_checks

HIGH_VALUE_LEVEL = 4
GROWTH_DAYS = 30
# Maps each tracker table to its asset name, category and value level.
TRACKER_ASSETS = {
    "projects": ("Project register", "planning", 5),
    "products": ("Product register", "planning", 3),
    "stories": ("Requirement backlog", "planning", 4),
    "tasks": ("Task records", "delivery", 4),
    "bugs": ("Defect records", "quality", 5),
    "users": ("Member directory", "people", 3),
}


def tracker_asset_catalogue(
    tables: Mapping[str, DataFrame], as_of: datetime
) -> DataFrame:
    """Build the catalogue of ``TRACKER_ASSETS``, profiling each table in a single pass.

    ``completeness`` is the percentage of non-null values, ``validity`` is the percentage of rows that pass the
    data quality checks, and ``quality_score`` is their mean. ``growth_percent`` is the number of rows created in
    the last ``GROWTH_DAYS`` days as a percentage of those created earlier.
    """
    created_at = col("created_at")
    cutoff = timestamp_literal(as_of - timedelta(days=GROWTH_DAYS))
    profiles = []
    for table, (name, category, value_level) in TRACKER_ASSETS.items():
        df, failure_conditions = build_table_checks(table, tables)
        columns = tables[table].columns
        row_count = count("*")
        invalid_count = count_if(
            array_contains(array(lit(False), *failure_conditions.values()), True)
        )
        profiles.append(
            df.select(
                lit(table).alias("asset_key"),
                lit(name).alias("name"),
                lit(category).alias("category"),
                lit(value_level).alias("value_level"),
                row_count.alias("data_volume"),
                percent(sum(map(count, columns)), row_count * len(columns)).alias(
                    "completeness"
                ),
                percent(row_count - invalid_count, row_count).alias("validity"),
                percent(
                    count_if(created_at >= cutoff), count_if(created_at < cutoff)
                ).alias("growth_percent"),
            )
        )
    quality_score = round_half_away((col("completeness") + col("validity")) / 2, 1)
    return union_all(profiles).withColumn(
        "quality_score", when(col("data_volume") > 0, quality_score)
    )


def filter_assets(assets: DataFrame, category: str | None = None) -> DataFrame:
    """Filter assets by ``category``, if given, and add the number of matching rows as ``total``."""
    matches = filter_by_values(assets, category=category)
    return matches.withColumn("total", matches.groupBy().count().scalar())


def asset_overview(assets: DataFrame) -> DataFrame:
    """Summarize the catalogue in one row: asset count, categories, volume, mean quality and high-value asset count."""
    per_category = assets.groupBy("category").agg(
        count("*").alias("assets"),
        F.sum("data_volume").alias("volume"),
        F.sum("quality_score").alias("quality"),
        count("quality_score").alias("scored"),
        count_if(col("value_level") >= HIGH_VALUE_LEVEL).alias("high_value"),
    )
    return per_category.agg(
        zeroifnull(F.sum("assets")).alias("total_assets"),
        count("category").alias("total_categories"),
        array_join(sort_array(collect_list("category")), ",").alias("categories"),
        zeroifnull(F.sum("volume")).alias("total_volume"),
        round_half_away(try_divide(F.sum("quality"), F.sum("scored")), 1).alias(
            "avg_quality_score"
        ),
        zeroifnull(F.sum("high_value")).alias("high_value_count"),
    )
