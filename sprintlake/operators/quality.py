"""Data quality checks for constraints the tracker does not enforce: allowed values and foreign keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from sprintlake import vocabulary
from sprintlake.operators.joins import fits_broadcast, union_all, with_lookups
from sprintlake.sources.scratch import materialize

# Validation rules by table and column: a tuple of allowed values, or the table that a foreign key references.
RULES = {
    "users": {"role": vocabulary.ROLES},
    "projects": {"status": vocabulary.PROJECT_STATUSES},
    "stories": {"status": vocabulary.STORY_STATUSES, "product_id": "products"},
    "tasks": {
        "status": vocabulary.TASK_STATUSES,
        "priority": vocabulary.TASK_PRIORITIES,
        "project_id": "projects",
        "assigned_to": "users",
        "story_id": "stories",
    },
    "bugs": {
        "severity": vocabulary.SEVERITIES,
        "status": vocabulary.BUG_STATUSES,
        "project_id": "projects",
        "assigned_to": "users",
        "product_id": "products",
    },
}
AUDITED_TABLES = (*RULES, "products")


def _build_foreign_key_check(
    df: DataFrame, column: str, parent_df: DataFrame
) -> tuple[DataFrame, Column]:
    """Return a lookup keyed on ``column`` and a predicate that flags orphaned rows once the lookup is joined.

    If the parent ids are too large to broadcast, anti-join the distinct foreign keys instead. The few orphaned
    keys can usually be broadcast, which avoids shuffling the table once per foreign key.
    """
    match_col = f"{column}_listed"
    parent_ids = parent_df.select(col("id").alias(column))
    if fits_broadcast(parent_ids):
        return parent_ids.withColumn(match_col, lit(True)), isnull(match_col)
    orphaned_keys = materialize(
        df.select(column).distinct().join(parent_ids, column, "left_anti")
    )
    return orphaned_keys.withColumn(match_col, lit(True)), isnotnull(match_col)


def build_table_checks(
    table: str, tables: Mapping[str, DataFrame]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``table`` joined to its lookups, and a predicate per column that flags invalid non-null values."""
    lookups, checks = {}, {}
    for column, rule in RULES.get(table, {}).items():
        if isinstance(rule, str):
            lookups[column], violates_rule = _build_foreign_key_check(
                tables[table], column, tables[rule]
            )
        else:
            violates_rule = ~col(column).isin(*rule)
        checks[column] = col(column).isNotNull() & violates_rule
    return with_lookups(tables[table], lookups), checks


def find_invalid_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return every value that violates a rule as ``(table_name, row_id, column_name, bad_value)``."""
    violations = []
    for table in RULES:
        df, checks = build_table_checks(table, tables)
        invalid_values = [
            when(is_invalid, col(column).cast("string")).alias(column)
            for column, is_invalid in checks.items()
        ]
        checked_df = df.select(
            lit(table).alias("table_name"), col("id").alias("row_id"), *invalid_values
        )
        violations.append(
            checked_df.unpivot(
                ["table_name", "row_id"], None, "column_name", "bad_value"
            )
        )
    return union_all(violations).filter(col("bad_value").isNotNull())


def quality_summary(
    tables: Mapping[str, DataFrame], violations: DataFrame
) -> DataFrame:
    """Count rows, nulls and ``violations`` (from :func:`find_invalid_values`) for each checked column."""
    dfs = [
        violations.selectExpr(
            "concat(table_name, '.', column_name) AS column_name", "1L AS bad_count"
        )
    ]
    for table, rules in RULES.items():
        column_stats = [
            struct(
                lit(f"{table}.{column}").alias("column_name"),
                count("*").alias("row_count"),
                count_if(isnull(column)).alias("null_count"),
            )
            for column in rules
        ]
        dfs.append(
            tables[table]
            .agg(array(*column_stats).alias("lines"))
            .select(inline("lines"))
        )
    counts = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("row_count", "null_count", "bad_count")
    ]
    return union_all(dfs).groupBy("column_name").agg(*counts)
