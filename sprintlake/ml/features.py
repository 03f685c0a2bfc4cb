"""Build the training examples and features for each model as plain DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    dayofmonth,
    length,
    lit,
    month,
    pmod,
    weekday,
    when,
    xxhash64,
    zeroifnull,
)

from sprintlake.functions.severity import severity_code, severity_label
from sprintlake.functions.values import recode
from sprintlake.ml.model import SEED
from sprintlake.operators import health
from sprintlake.operators.joins import union_all
from sprintlake.operators.rollups import project_counts
from sprintlake.operators.rules import DEAL_DEFAULTS, SEVERITY_KEYWORDS, keyword_hits

TITLE_FEATURES = (
    *(f"{level}_hits" for level in SEVERITY_KEYWORDS),
    "title_length",
    "has_ascii_nonletter",
)
DURATION_FEATURES = ("estimate", "priority_code", "project_id", "assignee_id")
RISK_FEATURES = (*health.WORK_COUNT_COLUMNS, "completion_rate", "bug_resolve_rate")
SALES_FEATURES = (*DEAL_DEFAULTS, "day_of_week", "day_of_month", "month")

# Ordinal encoding of task priorities; any other priority defaults to medium.
PRIORITY_CODES = {"urgent": 5, "high": 4, "medium": 3, "low": 2}
TEST_SPLIT_MODULUS = 5


def with_title_features(df: DataFrame) -> DataFrame:
    """Add the ``TITLE_FEATURES`` columns, computed from the raw ``title``. A null title is treated as empty."""
    title = coalesce("title", lit(""))
    character_features = {
        "title_length": length(title),
        "has_ascii_nonletter": title.rlike(r"[\p{ASCII}&&[^A-Za-z]]").cast("int"),
    }
    return df.withColumns(keyword_hits(title, SEVERITY_KEYWORDS) | character_features)


def title_features(bugs: DataFrame) -> DataFrame:
    """Return the severity model's six title features for each bug, also concatenated into ``feature_text``."""
    return with_title_features(bugs).select(
        col("id").alias("bug_id"),
        *TITLE_FEATURES,
        concat_ws(" ", *TITLE_FEATURES).alias("feature_text"),
    )


def severity_examples(bugs: DataFrame) -> DataFrame:
    """Return ``(bug_id, title, label)`` for bugs with a non-empty title and a recognized severity."""
    labelled_df = bugs.select(
        col("id").alias("bug_id"), "title", severity_label("severity").alias("label")
    )
    return labelled_df.filter((col("title") != "") & col("label").isNotNull())


def with_duration_features(tasks: DataFrame) -> DataFrame:
    return tasks.withColumns(
        {
            "priority_code": recode(
                "priority", PRIORITY_CODES, PRIORITY_CODES["medium"]
            ),
            "assignee_id": zeroifnull("assigned_to"),
        }
    )


def timed_tasks(tasks: DataFrame) -> DataFrame:
    """Filter to tasks with positive estimated and consumed hours, regardless of status."""
    return tasks.filter((col("estimate") > 0) & (col("consumed") > 0))


def duration_features(tasks: DataFrame) -> DataFrame:
    """Build the duration model's examples, labelled with the consumed hours."""
    return with_duration_features(timed_tasks(tasks)).selectExpr(
        "id AS task_id", *DURATION_FEATURES, "consumed AS label"
    )


def with_risk_features(
    projects: DataFrame, tasks: DataFrame, bugs: DataFrame
) -> DataFrame:
    rates = {
        "completion_rate": health.completion_rate(),
        "bug_resolve_rate": health.bug_resolve_rate(),
    }
    return project_counts(projects, tasks, bugs).withColumns(rates)


def risk_features(projects: DataFrame, tasks: DataFrame, bugs: DataFrame) -> DataFrame:
    """Build the risk model's examples: projects with at least one task or bug, labelled from delivery points only.

    Delivery points are at most 70, so no example is labelled low risk.
    """
    points = health.delivery_points(col("completion_rate"), col("bug_resolve_rate"))
    risk_codes = {level: code for code, level in enumerate(health.RISK_LEVELS)}
    return (
        with_risk_features(projects, tasks, bugs)
        .filter(col("task_total") + col("bug_total") > 0)
        .select(
            col("id").alias("project_id"),
            *RISK_FEATURES,
            health.risk_level(points).alias("risk_level"),
        )
        .withColumn("label", recode("risk_level", risk_codes))
    )


def with_sales_features(deals: DataFrame, sold_on: Column) -> DataFrame:
    date_features = {
        "day_of_week": weekday(sold_on),
        "day_of_month": dayofmonth(sold_on),
        "month": month(sold_on),
    }
    return deals.withColumns(date_features).fillna(
        DEAL_DEFAULTS | {"day_of_week": 0, "day_of_month": 1, "month": 1}
    )


def sales_features(deals: DataFrame) -> DataFrame:
    """Build the sales models' examples, labelled with the billed amount, or quantity times unit price if it is null."""
    label = coalesce("total_amount", col("quantity") * col("unit_price"))
    return with_sales_features(deals, col("sold_on")).select(
        "deal_id", *SALES_FEATURES, label.alias("label")
    )


def with_split(df: DataFrame, key_col: str, seed: int = SEED) -> DataFrame:
    """Add a ``split`` column that assigns about 20% of the examples to test and the rest to train.

    The assignment is a hash of ``key_col`` and ``seed``, so it does not depend on row order, partitioning
    or dataset size.
    """
    is_test = pmod(xxhash64(lit(seed), key_col), lit(TEST_SPLIT_MODULUS)) == 0
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def holdout_split(bugs: DataFrame, tasks: DataFrame, deals: DataFrame) -> DataFrame:
    """Return the train/test assignment of every example for the three models that use a holdout set."""
    datasets = {
        "bug_severity": severity_examples(bugs).selectExpr("bug_id AS id"),
        "task_duration": timed_tasks(tasks).select("id"),
        "sales": deals.selectExpr("deal_id AS id"),
    }
    combined_df = union_all(
        ids_df.select(lit(name).alias("dataset"), "id")
        for name, ids_df in datasets.items()
    )
    return with_split(combined_df, "id")


def training_examples(tasks: DataFrame, bugs: DataFrame) -> DataFrame:
    """Union tasks (labelled with consumed hours) and bugs (labelled with severity code) into one training table."""
    durations_df = tasks.filter(col("consumed").isNotNull()).withColumns(
        {"target_label": lit("task_duration"), "target_value": col("consumed")}
    )
    severities_df = bugs.drop("priority").withColumns(
        {
            "target_label": lit("bug_severity"),
            "target_value": severity_code("severity").cast("double"),
        }
    )
    return union_all([durations_df, severities_df]).select(
        "target_label",
        "id",
        "name",
        "title",
        "estimate",
        "priority",
        "project_id",
        "assigned_to",
        "target_value",
    )
