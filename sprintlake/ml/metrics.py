"""Model evaluation metrics. Scored inputs must have ``label`` and ``predicted`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from sprintlake.ml.features import severity_examples, timed_tasks
from sprintlake.operators import rules
from sprintlake.operators.joins import union_all


def regression_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute one row of ``samples``, ``mae``, ``rmse`` and ``r2`` in one pass. ``r2`` is null for constant labels."""
    error = col("predicted") - col("label")
    mse = avg(error * error)
    return scored_df.agg(
        count("*").alias("samples"),
        avg(F.abs(error)).alias("mae"),
        sqrt(mse).alias("rmse"),
        when(
            F.min("label") < F.max("label"), 1 - try_divide(mse, var_pop("label"))
        ).alias("r2"),
    )


def classification_metrics(
    scored_df: DataFrame, weight: str | None = None
) -> DataFrame:
    """Compute one row of ``samples`` and ``accuracy``. ``weight`` names a column with each row's example count."""
    row_weight = col(weight) if weight else lit(1)
    num_correct = F.sum(when(col("predicted") == col("label"), row_weight).otherwise(0))
    return scored_df.agg(
        zeroifnull(F.sum(row_weight)).alias("samples"),
        (num_correct / F.sum(row_weight)).alias("accuracy"),
    )


def evaluate_rule_baselines(
    tasks: DataFrame, deals: DataFrame, bugs: DataFrame
) -> DataFrame:
    """Evaluate the three rule-based predictors against actual outcomes, returning one row per predictor and metric."""
    durations_df = timed_tasks(tasks).select(
        col("consumed").alias("label"), rules.rule_based_hours().alias("predicted")
    )
    billed_df = rules.with_rule_amount(
        deals.filter(col("total_amount").isNotNull()), col("sold_on")
    )
    severities_df = rules.with_keyword_severity(
        severity_examples(bugs)
    ).withColumnRenamed("severity", "predicted")
    metrics_by_predictor = {
        "duration_rule": regression_metrics(durations_df),
        "sales_rule": regression_metrics(
            billed_df.selectExpr("total_amount AS label", "rule_amount AS predicted")
        ),
        "severity_rule": classification_metrics(severities_df),
    }
    return union_all(
        metrics_df.unpivot("samples", None, "metric", "metric_value").withColumn(
            "predictor", lit(predictor)
        )
        for predictor, metrics_df in metrics_by_predictor.items()
    ).select("predictor", "metric", "samples", "metric_value")
