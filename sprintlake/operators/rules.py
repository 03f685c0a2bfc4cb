"""Rule-based predictions, used as fallbacks and baselines for the models."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    lit,
    lower,
    nanvl,
    try_divide,
    weekday,
    when,
)

from sprintlake.functions.numbers import band, round_half_away
from sprintlake.functions.values import recode

Keywords = Mapping[str, Sequence[str]]

# Title keywords for each severity level, most severe first.
SEVERITY_KEYWORDS = {
    "fatal": ("崩溃", "死机", "数据丢失", "安全漏洞", "资金", "越权", "注入"),
    "serious": ("超时", "白屏", "报错", "500", "无法", "异常", "错误", "失败"),
    "normal": ("显示", "样式", "偏移", "乱码", "格式", "排列", "排序"),
    "minor": ("拼写", "颜色", "间距", "提示", "文案", "建议"),
}
# The keyword rule also matches the name of each level.
SEVERITY_RULES = {level: (*words, level) for level, words in SEVERITY_KEYWORDS.items()}
MIN_KEYWORD_SHARE = 0.3

# Multiplier applied to a task's estimate, by priority; other priorities use 1.0.
PRIORITY_DURATION_FACTORS = {"urgent": 0.7, "high": 0.85, "low": 1.3}
DEFAULT_ESTIMATE_HOURS = 16.0
MIN_ESTIMATE_HOURS = 0.5

DEAL_DEFAULTS = {"quantity": 1.0, "unit_price": 5000.0, "discount": 0.0}
WEEKEND_PRICE_FACTOR = 0.8

# Exclusive lower bound on the predicted sales amount for each trend.
TREND_THRESHOLDS = {
    "strong growth": 100_000,
    "steady rise": 50_000,
    "mild growth": 20_000,
    "flat": 5_000,
}
TREND_ADVICE = {
    "strong growth": "Secure stock and delivery capacity now.",
    "steady rise": "Keep to the current plan and watch the competition.",
    "mild growth": "Put more into campaigns that turn interest into orders.",
    "flat": "Look after existing customers and test new offers.",
    "needs attention": "Find out what holds sales back before spending more.",
}


def keyword_hits(text: Column, keywords: Keywords) -> dict[str, Column]:
    """Build a ``<level>_hits`` column per level that counts how many of its keywords occur in ``text``."""
    return {
        f"{level}_hits": sum(text.contains(word).cast("int") for word in words)
        for level, words in keywords.items()
    }


def with_keyword_severity(df: DataFrame, rules: Keywords = SEVERITY_RULES) -> DataFrame:
    """Derive ``severity``, ``confidence``, ``method`` and per-level hit counts from each row's ``title``.

    Pick the level with the most hits, breaking ties by higher severity. If no level reaches ``MIN_KEYWORD_SHARE``
    of the hits, default to ``normal`` with confidence 0.5. A null or empty title gets ``normal`` with confidence 0.
    """
    hits = keyword_hits(col("lowered"), rules)
    counts = [col(name) for name in hits]
    max_hits = greatest(*counts)
    top_level = coalesce(
        *(when(count == max_hits, level) for level, count in zip(rules, counts))
    )
    hit_ratio = try_divide(max_hits, sum(counts))
    is_confident = hit_ratio >= MIN_KEYWORD_SHARE
    is_title_empty = col("lowered") == ""
    output_cols = {
        "severity": when(is_confident, top_level).otherwise("normal"),
        "confidence": when(is_title_empty, 0.0)
        .when(is_confident, round_half_away(hit_ratio, 3))
        .otherwise(0.5),
        "method": when(is_title_empty, "default").otherwise("keyword_rules"),
    }
    normalized_df = df.withColumn("lowered", lower(coalesce("title", lit(""))))
    return (
        normalized_df.withColumns(hits)
        .withColumns(output_cols)
        .select(*df.drop(*output_cols).columns, *output_cols, *hits)
    )


def keyword_severity(bugs: DataFrame, rules: Keywords = SEVERITY_RULES) -> DataFrame:
    """Predict each bug's severity from its title; see :func:`with_keyword_severity`."""
    return with_keyword_severity(bugs.selectExpr("id AS bug_id", "title"), rules).drop(
        "title"
    )


def rule_based_hours() -> Column:
    """Return a task's expected duration in hours, based on its ``estimate`` and ``priority``."""
    return col("estimate") * recode("priority", PRIORITY_DURATION_FACTORS, 1.0)


def prepare_task_estimates(tasks: DataFrame) -> DataFrame:
    """Fill a null ``estimate`` with the default and drop tasks estimated below ``MIN_ESTIMATE_HOURS``."""
    return tasks.fillna({"estimate": DEFAULT_ESTIMATE_HOURS}).filter(
        col("estimate") >= MIN_ESTIMATE_HOURS
    )


def build_duration_prediction(
    tasks: DataFrame, hours: Column, low_factor: float, method: str
) -> DataFrame:
    """Return the predicted ``hours`` per task, with a range from ``low_factor`` to 1.5 times the prediction."""
    return tasks.withColumn("hours", hours).select(
        col("id").alias("task_id"),
        col("estimate").alias("estimate_hours"),
        round_half_away(col("hours"), 1).alias("predicted_hours"),
        round_half_away(col("hours") * low_factor, 1).alias("range_low"),
        round_half_away(col("hours") * 1.5, 1).alias("range_high"),
        lit(method).alias("method"),
    )


def duration_heuristic(tasks: DataFrame) -> DataFrame:
    """Predict each task's duration and range using only its estimate and priority."""
    return build_duration_prediction(
        prepare_task_estimates(tasks), rule_based_hours(), 0.7, "heuristic"
    )


def with_rule_amount(deals: DataFrame, sold_on: Column) -> DataFrame:
    """Add the unrounded ``rule_amount``: quantity times unit price, reduced on weekends, minus the discount."""
    factor = when(weekday(sold_on) >= 5, WEEKEND_PRICE_FACTOR).otherwise(1.0)
    amount = col("quantity") * col("unit_price") * factor - col("discount")
    return deals.fillna(DEAL_DEFAULTS).withColumn("rule_amount", amount)


def sales_rule_estimate(deals: DataFrame, run_date: date) -> DataFrame:
    """Predict each deal's amount with the pricing rule. A null ``sold_on`` defaults to ``run_date``."""
    return with_rule_amount(deals, coalesce("sold_on", lit(run_date))).select(
        "deal_id",
        round_half_away(col("rule_amount"), 2).alias("predicted_amount"),
        lit(0.7).alias("confidence"),
        lit("rule_based_v0").alias("model_version"),
        lit("rule_based_fallback").alias("method"),
    )


def explain_predictions(predictions: DataFrame) -> DataFrame:
    """Bucket each deal's ``predicted_amount`` into a trend and add an explanation with advice.

    Amounts may be numeric or strings; null, NaN and unparseable values are treated as 0.
    """
    amount = nanvl(
        coalesce(col("predicted_amount").try_cast("double"), lit(0.0)), lit(0.0)
    )
    trend = band(
        col("prediction"), TREND_THRESHOLDS, "needs attention", inclusive=False
    )
    explanation = concat(
        lit("Model "),
        "model_version",
        lit(" rates the outlook as: "),
        "trend",
        lit(". "),
        "advice",
    )
    return (
        predictions.withColumn("prediction", amount)
        .withColumn("trend", trend)
        .withColumn("advice", recode("trend", TREND_ADVICE))
        .select("deal_id", "prediction", "trend", explanation.alias("explanation"))
    )
