"""Weighted scorecards computed from project ratings.

Ratings have the schema ``(score_id, project_id, card, dimension, score, scored_at)``. A null ``project_id``
represents the whole company and is scored like any project. Each dimension uses its latest non-null score.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from sprintlake.functions.numbers import band, clamp, round_half_away
from sprintlake.functions.times import end_of_day, utc_date
from sprintlake.functions.values import recode


@dataclass(frozen=True)
class Scorecard:
    """A scorecard definition: dimension weights, score bounds and level thresholds for the total."""

    name: str
    weights: Mapping[str, float]
    lowest: float
    highest: float
    level_floors: Mapping[str, float]
    last_level: str

    def total(self) -> Column:
        """Return the weighted sum of the dimension columns."""
        return round_half_away(
            sum(col(name) * weight for name, weight in self.weights.items()), 1
        )

    def level(self, total: Column) -> Column:
        return band(total, self.level_floors, self.last_level)


INNOVATION = Scorecard(
    name="innovation",
    weights={
        "tech_complexity": 0.25,
        "rd_activity": 0.20,
        "quality_level": 0.20,
        "efficiency": 0.15,
        "team_capability": 0.10,
        "achievement_value": 0.10,
    },
    lowest=60,
    highest=100,
    level_floors={"leading": 90, "excellent": 80, "growing": 70, "basic": 60},
    last_level="initial",
)
TRANSFER = Scorecard(
    name="transfer",
    weights={
        "tech_maturity": 0.25,
        "market_demand": 0.25,
        "innovation_level": 0.20,
        "team_capability": 0.15,
        "resource_support": 0.15,
    },
    lowest=50,
    highest=95,
    level_floors={"S": 85, "A": 75, "B": 65, "C": 55},
    last_level="D",
)
TRANSFER_PATHS = (
    "technology_transfer",
    "cooperative_development",
    "spin_off",
    "licensing",
)
# Industry benchmarks for the transfer score: the average and the top 20% and top 10% cutoffs.
INDUSTRY_BENCHMARKS = {
    "industry_avg": 68.5,
    "top_20_percent": 82.0,
    "top_10_percent": 88.5,
}

URGENT_SCORE_THRESHOLD = 75
IMPROVEMENT_ADVICE = {
    "tech_complexity": "Reserve time for prototypes, and take on one technically demanding feature per release.",
    "rd_activity": "Ship in shorter cycles and spread the work over more of the team.",
    "quality_level": "Clear severe bugs first, and guard each fix with an automated test.",
    "efficiency": "Split large tasks, and compare estimates with the hours spent after each cycle.",
    "team_capability": "Pair newcomers with experienced members so that no area depends on one person.",
    "achievement_value": "Finish the stories that users ask for most before starting new ones.",
}


def pivot_latest_scores(
    ratings: DataFrame, card_name: str, dimensions: Sequence[str], per: Sequence[str]
) -> DataFrame:
    """Group by ``per`` and pivot each dimension's latest score into a column, null if it has no score.

    A single aggregation deduplicates and pivots, so frequently rated projects are reduced before the shuffle.
    """
    card_ratings = ratings.filter(
        (col("card") == card_name)
        & col("dimension").isin(*dimensions)
        & col("score").isNotNull()
    )
    order_key = struct("scored_at", "score_id")
    dimension = col("dimension")
    return card_ratings.groupBy(*per).agg(
        *(
            max_by("score", when(dimension == name, order_key)).alias(name)
            for name in dimensions
        )
    )


def current_scores(
    ratings: DataFrame, card: Scorecard, per: Sequence[str] = ("project_id",)
) -> DataFrame:
    """Clamp the latest scores to the card's bounds and add ``total_score``, dropping rows missing a dimension."""
    dimensions = list(card.weights)
    clamped_cols = {
        name: round_half_away(clamp(col(name), card.lowest, card.highest), 1)
        for name in dimensions
    }
    complete_df = pivot_latest_scores(ratings, card.name, dimensions, per).dropna(
        subset=dimensions
    )
    return complete_df.withColumns(clamped_cols).withColumn("total_score", card.total())


def unpivot_scores(scores: DataFrame, card: Scorecard) -> DataFrame:
    """Unpivot the dimension columns into one row per project and dimension, keeping ``total_score``."""
    dimension_structs = [
        struct(
            lit(name).alias("dimension"),
            col(name).alias("score"),
            lit(weight).alias("weight"),
        )
        for name, weight in card.weights.items()
    ]
    return scores.select(
        "project_id", "total_score", inline(array(*dimension_structs))
    ).select(
        "project_id",
        "dimension",
        "score",
        "weight",
        round_half_away(col("score") * col("weight"), 2).alias("weighted_score"),
        "total_score",
        card.level(col("total_score")).alias("level"),
    )


def innovation_scorecard(ratings: DataFrame, card: Scorecard = INNOVATION) -> DataFrame:
    """Return each fully rated project's innovation index, level and weighted score per dimension."""
    return unpivot_scores(current_scores(ratings, card), card)


def _rank_dimensions(
    scores: DataFrame, dimensions: Sequence[str], descending: bool
) -> DataFrame:
    """Rank each project's non-null dimension scores by ``position``; ties follow the order of ``dimensions``."""
    entries = [
        struct(
            (-col(name) if descending else col(name)).alias("key"),
            lit(index).alias("place"),
            lit(name).alias("dimension"),
            col(name).alias("score"),
        )
        for index, name in enumerate(dimensions)
    ]
    scored_entries = F.filter(array(*entries), lambda entry: entry["score"].isNotNull())
    return scores.select(
        "project_id", posexplode(sort_array(scored_entries))
    ).selectExpr("project_id", "pos + 1 AS position", "col.dimension", "col.score")


def weakest_dimensions(ratings: DataFrame, count: int = 3) -> DataFrame:
    """Return the ``count`` lowest innovation dimensions per fully rated project, with a priority and advice."""
    ranked_df = _rank_dimensions(
        current_scores(ratings, INNOVATION), list(INNOVATION.weights), descending=False
    )
    return ranked_df.filter(col("position") <= count).select(
        "project_id",
        "position",
        "dimension",
        col("score").alias("current_score"),
        when(col("score") < URGENT_SCORE_THRESHOLD, "high")
        .otherwise("medium")
        .alias("priority"),
        recode("dimension", IMPROVEMENT_ADVICE).alias("advice"),
    )


def score_trend(
    ratings: DataFrame,
    end_date: date,
    spans: Sequence[int] = (7, 30),
    card: Scorecard = INNOVATION,
) -> DataFrame:
    """Compute the change in each project's total score over trailing windows of ``spans`` days through ``end_date``.

    A day has a total score only if every dimension was rated on that day.
    """
    start_time = end_of_day(end_date - timedelta(days=max(spans)))
    scored_at = col("scored_at")
    recent_df = ratings.filter(
        (scored_at >= start_time) & (scored_at < end_of_day(end_date))
    ).withColumn("day", utc_date(scored_at))
    window_scores = (
        current_scores(recent_df, card, per=("project_id", "day"))
        .withColumn("span_days", explode(lit(list(spans))))
        .filter(datediff(lit(end_date), "day") < col("span_days"))
        .groupBy("project_id", "span_days")
        .agg(
            F.count("*").alias("days_scored"),
            max_by("total_score", "day").alias("current_score"),
            min_by("total_score", "day").alias("first_score"),
        )
    )
    return (
        window_scores.withColumn(
            "change", round_half_away(col("current_score") - col("first_score"), 1)
        )
        .withColumn(
            "change_percent",
            round_half_away(100 * try_divide("change", "first_score"), 1),
        )
        .drop("first_score")
    )


def innovation_overview(ratings: DataFrame, end_date: date) -> DataFrame:
    """Return each fully rated project's innovation index, level and weekly change (null if unknown)."""
    weekly_trend = score_trend(ratings, end_date, spans=[7]).withColumnRenamed(
        "project_id", "trend_of"
    )
    current_df = current_scores(ratings, INNOVATION)
    return current_df.join(
        weekly_trend, col("project_id").eqNullSafe(col("trend_of")), "left"
    ).select(
        "project_id",
        col("total_score").alias("current_score"),
        INNOVATION.level(col("total_score")).alias("level"),
        col("change").alias("weekly_change"),
        col("change_percent").alias("weekly_change_percent"),
    )


def industry_comparison(
    scores: DataFrame, benchmarks: Mapping[str, float] = INDUSTRY_BENCHMARKS
) -> DataFrame:
    """Add the industry benchmarks and ``total_score`` rescaled from 50..100 to 0..100 (not a percentile rank)."""
    rescaled_score = round_half_away(2 * (col("total_score") - 50), 1)
    return scores.withColumns(
        {"industry_percentile": rescaled_score}
        | {name: lit(value) for name, value in benchmarks.items()}
    )


def transfer_scorecard(ratings: DataFrame, card: Scorecard = TRANSFER) -> DataFrame:
    """Grade each fully rated project's technology-transfer potential and add the industry benchmarks."""
    graded_df = current_scores(ratings, card).withColumn(
        "potential_level", card.level(col("total_score"))
    )
    return industry_comparison(graded_df)


def rank_transfer_paths(ratings: DataFrame) -> DataFrame:
    """Rank each project's rated technology-transfer paths by descending suitability."""
    suitability = pivot_latest_scores(ratings, "path", TRANSFER_PATHS, ["project_id"])
    return _rank_dimensions(suitability, TRANSFER_PATHS, descending=True).selectExpr(
        "project_id", "dimension AS path_type", "score AS suitability", "position"
    )
