"""Daily time series forecasting from level, trend and weekly seasonality."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    sin,
    sqrt,
    var_pop,
)

from sprintlake.functions.numbers import round_half_away

MIN_HISTORY_DAYS = 7
SEASONAL_AMPLITUDE = 0.2


def _compute_series_stats(
    daily_totals: DataFrame, series_column: str, last_day: date
) -> DataFrame:
    """Compute the mean, standard deviation and slope of each series with at least ``MIN_HISTORY_DAYS`` of history.

    Missing days are treated as zeros. They contribute only to the series length, not to any sum, so no
    rows need to be generated for them.
    """
    age_days = datediff(lit(last_day), "day")
    aggregates = daily_totals.groupBy(series_column).agg(
        (F.max(age_days) + 1.0).alias("days"),
        count("*").alias("busy_days"),
        F.sum("value").alias("total"),
        var_pop("value").alias("busy_variance"),
        F.sum(age_days * col("value")).alias("aged_total"),
    )
    days = col("days")
    observed_days = col("busy_days")
    total = col("total")
    sum_squares_within = observed_days * col("busy_variance")
    sum_squares_between = total * total / observed_days * (days - observed_days) / days
    sum_cross_products = total * (days - 1) / 2 - col("aged_total")
    return aggregates.filter(days >= MIN_HISTORY_DAYS).select(
        series_column,
        (total / days).alias("mean"),
        sqrt((sum_squares_within + sum_squares_between) / days).alias("deviation"),
        (sum_cross_products / (days * (days * days - 1) / 12)).alias("slope"),
    )


def forecast_series(
    df: DataFrame,
    series_column: str,
    day_column: str,
    value_column: str,
    last_day: date,
    horizon: int = 30,
) -> DataFrame:
    """Forecast the daily sum of ``value_column`` per series for the ``horizon`` days after ``last_day``.

    A series spans its first row through ``last_day`` and needs a week of history. The forecast starts at
    the series mean and follows its least-squares slope, with a weekly seasonal term. The bounds are one
    standard deviation from the forecast, and the forecast and bounds are clipped at 0.
    """
    if horizon < 1:
        raise ValueError(f"the horizon must be at least one day, not {horizon}")
    history = df.dropna(subset=[series_column, value_column]).filter(
        col(day_column) <= last_day
    )
    daily = history.groupBy(series_column, col(day_column).alias("day")).agg(
        F.sum(value_column).alias("value")
    )
    step = col("step")
    stddev = col("deviation")
    expected = col("expected")
    seasonality = SEASONAL_AMPLITUDE * stddev * sin(2 * math.pi * step / 7)
    return (
        _compute_series_stats(daily, series_column, last_day)
        .withColumn("step", explode(sequence(lit(1), lit(horizon))))
        .withColumn(
            "expected",
            greatest(lit(0.0), col("mean") + col("slope") * step + seasonality),
        )
        .select(
            series_column,
            date_add(lit(last_day), step).alias("forecast_day"),
            round_half_away(expected, 2).alias("predicted_value"),
            round_half_away(greatest(lit(0.0), expected - stddev), 2).alias(
                "lower_bound"
            ),
            round_half_away(expected + stddev, 2).alias("upper_bound"),
            (greatest(lit(50), 90 - step) / 100).alias("confidence"),
        )
    )
