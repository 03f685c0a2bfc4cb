"""Test that the large-input operators match a plain window or join while avoiding partition skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    rank,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from sprintlake.operators import ordering
from sprintlake.operators.joins import fits_broadcast, with_lookups
from tests.support import assert_same_rows

NUM_ROWS = 6000


@pytest.fixture
def rows(spark, as_if_large):
    """Return a skewed DataFrame in which half of the rows have owner 1 and a quarter have a null owner."""
    return spark.range(0, NUM_ROWS, 1, 4).selectExpr(
        "xxhash64(id) AS id",
        "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 4 = 1 THEN NULL ELSE id % 97 END AS owner",
        "nullif(id % 5, 3) AS score",
    )


def max_partition_fraction(df) -> float:
    return (
        max(size for _, size in df.groupBy(spark_partition_id()).count().collect())
        / NUM_ROWS
    )


@pytest.mark.parametrize("within", [[], ["owner"]])
def test_row_numbers_match_window_without_skew(rows, within):
    order = [desc("score"), "id"]
    numbered_df = ordering.number_rows(rows, order, within)
    window = Window.partitionBy(*within)
    assert_same_rows(
        numbered_df,
        rows.select(
            "*", row_number().over(window.orderBy(*order)), count("*").over(window)
        ),
    )
    assert max_partition_fraction(numbered_df) < 0.45


def test_ranking_handles_ties_across_partitions(rows):
    score_window = Window.orderBy(desc("score"))
    expected_df = rows.select(
        "*",
        rank().over(score_window),
        row_number().over(score_window.orderBy(desc("score"), "id")),
    )
    assert_same_rows(ordering.rank_rows(rows, "score", "id"), expected_df)


def test_running_max_propagates_across_partitions(rows):
    input_df = rows.withColumn("value", when(col("score") > 0, xxhash64("id")))
    preceding_window = (
        Window.partitionBy("owner")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result_df = ordering.with_preceding_max(
        input_df, "best", "value", ["id"], ["owner"]
    )
    assert_same_rows(
        result_df, input_df.withColumn("best", F.max("value").over(preceding_window))
    )


def test_distributed_top_k_matches_single_partition_top_k(rows, monkeypatch):
    order = ["score", desc("id")]
    single_partition_df = ordering.top_rows(rows, order, 700)
    monkeypatch.setattr(ordering, "MOST_TOP_ROWS", 100)
    distributed_df = ordering.top_rows(rows, order, 700)
    assert distributed_df.dtypes == single_partition_df.dtypes
    assert_same_rows(distributed_df, single_partition_df)


def test_large_lookup_join_salts_hot_and_null_keys(spark, rows):
    owners = spark.range(60).selectExpr("id AS owner", "'owner ' || id AS name")
    assert not fits_broadcast(owners)
    unsalted_df = rows.join(owners, "owner", "left")
    salted_df = with_lookups(rows, {"owner": owners})
    assert_same_rows(salted_df, unsalted_df.select("id", "owner", "score", "name"))
    assert (
        max_partition_fraction(unsalted_df) >= 0.5
        and max_partition_fraction(salted_df) < 0.2
    )


def test_keys_beyond_hot_key_limit_are_still_joined(spark, rows, monkeypatch):
    monkeypatch.setattr("sprintlake.operators.joins.MOST_HOT_KEYS", 3)
    owners = spark.range(97).selectExpr("id AS owner", "-id AS negated")
    expected_df = rows.withColumn("negated", -col("owner"))
    assert_same_rows(with_lookups(rows, {"owner": owners}), expected_df)


def test_only_lookups_within_threshold_are_broadcast(spark):
    assert fits_broadcast(spark.range(1000)) and not fits_broadcast(spark.range(10**9))
