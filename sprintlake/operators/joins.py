"""Lookup joins for large tables with skewed join keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

# A key with more rows than this is salted into buckets of about this size, up to MAX_SALT_BUCKETS buckets.
ROWS_PER_PIECE = 20_000
MAX_SALT_BUCKETS = 4096
# Only this many of the most frequent keys are salted, which bounds the size of the broadcast hot key list.
# Every other key is joined unsalted and accounts for less than 1 / MOST_HOT_KEYS of the rows.
MOST_HOT_KEYS = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def with_lookups(
    df: DataFrame, lookups: Mapping[str, DataFrame], row_id: str = "id"
) -> DataFrame:
    """Left-join each lookup to ``df``, where ``lookups`` maps a join key to its lookup table.

    Each lookup must have at most one row per key. Small lookups are broadcast. For large ones, the hot keys
    in ``df`` (including null) are salted by ``row_id`` and only their lookup rows are replicated, so that no
    task receives all rows of a hot key. A single pass over ``df`` finds the hot keys for all large lookups.
    """
    large_lookup_keys = [
        key for key, lookup in lookups.items() if not fits_broadcast(lookup)
    ]
    hot_keys = (
        _collect_hot_keys(_count_keys(df, large_lookup_keys))
        if large_lookup_keys
        else None
    )
    joined = df
    for key, lookup in lookups.items():
        if key in large_lookup_keys:
            joined = _salted_join(joined, lookup, key, row_id, hot_keys)
        else:
            joined = _left_join(joined, broadcast(lookup), [key])
    return joined


def with_counted_lookup(
    df: DataFrame, lookup: DataFrame, key: str, count_col: str, row_id: str
) -> DataFrame:
    """Join like :func:`with_lookups`, using the precomputed row count per key in the lookup's ``count_col``."""
    if fits_broadcast(lookup):
        return _left_join(df, broadcast(lookup), [key])
    counts = lookup.select(
        lit(key).alias("key"),
        _key_hash(df, key).alias("hot_hash"),
        col(count_col).alias("count"),
    )
    return _salted_join(df, lookup, key, row_id, _collect_hot_keys(counts))


def _key_hash(df: DataFrame, key: str) -> Column:
    """Hash a join key of any type. A collision with a hot key is harmless: that key is also salted on both sides."""
    return xxhash64(col(key).try_cast(df.schema[key].dataType.simpleString()))


def _count_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_structs = (
        struct(lit(key).alias("key"), _key_hash(df, key).alias("hot_hash"))
        for key in keys
    )
    return df.select(inline(array(*key_structs))).groupBy("key", "hot_hash").count()


def _collect_hot_keys(counts: DataFrame) -> pa.Table:
    """Collect the hot keys to the driver once, so they are not recomputed for each side of a join."""
    hot_keys = counts.filter(col("count") > ROWS_PER_PIECE)
    num_buckets = least(ceil(col("count") / ROWS_PER_PIECE), lit(MAX_SALT_BUCKETS))
    top_keys = hot_keys.orderBy(desc("count"), "key", "hot_hash").limit(MOST_HOT_KEYS)
    arrow_table = top_keys.select(
        "key", "hot_hash", num_buckets.alias("pieces")
    ).toArrow()
    return arrow_table.group_by(["key", "hot_hash"]).aggregate([("pieces", "max")])


def _salted_join(
    df: DataFrame, lookup: DataFrame, key: str, row_id: str, hot_keys: pa.Table
) -> DataFrame:
    column_hot_keys = hot_keys.filter(pc.field("key") == key).select(
        ["hot_hash", "pieces_max"]
    )
    if not column_hot_keys.num_rows:
        return _left_join(df, lookup, [key])
    hot_keys_df = broadcast(df.sparkSession.createDataFrame(column_hot_keys))
    is_hot = _key_hash(df, key) == col("hot_hash")
    num_buckets = coalesce("pieces_max", lit(1))
    row_salt = pmod(xxhash64(row_id), num_buckets)
    exploded_salts = explode(sequence(lit(0), num_buckets - 1))
    left = df.join(hot_keys_df, is_hot, "left").select(
        *df.columns, row_salt.alias("salt")
    )
    right = lookup.join(hot_keys_df, is_hot, "left").select(
        *lookup.columns, exploded_salts.alias("salt")
    )
    return _left_join(left, right, [key, "salt"]).drop("salt")


def _left_join(df: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    lookup_columns = (column for column in lookup.columns if column not in keys)
    return df.join(lookup, keys, "left").select(*df.columns, *lookup_columns)
