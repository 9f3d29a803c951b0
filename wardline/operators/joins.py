"""Skew-resistant joins that avoid sending all rows of a hot key to a single task."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from wardline.functions.logic import all_of, all_not_null
from wardline.operators.sizing import is_broadcastable

# Join keys are hashed into this many buckets to measure skew. This bounds the broadcast table of skewed buckets.
NUM_HASH_BUCKETS = 4096

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table with arbitrarily skewed keys to a lookup table with one or a few rows per key.

    The lookup table is broadcast if it is within the session's broadcast threshold. Otherwise the join is salted,
    unless the fact table is too small for skew to matter.

    Salting hashes entire rows and requires an extra scan of the keys, so select only the columns you need first, and
    prefer a fact table that comes from a scan or ``distinct`` rather than another join. ``key_rows`` is a cheaper table
    with a similar key distribution to scan instead, such as the source's key column without the parsed columns.
    """
    if is_broadcastable(lookup_df):
        return fact_df.join(broadcast(lookup_df), list(keys), how)
    if is_broadcastable(fact_df):
        return fact_df.join(lookup_df, list(keys), how)
    return salted_join(fact_df, lookup_df, keys, how, key_rows)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting each key in proportion to its share of the fact rows.

    A hash bucket with n times the mean row count gets n salt values. Its fact rows are distributed across them, and
    its lookup rows are replicated to each. Each salt value therefore covers about 1/``NUM_HASH_BUCKETS`` of the fact
    rows, non-skewed keys are not replicated, and the lookup table at most doubles in size.

    The salt is a hash of the row and its input partition ID. This distributes even exact duplicates and, unlike a
    random salt, is deterministic across task retries.
    """
    keys_df = fact_df if key_rows is None else key_rows
    if how in ("inner", "left_semi"):
        fact_df = fact_df.where(all_not_null(*keys))
        keys_df = keys_df.where(all_not_null(*keys))
    bucket = pmod(xxhash64(*keys), lit(NUM_HASH_BUCKETS))
    skewed_buckets_df = broadcast(_find_skewed_buckets(keys_df, bucket))
    num_salts = coalesce("_lanes", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(skewed_buckets_df, bucket == col("_slot"), "left").select(
            *df.columns, salt.alias("_lane")
        )

    salted_fact_df = with_salt(
        fact_df, pmod(xxhash64(*fact_df.columns, spark_partition_id()), num_salts)
    )
    replicated_lookup_df = with_salt(
        lookup_df, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_fact_df.join(replicated_lookup_df, [*keys, "_lane"], how).drop(
        "_lane"
    )


def null_skew_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join without shuffling all null-key rows, which never match, to a single task.

    Null keys are salted with their input partition ID. Filtering them out and unioning them back after the join would
    compute ``df`` twice.
    """
    salt = when(all_not_null(*keys), -1).otherwise(spark_partition_id())
    salted_df, salted_lookup_df = (
        side_df.withColumn("_route", salt) for side_df in (df, lookup_df)
    )
    return salted_df.join(salted_lookup_df, [*keys, "_route"], "left").drop("_route")


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: JoinType
) -> DataFrame:
    """Join using null-safe equality, keeping the key columns from the left side."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_keys), join_condition, how
    ).drop(*right_keys.values())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summary_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row."""
    union_df = union_by_name(summary_dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def _find_skewed_buckets(fact_df: DataFrame, bucket: Column) -> DataFrame:
    counts_df = fact_df.groupBy(bucket.alias("_slot")).agg(count("*").alias("load"))
    histogram_df = counts_df.agg(
        collect_list(struct("_slot", "load")).alias("loads"),
        F.sum("load").alias("total"),
    )
    num_salts = floor(col("load") * NUM_HASH_BUCKETS / col("total"))
    return (
        histogram_df.select(inline("loads"), "total")
        .where(num_salts > 1)
        .select("_slot", num_salts.alias("_lanes"))
    )
