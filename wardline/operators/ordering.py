"""Order-dependent operators for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lit,
    spark_partition_id,
    struct,
    when,
)

from wardline.operators.joins import lookup_join, union_by_name
from wardline.sources.scratch import stage


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's first row in ascending order. Uses an aggregation so hot keys are reduced before the shuffle."""
    value_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    first_df = df.groupBy(*keys).agg(
        F.min(struct(*order_by, *value_cols)).alias("_first")
    )
    return first_df.select(*keys, "_first.*").select(*df.columns)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    amount: Column,
    output_col: str,
    lookup_df: DataFrame | None = None,
) -> DataFrame:
    """Add a running total of ``amount`` per key, including the current row. An amount of 1 produces row numbers.

    Keys must be non-null, and ``order_by`` must be unique within each key. Rows are range-partitioned evenly regardless
    of group size. The running total is computed within each range, then offset by the total of the preceding ranges.

    Each output partition contains adjacent ranges, so the result can be written in order without another shuffle.
    ``lookup_df`` must have at most one row per key. Its columns are added as in a left join, without shuffling ``df``.
    """
    # Range bounds are sampled, so materialize the partitioning before two branches use it. Sorting aids compression.
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    partitioned_df = stage(sorted_df.withColumn("_range", spark_partition_id()))
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(F.sum(amount).alias("_amount"))
        .select(
            *keys,
            "_range",
            coalesce(F.sum("_amount").over(offset_window), lit(0)).alias("_offset")
        )
    )
    if lookup_df is not None:
        offsets_df = lookup_join(stage(offsets_df), lookup_df, keys, "left")
    lookup_cols = [
        column
        for column in offsets_df.columns
        if column not in (*keys, "_range", "_offset")
    ]

    # Sort each offset row before its data rows so the window can read it. A join would scatter a range's keys.
    is_data_row = col("_offset").isNull()
    range_window = (
        Window.partitionBy("_range", *keys)
        .orderBy(is_data_row, *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = first("_offset").over(range_window) + F.sum(
        when(is_data_row, amount)
    ).over(range_window)
    new_cols = {
        output_col: running_total,
        **{column: first(column).over(range_window) for column in lookup_cols},
    }
    union_df = union_by_name([partitioned_df, offsets_df]).repartitionByRange("_range")
    return (
        union_df.withColumns(new_cols).where(is_data_row).select(*df.columns, *new_cols)
    )
