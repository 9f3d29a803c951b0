"""Operators on rows that are valid over a time interval."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    floor,
    lit,
    make_dt_interval,
    struct,
    to_date,
    unix_date,
    when,
)

from wardline.functions.dates import date_bucket
from wardline.functions.logic import flag
from wardline.operators.joins import lookup_join
from wardline.operators.sizing import is_broadcastable

EDGE, STEP = "edge", "step"

# Each key's dates are bucketed into blocks of this many days, so a range lookup does not have to scan all of them.
_BLOCK_DAYS = 64


def explode_interval_boundaries(
    intervals_df: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Explode each interval into two rows: ``STEP`` +1 with its start as ``EDGE``, and ``STEP`` -1 with its end.

    Summing the steps before a day gives the number of intervals with ``start < day <= end``, so a timeline can count
    them without a range join. Empty intervals are dropped.
    """
    boundaries_df = intervals_df.where(start < end).withColumn(
        STEP, explode(array(lit(1), lit(-1)))
    )
    return boundaries_df.withColumn(EDGE, when(col(STEP) > 0, start).otherwise(end))


def filter_to_probe_range(
    intervals_df: DataFrame,
    interval_bounds: tuple[Column, Column],
    probes_df: DataFrame,
    probe_bounds: tuple[Column, Column],
    keys: Sequence[str],
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """Keep intervals whose ``interval_bounds`` overlap the overall range of their key's ``probe_bounds``, inclusive.

    When the probes are a cohort and the intervals an entire source, this greatly reduces the data to aggregate. See
    ``lookup_join`` for ``key_rows``.
    """
    ranges_df = probes_df.groupBy(*keys).agg(
        F.min(probe_bounds[0]).alias("_since"), F.max(probe_bounds[1]).alias("_until")
    )
    overlaps = (interval_bounds[0] <= col("_until")) & (
        interval_bounds[1] >= col("_since")
    )
    return (
        lookup_join(intervals_df, ranges_df, keys, key_rows=key_rows)
        .where(overlaps)
        .select(*intervals_df.columns)
    )


def join_covering_intervals(
    points_df: DataFrame,
    day: Column,
    intervals_df: DataFrame,
    start: Column,
    end: Column,
    keys: Sequence[str],
) -> DataFrame:
    """Join each point to every interval with the same key where ``start < day <= end``.

    Non-matching pairs are never generated. Each interval is exploded to only the days on which its key has a point,
    followed by an equi-join on key and day, which also distributes a hot key across its days. The list of distinct
    days per key is bounded by the date range, regardless of the number of points.
    """
    points_df = points_df.withColumn("_day", day)
    blocks_df = points_df.groupBy(
        *keys, date_bucket(col("_day"), _BLOCK_DAYS).alias("block")
    ).agg(
        F.min("_day").alias("first"),
        F.max("_day").alias("last"),
        collect_set("_day").alias("days"),
    )
    date_index_df = blocks_df.groupBy(*keys).agg(
        collect_list(struct("first", "last", "days")).alias("_calendar")
    )
    overlapping_blocks = F.filter(
        "_calendar", lambda block: (block["last"] > start) & (block["first"] <= end)
    )
    covered_days = F.filter(
        flatten(overlapping_blocks["days"]), lambda d: (d > start) & (d <= end)
    )
    exploded_df = lookup_join(intervals_df, date_index_df, keys).select(
        *intervals_df.columns, explode(covered_days).alias("_day")
    )
    # Spark estimates an exploded table at its pre-explode size, so without a hint it could wrongly broadcast it.
    join_hint = "broadcast" if is_broadcastable(points_df) else "merge"
    return points_df.hint(join_hint).join(exploded_df, [*keys, "_day"]).drop("_day")


def max_over_covering_intervals(
    points_df: DataFrame,
    day: Column,
    intervals_df: DataFrame,
    start: Column,
    end: Column,
    keys: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Return points covered by intervals of their key (``start < day <= end``), with the maximum ``value_col``.

    Unlike a count, a running maximum cannot be decremented when an interval ends, so a timeline cannot be used.
    Instead, as in a segment tree, each interval is decomposed into a few aligned blocks of 1, 2, 4, ... days. The
    maximum is computed per block, and each day is joined to the one block of each size that contains it.
    """
    block_sizes = explode(
        lit([2**level for level in range(date.max.toordinal().bit_length())])
    ).alias("_size")
    block_size = col("_size")
    start_block = ceil((_to_ordinal(start) + 1) / block_size)
    end_block = floor((_to_ordinal(end) + 1) / block_size)
    # Blocks at either end of the interval that are not covered by a block of the next larger size.
    boundary_blocks = array(
        when(start_block % 2 == 1, start_block), when(end_block % 2 == 1, end_block - 1)
    )
    block_max_df = (
        intervals_df.select("*", block_sizes)
        .where(start_block < end_block)
        .select(*keys, "_size", explode(boundary_blocks).alias("_block"), value_col)
        .groupBy(*keys, "_size", "_block")
        .agg(F.max(value_col).alias(value_col))
    )
    points_df = points_df.withColumn("_day", day)
    days_df = points_df.select(*keys, "_day").distinct().select("*", block_sizes)
    day_blocks_df = days_df.withColumn(
        "_block", floor(_to_ordinal(col("_day")) / block_size)
    )
    # Both sides are exploded, so Spark underestimates their size. Force a sort-merge join to prevent a broadcast.
    candidates_df = day_blocks_df.hint("merge").join(
        block_max_df, [*keys, "_size", "_block"]
    )
    daily_max_df = candidates_df.groupBy(*keys, "_day").agg(
        F.max(value_col).alias(value_col)
    )
    return lookup_join(points_df, daily_max_df, [*keys, "_day"]).drop("_day")


def merge_intervals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_days: int,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge each key's intervals, combining any that start within ``gap_days`` of the latest preceding end.

    ``start_col`` and ``end_col`` must name non-null dates or timestamps, with no end before its start.
    ``aggregations`` maps other columns to ``F.sum``, ``F.min`` or ``F.max``. The output rows are themselves intervals,
    so they can be merged again.

    Intervals that start on the same calendar day always merge, so they are pre-aggregated. The window then processes
    at most one row per key and day.
    """
    if gap_days < 1:
        raise ValueError("gap_days must be at least 1")

    def aggregate_by(df: DataFrame, group_expr: Column) -> DataFrame:
        agg_exprs = [
            agg_fn(name).alias(name)
            for name, agg_fn in {
                start_col: F.min,
                end_col: F.max,
                **aggregations,
            }.items()
        ]
        return (
            df.withColumn("_group", group_expr)
            .groupBy(*keys, "_group")
            .agg(*agg_exprs)
            .drop("_group")
        )

    window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = col(start_col).cast("timestamp_ntz") - prev_max_end.cast("timestamp_ntz")
    daily_df = aggregate_by(intervals_df, to_date(start_col)).withColumn(
        "_break", flag(gap > make_dt_interval(lit(gap_days)))
    )
    return aggregate_by(
        daily_df, F.sum("_break").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )


def _to_ordinal(day: Column) -> Column:
    return unix_date(day) + date(1970, 1, 1).toordinal()
