"""Per-column summary statistics, either exact or approximated in a single pass with bounded memory."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from wardline.functions.parsing import MONEY
from wardline.operators.joins import union_by_name
from wardline.operators.ordering import with_running_total
from wardline.profiling.cells import COLUMN_ID, COLUMN_KEY, TableCells, declared_cells
from wardline.sources.dataset import Dataset, Source
from wardline.sources.dictionary import ENCOUNTERS, MEDICATIONS
from wardline.sources.scratch import stage

QUARTILES = (25, 50, 75)

# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6 percent.
SKETCH_BITS = 15

# ID and code columns that studies use as join and grouping keys.
JOIN_COLUMNS = MappingProxyType(
    {
        ENCOUNTERS: ("patient", "provider", "code"),
        MEDICATIONS: ("patient", "encounter", "code"),
    }
)


def profile_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact counts, min and max per column, plus mean, standard deviation and quartiles for numeric ones."""
    cells = declared_cells(spark, source)
    frequencies_df = (
        cells.as_declared().groupBy(COLUMN_ID, "value").agg(count("*").alias("rows"))
    )
    # Per column, stage one row per distinct number and one for all other values, so the tables are scanned only once.
    partial_stats_df = stage(
        frequencies_df.groupBy(COLUMN_ID, _numeric_value(cells)).agg(
            F.sum("rows").alias("rows"),
            F.sum(when(col("value").isNotNull(), col("rows"))).alias("value_count"),
            count("value").alias("distinct_count"),
            *_min_max_aggregates("value"),
        )
    )
    column_stats_df = partial_stats_df.groupBy(COLUMN_ID).agg(
        F.sum("rows").alias("total_rows"),
        *(F.sum(name).alias(name) for name in ("value_count", "distinct_count")),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
    numeric_frequencies_df = partial_stats_df.select(
        COLUMN_ID, "number", "rows"
    ).dropna()
    return format_column_summary(
        cells.report(
            column_stats_df, _compute_exact_distribution(numeric_frequencies_df)
        ),
        "distinct_count",
    )


def approx_column_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct counts and quartiles for every column, for deliveries too large to profile exactly."""
    cells = declared_cells(spark, source)
    summary_df = format_column_summary(sketch_columns(cells, cells.as_declared()))
    return summary_df.select(
        *COLUMN_KEY,
        "value_count",
        "approx_distinct",
        *(f"q{percent}" for percent in QUARTILES),
    )


def approx_heavy_keys(
    spark: SparkSession,
    source: Source,
    share: float = 0.01,
    columns: Mapping[str, Sequence[str]] = JOIN_COLUMNS,
) -> DataFrame:
    """Find heavy hitters: values that occur in at least ``share`` of a table's rows, such as a placeholder patient ID.

    Runs in one pass with a frequent-items sketch per column. The frequency error is under ``share / 20``, so a
    threshold of ``0.75 * share`` includes every heavy hitter and excludes every value below ``share / 2``.
    """
    dataset = Dataset.open(spark, source)
    top_k = lit(int(2 / share))
    max_items_tracked = lit(int(100 / share))

    def find_frequent_values(table_name: str, column_names: Sequence[str]) -> DataFrame:
        sketches = (
            call_function("approx_top_k", col(name), top_k, max_items_tracked).alias(
                name
            )
            for name in column_names
        )
        wide_df = dataset.table(table_name).agg(
            lit(table_name).alias("dataset"), count("*").alias("table_rows"), *sketches
        )
        return wide_df.unpivot(
            ["dataset", "table_rows"], list(column_names), "column_name", "top"
        ).select("*", inline("top"))

    candidates_df = union_by_name(
        find_frequent_values(table_name, column_names)
        for table_name, column_names in columns.items()
    )
    heavy_hitters_df = candidates_df.where(
        col("item").isNotNull() & (col("count") >= col("table_rows") * share * 0.75)
    )
    return heavy_hitters_df.select(
        *COLUMN_KEY,
        col("item").alias("key_value"),
        "table_rows",
        col("count").alias("approx_rows"),
    )


def sketch_columns(
    cells: TableCells, parsed_df: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Build a report for ``format_column_summary`` with sketch-based distinct counts and quartiles.

    Runs in one pass over ``parsed_df``, the output of ``cells.as_declared``, and includes any ``extra_aggregates``.
    """
    values_df = parsed_df.select("*", _numeric_value(cells))
    double_value = col("number").cast("double")
    quartiles = percentile_approx(
        double_value, [percent / 100 for percent in QUARTILES]
    )
    stats_df = values_df.groupBy(COLUMN_ID).agg(
        count("*").alias("total_rows"),
        count("value").alias("value_count"),
        hll_sketch_estimate(hll_sketch_agg("value", SKETCH_BITS)).alias(
            "approx_distinct"
        ),
        *_min_max_aggregates("value"),
        *_min_max_aggregates("number"),
        avg(double_value).alias("mean_value"),
        stddev_samp(double_value).alias("std_value"),
        *(
            quartiles[index].alias(f"q{percent}")
            for index, percent in enumerate(QUARTILES)
        ),
        *extra_aggregates,
    )
    return cells.report(stats_df)


def _compute_exact_distribution(frequencies_df: DataFrame) -> DataFrame:
    """Derive quartiles from cumulative frequencies. Spark's exact ``percentile`` would collect a column in one task."""
    number = col("number")
    frequency = col("rows")
    total = col("total")
    cumulative_df = with_running_total(
        frequencies_df, [COLUMN_ID], ["number"], frequency, "at_or_below"
    )
    means_df = cumulative_df.groupBy(COLUMN_ID).agg(
        F.sum(frequency).alias("total"),
        (F.sum(number * frequency).cast("double") / F.sum(frequency)).alias(
            "mean_value"
        ),
    )
    sum_of_squares = F.sum(frequency * F.pow(number - col("mean_value"), 2))
    quartiles = (
        F.min(when(col("at_or_below") * 100 >= total * percent, number))
        .cast("double")
        .alias(f"q{percent}")
        for percent in QUARTILES
    )
    return (
        cumulative_df.join(broadcast(means_df), COLUMN_ID)
        .groupBy(COLUMN_ID, "mean_value")
        .agg(
            *_min_max_aggregates("number"),
            sqrt(try_divide(sum_of_squares, F.sum(frequency) - 1)).alias("std_value"),
            *quartiles,
        )
    )


def format_column_summary(
    report_df: DataFrame, distinct_count_column: str = "approx_distinct"
) -> DataFrame:
    """Format statistics for output. Dates and timestamps sort as strings, so only numbers need a separate min/max."""
    return report_df.fillna(0, ["value_count", distinct_count_column]).select(
        *COLUMN_KEY,
        "value_count",
        distinct_count_column,
        ((col("total_rows") - col("value_count")) * 100 / col("total_rows")).alias(
            "null_pct"
        ),
        coalesce(col("min_number").cast("string"), "min_value").alias("min_value"),
        coalesce(col("max_number").cast("string"), "max_value").alias("max_value"),
        "mean_value",
        "std_value",
        *(f"q{percent}" for percent in QUARTILES),
    )


def _min_max_aggregates(name: str) -> tuple[Column, Column]:
    return F.min(name).alias(f"min_{name}"), F.max(name).alias(f"max_{name}")


def _numeric_value(cells: TableCells) -> Column:
    return when(cells.is_declared("number"), col("value").cast(MONEY)).alias("number")
