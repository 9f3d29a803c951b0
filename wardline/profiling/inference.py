"""Infer column types from a full scan, and detect values that do not match a column's dominant type."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lower,
    max_by,
    struct,
    when,
    zeroifnull,
)

from wardline.functions.logic import column
from wardline.functions.parsing import NULL_TEXT, PARSERS, clean_text, narrowest_type
from wardline.parallel import map_in_parallel
from wardline.profiling.cells import COLUMN_ID, COLUMN_KEY, TableCells, load_raw_cells
from wardline.sources.dataset import Dataset, Source
from wardline.sources.inline import inline_table
from wardline.sources.outputs import resolve_output_folder, save

# Codes look like integers, but their leading zeros matter.
CODES_AS_TEXT = MappingProxyType({"code": "text"})

_TYPE_BITS = {name: 2**index for index, name in enumerate(PARSERS)}


def profile_schema(spark: SparkSession, source: Source) -> DataFrame:
    """Infer the type of each source column, both from raw values and with null sentinels treated as null."""
    return infer_types(load_raw_cells(spark, source))


def csv_scan_inferred(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    null_text: str = NULL_TEXT,
    pinned: Mapping[str, str] = CODES_AS_TEXT,
) -> DataFrame:
    """Infer a delivery's column types, write each source with those types, and write and return a schema snapshot."""
    cells = load_raw_cells(spark, source)
    output_folder = resolve_output_folder(spark, output)
    inferred_types_df = save(
        infer_types(cells, null_text, pinned), output_folder, "inferred_types"
    )
    typed_tables = apply_types(cells.tables, inferred_types_df, null_text)
    map_in_parallel(
        spark, lambda name: save(typed_tables[name], output_folder, name), typed_tables
    )
    return inferred_types_df


def read_inferred(
    spark: SparkSession,
    source: Source,
    table: str,
    null_text: str = NULL_TEXT,
    pinned: Mapping[str, str] = CODES_AS_TEXT,
) -> DataFrame:
    """Read a source table with inferred column types, applying the type overrides in ``pinned``."""
    cells = TableCells({table: Dataset.open(spark, source).table(table)})
    return apply_types(cells.tables, infer_types(cells, null_text, pinned), null_text)[
        table
    ]


def profile_type_anomalies(
    spark: SparkSession, source: Source, min_percent: int = 95
) -> DataFrame:
    """Report type mismatches in columns where nearly all values are numbers, dates or timestamps.

    The first pass only counts. The second reads just the flagged columns and shuffles just their mismatched values.
    """
    cells = load_raw_cells(spark, source)
    type_counts_df = (
        _kinds(cells.as_written())
        .groupBy(COLUMN_ID, "kind")
        .agg(count("*").alias("values"))
    )
    type_summary_df = type_counts_df.groupBy(COLUMN_ID).agg(
        max_by("kind", "values").alias("likely_type"),
        F.sum("values").alias("value_count"),
        F.max("values").alias("fitting"),
    )
    match_count = col("fitting")
    total = col("value_count")
    has_anomalies = (
        (col("likely_type") != "text")
        & (match_count < total)
        & (match_count * 100 >= total * min_percent)
    )
    flagged_columns = {
        row.column_id: row
        for row in type_summary_df.where(has_anomalies).drop("fitting").collect()
    }

    likely_types_df = inline_table(
        spark,
        flagged_columns.values(),
        f"{COLUMN_ID} int, likely_type string, value_count bigint",
    )
    values_df = _kinds(
        cells.as_written(lambda info: info.column_id in flagged_columns)
    ).join(broadcast(likely_types_df), COLUMN_ID)
    mismatches_df = (
        values_df.where(col("kind") != col("likely_type"))
        .groupBy(*likely_types_df.columns, "value")
        .count()
    )
    failures_df = mismatches_df.groupBy(*likely_types_df.columns).agg(
        F.sum("count").alias("failures"),
        count("*").alias("distinct_failures"),
        F.min(struct(-col("count"), "value"))["value"].alias("top_failure"),
    )
    return (
        cells.report(failures_df)
        .where(col("failures") > 0)
        .select(*COLUMN_KEY, *failures_df.columns[1:])
    )


def infer_types(
    cells: TableCells,
    null_text: str = NULL_TEXT,
    pinned: Mapping[str, str] = CODES_AS_TEXT,
) -> DataFrame:
    """Infer the narrowest type that fits all values of each column.

    ``raw_type`` treats ``null_text`` as a value. ``pinned_type`` treats it as null and applies ``pinned``, which maps
    column names to type overrides. ``leading_zero_values`` counts values that would lose leading zeros as integers.
    """
    type_stats_df = (
        with_kind(cells.as_written())
        .groupBy(COLUMN_ID)
        .agg(*type_aggregates(null_text))
    )
    return infer_types_from_report(cells.report(type_stats_df), pinned)


def with_kind(cells: DataFrame) -> DataFrame:
    """Add the inputs of ``type_aggregates`` to raw cells: ``written`` (the raw value) and ``kind`` (its type)."""
    value = col("value")
    return cells.withColumns(
        {"written": value, "kind": when(value != "", narrowest_type(value))}
    )


def type_aggregates(null_text: str = NULL_TEXT) -> list[Column]:
    """Return the per-column aggregate expressions required by ``infer_types_from_report``."""
    raw_value = col("written")
    type_bit = coalesce(
        *(when(col("kind") == name, bit) for name, bit in _TYPE_BITS.items())
    )
    return [
        bit_or(type_bit).alias("all_kinds"),
        bit_or(when(raw_value != null_text, type_bit)).alias("real_kinds"),
        count_if(raw_value.startswith("0") & raw_value.rlike(r"\A\d\d+\z")).alias(
            "zeros"
        ),
    ]


def infer_types_from_report(
    report_df: DataFrame, pinned: Mapping[str, str] = CODES_AS_TEXT
) -> DataFrame:
    """Build the ``infer_types`` result from a report that contains the ``type_aggregates`` columns."""
    type_overrides = (
        when(lower("column_name") == name.lower(), type_name)
        for name, type_name in pinned.items()
    )
    return report_df.select(
        *COLUMN_KEY,
        "column_no",
        _common_type(col("all_kinds")).alias("raw_type"),
        coalesce(*type_overrides, _common_type(col("real_kinds"))).alias("pinned_type"),
        zeroifnull("zeros").alias("leading_zero_values"),
    )


def apply_types(
    tables: Mapping[str, DataFrame],
    inferred_types_df: DataFrame,
    null_text: str = NULL_TEXT,
) -> dict[str, DataFrame]:
    """Parse each column of the string-typed tables as its ``pinned_type`` from an ``infer_types`` result."""
    column_types = {
        (row.dataset, row.column_name): row.pinned_type
        for row in inferred_types_df.collect()
    }

    def parse_column(table_name: str, name: str) -> Column:
        text = clean_text(column(name), null_text)
        return (
            text
            if column_types[table_name, name] == "text"
            else PARSERS[column_types[table_name, name]](text)
        ).alias(name)

    return {
        table_name: df.select(*(parse_column(table_name, name) for name in df.columns))
        for table_name, df in tables.items()
    }


def _kinds(cells: DataFrame) -> DataFrame:
    """Drop missing values and add each cell's detected type as ``kind``: number, date, timestamp or text."""
    non_missing_df = cells.where(clean_text(col("value")).isNotNull())
    return non_missing_df.withColumn(
        "kind", narrowest_type(col("value"), among=("number", "date", "timestamp"))
    )


def _common_type(type_mask: Column) -> Column:
    common_type = when(
        type_mask == _TYPE_BITS["integer"] + _TYPE_BITS["number"], "number"
    )
    for name, bit in _TYPE_BITS.items():
        common_type = common_type.when(type_mask == bit, name)
    return common_type.otherwise("text")
