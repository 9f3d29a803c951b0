"""The standard profiling report to run on every new delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    transform,
)

from wardline.functions.logic import column
from wardline.operators.joins import union_by_name
from wardline.parallel import map_in_parallel
from wardline.profiling.cells import declared_cells
from wardline.profiling.inference import (
    type_aggregates,
    infer_types_from_report,
    with_kind,
)
from wardline.profiling.keys import profile_key_after_dedup, profile_source_keys
from wardline.profiling.statistics import sketch_columns, format_column_summary
from wardline.sources.dataset import Dataset, Source
from wardline.sources.outputs import resolve_output_folder, save
from wardline.sources.scratch import stage


def source_profile_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write sample rows, inferred types and column statistics, and write and return sizes, keys and date coverage.

    Each CSV source is parsed once, and types and statistics are computed in the same pass.
    """
    dataset = Dataset.open(spark, source)
    csv_tables = {
        name: table
        for name, table in dataset.raw_tables().items()
        if dataset.is_csv(name)
    }
    dataset = dataset.replacing(
        **dict(zip(csv_tables, map_in_parallel(spark, stage, csv_tables.values())))
    )
    cells = declared_cells(spark, dataset)
    output_folder = resolve_output_folder(spark, output)

    def write_key_profiles() -> DataFrame:
        profiles = [
            profile_source_keys(dataset, cells.tables),
            profile_key_after_dedup(spark, dataset),
        ]
        return save(union_by_name(profiles), output_folder, "source_report")

    def write_samples() -> None:
        save(profile_row_sample(spark, dataset), output_folder, "sample_rows")

    def write_column_profiles() -> None:
        stats_df = stage(
            sketch_columns(cells, cells.as_declared(with_kind), *type_aggregates())
        )
        reports = {
            "inferred_types": infer_types_from_report(stats_df),
            "column_statistics": format_column_summary(stats_df),
        }
        map_in_parallel(
            spark, lambda name: save(reports[name], output_folder, name), reports
        )

    return map_in_parallel(
        spark,
        lambda write: write(),
        [write_key_profiles, write_samples, write_column_profiles],
    )[0]


def profile_table_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row and column counts of each source table."""
    return union_by_name(
        table.agg(
            lit(name).alias("dataset"),
            count("*").alias("row_count"),
            lit(len(table.columns)).cast("bigint").alias("column_count"),
        )
        for name, table in Dataset.open(spark, source).raw_tables().items()
    )


def profile_row_sample(
    spark: SparkSession, source: Source, rows: int = 10
) -> DataFrame:
    """Return the first rows of each source in long format, sorting by all columns to make the sample deterministic."""
    return union_by_name(
        _sample_rows(name, table, rows)
        for name, table in Dataset.open(spark, source).raw_tables().items()
    )


def _sample_rows(table_name: str, table: DataFrame, rows: int) -> DataFrame:
    columns = [column(name) for name in table.columns]
    sample_df = table.orderBy(*(col.asc_nulls_last() for col in columns)).limit(rows)
    sort_key = transform(
        array(*columns),
        lambda value: struct(value.isNull().alias("last"), value.alias("text")),
    )
    sorted_df = sample_df.agg(sort_array(collect_list(sort_key)).alias("rows"))
    return sorted_df.select(posexplode("rows").alias("index", "cells")).select(
        lit(table_name).alias("dataset"),
        (F.col("index") + 1).alias("sample_no"),
        explode(map_from_arrays(lit(table.columns), "cells.text")).alias(
            "column_name", "cell_text"
        ),
    )
