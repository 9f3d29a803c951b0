"""Source normalization: parse types, standardize column names, convert placeholders to null and deduplicate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from wardline.functions.logic import flag, sum_or_zero
from wardline.functions.parsing import (
    PARSERS,
    TIME_PARSERS,
    TimestampFormat,
    clean_text,
)
from wardline.operators.joins import cross_join_summaries, union_by_name
from wardline.parallel import map_in_parallel
from wardline.sources.dataset import Dataset, Source
from wardline.sources.dictionary import ENCOUNTERS, PATIENTS
from wardline.sources.outputs import resolve_output_folder, save
from wardline.sources.scratch import stage
from wardline.sources.typed import (
    NORMALIZED_COLUMNS,
    declared_type,
    select_study_columns,
    parse_raw_table,
)


def normalize_encounters(spark: SparkSession, source: Source) -> DataFrame:
    """Return typed, deduplicated encounters. Implausible values are kept; ``check_source_constraints`` reports them."""
    return Dataset.open(spark, source).encounters().distinct()


def normalize_medications(spark: SparkSession, source: Source) -> DataFrame:
    """Return typed, deduplicated prescriptions. Deduplication ignores dropped columns, such as the cost."""
    return Dataset.open(spark, source).medications().distinct()


def normalize_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient record's ID, birth date and death date, dropping names, addresses and identity documents."""
    return Dataset.open(spark, source).patients()


def normalize_sources(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the three normalized tables, and return counts of rows read and written and of missing and malformed values."""
    dataset = Dataset.open(spark, source)
    projected_tables = {
        table: select_study_columns(dataset.table(table), table)
        for table in NORMALIZED_COLUMNS
    }
    folder = resolve_output_folder(spark, output)
    return union_by_name(
        map_in_parallel(
            spark,
            lambda table: _write_normalized_table(
                projected_tables[table], table, folder
            ),
            projected_tables,
        )
    )


def stage_sources(spark: SparkSession, dataset: Dataset) -> Dataset:
    """Return the dataset with the study columns of its CSV sources staged as Parquet, to speed up repeated scans."""
    projected_tables = {
        table: select_study_columns(dataset.table(table), table)
        for table in NORMALIZED_COLUMNS
    }
    csv_tables = {
        table: df for table, df in projected_tables.items() if dataset.is_csv(table)
    }
    return dataset.replacing(
        **dict(zip(csv_tables, map_in_parallel(spark, stage, csv_tables.values())))
    )


def with_time_formats(dataset: Dataset, timestamp_format: TimestampFormat) -> Dataset:
    """Return the dataset with its encounter timestamps parsed using the given format."""
    if timestamp_format == "strict":
        return dataset
    parsed_timestamps = {
        name: TIME_PARSERS[timestamp_format](col(name))
        for name in ("start_time", "stop_time")
    }
    return dataset.replacing(
        raw_encounters=dataset.table(ENCOUNTERS).withColumns(parsed_timestamps)
    )


def unreadable_times(
    dataset: Dataset, timestamp_format: TimestampFormat = "strict"
) -> DataFrame:
    """Count the missing and malformed values in each date and timestamp column that the study uses."""
    parsers = {"date": PARSERS["date"], "timestamp": TIME_PARSERS[timestamp_format]}

    def profile_table(table: str) -> DataFrame:
        raw_df = select_study_columns(dataset.table(table), table)
        column_metrics = [
            struct(
                lit(table).alias("dataset"),
                lit(name).alias("column_name"),
                count("*").alias("rows_read"),
                (count("*") - count(clean_text(col(name)))).alias("missing_values"),
                (count(clean_text(col(name))) - count(parse(col(name)))).alias(
                    "malformed_values"
                ),
            )
            for name in raw_df.columns
            if (parse := parsers.get(declared_type(table, name)))
        ]
        return raw_df.agg(array(*column_metrics).alias("lines")).select(inline("lines"))

    return union_by_name(map(profile_table, NORMALIZED_COLUMNS))


def _write_normalized_table(raw_df: DataFrame, table: str, folder: str) -> DataFrame:
    """Write one normalized table, and return its load metrics as a single row."""
    output_name = table.removeprefix("raw_")
    output_columns = NORMALIZED_COLUMNS[table]
    missing_count = sum(
        flag(clean_text(col(column)).isNull()) for column in raw_df.columns
    )
    parsed_df = parse_raw_table(
        raw_df.withColumn("missing", missing_count), table, keep=["missing"]
    )
    normalized_df = (
        parsed_df.select(*output_columns)
        if table == PATIENTS
        else parsed_df.select(*output_columns).distinct()
    )
    null_count = sum(flag(col(column).isNull()) for column in output_columns)
    metrics = cross_join_summaries(
        parsed_df.agg(
            count("*").alias("rows_read"),
            sum_or_zero("missing").alias("missing_values"),
            sum_or_zero(null_count - col("missing")).alias("malformed_values"),
        ),
        save(normalized_df, folder, output_name).agg(
            lit(output_name).alias("dataset"), count("*").alias("rows_written")
        ),
    )
    return metrics.select(
        "dataset", "rows_read", "rows_written", "missing_values", "malformed_values"
    )
