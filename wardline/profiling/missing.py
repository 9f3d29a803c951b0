"""Profile missing values in each column and how the source data encodes them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit, try_divide

from wardline import columns as c
from wardline.errors import SchemaError
from wardline.functions.parsing import NULL_TEXT, clean_text, resembles_null_text
from wardline.profiling.cells import COLUMN_KEY, TableCells, load_raw_cells
from wardline.sources import files
from wardline.sources.csv_files import csv_path, read_csv
from wardline.sources.dataset import Dataset, Source
from wardline.sources.dictionary import RAW_TABLES


def profile_sentinels(
    spark: SparkSession, root: str, null_text: str = NULL_TEXT
) -> DataFrame:
    """Count exact matches of the null sentinel in each column of a CSV delivery, using the original header names."""
    paths = {name: csv_path(root, name) for name in RAW_TABLES}
    tables = {
        name: read_csv(spark, path)
        for name, path in paths.items()
        if files.exists(spark, path)
    }
    if not tables:
        raise SchemaError(f"There are no CSV sources under {root}.")
    return (
        TableCells(tables)
        .count_where(na_count=col("value") == null_text)
        .select(*COLUMN_KEY, "na_count")
    )


def profile_nulls(spark: SparkSession, source: Source) -> DataFrame:
    """Count each column's null or empty values, values loaded as null, and sentinel-like values kept as text."""
    value = col("value")
    conditions = {
        "total_rows": lit(True),
        "null_count": value.isNull() | (value == ""),
        "missing_count": clean_text(value).isNull(),
        "lookalike_count": (value != NULL_TEXT) & resembles_null_text(value),
    }
    return (
        load_raw_cells(spark, source)
        .count_where(**conditions)
        .select(
            *COLUMN_KEY,
            *conditions,
            try_divide(col("null_count") * 100, "total_rows").alias("null_pct"),
            try_divide(col("missing_count") * 100, "total_rows").alias("missing_pct"),
        )
    )


def profile_unlabelled_encounters(spark: SparkSession, source: Source) -> DataFrame:
    """Count encounters with a null reason by type. The study filters on reason, so it misses overdoses among them."""
    group_columns = (c.ENCOUNTER_CODE, c.ENCOUNTER_DESCRIPTION)
    encounters_df = Dataset.open(spark, source).encounters(
        c.ENCOUNTER_ID, c.REASON, *group_columns
    )
    unlabelled_df = encounters_df.where(col(c.REASON).isNull())
    return unlabelled_df.groupBy(*group_columns).agg(
        count_distinct(c.ENCOUNTER_ID).alias("encounter_count")
    )
