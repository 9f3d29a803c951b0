"""Structural checks: column presence, data types, primary key, and null sentinels that remain after loading.

Each job validates the stored result or CSV export at ``result_path``, defaulting to the cohort built from the extract.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from wardline import columns as c
from wardline.errors import SchemaError
from wardline.functions.logic import any_of, all_not_null
from wardline.functions.parsing import resembles_null_text
from wardline.operators.joins import union_by_name
from wardline.plans.cohort import overdose_cohort
from wardline.sources.dataset import Dataset, Source
from wardline.study import OVERDOSE_STUDY, Study
from wardline.validation.published import load_published_visits, read_as_stored
from wardline.validation.verdicts import status_column

# Violation types reported by the grain check.
NULL_KEY = "NULL primary key detected"
DUPLICATE_KEY = "Duplicate key"


def check_schema(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    result_path: str | None = None,
) -> DataFrame:
    """Check that each of the eleven result columns is present in the cohort, and report its non-null count."""
    cohort = (
        read_as_stored(spark, result_path)
        if result_path
        else overdose_cohort(spark, source, study)
    )
    report = build_schema_report(cohort)
    return report.select(
        "column_name", "value_count", status_column(col("found_type").isNull())
    )


def check_column_types(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    result_path: str | None = None,
) -> DataFrame:
    """Check that each result column has the expected data type."""
    cohort = (
        read_as_stored(spark, result_path)
        if result_path
        else overdose_cohort(spark, source, study)
    )
    report = build_schema_report(cohort)
    return report.select(
        "*", status_column(~col("found_type").eqNullSafe(col("expected_type")))
    )


def check_sentinel_leaks(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    result_path: str | None = None,
) -> DataFrame:
    """Count ``NA`` variants that were loaded as strings in the three normalized sources and the cohort's ID columns."""
    dataset = Dataset.open(spark, source)
    return count_study_sentinel_leaks(
        load_published_visits(spark, dataset, study, result_path), dataset
    )


def build_schema_report(
    table: DataFrame, expected_types: Mapping[str, str] = c.RESULT_TYPES
) -> DataFrame:
    """Return one row per expected column with its actual type and non-null count, both null if it is missing."""
    actual_types = dict(table.dtypes)
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(type_name).alias("expected_type"),
            lit(actual_types.get(name)).cast("string").alias("found_type"),
            (count(name) if name in actual_types else lit(None).cast("bigint")).alias(
                "value_count"
            ),
        )
        for name, type_name in expected_types.items()
    )
    return table.agg(array(*column_stats).alias("lines")).select(inline("lines"))


def require_result_types(result: DataFrame) -> None:
    """Raise ``SchemaError`` if any result columns are missing or have the wrong type, listing all of them."""
    actual_types = dict(result.dtypes)
    errors = [
        f"{name} is {actual_types.get(name, 'absent')}, expected {type_name}"
        for name, type_name in c.RESULT_TYPES.items()
        if actual_types.get(name) != type_name
    ]
    if errors:
        raise SchemaError("The result has the wrong schema: " + "; ".join(errors))


def find_grain_violations(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one violation per row with a null key column and one per duplicate key."""
    null_keys = table.where(~all_not_null(*keys)).select(
        *keys, lit(NULL_KEY).alias("violation_type")
    )
    duplicate_keys = (
        table.groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .where(col("row_count") > 1)
    )
    return union_by_name(
        [duplicate_keys.withColumn("violation_type", lit(DUPLICATE_KEY)), null_keys]
    )


def count_study_sentinel_leaks(result: DataFrame, dataset: Dataset) -> DataFrame:
    """Count null sentinels in the normalized sources and the result's ID columns."""
    # Filter to sentinel rows before deduplicating, so only those rows are shuffled.
    return count_sentinel_leaks(
        {
            "encounters": _filter_sentinel_rows(dataset.encounters()).distinct(),
            "medications": _filter_sentinel_rows(dataset.medications()).distinct(),
            "patients": dataset.patients(c.PATIENT_ID),
            "overdose_cohort": result.select(*c.VISIT_KEY),
        }
    )


def count_sentinel_leaks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``NA`` values per string column, ignoring case and surrounding spaces. Columns with none are omitted."""
    values = union_by_name(
        table.unpivot(
            lit(name).alias("table_name"),
            get_text_columns(table),
            "column_name",
            "value",
        )
        for name, table in tables.items()
        if get_text_columns(table)
    )
    sentinels = values.where(resembles_null_text(col("value")))
    return sentinels.groupBy("table_name", "column_name").agg(
        count("*").alias("na_row_count")
    )


def _filter_sentinel_rows(table: DataFrame) -> DataFrame:
    return table.where(
        any_of(resembles_null_text(col(name)) for name in get_text_columns(table))
    )


def get_text_columns(table: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, type_name in table.dtypes if type_name == "string"]
