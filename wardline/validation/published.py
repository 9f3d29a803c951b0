"""Load the cohort to validate from a stored result or CSV export, or build it from the extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardline import columns as c
from wardline.errors import SchemaError
from wardline.plans.cohort import CohortStages
from wardline.sources import files
from wardline.sources.csv_files import read_csv
from wardline.sources.dataset import Dataset
from wardline.sources.export import EXPORT_HEADERS
from wardline.sources.typed import require_columns
from wardline.study import Study

# Magic bytes at the start of every Parquet file.
_PARQUET_MAGIC = b"PAR1"


def load_published_cohort(
    spark: SparkSession, stages: CohortStages, result_path: str | None
) -> DataFrame:
    """Read the cohort at ``result_path``, or build it from ``stages`` if no path is given."""
    return read_result(spark, result_path) if result_path else stages.result


def load_published_visits(
    spark: SparkSession, dataset: Dataset, study: Study, result_path: str | None
) -> DataFrame:
    """Read the cohort at ``result_path``, or build its visits without features if no path is given."""
    return (
        read_result(spark, result_path)
        if result_path
        else CohortStages(dataset, study).visits
    )


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored result or CSV export into the result schema. Raises ``SchemaError`` listing any missing columns."""
    if _is_parquet(spark, path):
        return conform_to_result_schema(spark.read.parquet(path))
    export = read_csv(spark, path)
    require_columns(export, EXPORT_HEADERS.values(), "The export")
    return conform_to_result_schema(_convert_export_to_result(export))


def read_as_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored result or CSV export without schema validation. Untyped CSV columns are cast to the result types."""
    return (
        spark.read.parquet(path)
        if _is_parquet(spark, path)
        else _convert_export_to_result(read_csv(spark, path))
    )


def conform_to_result_schema(df: DataFrame) -> DataFrame:
    """Select the result columns and cast any strings. Unparseable values become null so they cannot abort a check."""
    require_columns(df, c.RESULT_COLUMNS, "The result")
    return _cast_text_columns(df.select(*c.RESULT_COLUMNS))


def _convert_export_to_result(export: DataFrame) -> DataFrame:
    """Rename and cast export columns to match the result. Exports omit the stop time, so it is set to null."""
    header_to_column = {header: name for name, header in EXPORT_HEADERS.items()}
    return _cast_text_columns(
        export.withColumnsRenamed(header_to_column).withColumn(
            c.STOP, lit(None).cast("string")
        )
    )


def _cast_text_columns(df: DataFrame) -> DataFrame:
    string_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name in c.RESULT_TYPES
    ]
    return df.withColumns(
        {name: col(name).try_cast(c.RESULT_TYPES[name]) for name in string_columns}
    )


def _is_parquet(spark: SparkSession, path: str) -> bool:
    if not files.exists(spark, path):
        raise SchemaError(f"There is no cohort at {path}.")
    return any(
        files.read_first_bytes(spark, file_path, 4) == _PARQUET_MAGIC
        for file_path in files.list_data_files(spark, path)[:1]
    )
