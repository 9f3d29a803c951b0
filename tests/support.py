"""Test helpers to build DataFrames, simulate job failures and compare results with expected rows or reference SQL."""

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardline.session import session_settings
from wardline.sources import files

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_marker(pattern: str) -> Iterator[None]:
    """Fail a job after it writes its data but before it writes a marker whose path matches ``pattern``."""
    original_touch = files.touch

    def touch_or_fail(spark: SparkSession, path: str) -> None:
        if re.search(pattern, path):
            raise SimulatedJobFailure(path)
        original_touch(spark, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "touch", touch_or_fail)
        yield


@contextmanager
def scans_of_writes() -> Iterator[list[tuple[str, set[str]]]]:
    """Capture the path and columns of each file scan that feeds a Parquet write within the context.

    Adaptive query execution is temporarily disabled so that plans show reused shuffles before they run.
    """
    scans = []
    original_write = DataFrameWriter.parquet

    def capture_scans_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        explain = writer._spark._jvm.PythonSQLUtils.explainString
        plan = explain(writer._df._jdf.queryExecution(), "formatted")
        for path, schema in re.findall(
            r"(?s)Location: [^\n]*\[([^\n]*)\].*?ReadSchema: ([^\n]*)", plan
        ):
            scans.append((path, set(re.findall(r"(\w+):", schema))))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_scans_and_write)
        with session_settings(
            SparkSession.active(), {"spark.sql.adaptive.enabled": "false"}
        ):
            yield scans


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting a Python worker in every test."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def create_duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each Parquet table under ``root``."""
    connection = duckdb.connect()
    for path in Path(root).glob("*.parquet"):
        parquet_glob = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{parquet_glob}'")
    return connection


def assert_matches_sql(
    result_df: DataFrame,
    connection: duckdb.DuckDBPyConnection,
    query: str,
    rows: Iterable[Sequence] | None = None,
) -> None:
    """Assert that the result has the same column names, types and rows as the query, ignoring row order."""
    expected = connection.sql(query)
    expected_types = [
        SPARK_TYPES.get(name, name)
        for name in (str(duckdb_type).lower() for duckdb_type in expected.types)
    ]
    assert result_df.dtypes == list(
        zip(expected.columns, expected_types)
    ), f"{result_df.dtypes} != {expected.columns} {expected_types}"
    assert_same_rows(result_df.collect() if rows is None else rows, expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_non_float_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        approx_row = tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
        assert (
            actual_row == approx_row
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])
