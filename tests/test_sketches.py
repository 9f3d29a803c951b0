"""Test sketch-based estimates against exact values."""

import math

import pytest

from tests.support import create_duckdb_connection
from wardline.analytics.population import approx_distinct_patients, roll_up_patients
from wardline.plain_sql import SqlCatalog
from wardline.profiling.statistics import (
    JOIN_COLUMNS,
    QUARTILES,
    approx_column_summary,
    approx_heavy_keys,
)


@pytest.fixture(params=["messy", "sample"])
def root(request, messy, sample_data):
    return messy if request.param == "messy" else str(sample_data / "sf0.1")


def run_exact_query(root, query, **statements):
    """Substitute the named SQL catalog statements into the query, run it in DuckDB and return the rows."""
    subqueries = {
        alias: f"({SqlCatalog().query(name)})" for alias, name in statements.items()
    }
    return create_duckdb_connection(root).sql(query.format(**subqueries)).fetchall()


def within_five_percent(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_column_summary(spark, root):
    estimates = {
        (row.dataset, row.column_name): row
        for row in approx_column_summary(spark, root).collect()
    }
    counts = run_exact_query(
        root,
        "SELECT dataset, column_name, value_count, distinct_count FROM {p}",
        p="profile_columns",
    )
    assert len(estimates) == len(counts)
    for dataset, column, values, distinct_count in counts:
        assert estimates[dataset, column].value_count == values
        assert estimates[dataset, column].approx_distinct == within_five_percent(
            distinct_count
        )

    query = "SELECT dataset, column_name, list(text::DOUBLE) FROM {c} WHERE declared_type = kind AND kind = 'number'"
    for dataset, column, values in run_exact_query(
        root, f"{query} GROUP BY ALL", c="declared_cells"
    ):
        for percentile in QUARTILES:
            quartile = estimates[dataset, column][f"q{percentile}"]
            assert quartile in values
            assert 100 * sum(value < quartile for value in values) <= (
                percentile + 1
            ) * len(values)
            assert 100 * sum(value <= quartile for value in values) >= (
                percentile - 1
            ) * len(values)


def test_distinct_patients_roll_up_from_stored_sketches(spark, root, output):
    approx_distinct_patients(spark, root, output)
    estimates = roll_up_patients(
        spark.read.parquet(f"{output}/patient_sketches")
    ).collect()
    query = """
        SELECT if(reason IS NULL, if(y IS NULL, 'total', 'year'), if(y IS NULL, 'reason', 'reason_year')),
            reason, y, count(*), count(DISTINCT patient_id)
        FROM (SELECT *, year(began) AS y FROM {e}) WHERE patient_id || reason || y IS NOT NULL GROUP BY CUBE (reason, y)
    """
    expected = {
        row[:3]: (row[3], within_five_percent(row[4]))
        for row in run_exact_query(root, query, e="clean_encounters")
    }
    assert {row[:3]: row[3:] for row in estimates} == expected


def test_approx_heavy_keys(spark, root):
    estimates = approx_heavy_keys(spark, root).collect()
    for dataset, columns in JOIN_COLUMNS.items():
        for column in columns:
            counts = dict(
                run_exact_query(
                    root, f"SELECT {column}, count(*) FROM {dataset} GROUP BY ALL"
                )
            )
            total = sum(counts.values())
            reported = {
                row.key_value: row
                for row in estimates
                if (row.dataset, row.column_name) == (dataset, column)
            }
            assert {
                value for value, count in counts.items() if count >= total / 100
            } - {None} <= set(reported)
            for value, row in reported.items():
                assert (
                    value is not None
                    and counts[value] >= total / 200
                    and row.table_rows == total
                )
                assert abs(row.approx_rows - counts[value]) <= math.ceil(total / 200)
