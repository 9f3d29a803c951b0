"""Test that ordered rows are numbered, dated and written with as few shuffles as possible."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_connection,
    table,
)
from wardline.operators.ordering import with_running_total
from wardline.plain_sql import SqlCatalog
from wardline.plans.patient_timeline import patient_timeline_store
from wardline.session import session_settings

pytestmark = pytest.mark.usefixtures("no_broadcasts")

# Disable AQE so shuffle partitions are not coalesced and explain() shows the final plan before execution.
AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


def test_running_total_joins_lookup_in_every_hot_key_partition_and_preserves_order(
    spark,
):
    rows = [
        (20 if pos % 2 else pos % 37, pos, None if pos < 5 else pos % 7)
        for pos in range(400)
    ]
    labels = {key: f"label {key}" for key in range(0, 50, 2)}
    input_df = table(spark, rows, "k int, p int, v int")
    lookup_df = table(spark, labels.items(), "k int, label string")
    with session_settings(spark, AQE_DISABLED_CONF):
        actual = with_running_total(
            input_df, ["k"], ["p"], col("v"), "total", lookup_df
        )
        actual = actual.withColumn("task", spark_partition_id()).collect()

    def compute_total(key, pos):
        amounts = [v for k, p, v in rows if k == key and p <= pos and v is not None]
        return sum(amounts) if amounts else None

    assert_same_rows(
        [row[:-1] for row in actual],
        [(k, p, v, compute_total(k, p), labels.get(k)) for k, p, v in rows],
    )
    partition_ids = [row.task for row in sorted(actual, key=lambda row: (row.k, row.p))]
    assert (
        partition_ids == sorted(partition_ids)
        and len({row.task for row in actual if row.k == 20}) > 1
    )


def test_timeline_events_are_shuffled_three_times_and_written_twice(
    spark, messy, monkeypatch, capsys
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        if "description" in writer._df.columns and "quarantine" not in path:
            writer._df.explain("formatted")
            plans.append(capsys.readouterr().out)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with session_settings(spark, AQE_DISABLED_CONF):
        timeline_df = patient_timeline_store(spark, messy)
    shuffles = re.findall(r"\) Exchange\nInput .*description#", "".join(plans))
    assert (len(shuffles), len(plans)) == (3, 2)
    assert_matches_sql(
        timeline_df,
        create_duckdb_connection(messy),
        SqlCatalog().query("patient_timeline_store"),
    )
