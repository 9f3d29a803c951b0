"""Test scalability properties that can be checked locally: query plans, scan counts and skew handling."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    lit,
    rand,
    spark_partition_id,
    when,
)

from tests.support import scans_of_writes
from wardline import Dataset, build_cohort
from wardline import columns as c
from wardline.maintenance.backfill import cohort_yearly_backfill
from wardline.operators.changes import apply_changes, get_latest_per_key
from wardline.operators.timeline import Measure, Span, Timeline
from wardline.plans.cohort import CohortStages
from wardline.profiling.missing import profile_nulls
from wardline.profiling.statistics import profile_columns
from wardline.session import session_settings
from wardline.sources.updates import with_updates
from wardline.streaming.arrivals import first_arrivals
from wardline.validation.suite import validation_report


@pytest.fixture
def plan_of(capsys):
    def explain(rows):
        rows.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_reason_filter_is_pushed_down_and_unused_columns_are_pruned(
    spark, messy, plan_of
):
    plan = plan_of(CohortStages(Dataset.open(spark, messy)).aged)
    assert "EqualTo(reasondescription,Drug overdose)" in plan
    read_columns = {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }
    assert read_columns == {
        "id",
        "patient",
        "start_time",
        "stop_time",
        "reasondescription",
        "birthdate",
        "deathdate",
    }


@pytest.mark.usefixtures("no_broadcasts")
def test_cohort_plan_has_no_python_udfs_nested_loop_joins_or_encounter_rescans(
    spark, messy, plan_of
):
    plan = plan_of(build_cohort(Dataset.open(spark, messy)))
    assert not re.search("Python|Cartesian|NestedLoop|raw_encounters", plan)


def test_profile_nulls_scans_each_table_once(spark, messy, plan_of):
    assert plan_of(profile_nulls(spark, messy)).count("ReadSchema") == 5


@pytest.mark.parametrize(
    ("job", "most"),
    [(validation_report, 3), (cohort_yearly_backfill, 2), (profile_columns, 1)],
)
@pytest.mark.usefixtures("no_broadcasts")
def test_multi_step_jobs_limit_scans_per_source(spark, messy, job, most):
    with scans_of_writes() as scans:
        job(spark, messy)
    assert max(Counter(path for path, _ in scans if "/raw_" in path).values()) == most


@pytest.mark.usefixtures("no_broadcasts")
def test_per_patient_row_counts_read_only_the_key_column(spark, messy, plan_of):
    schemas = re.findall(
        r"(?s)raw_medications.*?ReadSchema: (\S*)",
        plan_of(build_cohort(Dataset.open(spark, messy))),
    )
    assert (
        len([schema for schema in schemas if schema != "struct<patient:string>"]) == 1
    )


def test_updated_patients_are_scanned_once_when_feed_has_all_required_columns(
    spark, messy, plan_of
):
    assert (
        plan_of(with_updates(Dataset.open(spark, messy)).patients()).count(
            "raw_patients"
        )
        == 1
    )


def rows_with_duplicates(spark):
    """Return a skewed DataFrame in which 40% of the rows share the same key and date."""
    key = when(col("id") % 5 < 2, 0).otherwise(col("id"))
    day = date_from_unix_date((key % 100).cast("int"))
    return spark.range(50_000, numPartitions=16).select(
        key.alias("k"), day.alias("day"), rand(1).alias("v")
    )


def timeline_readings(rows):
    return Timeline(
        rows, ["k"], col("day"), {"n": Measure(F.sum, lit(1), Span.UP_TO)}
    ).attach(rows, col("day"))


def rows_after_changes(rows):
    changes_df = rows.where("k % 7 = 1").withColumn("is_deleted", lit(False))
    return apply_changes(rows, get_latest_per_key(changes_df, ["k"], "v"), ["k"])


@pytest.mark.parametrize("operator", [timeline_readings, rows_after_changes])
@pytest.mark.usefixtures("no_broadcasts")
def test_unsalted_joins_qualify_for_aqe_skew_handling(spark, plan_of, operator):
    """AQE splits a skewed join only if each side reads directly from its own shuffle."""
    low_threshold_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, low_threshold_conf):
        result_df = operator(rows_with_duplicates(spark))
        result_df.collect()
        assert "skew=true" in plan_of(result_df)


@pytest.mark.usefixtures("no_broadcasts")
def test_null_dates_do_not_cause_partition_skew(spark):
    df = spark.range(40_000, numPartitions=64).selectExpr(
        "0 AS k", "if(id = 0, DATE '2020-01-01', NULL) AS day"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        actual = timeline_readings(df).select(spark_partition_id(), "n").collect()
    assert Counter(n for _, n in actual) == {None: 39_999, 1: 1}
    assert max(Counter(partition_id for partition_id, _ in actual).values()) < 12_000


def test_first_arrivals_deduplicates_before_shuffle_and_emits_each_key_once(
    spark, plan_of
):
    deduplicated_df = first_arrivals(rows_with_duplicates(spark).drop("v"), "k")
    assert re.search(r"(?s)Exchange.*MapInArrow", plan_of(deduplicated_df))
    assert deduplicated_df.count() == 30_001


def test_cohort_builds_in_linear_time_when_one_patient_has_all_rows(spark):
    """A pairwise join of these visits to each other and to the prescriptions would take 10^11 comparisons."""
    count = 250_000
    timestamp = expr(
        "string(TIMESTAMP_NTZ '2010-01-01 00:00:00' + make_dt_interval(0, 0, int(id) * 20))"
    )
    df = spark.range(count).select(
        col("id").cast("string"), timestamp.alias("time"), lit("p").alias("patient")
    )
    dataset = Dataset.of(
        raw_patients=spark.sql(
            "SELECT 'p' AS id, '1990-01-01' AS birthdate, 'NA' AS deathdate"
        ),
        raw_encounters=df.selectExpr(
            "*",
            "time AS start_time",
            "time AS stop_time",
            "'Drug overdose' AS reasondescription",
        ),
        raw_medications=df.selectExpr(
            "patient",
            "id AS code",
            "'fentanyl' AS description",
            "left(time, 10) AS start_date",
            "'NA' AS stop_date",
        ),
    )
    totals = (
        build_cohort(dataset)
        .agg(F.sum(c.READMIT_30), F.sum(c.OPIOID_FLAG), F.sum(c.MED_COUNT))
        .first()
    )
    rows_per_day = 72
    assert totals == (
        count - 1,
        count - rows_per_day,
        sum(i // rows_per_day * rows_per_day for i in range(count)),
    )
