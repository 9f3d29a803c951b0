"""Tests that stored tables reach the same state when deliveries are reordered, split, replayed or interrupted."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.made_up import encounter, medication, patient, update
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_connection,
    stop_before_marker,
    table,
)
from wardline import Dataset, Study, build_cohort
from wardline import columns as c
from wardline.errors import ConfigurationError, ReleaseError
from wardline.maintenance import refresh
from wardline.maintenance.backfill import YearlyCohort, cohort_yearly_backfill
from wardline.maintenance.deliveries import Delivery, monthly_deliveries
from wardline.maintenance.merge import UpsertTable, merge_encounter_updates
from wardline.maintenance.refresh import IncrementalCohort
from wardline.plain_sql import SqlCatalog
from wardline.plans.cohort import CohortStages
from wardline.session import session_settings
from wardline.sources import stored
from wardline.sources.dictionary import ENCOUNTERS, MEDICATIONS
from wardline.sources.stored import StoredTable
from wardline.sources.updates import UPDATE_FEEDS, normalize_updates, with_updates


@pytest.fixture
def many_files(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("keys", [["k"], []])
def test_compaction_limits_read_amplification_and_preserves_rows(
    spark, output, monkeypatch, keys
):
    monkeypatch.setattr(stored, "MAX_LIVE_STEPS", 3)
    df = spark.range(20_000).selectExpr("id AS k", "xxhash64(id) AS v")
    stored_table, expected = StoredTable(spark, output, df.schema, keys, keys), [
        tuple(row) for row in df.collect()
    ]
    assert stored_table.read().isEmpty()
    stored_table.write_snapshot(df, "base")
    for batch_id in range(9):
        key, is_deleted = batch_id % 4, bool(keys) and batch_id in (1, 6)
        changes_df = table(
            spark,
            [(key, batch_id, is_deleted)],
            "k bigint, v bigint, is_deleted boolean",
        )
        stored_table.write_changes(changes_df, str(batch_id))
        expected = [row for row in expected if not keys or row[0] != key] + [
            (key, batch_id)
        ] * (not is_deleted)
        assert (
            len({Path(path).parent for path in stored_table.read().inputFiles()}) <= 3
        )
    stored_table.write_changes(changes_df.withColumn("v", lit(-1)), "0")
    assert_same_rows(stored_table.read().collect(), expected)
    assert stored_table.live_steps()[0].label == "base" and stored_table.history(
        "0"
    ).collect() == [(0, 0)]


def test_compaction_writes_snapshot_when_changes_exceed_table_size(
    spark, output, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_LIVE_STEPS", 2)
    batches = [
        [("a", 1, False), ("b", 1, False)],
        [("a", 2, False)],
        [("b", 0, True)],
        [("c", 4, False)],
    ]
    batch_dfs = [
        table(spark, rows, "k string, v int, is_deleted boolean") for rows in batches
    ]
    stored_table = StoredTable(
        spark, output, batch_dfs[0].drop("is_deleted").schema, ["k"]
    )
    for batch_id, changes_df in enumerate(batch_dfs):
        stored_table.write_changes(changes_df, str(batch_id))
    assert_same_rows(stored_table.read().collect(), [("a", 2), ("c", 4)])
    assert [step.is_snapshot for step in stored_table.steps()] == [
        False,
        False,
        False,
        True,
        False,
    ]


@pytest.mark.usefixtures("many_files")
def test_lookup_prunes_files_and_hot_key_spans_multiple_files(spark, output):
    df = spark.range(9000).selectExpr("if(id % 3 = 0, 0, id) AS k", "id AS v")
    stored_table = StoredTable(spark, output, df.schema, ["k", "v"], ["k"])
    stored_table.write_snapshot(df, "base")
    rare_df, hot_df = (
        stored_table.read(spark.range(key, key + 1).toDF("k")) for key in (7, 0)
    )
    assert (rare_df.collect(), hot_df.count()) == ([(7, 7)], 3000)
    assert len(rare_df.inputFiles()) == 1 and 3 <= len(hot_df.inputFiles()) < len(
        stored_table.read().inputFiles()
    )


def test_bulk_lookup_keeps_query_plan_small_and_returns_all_matches(
    spark, output, capsys
):
    df = spark.range(60_000).selectExpr("id AS k", "id AS v")
    stored_table = StoredTable(spark, output, df.schema, ["k"], ["k"])
    stored_table.write_snapshot(df, "base")
    keys_df = df.where("k % 3 = 0").select("k")
    candidates_df = stored_table.read_around(keys_df)
    candidates_df.explain("formatted")
    assert (
        len(capsys.readouterr().out) < 30_000
        and 20_000 <= candidates_df.count() < 35_000
    )

    stored_table.write_changes(
        df.where("k < 12").selectExpr("k", "-v AS v", "k % 2 = 0 AS is_deleted"),
        "changes",
    )
    expected = [(3, -3), (9, -9), *((key, key) for key in range(12, 60_000, 3))]
    assert (
        sorted(stored_table.read(keys_df).collect())
        == sorted(stored_table.read_keys(keys_df).collect())
        == expected
    )


def test_merge_handles_split_out_of_order_and_replayed_updates(spark, messy, output):
    dataset = Dataset.open(spark, messy)
    updates_df = normalize_updates(dataset, MEDICATIONS)
    target_table = UpsertTable(
        dataset, MEDICATIONS, dataset.medications().distinct(), output
    )
    for label, predicate in {
        "newer": "update_id >= 55",
        "older": "update_id < 55",
        "again": "update_id % 2 = 0",
    }.items():
        target_table.merge(Delivery(label, {MEDICATIONS: updates_df.where(predicate)}))
    assert_matches_sql(
        target_table.read(),
        create_duckdb_connection(messy),
        SqlCatalog().query("merge_medication_updates"),
    )


def test_interrupted_merge_stays_readable_and_resumes_on_rerun(spark, deliver, output):
    extract = [encounter("kept", "p"), encounter("removed", "p")]
    updates = [
        update(2, 1, encounter("removed", None), deleted=True),
        update(1, 2, encounter("removed", "too late")),
        update(3, 2, encounter("kept", "q")),
    ]
    root = deliver(raw_encounters=extract, encounter_updates=updates)
    with stop_before_marker("_committed/.*2026-02"), pytest.raises(SimulatedJobFailure):
        merge_encounter_updates(spark, root, output)
    dataset = Dataset.open(spark, root)
    partially_merged_df = UpsertTable(
        dataset, ENCOUNTERS, dataset.encounters(), output
    ).read()
    assert partially_merged_df.select(*c.VISIT_KEY).collect() == [("p", "kept")]
    assert merge_encounter_updates(spark, root, output).select(
        *c.VISIT_KEY
    ).collect() == [("q", "kept")]

    updates.append(update(4, 2, encounter("kept", "r")))
    late_update_root = deliver(raw_encounters=extract[::-1], encounter_updates=updates)
    assert merge_encounter_updates(spark, late_update_root, output).select(
        *c.VISIT_KEY
    ).collect() == [("r", "kept")]
    with pytest.raises(ConfigurationError, match="another extract"):
        merge_encounter_updates(
            spark,
            deliver(raw_encounters=extract[:1], encounter_updates=updates),
            output,
        )


def test_patient_update_preserves_columns_absent_from_feed(spark, deliver):
    root = deliver(
        raw_patients=[patient("p", gender="F")],
        patient_updates=[update(1, 1, patient("p", born=None))],
    )
    assert with_updates(Dataset.open(spark, root)).patients(
        c.BIRTHDATE, c.GENDER
    ).collect() == [(None, "F")]


def test_refresh_writes_only_changed_rows_and_recovers_from_failure(
    spark, deliver, output
):
    second_visit = ("2020-02-01T00:00Z", "NA")
    root = deliver(
        raw_patients=[
            patient(pid) for pid in ("giver", "taker", "medicated", "bystander")
        ],
        raw_encounters=[
            *(
                encounter(pid, pid)
                for pid in ("giver", "taker", "medicated", "bystander", "newcomer")
            ),
            encounter("moved", "giver", *second_visit),
        ],
        encounter_updates=[update(1, 1, encounter("moved", "taker", *second_visit))],
        patient_updates=[update(1, 2, patient("newcomer"))],
        medication_updates=[update(1, 2, medication("medicated", "2019-01-01"))],
    )
    dataset = Dataset.open(spark, root)
    january, february = monthly_deliveries(dataset, list(UPDATE_FEEDS))
    with stop_before_marker("live_cohort/_committed/.*2026-01"), pytest.raises(
        SimulatedJobFailure
    ):
        IncrementalCohort(spark, dataset, output).apply(january)

    cohort = IncrementalCohort(spark, dataset, output)
    for delivery in (february, january, january):
        cohort.apply(delivery)
    assert_same_rows(
        cohort.table.read().collect(), build_cohort(with_updates(dataset)).collect()
    )
    assert [step.label for step in cohort.table.steps()] == [
        "initial",
        february.label,
        january.label,
    ]
    assert {
        row.patient_id for row in cohort.table.history(january.label).collect()
    } == {"giver", "taker"}
    assert {
        row.patient_id for row in cohort.table.history(february.label).collect()
    } == {"newcomer", "medicated"}

    with pytest.raises(ConfigurationError, match="other settings"):
        IncrementalCohort(spark, dataset, output, Study(max_age=64))
    with pytest.raises(ConfigurationError, match="another extract of raw_patients"):
        IncrementalCohort(
            spark,
            dataset.replacing(raw_patients=dataset.table("raw_patients").limit(1)),
            output,
        )


@pytest.mark.usefixtures("many_files")
def test_single_patient_refresh_skips_most_stored_files(
    spark, deliver, output, monkeypatch
):
    patient_ids = [f"p{i}" for i in range(400)]
    root = deliver(
        raw_patients=map(patient, patient_ids),
        raw_encounters=[encounter(f"e-{pid}", pid) for pid in patient_ids],
        raw_medications=[medication(pid, "2019-01-01") for pid in patient_ids],
        encounter_updates=[update(1, 1, encounter("e-p7", "p7", stop="NA"))],
    )
    dataset = Dataset.open(spark, root)
    cohort, (delivery,) = IncrementalCohort(spark, dataset, output), monthly_deliveries(
        dataset, list(UPDATE_FEEDS)
    )
    stored_files = set(Path(output).rglob("part-*"))
    scanned_paths = set()
    read_parquet = DataFrameReader.parquet

    def parquet_spy(reader, *paths):
        scanned_paths.update(map(Path, paths))
        return read_parquet(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    cohort.apply(delivery)
    assert (
        0
        < len([file for file in stored_files if {file, file.parent} & scanned_paths])
        <= len(stored_files) / 6
    )
    assert cohort.table.history(delivery.label).select(
        c.PATIENT_ID, c.STOP
    ).collect() == [("p7", None)]


def test_refresh_skips_patients_with_updates_outside_study_criteria(
    spark, deliver, output, monkeypatch
):
    patient_ids = ("returns", "relabelled", "sprained")
    sprain = {"reasondescription": "Sprain"}
    root = deliver(
        raw_patients=map(patient, patient_ids),
        raw_encounters=[encounter(pid, pid) for pid in patient_ids],
        raw_medications=[medication(pid, "2019-01-01") for pid in patient_ids],
        encounter_updates=[
            update(1, 1, encounter("again", "returns", "2020-02-01T00:00Z", "NA")),
            update(2, 1, encounter("relabelled", "relabelled") | sprain),
            update(3, 1, encounter("ankle", "sprained") | sprain),
        ],
    )
    dataset = Dataset.open(spark, root)
    cohort, (delivery,) = IncrementalCohort(spark, dataset, output), monthly_deliveries(
        dataset, list(UPDATE_FEEDS)
    )
    recomputed_ids = set()
    with_features = refresh.with_features

    def with_features_spy(visits, pool, medications, study):
        recomputed_ids.update(
            row.patient_id for df in (pool, medications) for row in df.collect()
        )
        return with_features(visits, pool, medications, study)

    monkeypatch.setattr(refresh, "with_features", with_features_spy)
    cohort.apply(delivery)
    assert recomputed_ids == {"returns"}
    assert_same_rows(
        cohort.table.read().collect(), build_cohort(with_updates(dataset)).collect()
    )


@pytest.fixture
def stages_with(spark, deliver):
    """Return a factory that builds CohortStages for one patient with a visit at each given start time."""

    def build_stages(*start_times, num_patient_rows=1):
        visits = [encounter(start, "p", start, start) for start in start_times]
        patients = [patient("p", f"199{n}-01-01") for n in range(num_patient_rows)]
        root = deliver(raw_patients=patients, raw_encounters=visits)
        return CohortStages(Dataset.open(spark, root))

    return build_stages


def list_partition_files(output_dir, year):
    return set(Path(output_dir, "cohort_by_year", f"visit_year={year}").iterdir())


def test_backfill_resumes_without_rewriting_completed_partitions(
    spark, stages_with, output
):
    stages = stages_with("2019-12-31T00:00Z", "2020-01-05T00:00Z")
    yearly_cohort = YearlyCohort(spark, output)
    with stop_before_marker("finished/2020"), pytest.raises(SimulatedJobFailure):
        yearly_cohort.publish(stages, [2019, 2020], years_per_pass=1)
    completed_files = list_partition_files(output, 2019)

    yearly_cohort.publish(stages, [2019, 2020])
    assert list_partition_files(output, 2019) == completed_files
    assert_same_rows(
        yearly_cohort.read().select("visit_year", c.READMIT_30).collect(),
        [(2019, 1), (2020, 0)],
    )


def test_source_change_rebuilds_all_years_after_completed_or_failed_backfill(
    spark, stages_with, output
):
    def run_and_verify_backfill(*start_times):
        stages = stages_with(*start_times)
        cohort_yearly_backfill(spark, stages.dataset, output)
        assert_same_rows(
            YearlyCohort(spark, output).read().drop("visit_year").collect(),
            stages.result.collect(),
        )

    run_and_verify_backfill("2018-06-01T00:00Z", "2020-06-01T00:00Z")
    run_and_verify_backfill("2018-07-01T00:00Z", "2020-06-01T00:00Z")
    with stop_before_marker("finished/2020"), pytest.raises(SimulatedJobFailure):
        run_and_verify_backfill("2018-08-01T00:00Z", "2020-06-01T00:00Z")
    run_and_verify_backfill("2018-09-01T00:00Z", "2020-06-01T00:00Z")


def test_rebuild_overwrites_only_requested_partitions_even_with_empty_results(
    spark, stages_with, output
):
    yearly_cohort = YearlyCohort(spark, output)
    yearly_cohort.publish(
        stages_with("2019-06-01T00:00Z", "2020-06-01T00:00Z"), [2019, 2020]
    )
    yearly_cohort.publish(
        stages_with("2021-06-01T00:00Z", "2022-06-01T00:00Z"), [2020, 2021]
    )
    assert_same_rows(
        yearly_cohort.read().select(F.year(c.START)).collect(), [(2019,), (2021,)]
    )


def test_partition_with_duplicate_keys_is_not_published(spark, stages_with, output):
    yearly_cohort = YearlyCohort(spark, output)
    with pytest.raises(ReleaseError, match="Duplicate key"):
        yearly_cohort.publish(
            stages_with("2019-06-01T00:00Z", num_patient_rows=2), [2019]
        )
    assert not yearly_cohort.years() and not yearly_cohort.finished_years()
