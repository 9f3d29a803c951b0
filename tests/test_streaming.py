"""Each streaming job must match its reference SQL despite out-of-order data, duplicates and a crash."""

import inspect
from pathlib import Path

import pytest

from tests.made_up import encounter, medication, patient, write_table
from tests.support import scans_of_writes
from wardline.errors import ConfigurationError
from wardline.streaming.episodes import HospitalStays
from wardline.streaming.surveillance import OpioidOverdoseAlerts, PostOverdoseOpioids

# Job name -> (input feeds, last table committed in each micro-batch).
STREAM_JOB_SETUPS = {
    "stream_encounter_intake": (["raw_encounters"], "quarantine"),
    "stream_encounter_upserts": (["encounter_updates"], "latest"),
    "stream_opioid_overdose_alerts": (["raw_encounters"], "alerts"),
    "stream_weekly_overdose_counts": (["raw_encounters"], "counts"),
    "stream_post_overdose_opioids": (["raw_encounters", "raw_medications"], "matches"),
    "stream_readmission_flags": (["raw_encounters"], "flags"),
    "stream_hospital_stays": (["raw_encounters"], "stays"),
}
STREAM_OPTIONS = {"files_per_batch": 1, "state_partitions": 2}


def test_batch_writes_are_idempotent_and_late_encounter_merges_stays(
    spark, tmp_path, output
):
    class DoubleWriteHospitalStays(HospitalStays):
        def store(self, batch, label):
            super().store(batch, label)
            super().store(batch, label)

    def ingest_and_get_stays(*days):
        times = [f"2020-01-{day:02d}T00:00Z" for day in days]
        visits = [
            encounter(time, "p", time, time, encounterclass="inpatient")
            for time in times
        ]
        write_table(tmp_path / "inbox" / f"{days[0]}.parquet", "raw_encounters", visits)
        stays = (
            DoubleWriteHospitalStays(spark, output)
            .run(str(tmp_path / "inbox"), **STREAM_OPTIONS)
            .collect()
        )
        return sorted(
            (stay.stay_start.day, stay.stay_stop.day, stay.encounters) for stay in stays
        )

    assert ingest_and_get_stays(1, 3) == [(1, 1, 1), (3, 3, 1)]
    assert ingest_and_get_stays(2, 3) == [(1, 3, 3)]


def test_job_cannot_resume_with_different_settings(spark, output):
    HospitalStays(spark, output)
    with pytest.raises(ConfigurationError, match="other settings"):
        HospitalStays(spark, output, gap_days=2)


def test_alert_is_written_in_the_same_batch_as_its_encounter(
    spark, deliver, tmp_path, output
):
    root = deliver(
        raw_patients=[patient("p")],
        raw_medications=[medication("p", "2019-01-01", description="fentanyl")],
    )
    write_table(
        tmp_path / "inbox" / "0.parquet", "raw_encounters", [encounter("e", "p")]
    )
    original_conf = spark.conf.getAll
    job = OpioidOverdoseAlerts(spark, output, root)
    query = job.start(str(tmp_path / "inbox"), every="1 second", **STREAM_OPTIONS)
    try:
        query.processAllAvailable()
        assert query.isActive
        assert [
            row.encounter_id for row in job.alerts.history("batch-0").collect()
        ] == ["e"]
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_static_sources_are_rescanned_only_when_their_files_change(
    spark, deliver, tmp_path, output
):
    opioids = [
        medication(patient_id, "2019-01-01", description="fentanyl")
        for patient_id in "pq"
    ]
    root = deliver(raw_patients=[patient("p")], raw_medications=opioids)

    def ingest_and_get_scanned_sources(visit_id, patient_id):
        write_table(
            tmp_path / "inbox" / f"{visit_id}.parquet",
            "raw_encounters",
            [encounter(visit_id, patient_id)],
        )
        with scans_of_writes() as scans:
            alerts_df = OpioidOverdoseAlerts(spark, output, root).run(
                str(tmp_path / "inbox"), **STREAM_OPTIONS
            )
        assert visit_id in [row.encounter_id for row in alerts_df.collect()]
        return [path.rpartition("/")[2] for path, _ in scans if root in path]

    assert ingest_and_get_scanned_sources("first", "p") == [
        "raw_patients.parquet",
        "raw_medications.parquet",
    ]
    assert ingest_and_get_scanned_sources("second", "p") == []
    write_table(
        Path(root, "raw_patients.parquet"), "raw_patients", [patient("p"), patient("q")]
    )
    assert ingest_and_get_scanned_sources("third", "q") == ["raw_patients.parquet"]


def test_join_salt_count_matches_initial_state_partitions_after_restart(
    spark, tmp_path, output, capsys
):
    input_dirs = [str(tmp_path / name) for name in ("visits", "drugs")]
    opioid = medication("p", "2020-01-11", description="fentanyl")
    write_table(Path(input_dirs[1], "0.parquet"), "raw_medications", [opioid])
    for run_index, num_partitions in enumerate((3, 2)):
        visits = [encounter(f"{run_index}/{i}", "p") for i in range(20)]
        write_table(
            Path(input_dirs[0], f"{run_index}.parquet"), "raw_encounters", visits
        )
        job = PostOverdoseOpioids(spark, output)
        query = job.start(*input_dirs, state_partitions=num_partitions)
        query.awaitTermination()
        query.explain()
        assert "explode([0,1,2])" in capsys.readouterr().out
    assert job.result().count() == 40
