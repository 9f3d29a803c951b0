"""Tests for the command-line interface."""

import pytest

from tests.made_up import encounter, patient, write_csv_delivery, write_table
from wardline.cli import CHECK_FAILED, COMMANDS, JOB_STOPPED, build_parser, main

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def root(tmp_path):
    return write_csv_delivery(
        tmp_path / "csv",
        raw_patients=[patient("young"), patient("older", "1970-01-01")],
        raw_encounters=[
            encounter("e1", "young"),
            encounter("e2", "older"),
            encounter("e3", "older", reason=" na"),
        ],
        raw_medications=[],
    )


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in COMMANDS)


def test_passes_study_options_to_job_and_saves_result(spark, root, output):
    assert (
        main(
            [
                "age_band_cohort",
                root,
                "--min-age",
                "36",
                "--max-age",
                "64",
                "--save",
                output,
            ]
        )
        == 0
    )
    assert [row.patient_id for row in spark.read.parquet(output).collect()] == ["older"]


def test_sql_command_can_query_stage_views(root, capsys):
    assert (
        main(
            [
                "sql",
                root,
                "--single-line-csv",
                "--query",
                "SELECT max(age_at_visit) FROM all_patients",
            ]
        )
        == 0
    )
    assert "50|" in capsys.readouterr().out


def test_existing_session_config_is_preserved(spark, root):
    assert main(["normalize_patients", root]) == 0
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"


def test_failed_validation_sets_exit_code(root):
    assert main(["validation_report", root]) == CHECK_FAILED


def test_missing_table_fails_job_and_logs_error(tmp_path, caplog):
    assert main(["overdose_cohort", str(tmp_path)]) == JOB_STOPPED
    assert "no table raw_encounters" in caplog.text


def test_stream_processes_available_data_and_terminates(tmp_path, output, capsys):
    write_table(
        tmp_path / "inbox" / "0.parquet", "raw_encounters", [encounter("e", "NA")]
    )
    inbox = str(tmp_path / "inbox")
    assert (
        main(
            [
                "stream_encounter_intake",
                "--inbox",
                inbox,
                "--output",
                output,
                "--state-partitions",
                "1",
            ]
        )
        == 0
    )
    assert "no_patient" in capsys.readouterr().out
