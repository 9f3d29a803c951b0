"""Verify that every validation check detects deliberately injected invalid data."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, lit, when

from tests.made_up import encounter, medication, patient, write_delivery
from tests.support import assert_same_rows, table
from wardline import OVERDOSE_STUDY, Dataset, Study
from wardline import columns as c
from wardline.errors import ConfigurationError, SchemaError
from wardline.jobs import BATCH_JOBS
from wardline.plans import cohort
from wardline.plans.cohort import CohortStages
from wardline.sources.csv_files import write_csv
from wardline.sources.export import select_export_columns, write_export
from wardline.sources.scratch import stage
from wardline.validation import reconcile, structure
from wardline.validation.audit import VISIT_CHECKS, stored_export_audit
from wardline.validation.metrics import (
    RANGE_CODES,
    find_feature_violations,
    count_violations,
)
from wardline.validation.recompute import (
    find_medication_mismatches,
    find_readmission_mismatches,
    recon_medication_features,
)
from wardline.validation.source_checks import (
    check_dictionary_conformance,
    check_source_constraints,
)
from wardline.validation.suite import validate, validation_report

# Visit ID -> (column, SQL expression) for the invalid value injected into that row.
INVALID_VALUES = {
    "no patient": (c.PATIENT_ID, "NULL"),
    "too old": (c.AGE, "40"),
    "too early": (c.START, "TIMESTAMP_NTZ '1999-07-15 23:59:59'"),
    "death flag 2": (c.DEATH_FLAG, "2"),
    "false death": (c.DEATH_FLAG, "1"),
    "missed death": (c.DEATH_FLAG, "0"),
    "false opioid": (c.OPIOID_FLAG, "1"),
    "missed opioid": (c.OPIOID_FLAG, "0"),
    "only 30 days": (c.READMIT_30, "1"),
    "null flag": (c.READMIT_30, "NULL"),
    "flag without time": (c.READMIT_90, "1"),
    "negative count": (c.MED_COUNT, "-1"),
    "null count": (c.MED_COUNT, "NULL"),
    "back before start": (c.READMITTED_AT, "TIMESTAMP_NTZ '2020-01-09 08:00:00'"),
    "swapped": (c.ENCOUNTER_ID, "'sprain'"),
}
VISIT_IDS = [*INVALID_VALUES, "doubled", "sound"]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    root = write_delivery(
        tmp_path_factory.mktemp("sound"),
        raw_patients=[
            *(
                patient(name, died="2020-01-11" if name == "missed death" else "NA")
                for name in VISIT_IDS
            ),
            patient("first", "1975-01-01"),
        ],
        raw_encounters=[
            *(encounter(name, name) for name in VISIT_IDS),
            encounter("sprain", "swapped", reason="Sprain"),
            encounter("at the cutoff", "first", "1999-07-16T00:00Z"),
        ],
        raw_medications=[
            medication("missed opioid", "2019-01-01", description="fentanyl")
        ],
    )
    return CohortStages(Dataset.open(spark, root))


@pytest.fixture(scope="module")
def sound(stages):
    return stage(stages.result)


@pytest.fixture(scope="module")
def faulty(sound):
    df = sound
    for visit_id, (column, value) in INVALID_VALUES.items():
        df = df.withColumn(
            column,
            when(col(c.ENCOUNTER_ID) == visit_id, expr(value)).otherwise(col(column)),
        )
    return stage(df.union(sound.where(col(c.ENCOUNTER_ID) == "doubled")))


@pytest.fixture(scope="module")
def handed_out(faulty, tmp_path_factory):
    """Write the invalid cohort as a Parquet table and as an export, and return both paths."""
    folder = str(tmp_path_factory.mktemp("handed_out"))
    faulty.write.parquet(f"{folder}/table")
    return {"table": f"{folder}/table", "export": write_export(faulty, folder)}


def test_valid_cohort_passes_all_checks(sound, stages, output):
    result = validate(sound, stages, output)
    assert result.passed
    assert [row.status for row in result.verdicts.collect()] == ["PASS"] * 10


def test_validate_runs_all_checks_and_reports_violations(spark, faulty, stages, output):
    result = validate(faulty, stages, output)
    violations = set()
    for row in spark.read.parquet(f"{output}/violations").collect():
        finding = json.loads(row.finding)
        violations.add(
            (row.check_name, finding.get(c.ENCOUNTER_ID), list(finding.values())[-1])
        )
    assert violations == {
        ("recon_expected", "no patient", reconcile.MISSING_ROW),
        ("recon_expected", "swapped", reconcile.MISSING_ROW),
        ("recon_unexpected", "no patient", reconcile.UNEXPECTED_ROW),
        ("recon_unexpected", "sprain", reconcile.UNEXPECTED_ROW),
        ("recon_counts", None, reconcile.TOO_MANY_ROWS),
        ("recon_fanout", None, reconcile.GRAIN_CHANGED),
        ("grain", "no patient", structure.NULL_KEY),
        ("grain", "doubled", structure.DUPLICATE_KEY),
        ("cohort_criteria", "sprain", reconcile.WRONG_REASON),
        ("cohort_criteria", "too early", reconcile.EARLY_START),
        ("cohort_criteria", "too old", "Age outside 18-35 range"),
        ("metric_logic", "death flag 2", "death_ind_inc"),
        ("metric_logic", "false death", "death_ind_inc"),
        ("metric_logic", "missed death", "death_ind_inc"),
        ("metric_logic", "false opioid", "opioid_false_pos"),
        ("metric_logic", "only 30 days", "read30_no90"),
        ("metric_logic", "flag without time", "read_date_null"),
        ("metric_logic", "back before start", "read_date_null"),
        ("nulls_ranges", "death flag 2", "ind_not_01"),
        ("nulls_ranges", "negative count", "count_neg_or_null"),
        ("nulls_ranges", "null count", "count_neg_or_null"),
        ("nulls_ranges", "back before start", "read_date_before"),
    }
    assert set(result.failed_checks) == {check for check, _, _ in violations}
    assert result.verdicts.agg(F.count("*"), F.sum("violation_count")).first() == (
        10,
        len(violations),
    )


def test_validate_raises_on_missing_column(sound, stages, output):
    with pytest.raises(SchemaError, match=c.MED_COUNT):
        validate(sound.drop(c.MED_COUNT), stages, output)


def test_reports_missing_columns_and_type_mismatches(sound):
    invalid_df = sound.drop(c.AGE).withColumn(
        c.DEATH_FLAG, col(c.DEATH_FLAG).cast("string")
    )
    with pytest.raises(
        SchemaError, match=f"{c.AGE} is absent.*{c.DEATH_FLAG} is string"
    ):
        structure.require_result_types(invalid_df)
    report = structure.build_schema_report(invalid_df).where(
        "NOT found_type <=> expected_type"
    )
    assert report.select("column_name", "found_type").collect() == [
        (c.AGE, None),
        (c.DEATH_FLAG, "string"),
    ]


def test_nulls_fail_reports_null_flag(faulty, stages):
    violations = find_feature_violations(
        faulty, stages.dataset, OVERDOSE_STUDY, RANGE_CODES, nulls_fail=True
    )
    assert ("null flag", "null flag", "ind_not_01") in violations.collect()


def test_nulls_fail_reports_unverifiable_criteria(spark, sound, deliver):
    empty_dataset = Dataset.open(spark, deliver())
    assert reconcile.find_criteria_violations(
        sound, empty_dataset, OVERDOSE_STUDY
    ).isEmpty()
    assert (
        reconcile.find_criteria_violations(
            sound, empty_dataset, OVERDOSE_STUDY, nulls_fail=True
        ).count()
        == 3 * sound.count()
    )


def test_unparseable_values_fail_validation_without_raising(sound, stages, output):
    string_df = sound.select(*(col(name).cast("string") for name in sound.columns))
    assert validate(
        string_df.withColumn(c.MED_COUNT, lit("many")), stages, output
    ).failed_checks == ("nulls_ranges",)


def test_counts_violations_per_release(sound, faulty, stages):
    combined_df = sound.withColumn("release", lit("old")).union(
        faulty.withColumn("release", lit("new"))
    )
    rows = count_violations(
        combined_df, stages.dataset, OVERDOSE_STUDY, "release", ["old", "new"]
    ).collect()
    assert [count for release, _, count in rows if release == "old"] == [0] * 7
    assert ("new", "death_ind_inc", 3) in rows


def test_recomputation_detects_false_positives_and_negatives(faulty, stages):
    medication_mismatches = find_medication_mismatches(
        faulty, stages.dataset, OVERDOSE_STUDY
    ).collect()
    readmission_mismatches = find_readmission_mismatches(
        faulty, stages.dataset, OVERDOSE_STUDY
    ).collect()
    expected_ids = {"false opioid", "missed opioid", "negative count", "null count"}
    assert {row.encounter_id for row in medication_mismatches} == expected_ids
    assert [row.encounter_id for row in readmission_mismatches] == ["back before start"]


def test_grain_check_supports_arbitrary_key_columns(spark):
    df = table(spark, [(1, None), (1, None), (1, "x"), (2, "x")], "a int, b string")
    violations = structure.find_grain_violations(df, ["a", "b"]).collect()
    assert violations == [
        (1, None, 2, structure.DUPLICATE_KEY),
        *[(1, None, None, structure.NULL_KEY)] * 2,
    ]


def test_conflicting_rows_with_duplicate_id_are_reported_once(spark, deliver):
    root = deliver(raw_encounters=[encounter("e", "p"), encounter("e", "p", stop="NA")])
    codes = [
        row.violation_code for row in check_source_constraints(spark, root).collect()
    ]
    assert codes == ["duplicate_id", "null_stop"]


def test_nonconforming_rows_are_quarantined_unchanged(spark, deliver, output):
    valid_row = medication("p", "2020-01-01", encounter="e")
    invalid_row = medication("NA", "2020", encounter="e")
    check_dictionary_conformance(
        spark, deliver(raw_allergies=[valid_row, valid_row, invalid_row]), output
    )
    assert (
        spark.read.parquet(f"{output}/raw_allergies/conformance=accepted").count() == 2
    )
    (row,) = spark.read.parquet(
        f"{output}/raw_allergies/conformance=quarantined"
    ).collect()
    assert row.asDict() == invalid_row | {
        "missing_columns": ["patient"],
        "malformed_columns": ["start_date"],
    }


@pytest.mark.parametrize(
    ("job", "form", "visits"),
    [
        ("recon_missing", "export", {"no patient", "swapped"}),
        ("recon_unexpected", "table", {"no patient", "sprain"}),
        ("check_cohort_criteria", "export", {"sprain", "too early", "too old"}),
        (
            "recon_medication_features",
            "export",
            {"false opioid", "missed opioid", "negative count", "null count"},
        ),
        ("recon_readmissions", "export", {"back before start"}),
        (
            "range_violations",
            "table",
            {"death flag 2", "negative count", "null count", "back before start"},
        ),
        (
            "metric_violations",
            "export",
            {"death flag 2", "false death", "missed death", "false opioid"}
            | {"only 30 days", "flag without time", "back before start"},
        ),
    ],
)
def test_check_jobs_detect_violations_in_stored_cohort(
    spark, stages, handed_out, job, form, visits
):
    violations = BATCH_JOBS[job](spark, stages.dataset, result_path=handed_out[form])
    assert {row.encounter_id for row in violations.collect()} == visits


START = datetime(2020, 1, 10, 8)
STOP = datetime(2020, 1, 12, 10)
EARLIER = datetime(2020, 1, 9, 8)


@pytest.mark.parametrize(
    ("job", "code", "rows"),
    [
        ("check_opioid_flag", "opioid_false_pos", [("false opioid", 1, START)]),
        ("check_window_nesting", "read30_no90", [("only 30 days", 1, 0)]),
        (
            "check_readmission_nullity",
            "read_date_null",
            [("flag without time", 1, None), ("back before start", 0, EARLIER)],
        ),
        ("check_flag_domain", "ind_not_01", [("death flag 2", 2, 0, 0, 0)]),
        (
            "check_count_range",
            "count_neg_or_null",
            [("negative count", -1), ("null count", None)],
        ),
        (
            "check_time_order",
            "read_date_before",
            [("back before start", START, EARLIER)],
        ),
        (
            "check_death_flag",
            "death_ind_inc",
            [
                ("death flag 2", 2, START, STOP, None),
                ("false death", 1, START, STOP, None),
                ("missed death", 0, START, STOP, date(2020, 1, 11)),
            ],
        ),
    ],
)
def test_single_rule_jobs_report_invalid_values(
    spark, stages, handed_out, job, code, rows
):
    violations = BATCH_JOBS[job](
        spark, stages.dataset, result_path=handed_out["export"]
    )
    assert_same_rows(
        violations.drop(c.PATIENT_ID).collect(), [(*row, code) for row in rows]
    )


def test_cohort_level_checks_detect_violations(spark, stages, handed_out):
    def run_job(job, form, **options):
        return BATCH_JOBS[job](
            spark, stages.dataset, result_path=handed_out[form], **options
        ).collect()

    assert run_job("recon_counts", "export")[0].failure_type == reconcile.TOO_MANY_ROWS
    assert run_job("recon_fanout", "table")[0].failure_reason == reconcile.GRAIN_CHANGED
    assert len(run_job("violation_legend", "table")) == 7
    assert run_job("validation_report", "export", checks=("grain",)) == [
        ("grain", "FAIL", 2)
    ]
    passed_checks = {
        row.check_name
        for row in run_job("validation_report", "table")
        if row.status == "PASS"
    }
    assert passed_checks == {"schema", "recon_no_na"}


def test_structural_checks_detect_violations_in_stored_table(
    spark, sound, stages, output
):
    sound.drop(c.AGE).withColumn(c.DEATH_FLAG, lit("no")).write.parquet(
        f"{output}/misshapen"
    )
    sound.withColumn(c.PATIENT_ID, lit("na")).write.parquet(f"{output}/leaking")
    for job, failing_columns in {
        "check_schema": [c.AGE],
        "check_column_types": [c.AGE, c.DEATH_FLAG],
    }.items():
        report = BATCH_JOBS[job](
            spark, stages.dataset, result_path=f"{output}/misshapen"
        ).collect()
        assert [
            row.column_name for row in report if row.status == "FAIL"
        ] == failing_columns
    leaks = structure.check_sentinel_leaks(
        spark, stages.dataset, result_path=f"{output}/leaking"
    )
    assert leaks.collect() == [("overdose_cohort", c.PATIENT_ID, sound.count())]
    with pytest.raises(SchemaError, match=c.AGE):
        validation_report(spark, stages.dataset, result_path=f"{output}/misshapen")


def test_audit_runs_selected_checks_without_modifying_export(
    spark, stages, handed_out, output
):
    export_path = handed_out["export"]
    files_before = sorted(Path(handed_out["export"]).iterdir())
    all_violations = stored_export_audit(
        spark, stages.dataset, export_path, output
    ).collect()
    assert {row.check_name for row in all_violations} == set(VISIT_CHECKS)
    violations_by_key = {
        (row.encounter_id, row.violation): row for row in all_violations
    }
    assert violations_by_key["sprain", reconcile.WRONG_REASON].source_reason == "Sprain"
    assert violations_by_key["swapped", reconcile.MISSING_ROW][4:14] == (
        *[None] * 8,
        "Drug overdose",
        START,
    )
    mismatch = violations_by_key["negative count", "medication_mismatch"]
    assert (mismatch.stored_count, mismatch.expected_count) == (-1, 0)

    subset_df = stored_export_audit(
        spark,
        stages.dataset,
        export_path,
        output,
        checks=("range_violations", "grain", "schema"),
    )
    assert_same_rows(
        subset_df.collect(),
        [row for row in all_violations if row.check_name == "range_violations"],
    )
    check_results = spark.read.parquet(f"{output}/audit_verdicts").collect()
    assert_same_rows(
        check_results,
        [("range_violations", "FAIL", 4), ("grain", "FAIL", 2), ("schema", "PASS", 0)],
    )
    assert sorted(Path(export_path).iterdir()) == files_before


def test_audit_raises_on_missing_column_or_unknown_check(spark, sound, stages, output):
    write_csv(select_export_columns(sound).drop("AGE_AT_VISIT"), output)
    with pytest.raises(SchemaError, match="AGE_AT_VISIT"):
        stored_export_audit(spark, stages.dataset, output)
    with pytest.raises(ConfigurationError, match="Choose among"):
        stored_export_audit(spark, stages.dataset, output, checks=("nonesuch",))


def test_recomputation_detects_cohort_build_bug(spark, stages, monkeypatch):
    original_fn = cohort.with_medication_load

    def with_shifted_medication_load(visits, medications, day, exposures):
        return original_fn(visits, medications, date_sub(day, 1000), exposures)

    monkeypatch.setattr(cohort, "with_medication_load", with_shifted_medication_load)
    assert recon_medication_features(spark, stages.dataset).collect() == [
        ("missed opioid",) * 2 + (0, 1, 0, 1)
    ]


def test_recomputation_matches_build_with_medications_by_timestamp(spark, messy):
    cohort_stages = CohortStages(
        Dataset.open(spark, messy), Study(medications_by_timestamp=True)
    )
    assert find_medication_mismatches(
        cohort_stages.result, cohort_stages.dataset, cohort_stages.study
    ).isEmpty()
