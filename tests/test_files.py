"""Tests for the CSV ingestion and export jobs."""

import csv
import gzip
from datetime import datetime
from itertools import product
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count_distinct

from tests.made_up import (
    encounter,
    medication,
    generate_dirty_tables,
    patient,
    write_csv_delivery,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    scans_of_writes,
    create_duckdb_connection,
    table,
)
from wardline import Dataset, overdose_cohort
from wardline import columns as c
from wardline.errors import ConfigurationError, ReleaseError, SchemaError
from wardline.plain_sql import SqlCatalog
from wardline.plans.multi_study import multi_study_cohorts
from wardline.plans.normalize import normalize_sources
from wardline.plans.patient_timeline import (
    read_patient_timeline,
    patient_timeline_store,
)
from wardline.plans.pharmacy_files import medication_files_ingest
from wardline.plans.release import (
    mixed_timestamp_study_run,
    overdose_study_run,
    verify_export,
)
from wardline.plans.research_release import QUASI_IDENTIFIERS, cohort_research_release
from wardline.profiling.inference import csv_scan_inferred, read_inferred
from wardline.profiling.missing import profile_sentinels
from wardline.profiling.report import profile_row_sample, source_profile_report
from wardline.session import session_settings
from wardline.sources.csv_files import read_csv, write_csv
from wardline.sources.dictionary import MEDICATIONS, RAW_TABLES, STANDARD_DICTIONARY
from wardline.sources.export import (
    EXPORT_HEADERS,
    read_export,
    read_export_lines,
    write_export,
)
from wardline.sources.scratch import stage

DIRTY_RAW_TABLES = {
    name: rows
    for name, rows in generate_dirty_tables(seed=7).items()
    if name in RAW_TABLES
}


@pytest.fixture(scope="module")
def messy_csv(tmp_path_factory):
    return write_csv_delivery(tmp_path_factory.mktemp("csv"), **DIRTY_RAW_TABLES)


@pytest.fixture(scope="module")
def cohort(spark, messy):
    return stage(overdose_cohort(spark, messy))


@pytest.fixture
def assert_matches(messy):
    return lambda result, name: assert_matches_sql(
        result, create_duckdb_connection(messy), SqlCatalog().query(name)
    )


def test_csv_round_trip_preserves_strings(spark, output):
    texts = [
        "a,b",
        '"',
        'x\\"y\\',
        " padded ",
        "a\nb",
        "a\r\nb",
        "a\r",
        "#",
        "007",
        "NA",
        "🙂" * 20_000,
        None,
    ]
    write_csv(
        table(spark, [(text, text) for text in texts], "`CODE.x` string, last string"),
        output,
    )
    assert_same_rows(
        read_csv(spark, output).collect(), [(text, text) for text in texts]
    )
    assert (
        read_csv(spark, output, null_text="NA").where("`CODE.x` IS NULL").count() == 2
    )


@pytest.fixture
def every_file_is_large(spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        yield


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
@pytest.mark.usefixtures("every_file_is_large")
def test_read_csv_preserves_embedded_newlines_for_any_line_ending(
    spark, tmp_path, line_end
):
    texts = [
        "plain",
        None,
        " a,b ",
        '"',
        "a\nb",
        '\n"\n\n',
        "x\r\ny",
        "a\r\nb\r\n",
        "a\r",
        "a long note\n" * 30,
    ]
    rows = list(product(texts, texts))
    for name in ("a.csv", "b.csv"):
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [("CODE.x", "last"), *rows, ()]
            )
    result_df = read_csv(spark, str(tmp_path))
    assert result_df.columns == ["CODE.x", "last"]
    assert_same_rows(result_df.collect(), rows * 2)


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
@pytest.mark.usefixtures("every_file_is_large")
def test_read_csv_handles_unescaped_quotes_and_blank_lines(
    spark, tmp_path, line_end, multiline
):
    lines = ["", "A,B,C", *['1,5" needle,a', "", '2,"x,""y""", b '] * 40]
    (tmp_path / "a.csv").write_text(line_end.join(lines), newline="")
    result_df = read_csv(spark, str(tmp_path), multiline=multiline)
    assert result_df.columns == ["A", "B", "C"]
    assert_same_rows(
        result_df.collect(), [("1", '5" needle', "a"), ("2", 'x,"y"', " b ")] * 40
    )


def test_read_csv_supports_mixed_compression_and_line_endings_across_files(
    spark, tmp_path
):
    (tmp_path / "a b.csv.gz").write_bytes(gzip.compress(b'A,B\r\n1,"x\r\ny"\r\n'))
    (tmp_path / "c.csv").write_bytes(b'A,B\n2,"x\r\ny"\n3,z\n')
    (tmp_path / "empty.csv").touch()
    assert_same_rows(
        read_csv(spark, str(tmp_path)).collect(),
        [("1", "x\r\ny"), ("2", "x\r\ny"), ("3", "z")],
    )


def test_read_csv_raises_when_record_and_header_line_endings_differ(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"A,B\r\n1,x\n2,y\r\n")
    with pytest.raises(PySparkException, match="does not end as its header"):
        read_csv(spark, str(tmp_path)).select("A").collect()


def test_read_csv_raises_when_unclosed_quote_exceeds_max_field_length(spark, tmp_path):
    # The file is intentionally malformed.
    (tmp_path / "a.csv").write_text(
        'A,B\n0,0\n1,"open\n' + "2,fine\n" * 1000 + '3,"open\n'
    )
    with pytest.raises(Py4JJavaError, match="exceeds the maximum number of characters"):
        read_csv(spark, str(tmp_path), longest_value=500).collect()


def test_headers_resolve_by_name_or_alias_ignoring_case_and_order(spark, tmp_path):
    (tmp_path / "medications.csv").write_text(
        "\ufeffCode,PAYER,Base_Cost,start\n007,acme,1.50,2020-01-01\n"
    )
    row = Dataset.open(spark, str(tmp_path)).table(MEDICATIONS).first()
    assert row.asDict() == {
        "start_date": "2020-01-01",
        "code": "007",
        "base_cost": "1.50",
        "PAYER": "acme",
    }


def test_read_csv_rejects_inconsistent_column_order_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("A,B\n1,2\n")
    (tmp_path / "b.csv").write_text("B,A\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_mixed_timestamp_run_parses_extra_formats_and_counts_invalid_values(
    spark, tmp_path, output
):
    expected = {
        "2020-01-10T08:00Z": datetime(2020, 1, 10, 8),
        "2020-01-10T08:00:00.25Z": datetime(2020, 1, 10, 8, 0, 0, 250_000),
        "2020-01-10 00:10+05:30": datetime(2020, 1, 9, 18, 40),
        "2020-01-10T23:59:59.999999-00:30": datetime(2020, 1, 11, 0, 29, 59, 999_999),
        "2020-01-10T08:00-18:00": datetime(2020, 1, 11, 2),
        "2017-10-15T00:30": datetime(2017, 10, 15, 0, 30),
    }
    suffixes = [
        "T08:00+18:01",
        "T08:00+05:60",
        "T08:00:00.1234567",
        "T08:00.5",
        "T24:00",
        "T08:00+0530",
        "T08:00Z ",
        "",
    ]
    starts = [
        *expected,
        *(f"2020-01-10{suffix}" for suffix in suffixes),
        "2020-02-30T08:00",
        "NA",
    ]
    visits = [encounter(f"at {start}", "p", start, None) for start in starts]
    root = write_csv_delivery(
        tmp_path / "csv",
        raw_patients=[patient("p")],
        raw_encounters=visits,
        raw_medications=[],
    )

    df = mixed_timestamp_study_run(spark, root, output).select(
        c.ENCOUNTER_ID, c.START, "lost_if_strict"
    )
    assert_same_rows(
        df.collect(),
        [(f"at {text}", ts, text != starts[0]) for text, ts in expected.items()],
    )
    exported_rows = read_export(spark, f"{output}/overdose_cohort.csv").collect()
    assert [row.HOSPITAL_ENCOUNTER_DATE for row in exported_rows] == sorted(
        expected.values()
    )
    counts = {
        row.column_name: row[2:]
        for row in spark.read.parquet(f"{output}/unreadable_times").collect()
    }
    assert (counts["start_time"], counts["stop_time"]) == ((16, 1, 9), (16, 16, 0))
    assert [
        row.status for row in spark.read.parquet(f"{output}/verdicts").collect()
    ] == ["PASS"] * 10


def test_export_does_not_overwrite_unmanaged_directory(cohort, output):
    unmanaged_file = Path(output, "overdose_cohort.csv", "theirs.csv")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("not ours")
    with pytest.raises(ConfigurationError, match="will not be replaced"):
        write_export(cohort, output)
    assert unmanaged_file.exists()


def test_study_fails_before_writing_when_source_column_is_missing(
    spark, tmp_path, output
):
    root = write_csv_delivery(
        tmp_path / "csv", raw_encounters=[encounter("e", "p")], raw_medications=[]
    )
    Path(root, "patients.csv").write_text("Id,BIRTHDATE\np,1990-01-01\n")
    with pytest.raises(SchemaError, match="raw_patients lacks the columns: deathdate"):
        overdose_study_run(spark, root, output)
    assert not Path(output).exists()


def test_normalize_sources_reconciles_row_counts(spark, deliver):
    root = deliver(
        raw_patients=[patient("p", "1987")],
        raw_medications=[
            medication("p", "soon", base_cost=cost) for cost in ("1", "2")
        ],
    )
    expected = [
        ("patients", 1, 1, 1, 1),
        ("encounters", 0, 0, 0, 0),
        ("medications", 2, 1, 4, 2),
    ]
    assert_same_rows(normalize_sources(spark, root).collect(), expected)


def test_null_sentinels_are_counted_by_csv_header(spark, messy_csv):
    expected = [
        (name, field.csv_header, sum(row.get(field.name) == "NA" for row in rows))
        for name, rows in DIRTY_RAW_TABLES.items()
        for field in STANDARD_DICTIONARY[name]
    ]
    assert_same_rows(profile_sentinels(spark, messy_csv).collect(), expected)


def test_schema_inference_writes_typed_tables_and_preserves_codes(
    spark, messy_csv, output, assert_matches
):
    assert_matches(csv_scan_inferred(spark, messy_csv, output), "profile_schema")
    codes = spark.read.parquet(f"{output}/{MEDICATIONS}").select("code").collect()
    assert ("007",) in codes and len(codes) == len(DIRTY_RAW_TABLES[MEDICATIONS])


def test_schema_inference_scans_all_rows_and_respects_null_text_and_type_overrides(
    spark, tmp_path
):
    lines = ["START,CODE,COST,DISPENSES", *["?,07,1,2"] * 3000, "2020-01-01,?,1.5,2"]
    (tmp_path / "medications.csv").write_text("\n".join(lines))
    typed_df = read_inferred(
        spark, str(tmp_path), MEDICATIONS, null_text="?", pinned={"dispenses": "text"}
    )
    assert [type_name for _, type_name in typed_df.dtypes] == [
        "date",
        "bigint",
        "decimal(18,2)",
        "string",
    ]


def test_export_is_sorted_across_part_files(spark, cohort, output, assert_matches):
    path = write_export(cohort, output, rows_per_file=40)
    parts = [
        part.read_text().splitlines() for part in sorted(Path(path).glob("part-*"))
    ]
    assert len(parts) > 3
    assert {lines[0] for lines in parts} == {",".join(EXPORT_HEADERS.values())}

    lines_df = read_export_lines(spark, path)
    assert_matches(lines_df, "cohort_csv_export")
    assert [text for _, text in sorted(lines_df.collect())] == [
        line for lines in parts for line in lines[1:]
    ]


def test_verify_export_rejects_missing_rows_or_wrong_header(cohort, output):
    with pytest.raises(ReleaseError, match="rows"):
        verify_export(
            cohort, write_export(cohort.where(col(c.AGE) > 18), output), output
        )
    write_csv(cohort, f"{output}/other")
    with pytest.raises(ReleaseError, match="header"):
        verify_export(cohort, f"{output}/other", output)


def test_pharmacy_quarantine_records_location_and_reason(spark, deliver, output):
    # These files are intentionally malformed.
    texts = [
        None,
        "START,CODE\n1,2",
        'start,patient,code,description\n\n1,2,3\n1,2,3,"4\n1,2,3,4',
    ]
    files = [
        {"file_id": file_id, "file_name": "f", "csv_text": text}
        for file_id, text in enumerate(texts)
    ]
    valid_df = medication_files_ingest(spark, deliver(medication_files=files), output)
    assert valid_df.select("file_id", "line_no").collect() == [(2, 5)]
    assert_same_rows(
        spark.read.parquet(f"{output}/pharmacy_quarantine").collect(),
        [
            (0, 1, "no header", None),
            (1, 1, "header lacks PATIENT,DESCRIPTION", texts[1]),
            (2, 3, "wrong number of fields", "1,2,3"),
            (2, 4, "unclosed quote", '1,2,3,"4'),
        ],
    )


def test_profile_report_scans_each_csv_once_and_writes_all_tables(
    spark, messy, messy_csv, output, assert_matches
):
    with scans_of_writes() as scans:
        assert_matches(
            source_profile_report(spark, messy_csv, output), "source_profile_report"
        )
    assert len([path for path, _ in scans if path.endswith(".csv")]) == len(RAW_TABLES)
    samples = profile_row_sample(spark, messy_csv).collect()
    assert_same_rows(spark.read.parquet(f"{output}/sample_rows").collect(), samples)
    assert_matches(spark.read.parquet(f"{output}/inferred_types"), "profile_schema")
    exact_cols = [
        "dataset",
        "column_name",
        "value_count",
        "null_pct",
        "min_value",
        "max_value",
        "mean_value",
        "std_value",
    ]
    expected = (
        create_duckdb_connection(messy)
        .sql(SqlCatalog().query("profile_columns"))
        .select(*exact_cols)
        .fetchall()
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/column_statistics").select(*exact_cols).collect(),
        expected,
    )


def test_research_release_suppresses_small_groups_and_reconciles_counts(
    spark, messy, cohort, output
):
    cohort_research_release(
        spark, messy, output, secret="made up for this test", min_patients=9
    )
    release_df = spark.read.parquet(f"{output}/research_release")
    group_sizes = (
        release_df.groupBy(*QUASI_IDENTIFIERS)
        .agg(count_distinct("patient_token"))
        .collect()
    )
    assert group_sizes and min(size for *_, size in group_sizes) >= 9
    summary = spark.read.parquet(f"{output}/research_release_account").first()
    assert summary.withheld > 0 and (summary.released, summary.visits) == (
        release_df.count(),
        cohort.count(),
    )
    released_values = {str(value) for row in release_df.collect() for value in row}
    assert not released_values & {
        value for row in cohort.select(*c.VISIT_KEY).collect() for value in row
    }


def test_timeline_overwrites_previous_run_and_lookup_prunes_partitions(
    spark, deliver, output, capsys
):
    patient_timeline_store(spark, deliver(raw_patients=[patient("gone")]), output)
    root = deliver(
        raw_patients=[patient("p", died="2020-01-10"), patient("undated", None)],
        raw_encounters=[
            encounter("e", "p"),
            encounter("e", "p"),
            encounter("stray", "NA"),
            encounter("other", "q"),
        ],
        raw_medications=[
            medication("p", "2020-01-10", code=code) for code in (None, "1")
        ],
    )
    assert {
        row.patient_id for row in patient_timeline_store(spark, root, output).collect()
    } == {"p", "q"}

    timeline_df = read_patient_timeline(spark, output, "p")
    expected = [
        ("birth", None),
        ("encounter", None),
        ("medication", "1"),
        ("medication", None),
        ("death", None),
    ]
    assert timeline_df.select("event_type", "code").collect() == expected
    timeline_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "PartitionFilters: [isnotnull(shelf" in plan and "EqualTo(patient_id,p)" in plan
    )
    quarantined_rows = (
        spark.read.parquet(f"{output}/timeline_quarantine")
        .select("source", "reason")
        .collect()
    )
    assert_same_rows(
        quarantined_rows,
        [("raw_patients", "no_time"), ("raw_encounters", "no_patient")],
    )
