"""End-to-end study runs, from source data to published export, and pre-release validation."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, col, count, inline, lit

from wardline import columns as c
from wardline.errors import ReleaseError
from wardline.functions.parsing import TimestampFormat
from wardline.operators.joins import cross_join_summaries
from wardline.parallel import map_in_parallel
from wardline.plans.cohort import CohortStages, overdose_cohort
from wardline.plans.normalize import stage_sources, unreadable_times, with_time_formats
from wardline.sources.csv_files import read_csv
from wardline.sources.dataset import Dataset, Source
from wardline.sources.export import (
    EXPORT_HEADERS,
    select_export_columns,
    read_export,
    read_export_lines,
    write_export,
)
from wardline.sources.outputs import resolve_output_folder, save
from wardline.sources.scratch import stage
from wardline.study import OVERDOSE_STUDY, Study
from wardline.validation.structure import require_result_types
from wardline.validation.suite import validate

log = logging.getLogger(__name__)


def overdose_study_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    study: Study = OVERDOSE_STUDY,
    time_forms: TimestampFormat = "strict",
) -> DataFrame:
    """Build, validate and export the cohort from the source data, then read back and return the export.

    Writes the export, check results, violating rows and ``unreadable_times`` counts to ``output``. A failed data check
    is recorded and logged but does not block the export. A missing source or result column aborts the run before any
    output is overwritten. With ``time_forms="iso"``, timestamps may also have fractional seconds, an offset or no zone.
    """
    dataset = stage_sources(spark, Dataset.open(spark, source))
    _, export_path = _run_study(
        spark, dataset, resolve_output_folder(spark, output), study, time_forms
    )
    return read_export(spark, export_path)


def mixed_timestamp_study_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    study: Study = OVERDOSE_STUDY,
) -> DataFrame:
    """Run the study accepting all ISO timestamp formats, and flag the visits that strict parsing would drop."""
    dataset = stage_sources(spark, Dataset.open(spark, source))
    result, _ = _run_study(
        spark, dataset, resolve_output_folder(spark, output), study, "iso"
    )
    strict_encounters = dataset.encounters(
        c.ENCOUNTER_ID, c.START, reasons=[study.reason]
    )
    unparsed_encounters = strict_encounters.where(col(c.START).isNull()).select(
        c.ENCOUNTER_ID, lit(True).alias("lost_if_strict")
    )
    return (
        result.join(unparsed_encounters.distinct(), c.ENCOUNTER_ID, "left")
        .select(*result.columns, "lost_if_strict")
        .fillna(False)
    )


def export_projection(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Return the cohort projected to the export schema, for sinks other than CSV."""
    return select_export_columns(overdose_cohort(spark, source, study))


def cohort_csv_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    study: Study = OVERDOSE_STUDY,
) -> DataFrame:
    """Export the cohort as sorted CSV, and return the numbered lines that were written."""
    path = write_export(
        overdose_cohort(spark, source, study), resolve_output_folder(spark, output)
    )
    return read_export_lines(spark, path)


def cohort_smoke_check(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    study: Study = OVERDOSE_STUDY,
) -> DataFrame:
    """Build and export the cohort, fail on a schema, header or row count mismatch, and return a per-column report."""
    result = overdose_cohort(spark, source, study)
    require_result_types(result)
    result = stage(result)
    folder = resolve_output_folder(spark, output)
    return verify_export(result, write_export(result, folder), folder)


def verify_export(result: DataFrame, path: str, output: str) -> DataFrame:
    """Reconcile an export against ``result``, raising ``ReleaseError`` on a header or row count mismatch.

    Returns one row per result column with its type, its export header and its non-null count on both sides.
    """
    export_df = read_csv(result.sparkSession, path)
    if export_df.columns != list(EXPORT_HEADERS.values()):
        raise ReleaseError(f"The export has the header {','.join(export_df.columns)}.")

    null_bigint = lit(None).cast("bigint")
    export_counts = [
        count(EXPORT_HEADERS[name]) if name in EXPORT_HEADERS else null_bigint
        for name in c.RESULT_COLUMNS
    ]
    counts = cross_join_summaries(
        result.agg(
            count("*").alias("result_rows"),
            array(*map(count, c.RESULT_COLUMNS)).alias("result_values"),
        ),
        export_df.agg(
            count("*").alias("export_rows"),
            array(*export_counts).alias("export_values"),
        ),
    )
    counts = save(counts, output, "export_counts")
    totals = counts.first()
    if totals.result_rows != totals.export_rows:
        raise ReleaseError(
            f"The export has {totals.export_rows} rows, the result {totals.result_rows}."
        )

    column_types = dict(result.dtypes)
    column_metrics = arrays_zip(
        lit(c.RESULT_COLUMNS).alias("column_name"),
        lit([column_types[name] for name in c.RESULT_COLUMNS]).alias("column_type"),
        lit([EXPORT_HEADERS.get(name) for name in c.RESULT_COLUMNS]).alias(
            "export_header"
        ),
        "result_values",
        "export_values",
    )
    return counts.select(inline(column_metrics))


def _run_study(
    spark: SparkSession,
    dataset: Dataset,
    folder: str,
    study: Study,
    time_forms: TimestampFormat,
) -> tuple[DataFrame, str]:
    """Build, validate and export the cohort, and return it with the export path."""
    stages = CohortStages(with_time_formats(dataset, time_forms), study)

    def report_time_parse_errors() -> None:
        for row in save(
            unreadable_times(dataset, time_forms), folder, "unreadable_times"
        ).collect():
            if row.malformed_values:
                log.warning(
                    "%d values of %s.%s are malformed.",
                    row.malformed_values,
                    row.dataset,
                    row.column_name,
                )

    result, _ = map_in_parallel(
        spark,
        lambda task: task(),
        [lambda: stage(stages.result), report_time_parse_errors],
    )
    validation_result = validate(result, stages, folder)
    if not validation_result.passed:
        log.warning(
            "Exporting although these checks failed: %s",
            ", ".join(validation_result.failed_checks),
        )
    return result, write_export(result, folder)
