"""Audit a published cohort against the current source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardline import columns as c
from wardline.errors import ConfigurationError
from wardline.operators.joins import null_skew_left_join, lookup_join, union_by_name
from wardline.plans.cohort import CohortStages
from wardline.sources.dataset import Dataset, Source
from wardline.sources.outputs import resolve_output_folder, save
from wardline.sources.scratch import stage
from wardline.sources.updates import with_updates
from wardline.study import OVERDOSE_STUDY, Study
from wardline.validation import metrics, reconcile, suite
from wardline.validation.published import read_result
from wardline.validation.recompute import get_medication_mismatch_rows

# Checks that report visit-level violations.
VISIT_CHECKS = (
    "recon_missing",
    "recon_unexpected",
    "check_cohort_criteria",
    "metric_violations",
    "range_violations",
    "recon_medication_features",
)

# Result column -> alias in the audit output.
STORED_COLUMN_ALIASES = {
    c.START: "stored_start",
    c.AGE: "stored_age",
    c.DEATH_FLAG: "stored_death_ind",
    c.MED_COUNT: "stored_count",
    c.OPIOID_FLAG: "stored_opioid_ind",
    c.READMIT_90: "stored_90_day_ind",
    c.READMIT_30: "stored_30_day_ind",
    c.READMITTED_AT: "stored_first_readmission",
}
_EXPECTED_TYPES = {"expected_count": "bigint", "expected_opioid_ind": "int"}


def stored_export_audit(
    spark: SparkSession,
    source: Source,
    result_path: str,
    output: str | None = None,
    study: Study = OVERDOSE_STUDY,
    checks: tuple[str, ...] = VISIT_CHECKS,
) -> DataFrame:
    """Validate a CSV export or stored result against the updated sources and return detailed violations.

    The cohort is never rebuilt or modified. Each row has the stored values, the source encounter and patient values,
    and, for medication mismatches, the expected values. Writes ``audit_violations`` and ``audit_verdicts`` to
    ``output``. ``checks`` may also include any ``validation_report`` check; its rows are written to ``audit_findings``.
    """
    checks = tuple(dict.fromkeys(checks))
    if not checks or set(checks) - {*VISIT_CHECKS, *suite.CHECKS}:
        raise ConfigurationError(
            f"Choose among the checks {', '.join(sorted({*VISIT_CHECKS, *suite.CHECKS}))}."
        )
    result = stage(read_result(spark, result_path))
    context = suite.ValidationContext(
        result, CohortStages(with_updates(Dataset.open(spark, source)), study)
    )
    output_folder = resolve_output_folder(spark, output)

    audit_column_types = {
        "check_name": "string",
        "violation": "string",
        **_EXPECTED_TYPES,
    }
    empty_df = result.where(lit(False)).withColumns(
        {name: lit(None).cast(dtype) for name, dtype in audit_column_types.items()}
    )
    visit_checks = [name for name in checks if name in VISIT_CHECKS]
    violation_dfs = [
        _get_violating_rows(name, context).withColumn("check_name", lit(name))
        for name in visit_checks
    ]
    violations = save(
        _with_source_values(stage(union_by_name([empty_df, *violation_dfs])), context),
        output_folder,
        "audit_violations",
    )

    summary_inputs = [violations.select("check_name", lit(1).alias("weight"))]
    if suite_checks := [name for name in checks if name not in VISIT_CHECKS]:
        summary_inputs.append(
            save(
                suite.find_violations(context, suite_checks),
                output_folder,
                "audit_findings",
            )
        )
    save(
        suite.summarize_checks(union_by_name(summary_inputs), checks),
        output_folder,
        "audit_verdicts",
    )
    return violations


def _get_violating_rows(check: str, context: suite.ValidationContext) -> DataFrame:
    """Return the full rows that fail a check, with an added ``violation`` column."""
    result = context.result
    study = context.stages.study
    match check:
        case "recon_missing":
            violations = reconcile.find_missing_rows(result, context.expected_keys)
        case "recon_unexpected":
            violations = reconcile.find_unexpected_rows(
                result, context.expected_keys, keep=result.columns
            )
        case "check_cohort_criteria":
            violations = reconcile.find_criteria_violations(
                result, context.about_result, study, keep=result.columns
            )
        case "metric_violations" | "range_violations":
            codes = (
                metrics.METRIC_CODES
                if check == "metric_violations"
                else metrics.RANGE_CODES
            )
            violations = metrics.find_feature_violations(
                result, context.about_result, study, codes, keep=result.columns
            )
        case _:
            violations = get_medication_mismatch_rows(
                result, context.stages.dataset, study
            )
            return violations.withColumn("violation", lit("medication_mismatch"))
    return violations.withColumnRenamed(violations.columns[-1], "violation")


def _with_source_values(
    violations: DataFrame, context: suite.ValidationContext
) -> DataFrame:
    encounter_aliases = {
        c.REASON: "source_reason",
        c.START: "source_start",
        c.STOP: "source_stop",
    }
    patient_aliases = {c.BIRTHDATE: "source_birthdate", c.DEATHDATE: "source_deathdate"}
    # A violating visit is either in the result or, if missing from it, matches the study's reason.
    encounters = union_by_name(
        subset.encounters(c.ENCOUNTER_ID, *encounter_aliases)
        for subset in (context.about_result, context.notable)
    )
    patients = context.notable.patients().withColumnsRenamed(patient_aliases).distinct()
    with_patient = lookup_join(
        violations.withColumnsRenamed(STORED_COLUMN_ALIASES),
        patients,
        [c.PATIENT_ID],
        "left",
    )
    enriched_df = null_skew_left_join(
        with_patient,
        encounters.withColumnsRenamed(encounter_aliases).distinct(),
        [c.ENCOUNTER_ID],
    )
    value_columns = [
        *STORED_COLUMN_ALIASES.values(),
        *encounter_aliases.values(),
        *patient_aliases.values(),
    ]
    return enriched_df.select(
        *c.VISIT_KEY, "check_name", "violation", *value_columns, *_EXPECTED_TYPES
    )
