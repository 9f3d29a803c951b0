"""Run the cohort validation suite and report a pass/fail status for each check."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from wardline import columns as c
from wardline.errors import ConfigurationError
from wardline.functions.logic import any_of, contains_any, sum_or_zero
from wardline.functions.parsing import NULL_TEXT, resembles_null_text
from wardline.operators.joins import union_by_name
from wardline.parallel import map_in_parallel
from wardline.plans.cohort import CohortStages
from wardline.sources.dataset import Dataset, Source
from wardline.sources.dictionary import ENCOUNTERS, MEDICATIONS, PATIENTS
from wardline.sources.inline import inline_table
from wardline.sources.outputs import resolve_output_folder, save
from wardline.sources.scratch import stage
from wardline.sources.typed import (
    NORMALIZED_COLUMNS,
    get_raw_column_name,
    select_study_columns,
)
from wardline.study import OVERDOSE_STUDY, Study
from wardline.validation import metrics, reconcile
from wardline.validation.published import (
    conform_to_result_schema,
    load_published_cohort,
)
from wardline.validation.structure import (
    find_grain_violations,
    count_study_sentinel_leaks,
    get_text_columns,
)
from wardline.validation.verdicts import FAIL, status_column


@dataclass(frozen=True)
class Outcome:
    """The results of a validation run.

    Attributes:
        verdicts: ``check_name``, ``status`` and ``violation_count`` of every check.
        violations: ``check_name``, each violating row as JSON in ``finding``, and its violation count in ``weight``.
        failed_checks: The names of the checks that failed.
    """

    verdicts: DataFrame
    violations: DataFrame
    failed_checks: tuple[str, ...]

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return not self.failed_checks


class ValidationContext:
    """Raw source rows used to validate a result. Each table is staged on first use and shared across checks.

    Attributes:
        notable: All patients, encounters with the study's reason, prescriptions matching its drug keywords, and any
            other row containing an ``NA`` variant.
        about_result: Same as ``notable``, but with the encounters referenced by the result, regardless of reason.
    """

    def __init__(self, result: DataFrame, stages: CohortStages) -> None:
        self.result = result
        self.stages = stages
        self.notable = Dataset(self._notable_rows)
        self.about_result = Dataset(
            lambda name: (
                self._named() if name == ENCOUNTERS else self.notable.find(name)
            )
        )

    @cached_property
    def expected_keys(self) -> DataFrame:
        """The keys that the result should have."""
        return stage(reconcile.expected_keys(self.notable, self.stages.study))

    def stage_all(self) -> None:
        """Stage all tables in parallel, for runs that need all of them."""
        tasks = [
            lambda: self.expected_keys,
            lambda: self.notable.table(MEDICATIONS),
            lambda: self.about_result.table(ENCOUNTERS),
        ]
        map_in_parallel(self.result.sparkSession, lambda task: task(), tasks)

    def _notable_rows(self, table: str) -> DataFrame | None:
        if table not in NORMALIZED_COLUMNS:
            return None
        raw = select_study_columns(self.stages.dataset.table(table), table)
        study = self.stages.study
        study_filters = {
            PATIENTS: lit(True),
            ENCOUNTERS: col(get_raw_column_name(ENCOUNTERS, c.REASON)) == study.reason,
            MEDICATIONS: contains_any(
                col(get_raw_column_name(MEDICATIONS, c.MED_DESCRIPTION)), study.keywords
            ),
        }
        has_sentinel_leak = any_of(
            resembles_null_text(col(name)) & (col(name) != NULL_TEXT)
            for name in get_text_columns(raw)
        )
        return stage(raw.where(study_filters[table] | has_sentinel_leak))

    def _named(self) -> DataFrame:
        required_columns = [
            get_raw_column_name(ENCOUNTERS, name)
            for name in (c.ENCOUNTER_ID, c.START, c.STOP, c.REASON)
        ]
        raw_encounters = self.stages.dataset.table(ENCOUNTERS).select(*required_columns)
        join_condition = col(get_raw_column_name(ENCOUNTERS, c.ENCOUNTER_ID)) == col(
            c.ENCOUNTER_ID
        )
        return stage(
            raw_encounters.join(
                self.result.select(c.ENCOUNTER_ID), join_condition, "left_semi"
            )
        )


def _check_fanout(evidence: ValidationContext) -> DataFrame:
    return reconcile.summarize_fanout(evidence.result, evidence.stages).where(
        col("failure_reason") != reconcile.NO_FANOUT
    )


def _make_feature_check(
    codes: Sequence[str],
) -> Callable[[ValidationContext], DataFrame]:
    return lambda ctx: metrics.find_feature_violations(
        ctx.result, ctx.about_result, ctx.stages.study, codes
    )


# Each check returns its violating rows. The schema check returns none, as a missing column aborts the run earlier.
CHECKS: dict[str, Callable[[ValidationContext], DataFrame]] = {
    "schema": lambda ctx: ctx.result.where(lit(False)),
    "recon_expected": lambda ctx: reconcile.find_missing_rows(
        ctx.result, ctx.expected_keys
    ),
    "recon_unexpected": lambda ctx: reconcile.find_unexpected_rows(
        ctx.result, ctx.expected_keys
    ),
    "recon_counts": lambda ctx: reconcile.compare_row_counts(
        ctx.result, ctx.stages.visits
    ).where("difference != 0"),
    "recon_fanout": _check_fanout,
    "recon_no_na": lambda ctx: count_study_sentinel_leaks(
        ctx.result, ctx.notable
    ).withColumn("weight", col("na_row_count")),
    "grain": lambda ctx: find_grain_violations(ctx.result, c.VISIT_KEY),
    "cohort_criteria": lambda ctx: reconcile.find_criteria_violations(
        ctx.result, ctx.about_result, ctx.stages.study
    ),
    metrics.METRIC_CHECK: _make_feature_check(metrics.METRIC_CODES),
    metrics.RANGE_CHECK: _make_feature_check(metrics.RANGE_CODES),
}
ALL_CHECKS = tuple(CHECKS)


def validation_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    study: Study = OVERDOSE_STUDY,
    result_path: str | None = None,
    checks: tuple[str, ...] = ALL_CHECKS,
) -> DataFrame:
    """Validate the cohort, or the stored result or export at ``result_path``, and return each check's status."""
    stages = CohortStages(Dataset.open(spark, source), study)
    result = stage(load_published_cohort(spark, stages, result_path))
    return validate(
        result, stages, resolve_output_folder(spark, output), checks
    ).verdicts


def validate(
    result: DataFrame,
    stages: CohortStages,
    output: str,
    checks: Sequence[str] = ALL_CHECKS,
) -> Outcome:
    """Validate any DataFrame with the result columns against the dataset and study of ``stages``.

    A missing column raises ``SchemaError``, as no other check could run. Otherwise all checks finish and the tables
    ``violations`` and ``verdicts`` are written under ``output``. Every check reads ``result``, so materialize it first.
    """
    if not checks or set(checks) - set(CHECKS):
        raise ConfigurationError(f"Choose among the checks {', '.join(CHECKS)}.")
    ctx = ValidationContext(conform_to_result_schema(result), stages)
    if set(checks) == set(CHECKS):
        ctx.stage_all()
    violations = save(
        find_violations(ctx, checks), output, "violations", partition_by="check_name"
    )
    verdicts = save(summarize_checks(violations, checks), output, "verdicts")
    failed_checks = sorted(
        row.check_name for row in verdicts.where(col("status") == FAIL).collect()
    )
    return Outcome(verdicts, violations, tuple(failed_checks))


def find_violations(evidence: ValidationContext, checks: Sequence[str]) -> DataFrame:
    """Return the violating rows of the given checks, with the schema of ``Outcome.violations``."""
    return union_by_name(
        _normalize_violations(name, CHECKS[name](evidence))
        for name in dict.fromkeys(checks)
    )


def summarize_checks(violations: DataFrame, checks: Sequence[str]) -> DataFrame:
    """Return each check's status and violation count by summing ``weight`` per ``check_name``."""
    check_names = inline_table(
        violations.sparkSession, [(name,) for name in checks], "check_name string"
    )
    violation_count = sum_or_zero("weight")
    return (
        union_by_name([check_names, violations])
        .groupBy("check_name")
        .agg(
            status_column(violation_count > 0), violation_count.alias("violation_count")
        )
    )


def _normalize_violations(check_name: str, violations: DataFrame) -> DataFrame:
    """Convert a check's rows to the common violations schema. ``weight`` defaults to 1 per row."""
    weight = col("weight") if "weight" in violations.columns else lit(1)
    return violations.select(
        lit(check_name).alias("check_name"),
        to_json(struct(*violations.drop("weight").columns)).alias("finding"),
        weight.cast("bigint").alias("weight"),
    )
