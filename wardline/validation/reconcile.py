"""Reconciliation checks that a published cohort contains exactly the qualifying visits in the sources.

The jobs compare the published cohort with the sources after all updates are applied. The cohort is the stored result or
CSV export at ``result_path``, defaulting to the one built from the extract. The helper functions accept any DataFrame.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    greatest,
    lit,
    replace,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from wardline import columns as c
from wardline.functions.logic import any_of, sum_or_zero
from wardline.operators.intervals import EDGE, STEP, explode_interval_boundaries
from wardline.operators.joins import lookup_join, cross_join_summaries
from wardline.operators.timeline import Measure, Span, Timeline
from wardline.plans.cohort import CohortStages
from wardline.plans.medications import (
    last_active_day,
    medication_day,
    filter_medications_to_visit_range,
)
from wardline.sources.dataset import Dataset, Source
from wardline.sources.updates import with_updates
from wardline.study import OVERDOSE_STUDY, Study
from wardline.validation.published import load_published_cohort, load_published_visits
from wardline.validation.verdicts import find_rule_violations

# Check result messages. The wording matches what report consumers expect.
MISSING_ROW = "Missing from final overdose_cohort"
UNEXPECTED_ROW = "Unexpected row in overdose_cohort"
TOO_MANY_ROWS = "Extra rows in overdose_cohort"
TOO_FEW_ROWS = "Missing rows in overdose_cohort"
COUNTS_MATCH = "Counts match"
ROWS_LOST = "Rows lost during LEFT JOINs (unexpected)"
ROWS_MULTIPLIED = "Severe fan-out detected during joins"
GRAIN_CHANGED = "Final agg. did not preserve 1 row per encounter"
NO_FANOUT = "No violation detected"
WRONG_REASON = "Wrong encounter reason"
EARLY_START = "Start date too early"
WRONG_AGE = "Age outside {study.min_age}-{study.max_age} range"

# Growth beyond this factor counts as severe fan-out.
MAX_FANOUT = 100


def get_expected_keys(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Return the expected cohort keys based on the updated sources."""
    return expected_keys(with_updates(Dataset.open(spark, source)), study)


def recon_missing(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    result_path: str | None = None,
) -> DataFrame:
    """Return visits that qualify in the updated sources but are missing from the published cohort."""
    dataset = Dataset.open(spark, source)
    published = load_published_visits(spark, dataset, study, result_path)
    return find_missing_rows(published, get_expected_keys(spark, dataset, study))


def recon_unexpected(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    result_path: str | None = None,
) -> DataFrame:
    """Return published visits that no longer qualify in the updated sources."""
    dataset = Dataset.open(spark, source)
    published = load_published_visits(spark, dataset, study, result_path)
    return find_unexpected_rows(published, get_expected_keys(spark, dataset, study))


def recon_counts(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    result_path: str | None = None,
) -> DataFrame:
    """Compare the published cohort's row count with the count expected from the updated sources."""
    dataset = Dataset.open(spark, source)
    published = load_published_visits(spark, dataset, study, result_path)
    return compare_row_counts(published, get_expected_keys(spark, dataset, study))


def recon_fanout(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    result_path: str | None = None,
) -> DataFrame:
    """Check for row loss or join fan-out between visit selection and the final result."""
    stages = CohortStages(Dataset.open(spark, source), study)
    counts = summarize_fanout(load_published_cohort(spark, stages, result_path), stages)
    return cross_join_summaries(counts, _count_joined_rows(stages)).select(
        "base_rows", "joined_rows", *counts.columns[1:]
    )


def check_cohort_criteria(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    result_path: str | None = None,
) -> DataFrame:
    """Return published visits whose reason, date or age violates the study criteria, given the updated sources."""
    dataset = Dataset.open(spark, source)
    return find_criteria_violations(
        load_published_visits(spark, dataset, study, result_path),
        with_updates(dataset),
        study,
    )


def expected_keys(dataset: Dataset, study: Study) -> DataFrame:
    """Derive the cohort keys directly from the sources. Reusing the build's stages or rules could mask their bugs."""
    encounters = dataset.encounters(*c.VISIT_KEY, c.START, reasons=[study.reason])
    in_period = encounters.where(to_date(c.START) >= study.earliest_start).distinct()
    visits = lookup_join(
        in_period, dataset.patients(c.PATIENT_ID, c.BIRTHDATE), [c.PATIENT_ID]
    )
    in_age_range = _years_between(col(c.BIRTHDATE), col(c.START)).between(
        study.min_age, study.max_age
    )
    return visits.where(in_age_range).select(*c.VISIT_KEY).distinct()


def find_missing_rows(result: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the expected keys that are missing from the result."""
    return expected.join(result, c.VISIT_KEY, "left_anti").withColumn(
        "failure_reason", lit(MISSING_ROW)
    )


def find_unexpected_rows(
    result: DataFrame, expected: DataFrame, keep: Sequence[str] = c.VISIT_KEY
) -> DataFrame:
    """Return the ``keep`` columns of result rows whose key is not in ``expected``."""
    unexpected = result.select(*keep).join(expected, c.VISIT_KEY, "left_anti")
    return unexpected.withColumn("failure_reason", lit(UNEXPECTED_ROW))


def compare_row_counts(result: DataFrame, expected: DataFrame) -> DataFrame:
    """Return one row with the expected and actual row counts, their difference and the failure type."""
    counts = cross_join_summaries(
        expected.agg(count("*").alias("expected")),
        result.agg(count("*").alias("actual")),
    )
    difference = col("actual") - col("expected")
    failure_type = (
        when(difference > 0, TOO_MANY_ROWS)
        .when(difference < 0, TOO_FEW_ROWS)
        .otherwise(COUNTS_MATCH)
    )
    return counts.withColumns({"difference": difference, "failure_type": failure_type})


def summarize_fanout(result: DataFrame, stages: CohortStages) -> DataFrame:
    """Return one row with the visit, distinct key and result counts, the fan-out ratio and the failure reason."""
    counts = cross_join_summaries(
        stages.visits.agg(
            count("*").alias("base_rows"),
            count_distinct(*c.VISIT_KEY).alias("pre_group"),
        ),
        result.agg(count("*").alias("final_rows")),
    )
    base_count = col("base_rows")
    key_count = col("pre_group")
    failure_reason = (
        when(key_count < base_count, ROWS_LOST)
        .when(key_count > base_count * MAX_FANOUT, ROWS_MULTIPLIED)
        .when(col("final_rows") != base_count, GRAIN_CHANGED)
        .otherwise(NO_FANOUT)
    )
    ratio = zeroifnull(F.round(try_divide(key_count, base_count), 4))
    return counts.withColumns({"fanout_ratio": ratio, "failure_reason": failure_reason})


def find_criteria_violations(
    result: DataFrame,
    dataset: Dataset,
    study: Study,
    nulls_fail: bool = False,
    keep: Sequence[str] = c.VISIT_KEY,
) -> DataFrame:
    """Return result rows whose published or source values violate an inclusion criterion.

    Nulls, including those from a missing encounter or patient, are not violations unless ``nulls_fail`` is set.
    """
    published = result.select(*dict.fromkeys([*c.VISIT_KEY, c.START, c.AGE, *keep]))
    encounters = (
        dataset.encounters(c.ENCOUNTER_ID, c.START, c.REASON)
        .groupBy(c.ENCOUNTER_ID)
        .agg(
            F.min(c.START).alias("source_start"),
            bool_or(col(c.REASON) != study.reason).alias("other_reason"),
        )
    )
    with_birthdate = lookup_join(
        published, dataset.patients(c.PATIENT_ID, c.BIRTHDATE), [c.PATIENT_ID], "left"
    )
    source_age = _years_between(col(c.BIRTHDATE), col("source_start"))

    def is_violated(conditions: Iterable[Column]) -> Column:
        return coalesce(any_of(conditions), lit(nulls_fail))

    rules = {
        WRONG_REASON: is_violated([col("other_reason")]),
        EARLY_START: is_violated(
            to_date(start) < study.earliest_start for start in (c.START, "source_start")
        ),
        WRONG_AGE.format(study=study): is_violated(
            ~age.between(study.min_age, study.max_age)
            for age in (col(c.AGE), source_age)
        ),
    }
    return find_rule_violations(
        with_birthdate.join(encounters, c.ENCOUNTER_ID, "left"),
        rules,
        keep,
        "violation_type",
    )


def _count_joined_rows(stages: CohortStages) -> DataFrame:
    """Count the rows that a plain left join of visits to their active prescriptions would produce.

    The count uses a timeline because skewed patient keys make the actual join too expensive.
    """
    dataset = stages.dataset
    visit_day = medication_day(stages.study)
    prescriptions = filter_medications_to_visit_range(
        stages.visits,
        dataset.medications(),
        visit_day,
        dataset.medications(c.PATIENT_ID),
    )
    boundaries = explode_interval_boundaries(
        prescriptions.distinct(), col(c.MED_START), last_active_day()
    )
    timeline = Timeline(
        boundaries,
        [c.PATIENT_ID],
        col(EDGE),
        {"active": Measure(F.sum, col(STEP), Span.BEFORE)},
    )
    return timeline.attach(stages.visits, visit_day).agg(
        sum_or_zero(greatest("active", lit(1))).alias("joined_rows")
    )


def _years_between(start: Column, end: Column) -> Column:
    """Compute completed years by subtracting dates encoded as yyyymmdd integers."""

    def to_yyyymmdd(column: Column) -> Column:
        return replace(to_date(column).cast("string"), lit("-")).cast("int")

    return floor((to_yyyymmdd(end) - to_yyyymmdd(start)) / 10_000)
