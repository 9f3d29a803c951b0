"""Row-level validation of cohort features: consistency with the sources and each other, and valid ranges.

Each job validates the stored result or CSV export at ``result_path``, defaulting to the cohort built from the extract.
Single-rule jobs also return the offending values.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, to_date, when

from wardline import columns as c
from wardline.functions.logic import any_of
from wardline.operators.joins import lookup_join, union_by_name
from wardline.operators.timeline import Measure, Span, Timeline
from wardline.plans.cohort import CohortStages
from wardline.plans.medications import (
    PRESCRIPTION_COLUMNS,
    is_exposure,
    last_active_day,
    medication_day,
)
from wardline.sources.dataset import Dataset, Source
from wardline.sources.inline import inline_table
from wardline.sources.scratch import stage
from wardline.sources.typed import require_columns
from wardline.sources.updates import with_updates
from wardline.study import OVERDOSE_STUDY, Study
from wardline.validation.published import load_published_cohort
from wardline.validation.verdicts import find_rule_violations

METRIC_CHECK = "metric_logic"
RANGE_CHECK = "nulls_ranges"

# (violation code, check name, report description)
VIOLATION_DEFINITIONS = (
    (
        "death_ind_inc",
        METRIC_CHECK,
        "death_at_visit_ind inconsistent with deathdate or encounter dates",
    ),
    (
        "opioid_false_pos",
        METRIC_CHECK,
        "current_opioid_ind = 1 but no active opioid match found in medications",
    ),
    (
        "read30_no90",
        METRIC_CHECK,
        "readmission_30_day_ind = 1 but readmission_90_day_ind = 0",
    ),
    (
        "read_date_null",
        METRIC_CHECK,
        "first_readmission_timestamp nullity inconsistent with readmission_90_day_ind",
    ),
    ("ind_not_01", RANGE_CHECK, "Indicator flag not in (0, 1)"),
    ("count_neg_or_null", RANGE_CHECK, "count_current_meds is NULL or negative"),
    (
        "read_date_before",
        RANGE_CHECK,
        "first_readmission_timestamp before encounter_start_timestamp",
    ),
)
METRIC_CODES = tuple(
    code for code, check, _ in VIOLATION_DEFINITIONS if check == METRIC_CHECK
)
RANGE_CODES = tuple(
    code for code, check, _ in VIOLATION_DEFINITIONS if check == RANGE_CHECK
)
ALL_CODES = METRIC_CODES + RANGE_CODES

FLAG_COLUMNS = (c.DEATH_FLAG, c.OPIOID_FLAG, c.READMIT_90, c.READMIT_30)


def metric_violations(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    result_path: str | None = None,
) -> DataFrame:
    """Find published death, opioid and readmission flags that contradict the updated sources or each other."""
    return _check_published(spark, source, study, result_path, METRIC_CODES)


def range_violations(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    result_path: str | None = None,
) -> DataFrame:
    """Find cohort rows with an invalid flag, medication count or readmission timestamp."""
    return _check_published(spark, source, study, result_path, RANGE_CODES)


def check_death_flag(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    result_path: str | None = None,
) -> DataFrame:
    """Find published death flags that are inconsistent with the updated death date or encounter stop."""
    detail_columns = (c.DEATH_FLAG, c.START, "source_stop", "source_deathdate")
    return _check_published(
        spark, source, study, result_path, ["death_ind_inc"], *detail_columns
    )


def check_opioid_flag(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    result_path: str | None = None,
) -> DataFrame:
    """Find published opioid flags with no matching active prescription in the updated sources."""
    return _check_published(
        spark, source, study, result_path, ["opioid_false_pos"], c.OPIOID_FLAG, c.START
    )


def check_window_nesting(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    result_path: str | None = None,
) -> DataFrame:
    """Find visits flagged as readmitted within the short window but not within the long one."""
    return _check_published(
        spark, source, study, result_path, ["read30_no90"], c.READMIT_30, c.READMIT_90
    )


def check_readmission_nullity(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    result_path: str | None = None,
) -> DataFrame:
    """Find visits that have a readmission timestamp without the readmission flag, or vice versa."""
    return _check_published(
        spark,
        source,
        study,
        result_path,
        ["read_date_null"],
        c.READMIT_90,
        c.READMITTED_AT,
    )


def check_flag_domain(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    result_path: str | None = None,
) -> DataFrame:
    """Find visits with a flag that is neither 0 nor 1."""
    return _check_published(
        spark, source, study, result_path, ["ind_not_01"], *FLAG_COLUMNS
    )


def check_count_range(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    result_path: str | None = None,
) -> DataFrame:
    """Find visits whose medication count is null or negative."""
    return _check_published(
        spark, source, study, result_path, ["count_neg_or_null"], c.MED_COUNT
    )


def check_time_order(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    result_path: str | None = None,
) -> DataFrame:
    """Find visits whose readmission precedes their start, which can happen when the stop precedes the start."""
    return _check_published(
        spark,
        source,
        study,
        result_path,
        ["read_date_before"],
        c.START,
        c.READMITTED_AT,
    )


def violation_legend(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    result_path: str | None = None,
) -> DataFrame:
    """Return the violation codes found in the published cohort, with their descriptions and counts."""
    violations = _check_published(spark, source, study, result_path, ALL_CODES)
    counts = violations.groupBy("violation_code").agg(
        count("*").alias("violation_count")
    )
    definitions = inline_table(
        spark,
        VIOLATION_DEFINITIONS,
        "violation_code string, check_name string, description string",
    )
    return broadcast(definitions).join(counts, "violation_code")


def find_feature_violations(
    result: DataFrame,
    dataset: Dataset,
    study: Study,
    codes: Sequence[str] = ALL_CODES,
    nulls_fail: bool = False,
    keep: Sequence[str] = c.VISIT_KEY,
) -> DataFrame:
    """Return one row per result row and violated rule. Null flags pass unless ``nulls_fail`` is set."""
    rules = _build_violation_rules(study, nulls_fail)
    return find_rule_violations(
        _with_source_values(result, dataset, study, codes),
        {code: rules[code] for code in codes},
        keep,
    )


def count_violations(
    results: DataFrame,
    dataset: Dataset,
    study: Study,
    group_column: str,
    names: Sequence[str],
) -> DataFrame:
    """Count violations for several results at once, identified by their ``names`` in ``group_column``.

    Returns one row per name and violation code, including zero counts.
    """
    violations = find_rule_violations(
        _with_source_values(results, dataset, study, ALL_CODES),
        _build_violation_rules(study),
        [group_column],
    )
    all_combinations = inline_table(
        results.sparkSession,
        product(names, ALL_CODES),
        f"{group_column} string, violation_code string",
    )
    combined_df = union_by_name(
        [violations.withColumn("found", lit(True)), all_combinations]
    )
    return combined_df.groupBy(group_column, "violation_code").agg(
        count("found").alias("violation_count")
    )


def _check_published(
    spark: SparkSession,
    source: Source,
    study: Study,
    result_path: str | None,
    codes: Sequence[str],
    *shown: str,
) -> DataFrame:
    dataset = Dataset.open(spark, source)
    published = load_published_cohort(spark, CohortStages(dataset, study), result_path)
    if "opioid_false_pos" in codes:
        published = stage(published)
    return find_feature_violations(
        published, with_updates(dataset), study, codes, keep=[*c.VISIT_KEY, *shown]
    )


def _build_violation_rules(study: Study, nulls_fail: bool = False) -> dict[str, Column]:
    death_flag = col(c.DEATH_FLAG)
    death_date = col("source_deathdate")
    readmission_flag = col(c.READMIT_90)
    readmitted_at = col(c.READMITTED_AT)
    # A death date outside the stay is inconclusive, so either flag value is accepted.
    expected_death_flag = when(death_date.isNull(), 0).when(
        death_date.between(to_date(c.START), to_date("source_stop")), 1
    )
    flags = [col(name) for name in FLAG_COLUMNS]
    has_opioid = coalesce(col("opioid_until") >= medication_day(study), lit(False))
    return {
        "death_ind_inc": col("in_sources")
        & (~death_flag.isin(0, 1) | (death_flag != expected_death_flag)),
        "opioid_false_pos": (col(c.OPIOID_FLAG) == 1) & ~has_opioid,
        "read30_no90": (col(c.READMIT_30) == 1) & (readmission_flag == 0),
        "read_date_null": readmission_flag == readmitted_at.isNull().cast("int"),
        "ind_not_01": coalesce(
            any_of(~value.isin(0, 1) for value in flags), lit(nulls_fail)
        ),
        "count_neg_or_null": coalesce(col(c.MED_COUNT) < 0, lit(True)),
        "read_date_before": readmitted_at < col(c.START),
    }


def _with_source_values(
    result: DataFrame, dataset: Dataset, study: Study, codes: Sequence[str]
) -> DataFrame:
    """Join source values onto the result, reading only the sources that ``codes`` require."""
    require_columns(result, c.RESULT_COLUMNS, "The result")
    enriched_df = result
    if "death_ind_inc" in codes:
        patients = dataset.patients(c.PATIENT_ID, c.DEATHDATE).select(
            c.PATIENT_ID,
            col(c.DEATHDATE).alias("source_deathdate"),
            lit(True).alias("patient_exists"),
        )
        encounters_by_id = dataset.encounters(c.ENCOUNTER_ID, c.STOP).groupBy(
            c.ENCOUNTER_ID
        )
        stop_times = encounters_by_id.agg(
            F.max(c.STOP).alias("source_stop"), lit(True).alias("encounter_exists")
        )
        enriched_df = lookup_join(enriched_df, patients, [c.PATIENT_ID], "left").join(
            stop_times, c.ENCOUNTER_ID, "left"
        )
        enriched_df = enriched_df.withColumn(
            "in_sources", col("patient_exists") & col("encounter_exists")
        )
    if "opioid_false_pos" in codes:
        opioids = dataset.medications(*PRESCRIPTION_COLUMNS).where(is_exposure(study))
        measures = {"opioid_until": Measure(F.max, last_active_day(), Span.BEFORE)}
        flagged_visits = result.where(col(c.OPIOID_FLAG) == 1)
        enriched_df = Timeline(
            opioids, [c.PATIENT_ID], col(c.MED_START), measures
        ).attach(enriched_df, medication_day(study), flagged_visits)
    return enriched_df
