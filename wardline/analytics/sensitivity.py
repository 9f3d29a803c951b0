"""Cohort attrition and sensitivity analyses for alternative interpretations of the study rules."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    to_date,
    when,
    year,
    zeroifnull,
)

from wardline import columns as c
from wardline.functions.dates import age_in_years, add_days
from wardline.functions.logic import sum_or_zero
from wardline.operators.joins import union_by_name
from wardline.operators.timeline import Measure, Span, Timeline
from wardline.plans.cohort import CohortStages, is_qualifying_encounter, with_features
from wardline.sources.dataset import Dataset, Source
from wardline.sources.inline import inline_table
from wardline.study import OVERDOSE_STUDY, Study

# Maps each rule variant to the study settings it overrides.
RULE_VARIANTS = {
    "default": {},
    "short_window_from_stop": {"short_anchor": "stop"},
    "exclude_self": {"exclude_self": True},
    "medications_by_timestamp": {"medications_by_timestamp": True},
}

# Inclusion criteria, in the order they are applied.
INCLUSION_CRITERIA = (
    "all",
    "reason",
    "start",
    "registered",
    "birthdate",
    "adult",
    "age_band",
)


def cohort_attrition(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Count the encounters and patients remaining after each inclusion criterion."""
    dataset = Dataset.open(spark, source)
    # Pre-aggregate by patient and day to limit join skew: rows per key are bounded by the number of distinct days.
    daily_visits = (
        dataset.encounters(*c.VISIT_KEY, c.START, c.REASON)
        .groupBy(
            c.PATIENT_ID,
            col(c.REASON).eqNullSafe(study.reason).alias("has_reason"),
            when(is_qualifying_encounter(study), to_date(c.START)).alias("day"),
        )
        .agg(count_distinct(c.ENCOUNTER_ID).alias("visits"))
        .join(
            dataset.patients(c.PATIENT_ID, c.BIRTHDATE).withColumn(
                "registered", lit(True)
            ),
            c.PATIENT_ID,
            "left",
        )
    )
    age = age_in_years(col(c.BIRTHDATE), col("day"))
    last_step_passed = (
        when(~col("has_reason"), 1)
        .when(col("day").isNull(), 2)
        .when(col("registered").isNull(), 3)
        .when(col(c.BIRTHDATE).isNull(), 4)
        .when(age < study.min_age, 5)
        .when(age > study.max_age, 6)
        .otherwise(7)
    )
    steps = range(1, len(INCLUSION_CRITERIA) + 1)
    per_patient = (
        daily_visits.withColumn("passed", last_step_passed)
        .groupBy(c.PATIENT_ID)
        .agg(
            *(
                F.sum(when(col("passed") >= step, col("visits"))).alias(f"after_{step}")
                for step in steps
            )
        )
    )
    step_summaries = (
        struct(
            lit(step).alias("step_no"),
            lit(criterion).alias("criterion"),
            sum_or_zero(f"after_{step}").alias("encounters"),
            count(when(col(f"after_{step}") > 0, col(c.PATIENT_ID))).alias("patients"),
            (
                sum_or_zero(f"after_{max(step - 1, 1)}") - sum_or_zero(f"after_{step}")
            ).alias("dropped"),
        )
        for step, criterion in zip(steps, INCLUSION_CRITERIA)
    )
    return per_patient.agg(array(*step_summaries).alias("lines")).select(
        inline("lines")
    )


def age_method_comparison(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Return encounters where subtracting calendar years gives the wrong age, with the effect on cohort inclusion."""
    with_age = CohortStages(Dataset.open(spark, source), study).aged
    naive_age = (year(c.START) - year(c.BIRTHDATE)).cast("bigint")
    naive_in_band, in_band = (
        age.between(study.min_age, study.max_age) for age in (naive_age, col(c.AGE))
    )
    effect = (
        when(naive_in_band == in_band, "none")
        .when(in_band, "wrongly_excluded")
        .otherwise("wrongly_included")
    )
    mismatches = with_age.where(naive_age != col(c.AGE))
    return mismatches.select(
        *c.VISIT_KEY, c.AGE, naive_age.alias("year_diff_age"), effect.alias("effect")
    )


def readmission_pool_comparison(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Return cohort visits that would lose readmissions if the maximum age also applied to the readmission pool."""
    stages = CohortStages(Dataset.open(spark, source), study)
    start = col(c.START)
    window_start = col(c.STOP)
    window_end = add_days(col(c.STOP), study.long_days)
    measures, count_cols, first_ts_cols = {}, [], []
    for pool, in_pool in {
        "full": lit(True),
        "capped": col(c.AGE) <= study.max_age,
    }.items():
        measures[f"{pool}_later"] = Measure(F.sum, in_pool.cast("int"), Span.AFTER)
        measures[f"{pool}_next"] = Measure(F.min, when(in_pool, start), Span.AFTER)
        count_cols.append(
            (zeroifnull(f"{pool}_later") - zeroifnull(f"{pool}_later_at_close")).alias(
                f"{pool}_count"
            )
        )
        first_ts_cols.append(
            when(col(f"{pool}_next") <= window_end, col(f"{pool}_next")).alias(
                f"{pool}_first_timestamp"
            )
        )
    return (
        Timeline(stages.pool, [c.PATIENT_ID], start, measures)
        .attach(stages.visits, window_start, at_close=window_end)
        .select(*c.VISIT_KEY, *count_cols, *first_ts_cols)
        .where(col("capped_count") < col("full_count"))
        .withColumn("flag_lost", col("capped_count") == 0)
    )


def cohort_rule_sensitivity(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Compute cohort totals for each of ``RULE_VARIANTS`` and count the visits that differ from the default."""
    stages = CohortStages(Dataset.open(spark, source), study)
    # Union the variants into a single plan so that Spark computes shared timelines only once.
    results = union_by_name(
        with_features(
            stages.visits, stages.pool, stages.medications, replace(study, **overrides)
        ).select(lit(name).alias("rule_variant"), *c.RESULT_COLUMNS)
        for name, overrides in RULE_VARIANTS.items()
    )
    features = struct(*(name for name in c.RESULT_COLUMNS if name not in c.VISIT_KEY))
    baseline = F.max(when(col("rule_variant") == "default", features)).over(
        Window.partitionBy(*c.VISIT_KEY)
    )
    compared = results.withColumn("changed", ~features.eqNullSafe(baseline))
    all_variants = inline_table(
        spark, [(name,) for name in RULE_VARIANTS], "rule_variant string"
    )
    return (
        union_by_name([compared, all_variants])
        .groupBy("rule_variant")
        .agg(
            count("changed").alias("visits"),
            sum_or_zero(c.MED_COUNT).alias("total_meds"),
            sum_or_zero(c.OPIOID_FLAG).alias("opioid_visits"),
            sum_or_zero(c.READMIT_90).alias("readmit_90"),
            sum_or_zero(c.READMIT_30).alias("readmit_30"),
            count_if("changed").alias("changed_visits"),
        )
    )
