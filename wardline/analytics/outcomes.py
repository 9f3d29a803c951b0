"""Cohort mortality and readmission outcomes by patient group and provider."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    least,
    lit,
    product,
    sequence,
    to_date,
    try_divide,
    when,
    year,
    zeroifnull,
)

from wardline import columns as c
from wardline.functions.demographics import age_band, gender_group
from wardline.functions.logic import all_not_null, sum_or_zero
from wardline.operators.ordering import with_running_total
from wardline.plans.cohort import CohortStages
from wardline.sources.dataset import Dataset, Source
from wardline.sources.scratch import stage
from wardline.study import END_OF_DATA, OVERDOSE_STUDY, Study


def cohort_outcomes_by_stratum(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Aggregate outcomes over a cube of year, age band, gender and opioid exposure; ``ALL`` marks subtotals."""
    visits = CohortStages(
        Dataset.open(spark, source), study, patient_columns=(c.GENDER,)
    ).featured
    dimensions = {
        "visit_year": year(c.START).cast("string"),
        "age_band": age_band(col(c.AGE)),
        "gender": gender_group(col(c.GENDER)),
        "opioid": col(c.OPIOID_FLAG).cast("string"),
    }
    return (
        visits.withColumns(dimensions)
        .cube(*dimensions)
        .agg(
            count("*").alias("visits"),
            count_distinct(c.PATIENT_ID).alias("patients"),
            F.sum(c.DEATH_FLAG).alias("deaths"),
            F.sum(c.READMIT_90).alias("readmit_90"),
            F.sum(c.READMIT_30).alias("readmit_30"),
            avg(c.READMIT_90).alias("readmit_90_rate"),
            avg(c.MED_COUNT).alias("mean_current_meds"),
        )
        .fillna("ALL", list(dimensions))
    )


def provider_readmission_scorecard(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Compare observed and expected readmissions per provider, adjusting for age band and opioid exposure."""
    visits = CohortStages(
        Dataset.open(spark, source), study, encounter_columns=(c.PROVIDER_ID,)
    ).featured
    stratum = ["age_band", c.OPIOID_FLAG]
    case_mix = stage(
        visits.withColumn("age_band", age_band(col(c.AGE)))
        .groupBy(c.PROVIDER_ID, *stratum)
        .agg(count("*").alias("visits"), F.sum(c.READMIT_90).alias("readmitted"))
    )
    stratum_rates = case_mix.groupBy(*stratum).agg(
        (F.sum("readmitted") / F.sum("visits")).alias("rate")
    )
    observed = F.sum("readmitted")
    expected = F.sum(col("visits") * col("rate"))
    return (
        case_mix.where(all_not_null(c.PROVIDER_ID))
        .join(broadcast(stratum_rates), stratum)
        .groupBy(c.PROVIDER_ID)
        .agg(
            F.sum("visits").alias("visits"),
            observed.alias("observed_readmissions"),
            expected.alias("expected_readmissions"),
            try_divide(observed, expected).alias("oe_ratio"),
        )
    )


def readmission_survival_curve(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    end_of_data: date = END_OF_DATA,
) -> DataFrame:
    """Compute Kaplan-Meier readmission-free survival for each day since discharge, by opioid exposure.

    Visits are censored at death, end of data or end of follow-up. A same-day readmission takes precedence.
    """
    visits = CohortStages(Dataset.open(spark, source), study).featured
    discharge_date = to_date(c.STOP)
    days_to_readmission = datediff(to_date(c.READMITTED_AT), discharge_date)
    days_to_death = datediff(c.DEATHDATE, discharge_date)
    days_to_data_end = datediff(lit(end_of_data), discharge_date)
    is_eligible = (
        (col(c.STOP) >= col(c.START))
        & (days_to_data_end >= 0)
        & (days_to_death.isNull() | (days_to_death > 0))
    )
    last_day = least(
        days_to_readmission, days_to_death, days_to_data_end, lit(study.long_days)
    )
    exit_counts = (
        visits.where(is_eligible)
        .groupBy(c.OPIOID_FLAG, last_day.alias("last_day"))
        .agg(
            count("*").alias("visits"),
            count_if(days_to_readmission == last_day).alias("events"),
        )
    )
    is_last_day = col("last_day") == col("day_no")
    risk_table = (
        exit_counts.withColumn(
            "day_no", explode(sequence(lit(0), lit(study.long_days)))
        )
        .groupBy(c.OPIOID_FLAG, "day_no")
        .agg(
            sum_or_zero(when(col("last_day") >= col("day_no"), col("visits"))).alias(
                "at_risk"
            ),
            sum_or_zero(when(is_last_day, col("events"))).alias("readmitted"),
            sum_or_zero(when(is_last_day, col("visits") - col("events"))).alias(
                "censored"
            ),
        )
    )
    conditional_survival = 1 - zeroifnull(try_divide("readmitted", "at_risk"))
    return risk_table.withColumn(
        "survival",
        product(conditional_survival).over(
            Window.partitionBy(c.OPIOID_FLAG).orderBy("day_no")
        ),
    )


def matched_unexposed_visits(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Match exposed and unexposed first visits 1:1 on gender, age band and five-year period.

    Visits are paired by chronological rank within each stratum, so matching is independent of outcomes.
    """
    stages = CohortStages(
        Dataset.open(spark, source), study, patient_columns=(c.GENDER,)
    )
    stratum = {
        "gender": gender_group(col(c.GENDER)),
        "age_band": age_band(col(c.AGE)),
        "period_start": year(c.START) - year(c.START) % 5,
    }
    visits = stages.with_features(stages.first_visits).withColumns(stratum)
    visits = visits.select(
        *stratum, c.OPIOID_FLAG, c.START, c.ENCOUNTER_ID, c.READMIT_90
    )
    ranked_visits = with_running_total(
        visits, [*stratum, c.OPIOID_FLAG], [c.START, c.ENCOUNTER_ID], lit(1), "turn"
    )

    def select_exposure_group(prefix: str, opioid_flag: int) -> DataFrame:
        column_mapping = {
            c.ENCOUNTER_ID: f"{prefix}_encounter_id",
            c.READMIT_90: f"{prefix}_readmit_90",
        }
        group_visits = ranked_visits.where(col(c.OPIOID_FLAG) == opioid_flag)
        return group_visits.select(
            *stratum, "turn", *column_mapping
        ).withColumnsRenamed(column_mapping)

    pairs = select_exposure_group("exposed", 1).join(
        select_exposure_group("control", 0), [*stratum, "turn"]
    )
    return pairs.select(
        "exposed_encounter_id",
        "control_encounter_id",
        *stratum,
        "exposed_readmit_90",
        "control_readmit_90",
    )
