"""Hazard model for recurrent overdoses, with time-varying opioid exposure and death as a competing risk."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    exp,
    explode,
    lead,
    least,
    lit,
    log2,
    to_date,
    when,
)

from wardline import columns as c
from wardline.functions.demographics import male_flag
from wardline.functions.logic import flag, sum_or_zero
from wardline.models.newton import (
    Loss,
    cross_products,
    minimize,
    linear_predictor,
    ratios_with_intervals,
    to_symmetric_matrix,
)
from wardline.operators.intervals import EDGE, STEP, explode_interval_boundaries
from wardline.operators.joins import union_by_name
from wardline.parallel import map_in_parallel
from wardline.plans.cohort import CohortStages
from wardline.plans.medications import is_exposure, last_active_day
from wardline.sources.dataset import Dataset, Source
from wardline.sources.inline import inline_table
from wardline.sources.scratch import stage
from wardline.study import END_OF_DATA, OVERDOSE_STUDY, Study

OUTCOMES = ("overdose", "death")

# Bands of days since the last overdose. The baseline hazard is constant within each band and after the last one.
RECENCY_BANDS = {
    "days_1_to_30": (0, 30),
    "days_31_to_90": (30, 90),
    "days_91_to_365": (90, 365),
}

TERMS = [
    "baseline_per_year",
    "opioid",
    "male",
    "entry_age",
    "overdoses_doubled",
    *RECENCY_BANDS,
]

# Equivalent to a normal prior with standard deviation 10 on each log ratio. It only matters for terms with no events.
_RIDGE_PENALTY = 0.01


def recurrent_overdose_hazard(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    end_of_data: date = END_OF_DATA,
) -> DataFrame:
    """Estimate cause-specific hazard ratios for recurrent overdose and death, with 95% confidence intervals.

    Cohort patients are followed from their first overdose until death or the end of the data. A piecewise-exponential
    Andersen-Gill model is fitted per outcome. Confidence intervals use a sandwich estimator clustered by patient, so
    a patient's repeated overdoses are not treated as independent observations.

    ``baseline_per_year`` is a rate, not a ratio: that of an unexposed woman who entered at the minimum age, more than
    a year after her only overdose. ``entry_age`` is per year of age, ``overdoses_doubled`` per doubling of the count.
    """
    stages = CohortStages(
        Dataset.open(spark, source), study, patient_columns=(c.GENDER,)
    )
    intervals = stage(build_follow_up_intervals(stages, end_of_data))
    aggregated_df = stage(
        intervals.groupBy(*TERMS).agg(
            *(F.sum(name).alias(name) for name in ("years", *OUTCOMES))
        )
    )
    totals = aggregated_df.agg(
        *(sum_or_zero(name).alias(name) for name in ("years", *OUTCOMES))
    ).first()
    estimates = map_in_parallel(
        spark,
        lambda outcome: _estimate_hazard_ratios(intervals, aggregated_df, outcome),
        OUTCOMES,
    )
    rows = [
        (outcome, term, totals[outcome], totals["years"], *estimate)
        for outcome, term_estimates in zip(OUTCOMES, estimates)
        for term, estimate in zip(TERMS, term_estimates)
    ]
    schema = "outcome string, term string, events bigint, person_years double"
    return inline_table(
        spark, rows, f"{schema}, hazard_ratio double, ci_low double, ci_high double"
    )


def build_follow_up_intervals(stages: CohortStages, end_of_data: date) -> DataFrame:
    """Split each patient's follow-up into intervals of constant covariates, each with its duration and outcome flags.

    Changes are first aggregated by patient and day, so each window partition has at most one row per day. Same-day
    overdoses count as one event, and a fatal overdose counts toward both outcomes.
    """
    patients = stages.visits.groupBy(c.PATIENT_ID).agg(
        (F.min(c.AGE) - stages.study.min_age).alias("entry_age"),
        F.max(male_flag(col(c.GENDER))).alias("male"),
        F.max(c.DEATHDATE).alias(c.DEATHDATE),
    )
    band_offsets = explode(lit([0, *(end for _, end in RECENCY_BANDS.values())]))
    overdose_boundaries = stages.pool.withColumn("later", band_offsets).select(
        c.PATIENT_ID,
        date_add(to_date(c.START), "later").alias("day"),
        flag(col("later") == 0).alias("overdosed"),
    )
    opioid_boundaries = explode_interval_boundaries(
        stages.medications.where(is_exposure(stages.study)),
        col(c.MED_START),
        last_active_day(),
    )
    daily_changes = (
        union_by_name(
            [
                overdose_boundaries,
                opioid_boundaries.select(c.PATIENT_ID, col(EDGE).alias("day"), STEP),
            ]
        )
        .groupBy(c.PATIENT_ID, "day")
        .agg(F.max("overdosed").alias("overdosed"), F.sum(STEP).alias(STEP))
    )
    patient_window = Window.partitionBy(c.PATIENT_ID).orderBy("day")
    states = daily_changes.join(patients, c.PATIENT_ID).withColumns(
        {
            "overdoses": F.sum("overdosed").over(patient_window),
            "last_overdose": F.max(when(col("overdosed") == 1, col("day"))).over(
                patient_window
            ),
            "opioid": flag(F.sum(STEP).over(patient_window) > 0),
            "next_day": lead("day").over(patient_window),
            "next_overdosed": lead("overdosed").over(patient_window),
        }
    )
    interval_end = least("next_day", c.DEATHDATE, lit(end_of_data))
    days_since_overdose = datediff("day", "last_overdose")
    return states.where((col("overdoses") > 0) & (interval_end > col("day"))).select(
        c.PATIENT_ID,
        lit(1).alias("baseline_per_year"),
        "opioid",
        "male",
        "entry_age",
        log2("overdoses").alias("overdoses_doubled"),
        *(
            flag((days_since_overdose >= start) & (days_since_overdose < end)).alias(
                name
            )
            for name, (start, end) in RECENCY_BANDS.items()
        ),
        (datediff(interval_end, "day") / 365.25).alias("years"),
        flag((col("next_overdosed") == 1) & (interval_end == col("next_day"))).alias(
            "overdose"
        ),
        flag(interval_end == col(c.DEATHDATE)).alias("death"),
    )


def _estimate_hazard_ratios(
    intervals: DataFrame, aggregated_df: DataFrame, outcome_col: str
) -> list[list[float | None]]:
    def poisson_loss(log_rate: Column) -> Loss:
        observed = col(outcome_col)
        expected = col("years") * exp(log_rate)
        return Loss(
            expected - observed * log_rate,
            expected - observed,
            expected,
            col("years") > 0,
            observed > 0,
        )

    if aggregated_df.where(col(outcome_col) > 0).isEmpty():
        return [[None] * 3] * len(TERMS)
    fit = minimize(aggregated_df, TERMS, poisson_loss, _RIDGE_PENALTY)
    residuals = intervals.withColumn(
        "residual", poisson_loss(linear_predictor(TERMS, fit.coefficients)).slope
    )
    scores = residuals.groupBy(c.PATIENT_ID).agg(
        *(F.sum(col("residual") * col(term)).alias(term) for term in TERMS)
    )
    meat = to_symmetric_matrix(
        scores.agg(cross_products(TERMS, lit(1.0))).first()[0]
    ) + _RIDGE_PENALTY * np.eye(len(TERMS))
    bread = np.linalg.inv(fit.information)
    return ratios_with_intervals(fit.coefficients, bread @ meat @ bread)
