"""Covariate-adjusted analyses of the association between opioid exposure and readmission.

Both analyses use only each patient's first visit, so that observations are independent.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
    try_divide,
    when,
    year,
)

from wardline import columns as c
from wardline.functions.demographics import male_flag
from wardline.functions.logic import flag
from wardline.models.newton import (
    Loss,
    minimize,
    linear_predictor,
    ratios_with_intervals,
    sigmoid,
)
from wardline.models.scaling import ScalingStats
from wardline.plans.cohort import CohortStages, with_medications
from wardline.plans.medications import is_exposure
from wardline.sources.dataset import Dataset, Source
from wardline.sources.inline import inline_table
from wardline.sources.outputs import resolve_output_folder, save
from wardline.sources.scratch import stage
from wardline.study import OVERDOSE_STUDY, Study

PROPENSITY_COVARIATES = [c.AGE, "visit_year", "male", "other_meds"]

# Propensity scores are clipped to [epsilon, 1 - epsilon] to keep the weights finite.
_PROPENSITY_EPSILON = 1e-9


def readmission_odds_ratios(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Estimate adjusted readmission odds ratios and 95% confidence intervals by maximum-likelihood logistic regression.

    Estimates are null if the likelihood has no unique finite maximum, due to collinearity or separation.
    """
    stages = CohortStages(
        Dataset.open(spark, source), study, patient_columns=(c.GENDER,)
    )
    terms = {
        "intercept": lit(1),
        "age": col(c.AGE) - study.min_age,
        "current_meds": col(c.MED_COUNT),
        "opioid": col(c.OPIOID_FLAG),
        "male": male_flag(col(c.GENDER)),
    }
    visits = stages.with_features(stages.first_visits).withColumns(terms)
    fit = minimize(
        _aggregate_outcome_counts(visits, list(terms), c.READMIT_90),
        list(terms),
        logistic_loss,
    )
    estimates = [[None] * 3] * len(terms)
    if fit:
        estimates = ratios_with_intervals(
            fit.coefficients, np.linalg.inv(fit.information)
        )
    patient_count = stages.first_visits.count()
    rows = [
        (term, patient_count, *estimate) for term, estimate in zip(terms, estimates)
    ]
    return inline_table(
        spark,
        rows,
        "term string, patients bigint, odds_ratio double, ci_low double, ci_high double",
    )


def opioid_propensity_weights(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    study: Study = OVERDOSE_STUDY,
) -> DataFrame:
    """Estimate each patient's propensity score for opioid exposure and inverse probability weight.

    The logistic model is fitted to balance the weighted covariate means rather than to maximize the likelihood (Imai
    and Ratkovic, "Covariate balancing propensity score", 2014). Diagnostics are saved as ``covariate_balance``.
    """
    stages = CohortStages(
        Dataset.open(spark, source), study, patient_columns=(c.GENDER,)
    )
    # Null out opioid codes so that only other medications are counted. Opioids still set the exposure flag.
    medications = stages.medications.withColumn(
        c.MED_CODE, when(flag(is_exposure(study)) == 0, col(c.MED_CODE))
    )
    patients = stage(
        with_medications(stages.first_visits, medications, study).select(
            *c.VISIT_KEY,
            c.OPIOID_FLAG,
            c.AGE,
            year(c.START).alias("visit_year"),
            male_flag(col(c.GENDER)).alias("male"),
            col(c.MED_COUNT).alias("other_meds"),
        )
    )
    weighted_df = with_propensity_weights(
        patients, c.OPIOID_FLAG, PROPENSITY_COVARIATES
    )
    balance_df = covariate_balance(weighted_df, c.OPIOID_FLAG, PROPENSITY_COVARIATES)
    save(balance_df, resolve_output_folder(spark, output), "covariate_balance")
    return weighted_df.select(*c.VISIT_KEY, c.OPIOID_FLAG, "propensity", "ip_weight")


def with_propensity_weights(
    df: DataFrame, exposure_col: str, covariates: list[str]
) -> DataFrame:
    """Add ``propensity`` and ``ip_weight`` columns for the binary exposure in ``exposure_col``."""
    terms = {
        "_intercept": lit(1),
        **ScalingStats.of(df, covariates).columns(prefix="_scaled_"),
    }
    scaled_df = df.withColumns(terms)
    # The ridge penalty has the weight of one row. It keeps the coefficients finite when the groups do not overlap.
    fit = minimize(
        _aggregate_outcome_counts(scaled_df, list(terms), exposure_col),
        list(terms),
        _balancing_loss,
        ridge=1.0,
    )
    raw_propensity = sigmoid(linear_predictor(list(terms), fit.coefficients))
    propensity = least(
        greatest(raw_propensity, lit(_PROPENSITY_EPSILON)), lit(1 - _PROPENSITY_EPSILON)
    )
    observed_exposure_prob = when(col(exposure_col) == 1, propensity).otherwise(
        1 - propensity
    )
    return scaled_df.select(
        *df.columns,
        propensity.alias("propensity"),
        (1 / observed_exposure_prob).alias("ip_weight"),
    )


def covariate_balance(
    weighted_df: DataFrame, exposure_col: str, covariates: list[str]
) -> DataFrame:
    """Compute each covariate's standardized mean difference between exposure groups, before and after weighting."""

    def standardized_mean_diff(weight: Column) -> Column:
        group_weights = (weight * col(exposure_col), weight * (1 - col(exposure_col)))
        exposed_mean, unexposed_mean = (
            try_divide(F.sum(w * col("value")), F.sum(w)) for w in group_weights
        )
        return try_divide(exposed_mean - unexposed_mean, stddev_pop("value"))

    unpivoted_df = weighted_df.unpivot(
        [exposure_col, "ip_weight"], covariates, "covariate", "value"
    )
    return unpivoted_df.groupBy("covariate").agg(
        standardized_mean_diff(lit(1)).alias("difference_before"),
        standardized_mean_diff(col("ip_weight")).alias("difference_after"),
    )


def _aggregate_outcome_counts(
    df: DataFrame, terms: list[str], outcome_col: str
) -> DataFrame:
    """Count the positive (``ones``) and negative (``zeros``) outcomes for each combination of term values."""
    return stage(
        df.groupBy(*terms).agg(
            F.sum(outcome_col).alias("ones"), F.sum(1 - col(outcome_col)).alias("zeros")
        )
    )


def logistic_loss(log_odds: Column) -> Loss:
    """Return the negative log-likelihood of a row with outcome counts ``ones`` and ``zeros``."""
    positives = col("ones")
    negatives = col("zeros")
    positive_prob = sigmoid(log_odds)
    negative_prob = sigmoid(-log_odds)
    return Loss(
        value=positives * _softplus(-log_odds) + negatives * _softplus(log_odds),
        slope=negatives * positive_prob - positives * negative_prob,
        curvature=(positives + negatives) * positive_prob * negative_prob,
        resists_rise=negatives > 0,
        resists_fall=positives > 0,
    )


def _balancing_loss(log_odds: Column) -> Loss:
    """Return the covariate balancing loss.

    Its gradient is the inverse probability weight, negated for exposed rows, so the groups balance at the minimum.
    """
    exposed_count = col("ones")
    unexposed_count = col("zeros")
    exposed_term = when(exposed_count > 0, exposed_count * exp(-log_odds)).otherwise(0)
    unexposed_term = when(
        unexposed_count > 0, unexposed_count * exp(log_odds)
    ).otherwise(0)
    return Loss(
        value=exposed_term
        + unexposed_term
        + (unexposed_count - exposed_count) * log_odds,
        slope=unexposed_term - exposed_term + unexposed_count - exposed_count,
        curvature=exposed_term + unexposed_term,
        resists_rise=unexposed_count > 0,
        resists_fall=exposed_count > 0,
    )


def _softplus(value: Column) -> Column:
    """Compute ``ln(1 + e^value)`` without overflow."""
    return greatest(value, lit(0)) + log1p(exp(-F.abs(value)))
