"""Bootstrap confidence intervals for readmission rates, resampled by patient because their visits are correlated."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    pandas_udf,
    percentile,
    posexplode,
    sqrt,
    try_divide,
    xxhash64,
)

from wardline import columns as c
from wardline.plans.cohort import overdose_cohort
from wardline.sources.dataset import Source
from wardline.study import OVERDOSE_STUDY, Study


def readmission_rate_bootstrap(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    replicates: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the 90-day readmission rate by opioid exposure, with its standard error and 95% confidence interval."""
    rates = bootstrap_rate(
        overdose_cohort(spark, source, study),
        c.OPIOID_FLAG,
        c.READMIT_90,
        replicates,
        seed,
    )
    return rates.withColumnRenamed("rate", "readmit_90_rate")


def bootstrap_rate(
    visits: DataFrame, group_col: str, outcome_col: str, replicates: int, seed: int
) -> DataFrame:
    """Return the mean of a binary outcome per group, with its bootstrap standard error and 95% confidence interval.

    Uses the Poisson bootstrap: each replicate gives each patient a Poisson(1) weight. Patients with the same visit and
    outcome counts are interchangeable, and a stratum of n such patients has a total weight of Poisson(n). Weights are
    therefore drawn per stratum, so the resampling cost does not grow with the number of patients.
    """
    patient_counts = visits.groupBy(group_col, c.PATIENT_ID).agg(
        count("*").alias("size"), F.sum(outcome_col).alias("outcomes")
    )
    strata = patient_counts.groupBy(group_col, "size", "outcomes").agg(
        count("*").alias("patients")
    )
    draws = _poisson_draws(
        col("patients"), xxhash64(lit(seed), group_col, "size", "outcomes"), replicates
    )

    def weighted_rate(weight_col: str) -> Column:
        return try_divide(
            F.sum(col(weight_col) * col("outcomes")),
            F.sum(col(weight_col) * col("size")),
        )

    replicate_rates = (
        strata.withColumn("draws", draws)
        .select(*strata.columns, posexplode("draws").alias("replicate", "drawn"))
        .groupBy(group_col, "replicate")
        .agg(
            F.sum("patients").alias("patients"),
            F.sum(col("patients") * col("size")).alias("visits"),
            weighted_rate("patients").alias("rate"),
            weighted_rate("drawn").alias("resampled"),
        )
    )
    # Sum as decimals so the standard error is deterministic regardless of row order.
    deviation = col("resampled") - col("rate")
    deviation_sum, sum_of_squares = (
        F.sum(value.cast("decimal(28,26)")).cast("double")
        for value in (deviation, deviation * deviation)
    )
    variance = try_divide(
        sum_of_squares - deviation_sum * deviation_sum / count("resampled"),
        count("resampled") - 1,
    )
    return replicate_rates.groupBy(group_col, "patients", "visits", "rate").agg(
        sqrt(greatest(variance, lit(0.0))).alias("std_error"),
        percentile("resampled", 0.025).alias("ci_low"),
        percentile("resampled", 0.975).alias("ci_high"),
    )


def _poisson_draws(mean: Column, seed: Column, num_draws: int) -> Column:
    """Generate a deterministic array of Poisson draws per row. Uses a pandas UDF, as Spark has no built-in for this."""

    @pandas_udf("array<bigint>")
    def sample_poisson(means: pd.Series, seeds: pd.Series) -> pd.Series:
        rngs = (np.random.default_rng(int(row_seed) % 2**64) for row_seed in seeds)
        return pd.Series(
            [rng.poisson(row_mean, num_draws) for rng, row_mean in zip(rngs, means)]
        )

    return sample_poisson(mean, seed)
