"""Self-controlled screening of all medications for an elevated overdose rate."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    greatest,
    least,
    lit,
    to_date,
    try_divide,
    zeroifnull,
)

from wardline import columns as c
from wardline.functions.dates import date_at_age
from wardline.functions.logic import all_not_null
from wardline.operators.intervals import merge_intervals
from wardline.operators.joins import lookup_join
from wardline.operators.timeline import Measure, Span, Timeline
from wardline.plans.cohort import CohortStages
from wardline.sources.dataset import Dataset, Source
from wardline.sources.scratch import stage
from wardline.study import END_OF_DATA, OVERDOSE_STUDY, Study


def medication_overdose_screen(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    end_of_data: date = END_OF_DATA,
) -> DataFrame:
    """Compare overdose rates on exposed and unexposed days for each medication code.

    Follow-up covers the days of the study period on which a patient is alive and in the age band. ``rate_ratio`` is the
    Mantel-Haenszel estimate stratified by patient, which controls for time-invariant confounders. It is null if no
    overdose occurs on an unexposed day. Day counts are computed from intervals without exploding to one row per day.
    """
    dataset = Dataset.open(spark, source)
    stages = CohortStages(dataset, study)
    overdose_days = stages.visits.select(
        c.PATIENT_ID, to_date(c.START).alias("day"), c.DEATHDATE
    )
    overdose_days = stage(
        overdose_days.where(
            col("day") <= least(c.DEATHDATE, lit(end_of_data))
        ).distinct()
    )
    exposures = stage(
        _get_exposure_intervals(
            dataset, _get_follow_up_periods(stages, overdose_days, end_of_data)
        )
    )

    timeline = Timeline(
        overdose_days,
        [c.PATIENT_ID],
        col("day"),
        {"seen": Measure(F.sum, lit(1), Span.UP_TO)},
    )
    strata = (
        timeline.attach(exposures, col("last"), before=date_sub("first", 1))
        .groupBy(c.PATIENT_ID, c.MED_CODE, "days", "overdoses")
        .agg(
            F.sum(datediff("last", "first") + 1).alias("days_on"),
            F.sum(zeroifnull("seen") - zeroifnull("seen_before")).alias("overdoses_on"),
        )
    )
    days_on = col("days_on")
    overdoses_on = col("overdoses_on")
    days_off = col("days") - days_on
    overdoses_off = col("overdoses") - overdoses_on
    ratio = try_divide(
        F.sum(overdoses_on * days_off / col("days")),
        F.sum(overdoses_off * days_on / col("days")),
    )
    return strata.groupBy(c.MED_CODE).agg(
        count("*").alias("patients"),
        F.sum(days_on).alias("exposed_days"),
        F.sum(days_off).alias("unexposed_days"),
        F.sum(overdoses_on).alias("exposed_overdoses"),
        F.sum(overdoses_off).alias("unexposed_overdoses"),
        ratio.alias("rate_ratio"),
    )


def _get_follow_up_periods(
    stages: CohortStages, overdose_days: DataFrame, end_of_data: date
) -> DataFrame:
    """Return each patient's follow-up period (``entry`` to ``exit``) with its length and overdose day count."""
    study = stages.study
    birthdate = col(c.BIRTHDATE)
    periods = stages.patients.where(birthdate.isNotNull()).select(
        c.PATIENT_ID,
        greatest(
            date_at_age(birthdate, study.min_age), lit(study.earliest_start)
        ).alias("entry"),
        least(
            date_sub(date_at_age(birthdate, study.max_age + 1), 1),
            c.DEATHDATE,
            lit(end_of_data),
        ).alias("exit"),
    )
    follow_up = periods.withColumn("days", datediff("exit", "entry") + 1).where(
        "days > 0"
    )
    overdose_counts = overdose_days.groupBy(c.PATIENT_ID).agg(
        count("*").alias("overdoses")
    )
    return stage(
        follow_up.join(overdose_counts, c.PATIENT_ID, "left").fillna(0, ["overdoses"])
    )


def _get_exposure_intervals(dataset: Dataset, follow_up: DataFrame) -> DataFrame:
    """Return disjoint exposure intervals (``first`` to ``last``) per patient and medication, clipped to follow-up."""
    prescriptions = dataset.medications(
        c.PATIENT_ID, c.MED_CODE, c.MED_START, c.MED_STOP
    )
    valid = prescriptions.where(all_not_null(c.MED_CODE, c.MED_START))
    clipped = lookup_join(
        valid, follow_up, [c.PATIENT_ID], key_rows=dataset.medications(c.PATIENT_ID)
    ).withColumns(
        {
            "first": greatest(date_add(c.MED_START, 1), "entry"),
            "last": least(c.MED_STOP, "exit"),
        }
    )
    active = clipped.where(col("first") <= col("last"))
    return merge_intervals(
        active,
        [c.PATIENT_ID, c.MED_CODE],
        "first",
        "last",
        1,
        {"days": F.max, "overdoses": F.max},
    )
