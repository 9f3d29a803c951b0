"""Medication exposure beyond the cohort's two features: drug classes, exposure eras and co-medication patterns."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_set,
    count_distinct,
    explode,
    size,
    sort_array,
    struct,
    when,
)

from wardline import columns as c
from wardline.functions.logic import matching_labels, contains_any, all_not_null
from wardline.operators.intervals import (
    EDGE,
    STEP,
    explode_interval_boundaries,
    merge_intervals,
)
from wardline.operators.joins import lookup_join
from wardline.operators.timeline import Measure, Span, Timeline
from wardline.plans.cohort import CohortStages
from wardline.plans.medications import (
    PRESCRIPTION_COLUMNS,
    is_exposure,
    last_active_day,
    medication_day,
    filter_medications_to_visit_range,
    with_medication_load,
)
from wardline.sources.dataset import Dataset, Source
from wardline.sources.scratch import stage
from wardline.study import OVERDOSE_STUDY, Study


def encounter_medication_load(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Compute the medication count and opioid flag per encounter, as features that can be joined to any cohort."""
    dataset = Dataset.open(spark, source)
    encounters = dataset.encounters(*c.VISIT_KEY, c.START).where(
        all_not_null(c.PATIENT_ID, c.START)
    )
    visits = encounters.select(
        *c.VISIT_KEY, medication_day(study).alias("day")
    ).distinct()
    exposures = {c.OPIOID_FLAG: is_exposure(study)}
    return with_medication_load(
        visits, dataset.medications(*PRESCRIPTION_COLUMNS), col("day"), exposures
    ).drop("day")


def concept_exposure(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Return the count and earliest start of active medications for each cohort visit and drug class that has any."""
    dataset = Dataset.open(spark, source)
    stages = CohortStages(dataset, study)
    visits = stages.visits.select(*c.VISIT_KEY, medication_day(study).alias("day"))
    day = col("day")
    keys = [c.PATIENT_ID, "concept"]

    class_conditions = {
        concept: contains_any(col(c.MED_DESCRIPTION), keywords)
        for concept, keywords in dataset.concepts.items()
    }
    courses = stage(
        filter_medications_to_visit_range(visits, stages.medications, day)
        .withColumn("concept", explode(matching_labels(class_conditions)))
        .groupBy(*keys, c.MED_CODE, c.MED_START)
        .agg(F.max(last_active_day()).alias("last_day"))
    )
    # Among courses that have not ended by a given day, checking the earliest start tells whether any is active.
    measures = {
        "medication_count": Measure(
            F.sum, when(col(c.MED_CODE).isNull(), 0).otherwise(col(STEP)), Span.BEFORE
        ),
        "earliest_start_date": Measure(F.min, col(c.MED_START), Span.FROM),
    }
    timeline = Timeline(
        explode_interval_boundaries(courses, col(c.MED_START), col("last_day")),
        keys,
        col(EDGE),
        measures,
    )
    visit_concepts = stage(
        lookup_join(visits, courses.select(*keys).distinct(), [c.PATIENT_ID])
    )
    return (
        timeline.attach(visit_concepts, day)
        .where(col("earliest_start_date") < day)
        .drop("day")
    )


def opioid_exposure_eras(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    gap_days: int = 30,
) -> DataFrame:
    """Merge each patient's opioid prescriptions into exposure eras when they overlap or are within ``gap_days``."""
    prescriptions = Dataset.open(spark, source).medications(*PRESCRIPTION_COLUMNS)
    is_valid_exposure = (
        is_exposure(study)
        & all_not_null(c.PATIENT_ID)
        & (col(c.MED_START) <= last_active_day())
    )
    intervals = (
        prescriptions.where(is_valid_exposure)
        .groupBy(c.PATIENT_ID, col(c.MED_START).alias("era_start"))
        .agg(
            F.max(last_active_day()).alias("era_stop"),
            bool_or(col(c.MED_STOP).isNull()).alias("ongoing"),
            count_distinct(struct(c.MED_CODE)).alias("prescriptions"),
        )
    )
    aggregations = {"ongoing": F.max, "prescriptions": F.sum}
    eras = merge_intervals(
        intervals, [c.PATIENT_ID], "era_start", "era_stop", gap_days, aggregations
    )
    return eras.withColumn("era_stop", when(~col("ongoing"), col("era_stop"))).drop(
        "ongoing"
    )


def comedication_patterns(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    min_support: float = 0.002,
    min_patients: int = 2,
) -> DataFrame:
    """Find frequent itemsets, of any size, among the medication codes active at each patient's first cohort visit."""
    stages = CohortStages(Dataset.open(spark, source), study)
    first_visit_dates = stage(
        stages.visits.groupBy(c.PATIENT_ID).agg(
            F.min(medication_day(study)).alias("day")
        )
    )
    coded_medications = stages.medications.drop(c.MED_DESCRIPTION).where(
        all_not_null(c.MED_CODE)
    )
    is_active = (col(c.MED_START) < col("day")) & (col("day") <= last_active_day())
    # Baskets hold distinct codes, so their size is bounded by the formulary regardless of prescription count.
    active_medications = lookup_join(
        coded_medications, first_visit_dates, [c.PATIENT_ID]
    ).where(is_active)
    baskets = stage(
        active_medications.groupBy(c.PATIENT_ID).agg(
            collect_set(c.MED_CODE).alias("items")
        )
    )

    patient_count = first_visit_dates.count()
    min_count = max(min_patients, math.ceil(Fraction(str(min_support)) * patient_count))
    # FPGrowth's threshold is ceil(minSupport * non-empty basket count); subtract 0.5 so it rounds up to min_count.
    adjusted_support = min(1.0, (min_count - 0.5) / max(baskets.count(), 1))
    frequent_itemsets = (
        FPGrowth(minSupport=adjusted_support)
        .fit(baskets)
        .freqItemsets.where(col("freq") >= min_count)
    )
    return frequent_itemsets.select(
        array_join(sort_array("items"), "|").alias("codes"),
        size("items").alias("set_size"),
        col("freq").alias("patients"),
        (col("freq") / patient_count).alias("support"),
    )
