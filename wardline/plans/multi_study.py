"""Build cohorts for multiple studies in one run, scanning each source only once."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, to_date, when

from wardline import columns as c
from wardline.functions.dates import start_of_day
from wardline.functions.logic import contains_any
from wardline.plans.cohort import VISIT_COLUMNS, died_during_visit, with_age
from wardline.plans.medications import (
    PRESCRIPTION_COLUMNS,
    filter_medications_to_visit_range,
    with_medication_load,
)
from wardline.plans.readmissions import readmission_flags, with_first_readmission
from wardline.sources.dataset import Dataset, Source
from wardline.sources.outputs import resolve_output_folder, save
from wardline.sources.scratch import stage

STUDY_ID = "study_id"


def multi_study_cohorts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build a cohort for each row of ``study_specs``, and write them as one table partitioned by study."""
    dataset = Dataset.open(spark, source)
    specs = dataset.settings("study_specs")
    pool = stage(
        _build_readmission_pools(dataset, sorted({spec.reason for spec in specs}))
    )
    visits = pool.where(col(c.AGE) <= col("max_age"))

    concept_keywords = {
        spec.concept: dataset.concepts.get(spec.concept, ()) for spec in specs
    }
    visits_with_medications = _with_exposure(
        visits, dataset.medications(*PRESCRIPTION_COLUMNS), concept_keywords
    )
    visits_with_readmissions = with_first_readmission(
        visits_with_medications,
        pool,
        col("long_days"),
        col("exclude_self"),
        keys=(STUDY_ID, c.PATIENT_ID),
        probes=visits,
    )
    flags = readmission_flags(
        col(c.READMITTED_AT), col("short_days"), col("short_anchor")
    )
    cohorts = visits_with_readmissions.select(
        STUDY_ID,
        *c.VISIT_KEY,
        c.START,
        c.AGE,
        died_during_visit().alias(c.DEATH_FLAG),
        c.MED_COUNT,
        "exposure_ind",
        flags[c.READMIT_90].alias("readmission_long_ind"),
        flags[c.READMIT_30].alias("readmission_short_ind"),
        c.READMITTED_AT,
    )
    return save(
        cohorts,
        resolve_output_folder(spark, output),
        "study_cohorts",
        partition_by=STUDY_ID,
    )


def _build_readmission_pools(dataset: Dataset, reasons: list[str]) -> DataFrame:
    """Return every study's readmission pool, with one row per study and visit and the study's settings as columns."""
    # Safe to broadcast: `Dataset.settings` has already checked that this table is small.
    specs = broadcast(
        dataset.table("study_specs")
        .drop("study_name")
        .withColumnRenamed("reason", c.REASON)
    )
    visits_with_age = with_age(
        dataset.encounters(*VISIT_COLUMNS, c.REASON, reasons=reasons).distinct(),
        dataset.patients().distinct(),
    )
    is_eligible = (col(c.START) >= start_of_day(col("earliest_start"))) & (
        col(c.AGE) >= col("min_age")
    )
    return (
        visits_with_age.join(specs, c.REASON)
        .where(is_eligible)
        .drop(c.REASON, c.BIRTHDATE, "earliest_start", "min_age")
    )


def _with_exposure(
    visits: DataFrame,
    medications: DataFrame,
    concept_keywords: Mapping[str, tuple[str, ...]],
) -> DataFrame:
    """Add the medication count and the study's exposure flag, sharing one timeline per patient across all concepts."""
    day = to_date(c.START)
    flag_columns = {
        concept: f"concept_{index}" for index, concept in enumerate(concept_keywords)
    }
    exposures = {
        flag_columns[concept]: contains_any(col(c.MED_DESCRIPTION), keywords)
        for concept, keywords in concept_keywords.items()
    }
    visits_with_medications = with_medication_load(
        visits,
        filter_medications_to_visit_range(visits, medications, day),
        day,
        exposures,
    )
    exposure_cases = (
        when(col("concept") == concept, col(name))
        for concept, name in flag_columns.items()
    )
    return visits_with_medications.select(
        *visits.columns,
        c.MED_COUNT,
        coalesce(*exposure_cases, lit(0)).alias("exposure_ind"),
    )
