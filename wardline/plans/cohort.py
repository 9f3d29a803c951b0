"""Cohort pipeline: select the index visits, then add their features.

encounters -> qualifying -> aged -> pool -> visits -> featured -> result
                             ^       |                  ^  ^
                          patients   +-- readmissions --+  medications
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from wardline import columns as c
from wardline.functions.dates import age_in_years, start_of_day
from wardline.functions.logic import flag
from wardline.operators.joins import lookup_join
from wardline.operators.ordering import get_first_per_key
from wardline.plans.medications import (
    PRESCRIPTION_COLUMNS,
    is_exposure,
    medication_day,
    filter_medications_to_visit_range,
    with_medication_load,
)
from wardline.plans.readmissions import with_readmissions
from wardline.sources.dataset import Dataset, Source
from wardline.sources.scratch import stage
from wardline.study import OVERDOSE_STUDY, Study

# The key and timestamp columns of a visit.
VISIT_COLUMNS = (c.PATIENT_ID, c.ENCOUNTER_ID, c.START, c.STOP)


def overdose_cohort(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Return one row per young adult overdose visit, with death, medication, opioid and readmission features."""
    return build_cohort(Dataset.open(spark, source), study)


def build_cohort(dataset: Dataset, study: Study = OVERDOSE_STUDY) -> DataFrame:
    """Build the cohort for the given study, with the ``RESULT_TYPES`` schema."""
    return CohortStages(dataset, study).result


def is_qualifying_encounter(study: Study) -> Column:
    """Return whether an encounter matches the study's reason and falls within the study period."""
    return (col(c.REASON) == study.reason) & (
        col(c.START) >= start_of_day(study.earliest_start)
    )


def with_age(visits: DataFrame, patients: DataFrame) -> DataFrame:
    """Inner join visits to patients and add the patient's age at the start of the visit."""
    age = age_in_years(col(c.BIRTHDATE), col(c.START))
    return lookup_join(visits, patients, [c.PATIENT_ID]).withColumn(c.AGE, age)


def build_readmission_pool(
    qualifying_encounters: DataFrame, patients: DataFrame, study: Study
) -> DataFrame:
    """Return the visits eligible as readmissions. No maximum age applies, as a patient may age out before returning."""
    return with_age(qualifying_encounters, patients).where(col(c.AGE) >= study.min_age)


def select_index_visits(pool: DataFrame, study: Study) -> DataFrame:
    """Filter the readmission pool to the cohort's index visits by applying the maximum age."""
    return pool.where(col(c.AGE) <= study.max_age)


def died_during_visit() -> Column:
    """Return 1 if the patient died between the visit's start and stop dates (inclusive), else 0. A null stop gives 0."""
    return flag(col(c.DEATHDATE).between(to_date(c.START), to_date(c.STOP)))


def mark_exposures(medications: DataFrame, study: Study) -> DataFrame:
    """Replace each prescription's potentially long description with an ``is_exposure`` flag."""
    return medications.withColumn("is_exposure", is_exposure(study)).drop(
        c.MED_DESCRIPTION, c.ENCOUNTER_ID
    )


def with_medications(
    visits: DataFrame, medications: DataFrame, study: Study, narrowed: bool = False
) -> DataFrame:
    """Add the active medication count and the exposure flag for the study's drugs.

    Set ``narrowed`` if the prescriptions already have ``is_exposure`` and are filtered to the visit date range.
    """
    day = medication_day(study)
    relevant_medications = (
        medications
        if narrowed
        else filter_medications_to_visit_range(
            visits, mark_exposures(medications, study), day
        )
    )
    return with_medication_load(
        visits, relevant_medications, day, {c.OPIOID_FLAG: col("is_exposure")}
    )


def with_features(
    visits: DataFrame,
    pool: DataFrame,
    medications: DataFrame,
    study: Study,
    narrowed: bool = False,
) -> DataFrame:
    """Add all features to any subset of the pool. ``visits`` is read several times, so it should be staged."""
    visits_with_medications = with_medications(visits, medications, study, narrowed)
    return with_readmissions(
        visits_with_medications, pool, study, probes=visits
    ).withColumn(c.DEATH_FLAG, died_during_visit())


@dataclass(frozen=True)
class CohortStages:
    """Lazily built pipeline stages for one study on one dataset.

    ``encounter_columns`` and ``patient_columns`` list additional standard columns to pass through all stages.
    """

    dataset: Dataset
    study: Study = OVERDOSE_STUDY
    encounter_columns: tuple[str, ...] = ()
    patient_columns: tuple[str, ...] = ()

    @cached_property
    def qualifying(self) -> DataFrame:
        """Deduplicated encounters that match the study's reason and period."""
        encounters = self.dataset.encounters(
            *VISIT_COLUMNS,
            *self.encounter_columns,
            c.REASON,
            reasons=[self.study.reason]
        )
        return (
            encounters.where(is_qualifying_encounter(self.study))
            .drop(c.REASON)
            .distinct()
        )

    @cached_property
    def patients(self) -> DataFrame:
        """Patient records, projected to the columns the stages use and deduplicated."""
        return self.dataset.patients(
            c.PATIENT_ID, c.BIRTHDATE, c.DEATHDATE, *self.patient_columns
        ).distinct()

    @cached_property
    def medications(self) -> DataFrame:
        """Prescriptions, projected to the columns the features require."""
        return self.dataset.medications(*PRESCRIPTION_COLUMNS)

    @cached_property
    def nearby_medications(self) -> DataFrame:
        """Prescriptions that may be active at an index visit, flagged by ``mark_exposures``."""
        flagged_medications = mark_exposures(self.medications, self.study)
        patient_ids = self.dataset.medications(c.PATIENT_ID)
        return filter_medications_to_visit_range(
            self.visits, flagged_medications, medication_day(self.study), patient_ids
        )

    @cached_property
    def aged(self) -> DataFrame:
        """Qualifying encounters joined to patients, before any age filter."""
        return with_age(self.qualifying, self.patients)

    @cached_property
    def pool(self) -> DataFrame:
        """The readmission pool, staged so that encounters are scanned once for all downstream features."""
        return stage(build_readmission_pool(self.qualifying, self.patients, self.study))

    @cached_property
    def visits(self) -> DataFrame:
        """The cohort's index visits, without features."""
        return select_index_visits(self.pool, self.study)

    @cached_property
    def first_visits(self) -> DataFrame:
        """Each patient's earliest index visit, with ties broken by lowest encounter ID."""
        return stage(
            get_first_per_key(self.visits, [c.PATIENT_ID], [c.START, c.ENCOUNTER_ID])
        )

    @cached_property
    def featured(self) -> DataFrame:
        """The index visits with all features and pass-through columns."""
        return self.with_features(self.visits)

    @cached_property
    def result(self) -> DataFrame:
        """The final cohort, projected to the published columns."""
        return self.featured.select(*c.RESULT_COLUMNS)

    def with_features(self, visits: DataFrame) -> DataFrame:
        """Add features to a subset of the index visits, computing them from the full history."""
        return with_features(
            visits, self.pool, self.nearby_medications, self.study, narrowed=True
        )
