"""Expose each cohort stage and feature as a DataFrame, for tracing a published value back to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from wardline import columns as c
from wardline.functions.logic import flag
from wardline.operators.joins import union_by_name
from wardline.plans.cohort import VISIT_COLUMNS, CohortStages, died_during_visit
from wardline.plans.medications import (
    is_exposure,
    join_active_medications,
    medication_day,
    filter_medications_to_visit_range,
    with_medication_load,
)
from wardline.plans.normalize import (
    normalize_encounters,
    normalize_medications,
    normalize_patients,
)
from wardline.plans.readmissions import (
    describe_first_readmission,
    with_readmission_candidates,
    with_readmissions,
)
from wardline.sources.dataset import Dataset, Source
from wardline.study import OVERDOSE_STUDY, Study

_VISIT_WITH_AGE_COLUMNS = (*VISIT_COLUMNS, c.AGE, c.BIRTHDATE, c.DEATHDATE)


def qualifying_encounters(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Return encounters that match the study's reason and period, before any patient filters are applied."""
    return _build_stages_with_description(spark, source, study).qualifying


def age_at_visit(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Return qualifying encounters with the patient's age and age-based pool and cohort membership flags."""
    age = col(c.AGE)
    return CohortStages(Dataset.open(spark, source), study).aged.select(
        *_VISIT_WITH_AGE_COLUMNS,
        flag(age >= study.min_age).cast("boolean").alias("in_pool"),
        flag(age.between(study.min_age, study.max_age))
        .cast("boolean")
        .alias("in_cohort"),
    )


def adult_encounter_pool(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Return the visits that are eligible to count as readmissions."""
    return _build_stages_with_description(spark, source, study).pool.select(
        *_VISIT_WITH_AGE_COLUMNS, c.ENCOUNTER_DESCRIPTION
    )


def age_band_cohort(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Return the cohort visits before features are added."""
    return _build_stages_with_description(spark, source, study).visits.select(
        *_VISIT_WITH_AGE_COLUMNS, c.ENCOUNTER_DESCRIPTION
    )


def death_at_visit(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Return each cohort visit's death flag with the dates it is derived from."""
    visits_df = CohortStages(Dataset.open(spark, source), study).visits
    return visits_df.select(
        *VISIT_COLUMNS, c.DEATHDATE, died_during_visit().alias(c.DEATH_FLAG)
    )


def active_medications(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Return one row per cohort visit and normalized prescription active at the start of the visit."""
    return _get_active_medications(CohortStages(Dataset.open(spark, source), study))


def active_medication_count(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Count medications for each cohort visit with an active prescription. The count is 0 if all codes are null."""
    return _select_medication_counts(
        _compute_medication_load(CohortStages(Dataset.open(spark, source), study))
    )


def opioid_matches(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Return the distinct active prescriptions that set each cohort visit's opioid flag."""
    return _get_opioid_matches(CohortStages(Dataset.open(spark, source), study))


def opioid_indicator(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Return the cohort visits that have an active opioid prescription."""
    return _select_opioid_visits(
        _compute_medication_load(CohortStages(Dataset.open(spark, source), study))
    )


def readmission_candidates(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Return the number of pool visits in each cohort visit's readmission window, with the first and last of them.

    With a patient's visits ordered by start time and ID, the candidates are the contiguous range from first to last.
    """
    return _get_readmission_candidates(
        CohortStages(Dataset.open(spark, source), study)
    ).select(
        *c.VISIT_KEY,
        "candidate_count",
        col("first")[c.ENCOUNTER_ID].alias("first_candidate_id"),
        col("first")[c.START].alias("first_candidate_timestamp"),
        col("last")[c.ENCOUNTER_ID].alias("last_candidate_id"),
        col("last")[c.START].alias("last_candidate_timestamp"),
    )


def first_readmission(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Return the ID, timestamp and age for the earliest readmission of each cohort visit that has one."""
    return describe_first_readmission(
        _get_readmission_candidates(CohortStages(Dataset.open(spark, source), study))
    )


def readmission_90_day(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Return each cohort visit's long-window readmission flag with the timestamps it is derived from."""
    return _get_visits_with_readmissions(spark, source, study).select(
        *VISIT_COLUMNS, c.READMITTED_AT, c.READMIT_90
    )


def readmission_30_day(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Return each cohort visit's short-window readmission flag with the timestamps it is derived from."""
    return _get_visits_with_readmissions(spark, source, study).select(
        *VISIT_COLUMNS, c.READMITTED_AT, c.READMIT_30
    )


def cohort_summary(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Return a single row of patient, encounter and readmission counts, for quick comparison between runs."""
    return _get_visits_with_readmissions(spark, source, study).agg(
        count(c.PATIENT_ID).alias("tot_patients"),
        count_distinct(c.PATIENT_ID).alias("unique_patients"),
        count(c.ENCOUNTER_ID).alias("tot_encounters"),
        count_distinct(c.ENCOUNTER_ID).alias("unique_encounters"),
        F.sum(c.READMIT_90).alias("readmit_90"),
        F.sum(c.READMIT_30).alias("readmit_30"),
    )


def cohort_stage_views(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY, prefix: str = ""
) -> DataFrame:
    """Register the sources and stages as temporary views, and return each view's name and row count."""
    view_names = publish_views(spark, source, study, prefix)
    return union_by_name(
        spark.table(name).agg(
            lit(name).alias("view_name"), count("*").alias("row_count")
        )
        for name in view_names
    )


def publish_views(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY, prefix: str = ""
) -> list[str]:
    """Register the three sources and eleven stages as temporary views for ``spark.sql``, and return their names.

    Existing views with the same names are replaced. Use a ``prefix`` to keep two datasets or studies side by side.
    """
    stages = _build_stages_with_description(spark, source, study)
    medication_load_df = _compute_medication_load(stages)
    keywords = lit(list(study.keywords)).cast("array<string>")
    views = {
        "encounters": normalize_encounters(spark, stages.dataset),
        "medications": normalize_medications(spark, stages.dataset),
        "patients": normalize_patients(spark, stages.dataset),
        "qualifying_encounters": stages.qualifying,
        "patient_age_at_visit": stages.aged,
        "all_patients": stages.pool,
        "cohort": stages.visits,
        "current_meds": _get_active_medications(stages),
        "current_meds_agg": _select_medication_counts(medication_load_df),
        "opioids_list": spark.tvf.explode(keywords).toDF("opioid_token"),
        "current_opioids": _get_opioid_matches(stages),
        "current_opioids_agg": _select_opioid_visits(medication_load_df),
        "readmissions": describe_first_readmission(_get_readmission_candidates(stages)),
        "overdose_cohort": stages.result,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + name for name in views]


def _build_stages_with_description(
    spark: SparkSession, source: Source, study: Study
) -> CohortStages:
    return CohortStages(
        Dataset.open(spark, source), study, encounter_columns=(c.ENCOUNTER_DESCRIPTION,)
    )


def _get_active_medications(stages: CohortStages) -> DataFrame:
    prescriptions_df = stages.dataset.medications().distinct().drop(c.ENCOUNTER_ID)
    return join_active_medications(
        stages.visits.select(*c.VISIT_KEY, c.START),
        prescriptions_df,
        medication_day(stages.study),
    )


def _get_opioid_matches(stages: CohortStages) -> DataFrame:
    opioids_df = stages.medications.where(is_exposure(stages.study)).distinct()
    matches_df = join_active_medications(
        stages.visits.select(*c.VISIT_KEY, c.START),
        opioids_df,
        medication_day(stages.study),
    )
    return matches_df.drop(c.START).withColumnRenamed(c.MED_CODE, "opioid_code")


def _compute_medication_load(stages: CohortStages) -> DataFrame:
    reference_date = medication_day(stages.study)
    exposures = {"medicated": lit(True), c.OPIOID_FLAG: is_exposure(stages.study)}
    return with_medication_load(
        stages.visits,
        filter_medications_to_visit_range(
            stages.visits, stages.medications, reference_date
        ),
        reference_date,
        exposures,
    )


def _select_medication_counts(medication_load_df: DataFrame) -> DataFrame:
    return medication_load_df.where(col("medicated") == 1).select(
        *c.VISIT_KEY, c.MED_COUNT
    )


def _select_opioid_visits(medication_load_df: DataFrame) -> DataFrame:
    return medication_load_df.where(col(c.OPIOID_FLAG) == 1).select(
        *c.VISIT_KEY, c.OPIOID_FLAG
    )


def _get_readmission_candidates(stages: CohortStages) -> DataFrame:
    return with_readmission_candidates(
        stages.visits, stages.pool, stages.study.long_days
    )


def _get_visits_with_readmissions(
    spark: SparkSession, source: Source, study: Study
) -> DataFrame:
    stages = CohortStages(Dataset.open(spark, source), study)
    return with_readmissions(stages.visits, stages.pool, study)
