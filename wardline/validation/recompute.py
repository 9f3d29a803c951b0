"""Recompute a published cohort's features from the sources to catch both false positives and false negatives.

Features are recomputed by ranking, independently of the timeline logic that builds them. The jobs validate the stored
result or CSV export at ``result_path``, defaulting to the cohort built from the extract.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    every,
    explode,
    instr,
    lit,
    lower,
    struct,
    to_date,
    when,
    zeroifnull,
)

from wardline import columns as c
from wardline.functions.dates import add_days
from wardline.functions.logic import any_of, flag, matching_labels, all_not_null
from wardline.operators.joins import null_skew_left_join, lookup_join, union_by_name
from wardline.operators.ordering import with_running_total
from wardline.plans.cohort import VISIT_COLUMNS, CohortStages, with_medications
from wardline.plans.readmissions import (
    describe_first_readmission,
    readmission_flags,
    with_readmissions,
)
from wardline.sources.dataset import Dataset, Source
from wardline.sources.scratch import stage
from wardline.sources.updates import with_updates
from wardline.study import OVERDOSE_STUDY, Study
from wardline.validation.published import read_result


def recon_medication_features(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    result_path: str | None = None,
) -> DataFrame:
    """Return published visits whose medication count or opioid flag does not match the updated prescriptions."""
    stages = CohortStages(Dataset.open(spark, source), study)
    if result_path:
        published = read_result(spark, result_path)
    else:
        published = with_medications(
            stages.visits, stages.nearby_medications, study, narrowed=True
        )
    return find_medication_mismatches(published, with_updates(stages.dataset), study)


def recon_readmissions(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    result_path: str | None = None,
) -> DataFrame:
    """Return published visits whose first readmission does not match the updated encounters and patients.

    Exports have no stop times, so these are filled in from the extract.
    """
    stages = CohortStages(Dataset.open(spark, source), study)
    if result_path:
        encounters = stages.dataset.encounters(c.ENCOUNTER_ID, c.STOP).groupBy(
            c.ENCOUNTER_ID
        )
        stored = null_skew_left_join(
            read_result(spark, result_path),
            encounters.agg(F.max(c.STOP).alias("sent")),
            [c.ENCOUNTER_ID],
        )
        published = stored.withColumn(c.STOP, coalesce(c.STOP, "sent"))
    else:
        published = with_readmissions(stages.visits, stages.pool, study)
    return find_readmission_mismatches(published, with_updates(stages.dataset), study)


def first_readmission_ranked(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Compute the same rows as ``first_readmission`` by ranking, independently of the timeline logic."""
    stages = CohortStages(Dataset.open(spark, source), study)
    visit_columns = (*c.VISIT_KEY, c.START, c.AGE)
    window_bounds = explode(array(col(c.STOP), add_days(col(c.STOP), study.long_days)))
    ranked_bounds, ranked_visits = _rank_visits_and_probes(
        stages.visits.select(*visit_columns, window_bounds.alias("moment")), stages.pool
    )
    windows = ranked_bounds.groupBy(*visit_columns).agg(
        F.min("rank").alias("at_open"), F.max("rank").alias("at_close")
    )
    windows = windows.withColumn("candidate_count", col("at_close") - col("at_open"))
    with_first_visit = _join_ranked_visit(
        windows.withColumn("rank", col("at_open") + 1), ranked_visits, "first"
    )
    return describe_first_readmission(
        _join_ranked_visit(
            with_first_visit.withColumn("rank", col("at_close")), ranked_visits, "last"
        )
    )


def find_medication_mismatches(
    result: DataFrame, dataset: Dataset, study: Study
) -> DataFrame:
    """Return result rows whose medication features differ from those recomputed for the row's patient and start."""
    published = stage(result.select(*c.VISIT_KEY, c.START, c.MED_COUNT, c.OPIOID_FLAG))
    return get_medication_mismatch_rows(published, dataset, study).select(
        *c.VISIT_KEY,
        col(c.MED_COUNT).alias("published_count"),
        "expected_count",
        col(c.OPIOID_FLAG).alias("published_opioid_ind"),
        "expected_opioid_ind",
    )


def get_medication_mismatch_rows(
    result: DataFrame, dataset: Dataset, study: Study
) -> DataFrame:
    """Return the full mismatched rows of a stored result, plus ``expected_count`` and ``expected_opioid_ind``.

    Visits are ordered among the patient's medication events. The active count is a running total of starts minus stops.
    """
    visit_time = (
        col(c.START)
        if study.medications_by_timestamp
        else to_date(c.START).cast("timestamp_ntz")
    )
    visits = result.withColumn("moment", visit_time)
    categories = ["coded", "opioid"]
    probes = (
        visits.select(c.PATIENT_ID, "moment")
        .dropna()
        .distinct()
        .withColumn("tally", explode(lit(categories)))
    )
    events = union_by_name([_build_medication_events(dataset, result, study), probes])
    # Visits have a null change, so they sort before starts and stops with the same timestamp and count neither.
    running_totals = with_running_total(
        events,
        [c.PATIENT_ID, "tally"],
        ["moment", "change"],
        zeroifnull("change"),
        "open",
    )
    active_counts = (
        running_totals.where("change IS NULL")
        .groupBy(c.PATIENT_ID, "moment")
        .pivot("tally", categories)
        .max("open")
    )
    comparison = null_skew_left_join(
        visits, active_counts, [c.PATIENT_ID, "moment"]
    ).select(
        *result.columns,
        zeroifnull("coded").alias("expected_count"),
        flag(col("opioid") > 0).alias("expected_opioid_ind"),
    )
    features_match = equal_null(c.MED_COUNT, "expected_count") & equal_null(
        c.OPIOID_FLAG, "expected_opioid_ind"
    )
    return comparison.where(~features_match)


def find_readmission_mismatches(
    result: DataFrame, dataset: Dataset, study: Study
) -> DataFrame:
    """Return result rows whose first readmission differs from the one found by ranking the readmission pool."""
    published = result.select(
        *VISIT_COLUMNS, c.READMITTED_AT, col(c.STOP).alias("moment")
    )
    ranked_stops, ranked_visits = _rank_visits_and_probes(
        published, CohortStages(dataset, study).pool
    )
    with_next_visit = _join_ranked_visit(
        ranked_stops.withColumn("rank", col("rank") + 1), ranked_visits, "next"
    )
    if study.exclude_self:
        is_self_match = col("next")[c.ENCOUNTER_ID] == col(c.ENCOUNTER_ID)
        with_next_visit = _join_ranked_visit(
            with_next_visit.withColumn(
                "rank", col("rank") + is_self_match.cast("int")
            ).drop("next"),
            ranked_visits,
            "next",
        )
    next_start = col("next")[c.START]
    expected = when(next_start <= add_days(col(c.STOP), study.long_days), next_start)
    flags = readmission_flags(expected, study.short_days, study.short_anchor)
    return with_next_visit.where(~equal_null(c.READMITTED_AT, expected)).select(
        *c.VISIT_KEY,
        col(c.READMITTED_AT).alias("published_timestamp"),
        expected.alias("expected_timestamp"),
        flags[c.READMIT_90].alias("expected_90_day_ind"),
        flags[c.READMIT_30].alias("expected_30_day_ind"),
    )


def _build_medication_events(
    dataset: Dataset, result: DataFrame, study: Study
) -> DataFrame:
    """Build start and stop events (``change`` of 1 and -1) per medication and ``tally`` for the result's patients."""
    prescriptions = dataset.medications(
        c.PATIENT_ID, c.MED_CODE, c.MED_DESCRIPTION, c.MED_START, c.MED_STOP
    )
    is_opioid = any_of(
        instr(lower(c.MED_DESCRIPTION), keyword.lower()) > 0
        for keyword in study.keywords
    )
    flagged = prescriptions.withColumn("is_opioid", is_opioid).drop(c.MED_DESCRIPTION)
    cohort_meds = lookup_join(
        flagged,
        result.select(c.PATIENT_ID).distinct(),
        [c.PATIENT_ID],
        key_rows=dataset.medications(c.PATIENT_ID),
    )
    courses = (
        cohort_meds.withColumn(
            "tally",
            explode(
                matching_labels(
                    {"coded": all_not_null(c.MED_CODE), "opioid": cohort_meds.is_opioid}
                )
            ),
        )
        .groupBy(c.PATIENT_ID, "tally", c.MED_CODE, c.MED_START)
        .agg(when(every(all_not_null(c.MED_STOP)), F.max(c.MED_STOP)).alias(c.MED_STOP))
        .where(col(c.MED_START) <= coalesce(c.MED_STOP, c.MED_START))
    )
    boundaries = courses.unpivot(
        [c.PATIENT_ID, "tally"], [c.MED_START, c.MED_STOP], "end", "day"
    ).dropna()
    delta = when(col("end") == c.MED_START, 1).otherwise(-1)
    return boundaries.select(
        c.PATIENT_ID,
        "tally",
        col("day").cast("timestamp_ntz").alias("moment"),
        delta.alias("change"),
    )


def _rank_visits_and_probes(
    probes: DataFrame, pool: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rank each patient's pool visits by start time and ID, and locate each probe's ``moment`` in that order.

    Returns the probes, with the ``rank`` of the last visit starting at or before ``moment``, and the ranked visits.
    """
    visit_starts = pool.select(
        *c.VISIT_KEY,
        col(c.START).alias("moment"),
        struct(c.START, c.ENCOUNTER_ID, c.AGE).alias("visit"),
    )
    events = union_by_name([visit_starts, probes]).withColumn(
        "is_probe", col("visit").isNull()
    )
    sort_columns = ["moment", "is_probe", c.ENCOUNTER_ID]
    ranked = stage(
        with_running_total(
            events, [c.PATIENT_ID], sort_columns, (~col("is_probe")).cast("int"), "rank"
        )
    )
    return (
        ranked.where("is_probe").select(*probes.columns, "rank"),
        ranked.where("NOT is_probe").select(c.PATIENT_ID, "rank", "visit"),
    )


def _join_ranked_visit(
    df: DataFrame, ranked_visits: DataFrame, output_column: str
) -> DataFrame:
    """Left join the visit with the same patient and rank as ``output_column``.

    The join is salted because a patient's probes with a null ``moment``, or between the same two visits, share a rank.
    """
    return lookup_join(
        df,
        ranked_visits.withColumnRenamed("visit", output_column),
        [c.PATIENT_ID, "rank"],
        "left",
    )
