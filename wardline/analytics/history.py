"""Lookback and follow-up features for cohort visits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from wardline import columns as c
from wardline.functions.dates import start_of_day, coalesce_to_max_date, add_days
from wardline.functions.logic import any_of, flag, contains_any, all_not_null
from wardline.operators.graph import resolve_link_targets
from wardline.operators.intervals import (
    EDGE,
    STEP,
    explode_interval_boundaries,
    merge_intervals,
    filter_to_probe_range,
)
from wardline.operators.joins import union_by_name
from wardline.operators.timeline import Measure, Span, Timeline
from wardline.plans.cohort import VISIT_COLUMNS, CohortStages
from wardline.sources.dataset import Dataset, Source
from wardline.sources.scratch import stage
from wardline.study import FOLLOW_UP_CLASSES, OVERDOSE_STUDY, Study

DAYS_PER_YEAR = 365


def patient_overdose_history(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Summarize each cohort patient: visit count, peak count in any 365-day window, days from first visit to death."""
    visits = CohortStages(Dataset.open(spark, source), study).visits
    start = col(c.START)
    timeline = Timeline(
        visits, [c.PATIENT_ID], start, {"so_far": Measure(F.sum, lit(1), Span.BEFORE)}
    )
    # The peak window can always be shifted to start at a visit, so only those windows need to be counted.
    running_counts = timeline.attach(
        visits, start, a_year_later=add_days(start, DAYS_PER_YEAR)
    )
    days_to_death = datediff(F.max(c.DEATHDATE), to_date(F.min(start)))
    return running_counts.groupBy(c.PATIENT_ID).agg(
        count("*").alias("visits"),
        F.min(start).alias("first_start"),
        F.max(start).alias("last_start"),
        F.max(col("so_far_a_year_later") - zeroifnull("so_far")).alias(
            "peak_visits_365"
        ),
        days_to_death.cast("bigint").alias("days_to_death"),
        flag(days_to_death.between(0, DAYS_PER_YEAR)).alias("died_within_365_ind"),
    )


def cohort_lookback_features(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Compute encounter, overdose, procedure and allergy lookback features per cohort visit, using no future data."""
    dataset = Dataset.open(spark, source)
    visits = CohortStages(dataset, study).visits.select(*c.VISIT_KEY, c.START)
    features = add_prior_encounter_features(visits, dataset, study)
    features = _build_procedure_allergy_timeline(visits, dataset).attach(
        features, to_date(c.START), probes=visits
    )
    return features.fillna(0, ["procedures_365", "active_allergies"]).drop(c.START)


def post_discharge_care(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY, days: int = 30
) -> DataFrame:
    """Find the first follow-up visit and flag new recovery medications and opioids within ``days`` of discharge."""
    dataset = Dataset.open(spark, source)
    start = col(c.START)
    stop = col(c.STOP)
    med_start = col(c.MED_START)
    discharges = (
        CohortStages(dataset, study).visits.where(stop >= start).select(*VISIT_COLUMNS)
    )
    window_end = add_days(stop, days)
    first_day = to_date(stop)
    last_day = to_date(window_end)

    visits = dataset.encounters(c.PATIENT_ID, c.START, classes=FOLLOW_UP_CLASSES)
    visits = filter_to_probe_range(
        visits, (start, start), discharges, (stop, window_end), [c.PATIENT_ID]
    )
    follow_ups = Timeline(
        visits, [c.PATIENT_ID], start, {"next_visit": Measure(F.min, start, Span.AFTER)}
    )

    class_conditions = {
        name: contains_any(col(c.MED_DESCRIPTION), dataset.concepts.get(concept, ()))
        for name, concept in {
            "recovery_aid_ind": "recovery_aid",
            "new_opioid_ind": "opioid",
        }.items()
    }
    drugs = dataset.medications(c.PATIENT_ID, c.MED_DESCRIPTION, c.MED_START).where(
        any_of(class_conditions.values())
    )
    drugs = drugs.withColumns(class_conditions).drop(c.MED_DESCRIPTION)
    drugs = filter_to_probe_range(
        drugs, (med_start, med_start), discharges, (first_day, last_day), [c.PATIENT_ID]
    )
    next_starts = {
        name: Measure(F.min, when(col(name), med_start), Span.FROM)
        for name in class_conditions
    }
    prescriptions = Timeline(drugs, [c.PATIENT_ID], med_start, next_starts)

    return prescriptions.attach(
        follow_ups.attach(discharges, stop), first_day, probes=discharges
    ).select(
        *c.VISIT_KEY,
        when(col("next_visit") <= window_end, col("next_visit")).alias(
            "first_followup_timestamp"
        ),
        *(flag(col(name) <= last_day).alias(name) for name in class_conditions),
    )


def readmission_chains(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Traverse each cohort visit's chain of first readmissions and return its hop count and final encounter."""
    stages = CohortStages(Dataset.open(spark, source), study)
    start = col(c.START)
    stop = col(c.STOP)
    visit = struct(c.START, c.ENCOUNTER_ID)
    timeline = Timeline(
        stages.pool,
        [c.PATIENT_ID],
        start,
        {"target": Measure(F.min, visit, Span.AFTER)},
    )
    # Only visits with stop >= start get an outgoing link, so links always point forward in time and cannot cycle.
    links = timeline.attach(stages.pool.where(stop >= start), stop)
    links = links.where(col("target")[c.START] <= add_days(stop, study.long_days))
    chain_ends = resolve_link_targets(links.select(visit.alias("node"), "target"))
    last_visit = coalesce("target", "node")
    return (
        stages.visits.withColumn("node", visit)
        .join(chain_ends, "node", "left")
        .select(
            *c.VISIT_KEY,
            zeroifnull("hops").alias("hops"),
            last_visit[c.ENCOUNTER_ID].alias("last_encounter_id"),
            last_visit[c.START].alias("last_start"),
        )
    )


def add_prior_encounter_features(
    visits: DataFrame, dataset: Dataset, study: Study
) -> DataFrame:
    """Add trailing 365-day encounter and emergency counts, total prior overdoses, and days since the last overdose."""
    start = col(c.START)
    encounters = dataset.encounters(
        *c.VISIT_KEY, c.START, c.ENCOUNTER_CLASS, c.REASON
    ).select(
        *c.VISIT_KEY,
        c.START,
        flag(col(c.ENCOUNTER_CLASS) == "emergency").alias("emergency"),
        flag(col(c.REASON) == study.reason).alias("overdose"),
    )
    is_overdose = col("overdose") == 1
    valid_until = when(is_overdose, start_of_day(date.max)).otherwise(
        add_days(start, DAYS_PER_YEAR)
    )
    prior_encounters = stage(
        filter_to_probe_range(
            encounters, (start, valid_until), visits, (start, start), [c.PATIENT_ID]
        ).distinct()
    )
    measures = {
        "encounters": Measure(F.sum, lit(1), Span.BEFORE),
        "emergencies": Measure(F.sum, col("emergency"), Span.BEFORE),
        "overdoses": Measure(F.sum, col("overdose"), Span.BEFORE),
        "last_overdose": Measure(F.max, when(is_overdose, to_date(start)), Span.BEFORE),
    }
    timeline = Timeline(prior_encounters, [c.PATIENT_ID], start, measures)
    return timeline.attach(
        visits, start, a_year_ago=add_days(start, -DAYS_PER_YEAR)
    ).select(
        *visits.columns,
        (zeroifnull("encounters") - zeroifnull("encounters_a_year_ago")).alias(
            "encounters_365"
        ),
        (zeroifnull("emergencies") - zeroifnull("emergencies_a_year_ago")).alias(
            "emergency_365"
        ),
        zeroifnull("overdoses").alias("prior_overdoses"),
        datediff(to_date(start), "last_overdose")
        .cast("bigint")
        .alias("days_since_overdose"),
    )


def _build_procedure_allergy_timeline(visits: DataFrame, dataset: Dataset) -> Timeline:
    """Build a timeline that counts active procedure and allergy date intervals (``first`` to ``last``, inclusive)."""
    day = to_date(c.START)
    bounds = (col("first"), col("last"))

    def filter_to_visit_range(df: DataFrame) -> DataFrame:
        valid_df = df.where(all_not_null("code") & (col("first") <= col("last")))
        return filter_to_probe_range(
            valid_df.select(c.PATIENT_ID, "code", "first", "last"),
            bounds,
            visits,
            (day, day),
            [c.PATIENT_ID],
        )

    procedures = dataset.procedures(c.PATIENT_ID, "code", "procedure_date").withColumns(
        {
            "first": date_add("procedure_date", 1),
            "last": date_add("procedure_date", DAYS_PER_YEAR),
        }
    )
    allergies = dataset.allergies(
        c.PATIENT_ID, "code", "start_date", "stop_date"
    ).withColumns(
        {
            "first": date_add("start_date", 1),
            "last": coalesce_to_max_date(col("stop_date")),
        }
    )
    intervals = {
        "procedures_365": filter_to_visit_range(procedures).distinct(),
        # Merge overlapping intervals for the same allergy so that each code is counted once.
        "active_allergies": merge_intervals(
            filter_to_visit_range(allergies),
            [c.PATIENT_ID, "code"],
            "first",
            "last",
            1,
            {},
        ),
    }
    combined_df = union_by_name(
        df.withColumn("kind", lit(name)) for name, df in intervals.items()
    )
    measures = {
        name: Measure(F.sum, when(col("kind") == name, col(STEP)), Span.BEFORE)
        for name in intervals
    }
    return Timeline(
        explode_interval_boundaries(combined_df, date_sub("first", 1), col("last")),
        [c.PATIENT_ID],
        col(EDGE),
        measures,
    )
