"""Per-patient event timelines from all five sources, partitioned and sorted so a chart review scans minimal data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    datediff,
    lit,
    pmod,
    to_date,
    when,
    xxhash64,
)

from wardline import columns as c
from wardline.functions.logic import all_not_null
from wardline.operators.joins import union_by_name
from wardline.operators.ordering import with_running_total
from wardline.plans.cohort import CohortStages
from wardline.sources.dataset import Dataset, Source
from wardline.sources.dictionary import (
    ALLERGIES,
    ENCOUNTERS,
    MEDICATIONS,
    PATIENTS,
    PROCEDURES,
)
from wardline.sources.outputs import resolve_output_folder, save
from wardline.sources.typed import parse_raw_table
from wardline.study import OVERDOSE_STUDY, Study

_EVENT_DETAIL_TYPES = {
    "event_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    c.ENCOUNTER_ID: "string",
    "code": "string",
    "description": "string",
}

# Event type -> source table and detail columns. Entry order defines the sort order of events within a day.
EVENT_TYPES = {
    "birth": (PATIENTS, (c.BIRTHDATE, None, None, None, None)),
    "encounter": (ENCOUNTERS, (c.START, c.STOP, c.ENCOUNTER_ID, "code", "description")),
    "procedure": (
        PROCEDURES,
        ("procedure_date", None, c.ENCOUNTER_ID, "code", "description"),
    ),
    "medication": (
        MEDICATIONS,
        ("start_date", "stop_date", c.ENCOUNTER_ID, "code", "description"),
    ),
    "allergy": (
        ALLERGIES,
        ("start_date", "stop_date", c.ENCOUNTER_ID, "code", "description"),
    ),
    "death": (PATIENTS, (c.DEATHDATE, None, None, None, None)),
}

# Patients are hashed into this many partition directories. Within each, files and pages are sorted by patient.
NUM_PATIENT_BUCKETS = 64

_TIMELINE_COLUMN_TYPES = {
    c.PATIENT_ID: "string",
    "event_no": "bigint",
    "event_type": "string",
    **_EVENT_DETAIL_TYPES,
    "days_from_index": "bigint",
}


def patient_timeline_store(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    study: Study = OVERDOSE_STUDY,
) -> DataFrame:
    """Write and return each patient's deduplicated events, with sequence numbers and days from their first index visit.

    Events are ordered by day, type, time, encounter, code, description and end time. Overwrites ``patient_timeline``.
    Events with a null patient ID or time go to ``timeline_quarantine`` with their source and the rejection reason.
    """
    dataset = Dataset.open(spark, source)
    folder = resolve_output_folder(spark, output)
    events = union_by_name(
        _extract_events(dataset, event_type) for event_type in EVENT_TYPES
    )
    is_valid = all_not_null(c.PATIENT_ID, "event_time")
    reason = when(col(c.PATIENT_ID).isNull(), "no_patient").otherwise("no_time")
    save(
        events.where(~is_valid).distinct().withColumn("reason", reason),
        folder,
        "timeline_quarantine",
    )

    valid_events = events.where(is_valid).drop("source").distinct()
    visits = CohortStages(dataset, study).visits
    index_dates = visits.groupBy(c.PATIENT_ID).agg(
        to_date(F.min(c.START)).alias("index_day")
    )
    days_from_index = datediff(to_date("event_time"), "index_day").cast("bigint")
    numbered_events = _with_event_numbers(valid_events, index_dates).withColumn(
        "days_from_index", days_from_index
    )
    sorted_events = numbered_events.select(
        *_TIMELINE_COLUMN_TYPES, "shelf"
    ).sortWithinPartitions("shelf", c.PATIENT_ID, "event_no")
    return save(sorted_events, folder, "patient_timeline", partition_by="shelf").drop(
        "shelf"
    )


def read_patient_timeline(
    spark: SparkSession, folder: str, patient_id: str
) -> DataFrame:
    """Read one patient's events in order from the output folder of ``patient_timeline_store``."""
    schema = (
        "".join(
            f"{name} {data_type}, "
            for name, data_type in _TIMELINE_COLUMN_TYPES.items()
        )
        + "shelf int"
    )
    timeline = spark.read.schema(schema).parquet(f"{folder}/patient_timeline")
    patient_events = timeline.where(
        (col("shelf") == _patient_bucket(lit(patient_id)))
        & (col(c.PATIENT_ID) == patient_id)
    )
    return patient_events.drop("shelf").orderBy("event_no")


def _extract_events(dataset: Dataset, event_type: str) -> DataFrame:
    table, columns = EVENT_TYPES[event_type]
    detail_columns = (
        (col(column) if column else lit(None)).cast(data_type).alias(name)
        for column, (name, data_type) in zip(columns, _EVENT_DETAIL_TYPES.items())
    )
    parsed_df = parse_raw_table(
        dataset.table(table), table, [c.PATIENT_ID, *filter(None, columns)]
    )
    events = parsed_df.select(
        c.PATIENT_ID,
        lit(table).alias("source"),
        lit(event_type).alias("event_type"),
        *detail_columns,
    )
    # A null death date means the patient is alive. For any other event type, a null time is a data quality error.
    return events.where(all_not_null("event_time")) if event_type == "death" else events


def _with_event_numbers(events: DataFrame, patient_lookup: DataFrame) -> DataFrame:
    """Add the hash bucket ``shelf``, ``event_no`` and the lookup columns, range-partitioning by bucket and patient."""
    type_rank = array_position(lit(list(EVENT_TYPES)), col("event_type"))
    tiebreakers = map(
        asc_nulls_last, (c.ENCOUNTER_ID, "code", "description", "end_time")
    )
    order_by = [to_date("event_time"), type_rank, "event_time", *tiebreakers]
    bucketed_events, bucketed_lookup = (
        df.withColumn("shelf", _patient_bucket(col(c.PATIENT_ID)))
        for df in (events, patient_lookup)
    )
    return with_running_total(
        bucketed_events,
        ["shelf", c.PATIENT_ID],
        order_by,
        lit(1),
        "event_no",
        bucketed_lookup,
    )


def _patient_bucket(patient_id: Column) -> Column:
    return pmod(xxhash64(patient_id), lit(NUM_PATIENT_BUCKETS)).cast("int")
