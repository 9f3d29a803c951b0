"""Features for the medications active at the start of a visit.

A medication is active on a day if it started before that day and did not stop before it. So one that starts on the
day of the visit is not active, and one that stops on it is. The join key is the patient ID alone, because a
prescription can remain active at visits after the encounter that issued it.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, lit, to_date, when

from wardline import columns as c
from wardline.functions.dates import start_of_day, coalesce_to_max_date
from wardline.functions.logic import flag, contains_any
from wardline.operators.intervals import (
    EDGE,
    STEP,
    explode_interval_boundaries,
    join_covering_intervals,
    filter_to_probe_range,
)
from wardline.operators.timeline import Measure, Span, Timeline
from wardline.study import Study

# Prescription columns required to compute the features.
PRESCRIPTION_COLUMNS = (
    c.PATIENT_ID,
    c.MED_CODE,
    c.MED_DESCRIPTION,
    c.MED_START,
    c.MED_STOP,
)


def is_exposure(study: Study) -> Column:
    """Return whether a prescription is for a study drug. Matches on description, as one code can cover several drugs."""
    return contains_any(col(c.MED_DESCRIPTION), study.keywords)


def last_active_day() -> Column:
    """Return a prescription's stop date, or the maximum date if it is open-ended."""
    return coalesce_to_max_date(col(c.MED_STOP))


def medication_day(study: Study) -> Column:
    """Return the day on which a medication must be active to count for a visit."""
    day = to_date(c.START)
    if not study.medications_by_timestamp:
        return day
    # A timestamp past midnight is later than any start or stop on that date, so it compares the same as the next day.
    return when(col(c.START) > start_of_day(day), date_add(day, 1)).otherwise(day)


def with_medication_load(
    visits: DataFrame,
    medications: DataFrame,
    day: Column,
    exposures: Mapping[str, Column],
) -> DataFrame:
    """Add the number of medications active on each visit's ``day``, and a 0/1 column for each named exposure.

    A medication is keyed by code and start date, and is active while any of its rows is. Rows with a null code are not
    counted but can match an exposure. ``exposures`` are predicates on a prescription. Duplicate rows have no effect.
    """
    exposure_end_dates = [
        F.max(when(condition, last_active_day())).alias(name)
        for name, condition in exposures.items()
    ]
    courses = medications.groupBy(c.PATIENT_ID, c.MED_CODE, c.MED_START).agg(
        F.max(last_active_day()).alias("last_day"), *exposure_end_dates
    )
    measures = {
        c.MED_COUNT: Measure(
            F.sum, when(col(c.MED_CODE).isNotNull(), col(STEP)), Span.BEFORE
        ),
        **{name: Measure(F.max, col(name), Span.BEFORE) for name in exposures},
    }
    timeline = Timeline(
        explode_interval_boundaries(courses, col(c.MED_START), col("last_day")),
        [c.PATIENT_ID],
        col(EDGE),
        measures,
    )
    return timeline.attach(visits, day).withColumns(
        {
            c.MED_COUNT: coalesce(c.MED_COUNT, lit(0)),
            **{name: flag(col(name) >= day) for name in exposures},
        }
    )


def filter_medications_to_visit_range(
    visits: DataFrame,
    medications: DataFrame,
    day: Column,
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """Keep the prescriptions that overlap the date range from the patient's first visit to their last."""
    return filter_to_probe_range(
        medications,
        (col(c.MED_START), last_active_day()),
        visits,
        (day, day),
        [c.PATIENT_ID],
        key_rows,
    )


def join_active_medications(
    visits: DataFrame, medications: DataFrame, day: Column
) -> DataFrame:
    """Join each visit to the prescriptions active on its ``day``, returning one row per pair.

    Use this only when the individual rows are needed. ``with_medication_load`` is cheaper for counts and flags.
    """
    return join_covering_intervals(
        visits, day, medications, col(c.MED_START), last_active_day(), [c.PATIENT_ID]
    )
