"""Readmissions: visits by the same patient that start within a window after a visit's stop time.

The window excludes the stop time and includes its upper bound. A visit that overlaps the stay is therefore not a
readmission, and a visit with a null stop time has no readmissions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from wardline import columns as c
from wardline.functions.dates import add_days
from wardline.functions.logic import flag
from wardline.operators.timeline import Measure, Span, Timeline
from wardline.study import Study


def with_readmissions(
    visits: DataFrame, pool: DataFrame, study: Study, probes: DataFrame | None = None
) -> DataFrame:
    """Add the start time of each visit's first readmission in the pool, and the long- and short-window flags."""
    enriched_visits = with_first_readmission(
        visits, pool, study.long_days, study.exclude_self, probes=probes
    )
    return enriched_visits.withColumns(
        readmission_flags(col(c.READMITTED_AT), study.short_days, study.short_anchor)
    )


def with_first_readmission(
    visits: DataFrame,
    pool: DataFrame,
    window_days: int | Column,
    exclude_self: bool | Column = False,
    keys: Sequence[str] = (c.PATIENT_ID,),
    probes: DataFrame | None = None,
) -> DataFrame:
    """Add the earliest start time among pool visits with the same ``keys`` within ``window_days`` after each visit's stop.

    With ``exclude_self``, the visits must be a subset of the pool. For ``probes``, see ``Timeline.attach``.
    """
    start = col(c.START)
    stop = col(c.STOP)
    next_start = col("following")
    measures = {"following": Measure(F.min, start, Span.AFTER)}
    if exclude_self is False:
        enriched_visits = Timeline(pool, keys, start, measures).attach(
            visits, stop, probes
        )
    else:
        measures["starting"] = Measure(F.sum, lit(1), Span.AT)
        enriched_visits = Timeline(pool, keys, start, measures).attach(
            visits, stop, probes, at_start=start
        )
        is_self_match = (next_start == start) & (col("starting_at_start") == 1)
        next_start = when(
            lit(exclude_self) & is_self_match, col("following_at_start")
        ).otherwise(next_start)
    return enriched_visits.select(
        *visits.columns,
        when(next_start <= add_days(stop, window_days), next_start).alias(
            c.READMITTED_AT
        ),
    )


def readmission_flags(
    readmitted_at: Column, short_days: int | Column, short_anchor: str | Column
) -> dict[str, Column]:
    """Return the long- and short-window flags, given the start time of the first readmission."""
    anchor = when(lit(short_anchor == "stop"), col(c.STOP)).otherwise(col(c.START))
    return {
        c.READMIT_90: flag(readmitted_at.isNotNull()),
        c.READMIT_30: flag(readmitted_at <= add_days(anchor, short_days)),
    }


def with_readmission_candidates(
    visits: DataFrame, pool: DataFrame, window_days: int
) -> DataFrame:
    """Summarize the pool visits in each visit's readmission window without materializing every pair.

    Adds ``candidate_count``, and the start time, ID and age of the first and last candidates as the structs ``first``
    and ``last`` (null if there are none). Candidates are ordered by start time, then encounter ID.
    """
    candidate = struct(c.START, c.ENCOUNTER_ID, c.AGE)
    measures = {
        "so_far": Measure(F.sum, lit(1), Span.UP_TO),
        "next": Measure(F.min, candidate, Span.AFTER),
        "latest": Measure(F.max, candidate, Span.UP_TO),
    }
    timeline = Timeline(pool, [c.PATIENT_ID], col(c.START), measures)
    candidate_count = zeroifnull("so_far_at_close") - zeroifnull("so_far")
    return timeline.attach(
        visits, col(c.STOP), at_close=add_days(col(c.STOP), window_days)
    ).select(
        *visits.columns,
        candidate_count.alias("candidate_count"),
        when(candidate_count > 0, col("next")).alias("first"),
        when(candidate_count > 0, col("latest_at_close")).alias("last"),
    )


def describe_first_readmission(visits: DataFrame) -> DataFrame:
    """Return one report row per visit with a readmission, from the output of ``with_readmission_candidates``."""
    return visits.where(col("candidate_count") > 0).select(
        c.PATIENT_ID,
        col(c.ENCOUNTER_ID).alias("first_encounter_id"),
        col(c.START).alias("first_encounter_timestamp"),
        col("first")[c.ENCOUNTER_ID].alias("first_readmission_id"),
        col("first")[c.START].alias(c.READMITTED_AT),
        col(c.AGE).alias("first_encounter_age"),
        col("first")[c.AGE].alias("first_readmission_age"),
        col("last")[c.AGE].alias("last_readmission_age"),
        "candidate_count",
    )
