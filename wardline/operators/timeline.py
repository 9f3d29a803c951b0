"""As-of aggregates: for each probe row, a sum, minimum or maximum over its key's events before or after a given time.

Examples include "the next visit after discharge", "medications active that day" and "visits in the past year".
Joining probes to events on the key is quadratic, which is infeasible for a placeholder patient with a third of all
rows, and a window partitioned by key sends that patient to one task. This approach is linear, with bounded groups:

1. Aggregate events and probe times into one row per key and time, with map-side partial aggregation.
2. Compute running aggregates over those rows. Dates use one window per key, bounded by the number of distinct dates.
   Timestamps use one window per key and day, bounded by the distinct times in a day and seeded with the running
   aggregate of the other days.
3. Join the results back on key *and* time, which distributes a hot key across all its time values.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    desc_nulls_first,
    explode,
    lit,
    to_date,
)
from pyspark.sql.types import DateType

from wardline.functions.logic import all_not_null
from wardline.operators.joins import null_skew_left_join, union_by_name
from wardline.sources.scratch import stage

_MOMENT = "_moment"
_DAY = "_day"
_PROBED = "_probed"


class Span(Enum):
    """Which events a measure includes, relative to the probe time."""

    BEFORE = "<"
    UP_TO = "<="
    AT = "="
    FROM = ">="
    AFTER = ">"


@dataclass(frozen=True)
class Measure:
    """An aggregate of ``value`` over the events in ``span``, or null if there are none.

    ``combine`` is the aggregate function: ``F.sum``, ``F.min`` or ``F.max``.
    """

    combine: Callable[[str], Column]
    value: Column
    span: Span


@dataclass(frozen=True)
class Timeline:
    """Time-ordered events per key, and the named measures to compute over them.

    ``moment`` is the event time, as a date or timestamp. Events with a null key or time are ignored.
    """

    events: DataFrame
    keys: Sequence[str]
    moment: Column
    measures: Mapping[str, Measure]

    def attach(
        self,
        df: DataFrame,
        as_of: Column,
        probes: DataFrame | None = None,
        **extra_as_of: Column,
    ) -> DataFrame:
        """Add the measure columns to every row. They are null if the row's key or as-of time is null.

        Args:
            df: A DataFrame containing the key columns.
            as_of: The as-of time for each row. Its measures are added without a suffix.
            probes: The DataFrame to read as-of times from, defaulting to ``df``. To avoid computing an expensive
                ``df`` twice, pass the same rows before the expensive columns were added.
            extra_as_of: Additional as-of times. With ``later=...``, ``visits`` is also added as ``visits_later``.
        """
        times_by_suffix = {
            "": as_of,
            **{f"_{name}": probe_time for name, probe_time in extra_as_of.items()},
        }
        measures_df = self._read(
            df if probes is None else probes, list(times_by_suffix.values())
        )
        if extra_as_of:
            measures_df = stage(measures_df)
        for suffix, probe_time in times_by_suffix.items():
            output_names = {name: name + suffix for name in self.measures}
            keyed_df = df.withColumn(_MOMENT, probe_time)
            joined_df = null_skew_left_join(
                keyed_df,
                measures_df.withColumnsRenamed(output_names),
                [*self.keys, _MOMENT],
            )
            df = joined_df.select(*df.columns, *output_names.values())
        return df

    def _read(self, probes: DataFrame, probe_times: Sequence[Column]) -> DataFrame:
        """Compute the measures, returning one row per key and probe time."""
        value_exprs = [
            measure.value.alias(name) for name, measure in self.measures.items()
        ]
        events_df = self.events.select(
            *self.keys, self.moment.alias(_MOMENT), *value_exprs
        )
        probe_times_df = probes.select(
            *self.keys,
            explode(array(*probe_times)).alias(_MOMENT),
            lit(True).alias(_PROBED),
        )
        points_df = self._combine(
            union_by_name([events_df, probe_times_df]).where(
                all_not_null(*self.keys, _MOMENT)
            ),
            _MOMENT,
        )
        if isinstance(points_df.schema[_MOMENT].dataType, DateType):
            partition_cols = self.keys
        else:
            partition_cols = [*self.keys, _DAY]
            points_df = points_df.withColumn(_DAY, to_date(_MOMENT))
            points_df = union_by_name([points_df, self._seeds(points_df)])
        running_df = points_df.withColumns(
            {
                name: _running_aggregate(name, m, partition_cols, _MOMENT)
                for name, m in self.measures.items()
            }
        )
        return running_df.where(_PROBED).select(*self.keys, _MOMENT, *self.measures)

    def _combine(self, df: DataFrame, time_col: str) -> DataFrame:
        agg_exprs = [
            measure.combine(name).alias(name) for name, measure in self.measures.items()
        ]
        return df.groupBy(*self.keys, time_col).agg(
            F.max(_PROBED).alias(_PROBED), *agg_exprs
        )

    def _seeds(self, points_df: DataFrame) -> DataFrame:
        """Aggregate earlier or later days into a seed row per probed day. Seeds have a null time, so they sort first."""
        seed_exprs = {
            name: _running_aggregate(name, measure, self.keys, _DAY, exclusive=True)
            for name, measure in self.measures.items()
            if measure.span is not Span.AT
        }
        return (
            self._combine(points_df, _DAY)
            .withColumns(seed_exprs)
            .where(_PROBED)
            .select(*self.keys, _DAY, *seed_exprs)
        )


def _running_aggregate(
    name: str,
    measure: Measure,
    partition_cols: Sequence[str],
    order_by: str,
    exclusive: bool = False,
) -> Column:
    if measure.span is Span.AT:
        return col(name)
    # Look ahead with an expanding frame in descending order, because an unbounded following frame would be O(n^2).
    sort_fn = (
        desc_nulls_first if measure.span in (Span.FROM, Span.AFTER) else asc_nulls_first
    )
    frame_end = -1 if exclusive or measure.span in (Span.BEFORE, Span.AFTER) else 0
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(sort_fn(order_by))
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return measure.combine(name).over(window)
