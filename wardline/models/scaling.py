"""Standardization of numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, when


@dataclass(frozen=True)
class ScalingStats:
    """The name, mean and standard deviation of each column. Constant columns have a standard deviation of 0."""

    moments: tuple[tuple[str, float, float], ...]

    SCHEMA = "feature string, mean double, deviation double"

    @classmethod
    def of(cls, df: DataFrame, col_names: Sequence[str]) -> ScalingStats:
        """Compute the statistics for the given columns in a single pass."""
        stddev_exprs = (
            when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(0.0)
            for name in col_names
        )
        means, stddevs = df.agg(
            array(*map(avg, col_names)), array(*stddev_exprs)
        ).first()
        return cls(tuple(zip(col_names, means, stddevs)))

    def columns(self, prefix: str = "") -> dict[str, Column]:
        """Return expressions that scale each column to zero mean and unit variance. Constant columns become 0."""
        return {
            prefix + name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in self.moments
        }
