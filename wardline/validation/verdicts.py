"""Shared helpers for reporting check statuses and rule violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, when

from wardline.functions.logic import any_of, matching_labels

PASS, FAIL = "PASS", "FAIL"


def status_column(failed: Column) -> Column:
    """Build a ``status`` column that is ``FAIL`` where ``failed`` is true and ``PASS`` otherwise."""
    return when(failed, FAIL).otherwise(PASS).alias("status")


def find_rule_violations(
    df: DataFrame,
    rules: Mapping[str, Column],
    keep_columns: Sequence[str],
    output_column: str = "violation_code",
) -> DataFrame:
    """Return one row per input row and violated rule, in a single scan. A true condition indicates a violation."""
    return df.where(any_of(rules.values())).select(
        *keep_columns, explode(matching_labels(rules)).alias(output_column)
    )
