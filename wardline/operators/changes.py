"""Applying keyed updates to a table, and finding the differences between two versions of one.

Keys may hold nulls, and null equals null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from wardline.operators.joins import null_safe_join

# An update feed numbers its rows in order of issue, and marks removals.
UPDATE_ID = "update_id"
IS_DELETED = "is_deleted"


def latest_per_key(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """The row with the highest version of each key. An aggregate, so hot keys shrink before the shuffle."""
    others = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(max_by(struct(*others), version).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*rows.columns)


def apply_changes(
    table: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The table after changes, one per key: each replaces all rows of its key, or removes them if ``IS_DELETED``."""
    untouched = null_safe_join(table, changes.select(*keys), keys, "left_anti")
    return untouched.unionByName(changes.where(~col(IS_DELETED)).select(*table.columns))


def compare(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys whose row differs between two tables, with its other columns as the structs ``old`` and ``new``.

    A side that lacks the key has a null struct. Both tables have one row per key, and here no key is null.
    """
    values = struct(*(name for name in new.columns if name not in keys))
    both = old.select(*keys, values.alias("old")).join(
        new.select(*keys, values.alias("new")), list(keys), "full"
    )
    return both.where(~col("old").eqNullSafe(col("new")))


def changes_between(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The inserts, updates and removals (``IS_DELETED``) that turn ``old`` into ``new``."""
    changes = compare(old, new, keys).select(
        *keys, "new.*", col("new").isNull().alias(IS_DELETED)
    )
    return changes.select(*new.columns, IS_DELETED)
