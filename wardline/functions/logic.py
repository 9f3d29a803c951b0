"""Column helpers for flags, labels and keyword matching."""

import operator
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    inline,
    lit,
    lower,
    struct,
    when,
)


def column(name: str) -> Column:
    """Reference a column by its literal name. Plain ``col`` would parse ``CODE.x`` as struct field access."""
    return col("`" + name.replace("`", "``") + "`")


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return _tree_reduce(operator.or_, list(conditions) or [lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return _tree_reduce(operator.and_, list(conditions) or [lit(True)])


def all_not_null(*names: str) -> Column:
    """Check whether all of the named columns are non-null."""
    return all_of(col(name).isNotNull() for name in names)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def evaluate_once(*exprs: Column) -> Column:
    """Wrap aliased expressions in a generator so that each is evaluated once per row.

    Predicate pushdown through a plain projection duplicates the expressions the filter references, which is expensive
    when they parse text. Spark does not push such filters through a generator.
    """
    return inline(array(struct(*exprs)))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    # Removing a sentinel supports codegen, whereas `array_compact` would force all conditions to be interpreted.
    labels = array(
        *(
            when(condition, label).otherwise("\0")
            for label, condition in conditions.items()
        )
    )
    return array_remove(labels.cast("array<string>"), "\0")


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword, ignoring case. Keywords match literally, without wildcards."""
    lowered = lower(text)
    return any_of(lowered.contains(keyword.lower()) for keyword in keywords)


def _tree_reduce(
    combine: Callable[[Column, Column], Column], operands: list[Column]
) -> Column:
    """Reduce operands as a balanced tree. A chain of a few hundred overflows the stack in Spark's analyzer."""
    mid = len(operands) // 2
    return (
        combine(
            _tree_reduce(combine, operands[:mid]), _tree_reduce(combine, operands[mid:])
        )
        if mid
        else operands[0]
    )
