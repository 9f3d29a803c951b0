"""Demographic groups used to stratify reports and models."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from wardline.functions.logic import flag


def age_band(age: Column) -> Column:
    """Bucket an age into one of the overdose study's two age bands."""
    return when(age <= 25, "18-25").otherwise("26-35")


def gender_group(gender: Column) -> Column:
    """Normalize gender to ``F``, ``M`` or ``unknown``. Source values may be upper or lower case."""
    return (
        when(gender.isin("F", "f"), "F")
        .when(gender.isin("M", "m"), "M")
        .otherwise("unknown")
    )


def male_flag(gender: Column) -> Column:
    """Return 1 for male and 0 for female or unknown gender."""
    return flag(gender_group(gender) == "M")
