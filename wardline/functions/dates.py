"""Date arithmetic for ``date`` and ``timestamp_ntz`` columns."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_add,
    dayofmonth,
    floor,
    lit,
    make_dt_interval,
    month,
    to_date,
    trunc,
    unix_date,
    year,
)


def add_days(timestamp: Column, days: int | Column) -> Column:
    """Add whole 24-hour days to a timestamp. Unlike ``date_add``, this preserves the time of day."""
    return timestamp + make_dt_interval(lit(days))


def start_of_day(day: date | Column) -> Column:
    """Return the timestamp at 00:00 on the given day."""
    return lit(day).cast("timestamp_ntz")


def coalesce_to_max_date(stop_date: Column) -> Column:
    """Replace a null (open-ended) stop date with ``date.max`` so that it can be compared."""
    return coalesce(stop_date, lit(date.max))


def date_bucket(timestamp: Column, bucket_days: int) -> Column:
    """Return the index of the ``bucket_days``-day bucket that contains a date or timestamp."""
    return floor(unix_date(to_date(timestamp)) / bucket_days)


def age_in_years(birthdate: Column, as_of: Column) -> Column:
    """Compute age in completed years. A 29 February birthday falls on 1 March in non-leap years."""
    before_birthday = month(as_of) * 100 + dayofmonth(as_of) < month(
        birthdate
    ) * 100 + dayofmonth(birthdate)
    return (year(as_of) - year(birthdate) - before_birthday.cast("int")).cast("bigint")


def date_at_age(birthdate: Column, age: int) -> Column:
    """Return the first date on which ``age_in_years`` equals ``age``."""
    return date_add(
        add_months(trunc(birthdate, "month"), 12 * age), dayofmonth(birthdate) - 1
    )
