"""Date and timestamp arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    dayofmonth,
    expr,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    trunc,
    year,
)


def days_since(date_col: Column | str, as_of: date) -> Column:
    """Return the number of days from ``date_col`` to ``as_of``, negative for later dates."""
    return datediff(lit(as_of), date_col)


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour, avoiding the time zone conversion in ``date_trunc``."""
    extractors = (year, month, dayofmonth, hour)
    return make_timestamp_ntz(
        *(extract(timestamp_col) for extract in extractors), lit(0), lit(0)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two TIMESTAMP_NTZ values."""
    return (end - start).cast("decimal(18,6)")


def to_epoch_micros(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    seconds = seconds_between(expr("TIMESTAMP_NTZ '1970-01-01'"), col(timestamp_col))
    return (seconds * 1_000_000).cast("long")
