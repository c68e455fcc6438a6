"""Helpers for building literal columns."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, split

_SEPARATOR = "\x1f"


def array_literal(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal from one or more values.

    ``lit`` makes one JVM call per element. This sends the values as a single string, which the
    optimizer constant-folds into the same array.
    """
    text = _SEPARATOR.join(map(str, values))
    return split(lit(text), _SEPARATOR).cast(f"array<{element_type}>")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. ``lit`` would interpret the value in the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")
