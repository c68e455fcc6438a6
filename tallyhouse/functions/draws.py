"""Deterministic random values that depend on the row, not on the task that computes it."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    datediff,
    get,
    lit,
    lpad,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyhouse.functions.literals import array_literal


@dataclass(frozen=True)
class DeterministicRandom:
    """Random value generator that hashes a seed, a table name, a tag and the ``key`` column.

    Different tags give independent values. Unlike ``rand``, the values are stable across
    repartitioning and task retries.
    """

    seed: int
    table: str
    key: str

    def bits(self, tag: str) -> Column:
        """Return a uniformly distributed 64-bit integer."""
        return xxhash64(lit(f"{self.seed}/{self.table}/{tag}"), self.key)

    def below(self, tag: str, bound: Column | int) -> Column:
        """Return a random integer from 0 to ``bound`` - 1."""
        return pmod(self.bits(tag), lit(bound))

    def integer(self, tag: str, low: int, high: int) -> Column:
        """Return a random integer from ``low`` to ``high``, inclusive."""
        return self.below(tag, high - low + 1) + low

    def uniform(self, tag: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Return a uniformly distributed double in ``[low, high)``."""
        return shiftrightunsigned(self.bits(tag), 11) * ((high - low) / 2**53) + low

    def chance(self, tag: str, probability: float) -> Column:
        return self.uniform(tag) < probability

    def choice(self, tag: str, values: Sequence[str]) -> Column:
        """Sample one of ``values`` uniformly."""
        return get(array_literal(values), self.below(tag, len(values)).cast("int"))

    def weighted(
        self, tag: str, values: Sequence[str], weights: Sequence[float]
    ) -> Column:
        """Sample one of ``values`` with probability proportional to ``weights``."""
        sample = self.uniform(tag, high=sum(weights))
        thresholds = list(zip(values, accumulate(weights), strict=True))
        cases = [
            when(sample < threshold, value) for value, threshold in thresholds[:-1]
        ]
        return coalesce(*cases, lit(values[-1]))

    def digits(self, tag: str, length: int) -> Column:
        """Return a random string of ``length`` digits, which may have leading zeros."""
        return lpad(self.below(tag, 10**length).cast("string"), length, "0")

    def day(self, tag: str, start: Column, end: date) -> Column:
        """Return a random date from ``start`` to ``end``, inclusive."""
        num_days = datediff(lit(end), start) + 1
        return date_add(start, self.below(tag, num_days).cast("int"))
