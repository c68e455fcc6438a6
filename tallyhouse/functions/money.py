"""Exact arithmetic on monetary amounts. Decimals keep sums independent of partitioning."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, signum, try_divide, when

from tallyhouse.sources.schemas import AMOUNT

CENT = Decimal("0.01")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def amount(value: Column) -> Column:
    """Cast a value to the output type for monetary totals."""
    return value.cast(AMOUNT)


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def total_amount(value: Column | str) -> Column:
    """Compute a monetary ``total`` using integer cents, which is faster than a wide decimal sum."""
    return amount(total((_to_column(value) * 100).cast("long")) * CENT)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null if ``denominator`` is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return an unrounded percentage, or null if ``denominator`` is 0."""
    return safe_divide(_to_column(numerator) * 100, denominator)


def line_total(quantity: str, price: str, discount: str) -> Column:
    """Compute the line total after a fractional discount, rounding half cents away from zero."""
    return amount(F.round(col(quantity) * col(price) * (1 - col(discount)), 2))


def profit(revenue: str, units: str, unit_cost: Column | str) -> Column:
    """Return revenue minus the cost of the units, or null if any input is null."""
    return amount(col(revenue) - col(units) * _to_column(unit_cost))


def profit_margin(profit: str, revenue: str) -> Column:
    """Return profit as a percentage of revenue.

    Without revenue, the margin is 0 for zero profit and otherwise infinity with the profit's sign.
    """
    return (
        when(col(profit) == 0, 0.0)
        .when(col(revenue) != 0, percent(profit, revenue))
        .otherwise(signum(profit) * float("inf"))
    )
