"""Multiplicative daily demand forecast per category: level * weekday factor * seasonal drift."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, greatest, lit, sequence, when

from tallyhouse.functions.dates import days_since
from tallyhouse.functions.literals import array_literal
from tallyhouse.functions.money import total
from tallyhouse.measures.orders import enrich_order_lines
from tallyhouse.sources.scratch import materialise

# Both windows span whole weeks so that weekdays are weighted equally.
LEVEL_DAYS = 28
YEAR_DAYS = 364
# Prior weight, in units, that shrinks weekday factors towards 1 to stabilise sparse histories.
PRIOR_UNITS = 200
# One year gives a noisy seasonal estimate, so the drift is clipped and halved on the log scale.
DRIFT_WEIGHT = 0.5
DRIFT_LIMITS = (0.5, 2.0)


def forecast_demand(
    items: DataFrame, orders: DataFrame, products: DataFrame, cutoff: date, days: int
) -> DataFrame:
    """Return forecast and actual units per category for each of the ``days`` after the cutoff."""
    categories = products.select("product_id", "category").dropna()
    daily = materialise(
        enrich_order_lines(items, orders.filter("order_date IS NOT NULL"), categories)
        .groupBy("category", col("order_date").alias("forecast_date"))
        .agg(total("quantity").alias("actual_units")),
        "daily-units",
    )
    history = daily.withColumn("age", days_since("forecast_date", cutoff)).filter(
        "age >= 0"
    )
    level = greatest(_mean_units(0, LEVEL_DAYS), lit(0.0)).alias("level")
    forecast_dates = sequence(lit(cutoff + timedelta(1)), lit(cutoff + timedelta(days)))
    factor = get(
        array_literal(_day_factors(history, days), "double"), F.weekday("forecast_date")
    )
    return (
        history.groupBy("category")
        .agg(level)
        .withColumn("forecast_date", explode(forecast_dates))
        .select(
            "category", "forecast_date", (col("level") * factor).alias("forecast_units")
        )
        .join(daily, ["category", "forecast_date"], "left")
        .fillna(0, ["actual_units"])
    )


def _day_factors(history: DataFrame, days: int) -> list[float]:
    """Estimate the level multiplier for each weekday, pooled across all categories.

    Drift is the ratio of mean demand over the same ``days`` last year to the preceding weeks.
    """
    weekday_aggs = [
        total(
            when(F.weekday("forecast_date") == weekday, _units_in_window(0, YEAR_DAYS))
        )
        for weekday in range(7)
    ]
    baseline_mean, horizon_mean, *weekday_units = history.agg(
        _mean_units(YEAR_DAYS, LEVEL_DAYS),
        _mean_units(YEAR_DAYS - days, days),
        *weekday_aggs
    ).first()
    drift = 1.0
    if baseline_mean > 0 and horizon_mean > 0:
        drift = (
            min(max(horizon_mean / baseline_mean, DRIFT_LIMITS[0]), DRIFT_LIMITS[1])
            ** DRIFT_WEIGHT
        )
    smoothed = [max(units, 0) + PRIOR_UNITS / 7 for units in weekday_units]
    return [drift * 7 * units / sum(smoothed) for units in smoothed]


def _units_in_window(min_age: int, days: int) -> Column:
    """Return ``actual_units`` where ``age`` is in ``[min_age, min_age + days)``, otherwise null."""
    return when(col("age").between(min_age, min_age + days - 1), col("actual_units"))


def _mean_units(min_age: int, days: int) -> Column:
    return total(_units_in_window(min_age, days)) / days
