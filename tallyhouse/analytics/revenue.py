"""Revenue time series. All functions take order rows with totals and exclude undated orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    explode,
    get,
    isnotnull,
    lit,
    size,
    sort_array,
    when,
    year,
)

from tallyhouse.functions.dates import truncate_to_month
from tallyhouse.functions.money import amount, percent, safe_divide, total, total_amount
from tallyhouse.labels import CANCELLED, REFUNDED
from tallyhouse.operators.daily import explode_lags, fill_calendar

BASELINE_WEEKS = 8


def build_revenue_calendar(orders: DataFrame) -> DataFrame:
    """Return the order row count and revenue for every day from the first order to the last."""
    daily = (
        orders.filter("order_date IS NOT NULL")
        .groupBy("order_date")
        .agg(
            count("*").alias("order_count"),
            total_amount("total_amount").alias("revenue"),
        )
    )
    return fill_calendar(daily, "order_date")


def compute_revenue_trend(orders: DataFrame) -> DataFrame:
    """Compute daily revenue with 7- and 28-day moving averages and a year-to-date total.

    The averages use partial windows at the start of the calendar.
    """

    def moving_average(days: int) -> Column:
        window_revenue = when(col("lag") < days, col("revenue"))
        return safe_divide(F.sum(window_revenue), count(window_revenue)).alias(
            f"avg_{days}d"
        )

    ytd_window = Window.partitionBy(year("order_date")).orderBy("order_date")
    return (
        explode_lags(build_revenue_calendar(orders), "order_date", range(28))
        .groupBy("order_date")
        .agg(
            _own("order_count"), _own("revenue"), moving_average(7), moving_average(28)
        )
        .filter("revenue IS NOT NULL")
        .withColumn("revenue_ytd", amount(F.sum("revenue").over(ytd_window)))
    )


def flag_revenue_anomalies(orders: DataFrame, weeks: int = BASELINE_WEEKS) -> DataFrame:
    """Flag daily revenue against the median for the same weekday over the previous ``weeks``.

    A day is 'high' above twice the median and 'low' below half of it. Using the median prevents
    a single sale day from inflating the baseline for the following weeks.
    """
    prior_revenues = sort_array(collect_list(when(col("lag") > 0, col("revenue"))))
    # Twice the median stays a whole number of cents, so the comparisons are exact.
    twice_median = get("earlier", (weeks - 1) // 2) + get("earlier", weeks // 2)
    flag = (
        when(twice_median <= 0, "normal")
        .when(col("revenue") > twice_median, "high")
        .when(col("revenue") * 4 < twice_median, "low")
        .otherwise("normal")
    )
    return (
        explode_lags(
            build_revenue_calendar(orders), "order_date", range(0, 7 * weeks + 1, 7)
        )
        .groupBy("order_date")
        .agg(_own("revenue"), prior_revenues.alias("earlier"))
        .filter(isnotnull("revenue") & (size("earlier") == weeks))
        .withColumns(
            {"expected_revenue": twice_median.cast("double") / 2, "flag": flag}
        )
        .drop("earlier")
    )


def compute_monthly_net_revenue(orders: DataFrame) -> DataFrame:
    """Compute monthly revenue net of cancellations and refunds, with MoM and YoY growth.

    Growth is null when the comparison month has no orders or no positive net revenue.
    """

    def revenue_for_status(status: str) -> Column:
        return total(when(col("status") == status, col("total_amount")))

    def growth_pct(lag_months: int) -> Column:
        previous = F.max(when(col("lag") == lag_months, col("net_revenue")))
        current = F.max(when(col("lag") == 0, col("net_revenue")))
        return when(previous > 0, percent(current - previous, previous))

    gross = total("total_amount")
    cancelled = revenue_for_status(CANCELLED)
    refunded = revenue_for_status(REFUNDED)
    metrics = {
        "gross_revenue": gross,
        "cancelled_revenue": cancelled,
        "refunded_revenue": refunded,
        "net_revenue": gross - cancelled - refunded,
    }
    monthly = (
        orders.filter("order_date IS NOT NULL")
        .groupBy(truncate_to_month("order_date").alias("month"))
        .agg(*(amount(metric).alias(name) for name, metric in metrics.items()))
    )
    return (
        monthly.withColumn("lag", explode(lit([0, 1, 12])))
        .groupBy(add_months("month", "lag").alias("order_month"))
        .agg(
            *map(_own, metrics),
            growth_pct(1).alias("mom_pct"),
            growth_pct(12).alias("yoy_pct"),
        )
        .filter("net_revenue IS NOT NULL")
    )


def _own(column: str) -> Column:
    """Return the current period's value (lag 0), or null if the group has only lagged rows."""
    return F.max(when(col("lag") == 0, col(column))).alias(column)
