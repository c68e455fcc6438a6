"""Data quality rules that check the raw tables against the warehouse build's assumptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.money import total
from tallyhouse.labels import COMPLETED, STATUSES
from tallyhouse.measures.orders import distinct_lines_by_order
from tallyhouse.operators.skew import lookup_join


def quality_report(
    customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Count the checked and failed rows for each ``rule``. Each table is read once.

    A comparison rule passes when either operand is null.
    """
    row_rules = _order_row_rules()
    customer_lookup = customers.select(
        "customer_id", "signup_date", lit(True).alias("has_account")
    )
    per_order = (
        lookup_join(orders, customer_lookup, "customer_id", "left")
        .groupBy("order_id")
        .agg(
            count("*").alias("order_rows"),
            *(
                count_if(is_violated).alias(rule)
                for rule, is_violated in row_rules.items()
            ),
        )
    )
    lines_per_order = (
        distinct_lines_by_order(items)
        .groupBy("order_id")
        .agg(F.sum("copies").alias("line_rows"), count("*").alias("lines"))
    )
    order_rows = col("order_rows")
    line_rows = col("line_rows")
    order_and_line_rules = {
        "repeated_order": (order_rows, order_rows - 1),
        "no_lines": (order_rows, when(line_rows.isNull(), order_rows)),
        **{rule: (order_rows, col(rule)) for rule in row_rules},
        "repeated_line": (line_rows, line_rows - col("lines")),
        "unknown_order": (line_rows, when(order_rows.isNull(), line_rows)),
    }
    product_rules = {"cost_above_price": (lit(1), expr("int(cost > price)"))}
    joined = per_order.join(lines_per_order, "order_id", "full")
    return _count_rule_results(joined, order_and_line_rules).unionByName(
        _count_rule_results(products, product_rules)
    )


def _order_row_rules() -> dict[str, Column]:
    status = col("status")
    return {
        "unknown_customer": isnull("has_account"),
        "bad_status": status.isNull() | ~status.isin(*STATUSES),
        "order_before_signup": expr("order_date < signup_date"),
        "delivery_before_order": expr("delivery_date < order_date"),
        "missing_delivery": (status == COMPLETED) & isnull("delivery_date"),
    }


def _count_rule_results(
    df: DataFrame, rules: dict[str, tuple[Column, Column]]
) -> DataFrame:
    """Sum each rule's (checked, failed) count expressions and return one row per rule."""
    rule_counts = [
        struct(
            lit(rule).alias("rule"),
            total(checked).alias("checked_rows"),
            total(failed).alias("failed_rows"),
        )
        for rule, (checked, failed) in rules.items()
    ]
    return df.agg(array(*rule_counts).alias("tallies")).select(inline("tallies"))
