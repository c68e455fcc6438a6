"""Validate order lines against the source system's rules and quarantine those that fail."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, when

from tallyhouse.measures.orders import MAX_DISCOUNT, enrich_order_lines
from tallyhouse.session import cached
from tallyhouse.sources.stores import Store

ACCEPTED = "accepted_order_lines"
QUARANTINED = "quarantined_order_lines"

# Rounding tolerances: discounts are stored to two decimal places, and amounts to the cent.
DISCOUNT_ALLOWANCE = Decimal("0.005")
AMOUNT_ALLOWANCE = Decimal("0.01")


def check_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return each distinct line with its ``copies`` count and failure ``reason`` (null if valid).

    The reason is the first rule that the line violates. Duplicates are not a violation.
    """
    list_amount = col("quantity") * col("unit_price")
    error = F.abs(col("total_amount") - list_amount * (1 - col("discount_percent")))
    rules = {
        "missing_value": greatest(*map(isnull, items.columns)),
        "unknown_order": isnull("has_order"),
        "unknown_product": isnull("has_product"),
        "bad_quantity": col("quantity") < 1,
        "bad_discount": ~col("discount_percent").between(0, MAX_DISCOUNT),
        "wrong_total": error > list_amount * DISCOUNT_ALLOWANCE + AMOUNT_ALLOWANCE,
    }
    reason = coalesce(*(when(is_violated, rule) for rule, is_violated in rules.items()))
    lines = enrich_order_lines(
        items,
        orders.selectExpr("order_id", "true AS has_order"),
        products.selectExpr("product_id", "true AS has_product"),
        "left",
    )
    return lines.select(*items.columns, "copies", reason.alias("reason"))


def validate_lines(
    items: DataFrame, orders: DataFrame, products: DataFrame, destination: Store
) -> dict[str, DataFrame]:
    """Overwrite the accepted and quarantined tables; each distinct line goes to exactly one."""
    with cached(check_lines(items, orders, products)) as checked:
        return destination.publish_all(
            {
                ACCEPTED: checked.filter("reason IS NULL").select(items.columns),
                QUARANTINED: checked.filter("reason IS NOT NULL"),
            }
        )
