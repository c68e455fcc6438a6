"""Revenue reconciliation across order lines, order facts, customers and products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from tallyhouse.functions.money import total_amount
from tallyhouse.measures.orders import compute_order_totals
from tallyhouse.operators.skew import lookup_join


def reconcile_revenue(
    customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return one row of revenue totals that reconcile to the cent:

    fact = line - orphan + repeat = customer + no_customer, and line = product + no_product.
    """
    customer_lookup = customers.selectExpr("customer_id", "true AS listed")
    order_counts = (
        lookup_join(orders, customer_lookup, "customer_id", "left")
        .groupBy("order_id")
        .agg(count("*").alias("copies"), (count("listed") > 0).alias("has_account"))
    )
    amount = col("total_amount")
    copies = col("copies")
    has_account = col("has_account")
    order_measures = {
        "line_revenue": amount,
        "orphan_revenue": when(copies.isNull(), amount),
        "repeat_revenue": amount * (copies - 1),
        "fact_revenue": amount * copies,
        "customer_revenue": when(has_account, amount * copies),
        "no_customer_revenue": when(~has_account, amount * copies),
    }
    product_measures = {
        "product_revenue": when(isnotnull("listed"), amount),
        "no_product_revenue": when(isnull("listed"), amount),
    }
    per_order = compute_order_totals(items).join(order_counts, "order_id", "left")
    per_product = (
        items.groupBy("product_id")
        .agg(F.sum(amount).alias("total_amount"))
        .join(products.selectExpr("product_id", "true AS listed"), "product_id", "left")
    )
    combined = per_order.withColumns(order_measures).unionByName(
        per_product.withColumns(product_measures), allowMissingColumns=True
    )
    return combined.agg(
        *(total_amount(name).alias(name) for name in order_measures | product_measures)
    )
