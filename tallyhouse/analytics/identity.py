"""Identity resolution: link accounts that belong to the same buyer."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from tallyhouse.functions.money import total_amount
from tallyhouse.functions.text import normalise_email, normalise_phone
from tallyhouse.measures.customers import recency, with_metrics
from tallyhouse.measures.segments import rfm_scores
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import materialise


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Return each account's group id (the lowest customer id in the group) and group size.

    Accounts are linked transitively by a shared email or phone. Each gets an edge only to the
    lowest id with the same contact, so n accounts sharing one produce O(n) edges, not O(n^2).
    """
    # Emails contain '@' and phones only digits, so they can share a column without collisions.
    contact = explode(array(normalise_email("email"), normalise_phone("phone")))
    contacts = customers.select(
        col("customer_id").alias("a"), contact.alias("contact")
    ).dropna()
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("a").alias("b"), count("*").alias("accounts"))
        .filter("accounts > 1")
    )
    edges = lookup_join(contacts, shared_contacts, "contact").filter("a != b")
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    return customers.join(components, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(component, customer_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def compute_buyer_rfm_scores(
    customers: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Compute RFM metrics, score and segment per identity group. ``orders`` must include totals.

    Someone who opens a new account for each order counts as one repeat buyer, not many lapsed ones.
    """
    buyers = materialise(
        with_metrics(resolve_identities(customers), orders)
        .groupBy("group_id")
        .agg(
            count("*").alias("accounts"),
            recency(F.max("last_order"), as_of).alias("days_since_last_order"),
            F.sum("total_orders").alias("total_orders"),
            total_amount("total_spent").alias("total_spent"),
        ),
        "buyers",
    )
    scores = rfm_scores(buyers.withColumnRenamed("group_id", "customer_id"))
    return buyers.join(
        scores.selectExpr("customer_id AS group_id", "rfm_score", "rfm_segment"),
        "group_id",
    )
