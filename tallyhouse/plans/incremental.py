"""Incremental updates of order facts, customer totals and product totals.

The initial load stores all the state that later batches need, partitioned by id range. Each batch
then reads only the affected ranges and never rescans the source extract.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    expr,
    isnull,
    lit,
    nullif,
    struct,
    unix_date,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.literals import timestamp_ntz_literal
from tallyhouse.functions.money import total, total_amount
from tallyhouse.measures.customers import METRICS_SCHEMA
from tallyhouse.measures.orders import distinct_orders, compute_order_totals
from tallyhouse.measures.products import product_sales, with_margin, with_profit
from tallyhouse.measures.star import fact_orders
from tallyhouse.measures.updates import VERSION_COLUMNS, latest_updates, version
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.keyed import KeyedTable, begin_step
from tallyhouse.sources.schemas import (
    AMOUNT,
    DIM_PRODUCTS,
    FACT_ORDERS,
    BOOLEAN,
    INT,
    LONG,
    TIMESTAMP_NTZ,
    SCHEMAS,
    schema_of,
)
from tallyhouse.sources.scratch import briefly_staged

_HEADER = ("customer_id", "order_date", "status", "payment_method")
_TOTALS = ("total_amount", "item_count")
_VERSIONED_FACTS = StructType(
    [
        *SCHEMAS[FACT_ORDERS],
        *schema_of(changed_at=TIMESTAMP_NTZ, update_id=LONG, is_deleted=BOOLEAN),
    ]
)
_CUSTOMER_DAYS = schema_of(customer_id=LONG, day=INT, orders=LONG, spent=AMOUNT)
# Sentinel ``day`` for orders without a date, since key columns can't be null.
_UNDATED = -(2**31)


class OrderFacts:
    """A persisted fact table updated from new orders, new order lines and the change feed.

    Each row stores the version of its last change, so a late or replayed update never overwrites
    a newer one. Deleted orders, and totals whose order has not arrived yet, are kept as hidden rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _VERSIONED_FACTS, ["order_id"])

    def start(
        self, orders: DataFrame, items: DataFrame, step: int | None = None
    ) -> None:
        """Load one fact row per order from an extract, which is treated as older than any change."""
        self.table.replace(_extract_order_facts(orders, items), step, keys_from=orders)

    def add(self, orders: DataFrame, items: DataFrame, step: int | None = None) -> None:
        """Upsert more extract data: new or existing orders, and lines not yet counted."""
        header = F.max(struct(*VERSION_COLUMNS, "is_deleted", *_HEADER)).alias("header")
        sums = [total(name).alias(name) for name in _TOTALS]
        with briefly_staged(
            _extract_order_facts(orders, items), "added-facts"
        ) as new_facts:
            combined = self.table.combined_with(new_facts, header, *sums, unique=True)
            self.table.upsert(
                combined.select("*", "header.*"), step, keys_from=new_facts
            )

    def merge(self, updates: DataFrame) -> None:
        """Apply a change feed batch, upserting only the orders that it changes."""
        self.table.upsert(self.changes(updates))

    def changes(self, updates: DataFrame) -> DataFrame:
        """Return the rows that a batch would upsert, each with the stored row as ``before``."""
        stored = self.table.read(near=updates).select(
            "order_id", struct("*").alias("before")
        )
        stored_version = struct(*(f"before.{name}" for name in VERSION_COLUMNS))
        return (
            latest_updates(updates, "is_deleted", *_HEADER)
            .join(stored, "order_id", "left")
            .filter(isnull("before.update_id") | (version() > stored_version))
            .withColumns({name: zeroifnull(f"before.{name}") for name in _TOTALS})
        )

    def orders(self) -> DataFrame:
        """Return the current, non-deleted orders with their totals."""
        return self.table.read().filter("NOT is_deleted")

    def read(self) -> DataFrame:
        """Return the current facts in the published schema."""
        return fact_orders(self.orders())


class CustomerTotals:
    """Persisted order count, spend, and first and last order dates for each customer.

    A min or max date can't be updated by subtraction when an order is removed, so daily aggregates
    are also stored per customer. Reads are bounded by the number of days, whatever the order count.
    """

    def __init__(self, spark: SparkSession, home: str):
        self.facts = OrderFacts(spark, f"{home}/{FACT_ORDERS}")
        self.days = KeyedTable(
            spark, f"{home}/buyer_days", _CUSTOMER_DAYS, ["customer_id", "day"]
        )
        self.table = KeyedTable(
            spark, f"{home}/customer_metrics", METRICS_SCHEMA, ["customer_id"]
        )

    def is_started(self) -> bool:
        return self.table.has_version(0)

    def start(self, customers: DataFrame, orders: DataFrame, items: DataFrame) -> None:
        """Initialise the customer totals from an extract."""
        step = begin_step(self.facts.table, self.days, self.table)
        self.facts.start(orders, items, step)
        daily_totals = (
            _by_day(self.facts.orders(), 1).groupBy(self.days.key).agg(*_day_sums())
        )
        self.days.replace(daily_totals, step)
        self.table.replace(_metrics(customers, self.days.read()), step)

    def merge(self, updates: DataFrame) -> None:
        """Subtract each changed order from its previous customer and add it to its current one."""
        step = begin_step(self.facts.table, self.days, self.table)
        with briefly_staged(self.facts.changes(updates), "changed-orders") as changes:
            self.facts.table.upsert(changes, step)
            deltas = _by_day(changes, 1).union(_by_day(changes.select("before.*"), -1))
            daily_totals = self.days.combined_with(deltas, *_day_sums())
            self.days.upsert(daily_totals, step, delete_when=col("orders") == 0)
            customer_ids = deltas.select("customer_id")
            metrics = _metrics(
                self.table.matching(customer_ids), self.days.matching(customer_ids)
            )
            self.table.upsert(metrics, step)

    def read(self) -> DataFrame:
        return self.table.read()


class SalesTotals:
    """Persisted order facts and product dimension that support late-arriving order lines.

    Duplicate lines within a batch are all counted, as they are in the warehouse. Lines already
    processed in an earlier batch are ignored, so replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, home: str):
        product_schema = SCHEMAS[DIM_PRODUCTS]
        line_id_schema = schema_of(order_item_id=LONG)
        self.facts = OrderFacts(spark, f"{home}/{FACT_ORDERS}")
        self.products = KeyedTable(
            spark, f"{home}/{DIM_PRODUCTS}", product_schema, ["product_id"]
        )
        self.counted = KeyedTable(
            spark,
            f"{home}/counted_lines",
            line_id_schema,
            line_id_schema.names,
            insert_only=True,
        )

    def start(self, orders: DataFrame, products: DataFrame, items: DataFrame) -> None:
        """Initialise both tables from the order lines received so far."""
        step = begin_step(self.facts.table, self.products, self.counted)
        self.facts.start(orders, items, step)
        self.products.replace(with_profit(products, items), step)
        self.counted.replace(
            items.select("order_item_id").distinct(), step, keys_from=items
        )

    def merge(self, items: DataFrame) -> None:
        """Add a batch of order lines to the totals of the orders and products they reference."""
        step = begin_step(self.facts.table, self.products, self.counted)
        unprocessed = lookup_join(
            items, self.counted.read(near=items), "order_item_id", "left_anti"
        )
        with briefly_staged(unprocessed, "new-lines") as lines:
            self.facts.add(self.facts.table.empty(), lines, step)
            deltas = product_sales(lines).select(
                "product_id", struct("*").alias("added")
            )
            sums = {
                name: expr(f"{name} + added.{name}")
                for name in ("revenue", "units_sold")
            }
            updated = (
                self.products.read(near=lines)
                .join(deltas, "product_id")
                .withColumns(sums)
            )
            self.products.upsert(with_margin(updated), step)
            self.counted.upsert(lines.select("order_item_id").distinct(), step)

    def read(self) -> dict[str, DataFrame]:
        """Return both tables in their published schemas."""
        return {
            FACT_ORDERS: self.facts.read(),
            DIM_PRODUCTS: self.products.read().fillna(0),
        }


def split_by_arrival(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split rows into ``num_batches`` batches that cover equal intervals of ``received_at``."""
    first, last = df.agg(F.min("received_at"), F.max("received_at")).first()
    if first is None:
        return [df]
    starts = [
        timestamp_ntz_literal(first + (last - first) * i / num_batches)
        for i in range(num_batches)
    ]
    start_filters = [col("received_at") >= start for start in starts] + [lit(False)]
    return [
        df.filter(current & ~following)
        for current, following in pairwise(start_filters)
    ]


def _extract_order_facts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build one row per order with a header or a line; ``is_deleted`` is null without a header."""
    headers = distinct_orders(orders).select(
        "order_id", *_HEADER, lit(False).alias("is_deleted")
    )
    facts = headers.join(compute_order_totals(items), "order_id", "full").fillna(
        0, _TOTALS
    )
    return facts.withColumns(dict.fromkeys(VERSION_COLUMNS, lit(None))).to(
        _VERSIONED_FACTS
    )


def _by_day(facts: DataFrame, sign: int) -> DataFrame:
    return facts.filter("NOT is_deleted AND customer_id IS NOT NULL").select(
        "customer_id",
        coalesce(unix_date("order_date"), lit(_UNDATED)).alias("day"),
        lit(sign).alias("orders"),
        (col("total_amount") * sign).alias("spent"),
    )


def _day_sums() -> list[Column]:
    return [total("orders").alias("orders"), total_amount("spent").alias("spent")]


def _metrics(customers: DataFrame, daily_totals: DataFrame) -> DataFrame:
    order_date = date_from_unix_date(nullif("day", lit(_UNDATED)))
    metrics = daily_totals.groupBy("customer_id").agg(
        total("orders").alias("total_orders"),
        total_amount("spent").alias("total_spent"),
        F.min(order_date).alias("first_order"),
        F.max(order_date).alias("last_order"),
    )
    return (
        customers.select("customer_id").join(metrics, "customer_id", "left").fillna(0)
    )
