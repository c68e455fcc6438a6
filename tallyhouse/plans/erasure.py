"""Erasure of customer PII from stored tables. Sales figures are unaffected."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, lit, when

from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans.audit import by_table
from tallyhouse.sources.schemas import CUSTOMERS, DIM_CUSTOMERS, ORDER_UPDATES, ORDERS
from tallyhouse.sources.scratch import materialise
from tallyhouse.sources.stores import Store

# For each table, the id column that selects the rows to erase, and the PII columns.
PII_COLUMNS = {
    CUSTOMERS: (
        "customer_id",
        ("first_name", "last_name", "email", "city", "phone", "zip_code"),
    ),
    DIM_CUSTOMERS: ("customer_id", ("first_name", "last_name", "email", "city")),
    ORDERS: ("order_id", ("shipping_address",)),
    ORDER_UPDATES: ("order_id", ("shipping_address",)),
}


class Erasure:
    """A request to erase the PII of each ``customer_id`` in ``accounts`` from the given stores.

    ``tables_by_store`` lists each store's tables. If any row of an order in any table references one
    of the accounts, the order's address is erased from all tables. Only ids are ever materialised.
    """

    def __init__(
        self, accounts: DataFrame, tables_by_store: Mapping[Store, Sequence[str]]
    ):
        self._holdings = tables_by_store
        accounts = materialise(
            accounts.select(col("customer_id").cast("long")).distinct(), "accounts"
        )
        order_tables = [
            table.select("customer_id", "order_id")
            for store, names in tables_by_store.items()
            for table in store.read_all(names).values()
            if "order_id" in table.columns
        ]
        empty_orders = accounts.limit(0).withColumn("order_id", lit(None).cast("long"))
        all_orders = reduce(DataFrame.union, order_tables, empty_orders)
        affected_orders = (
            lookup_join(all_orders, accounts, "customer_id", "left_semi")
            .select("order_id")
            .distinct()
        )
        self._named = {
            "customer_id": accounts,
            "order_id": materialise(affected_orders, "affected-orders"),
        }

    def apply(self) -> None:
        """Rewrite every table with the PII erased and purge its previous version. Idempotent."""
        for store, names in self._holdings.items():
            tables = store.read_all(names)
            store.publish_all(
                {name: self._blanked(name, table) for name, table in tables.items()}
            )
            for name in names:
                store.forget_earlier(name)

    def audit(self, store: Store) -> DataFrame:
        """Report each id's ``copies``, ``erased`` flag and non-null PII count (``details_left``)."""

        def summarise_by_id(name: str, table: DataFrame) -> DataFrame:
            pii_count = sum(
                isnotnull(column).cast("int") for column in PII_COLUMNS[name][1]
            )
            return (
                self._marked(name, table)
                .groupBy(col(table.columns[0]).alias("id"))
                .agg(
                    count("*").alias("copies"),
                    bool_or("erased").alias("erased"),
                    F.max(pii_count).alias("details_left"),
                )
            )

        tables = store.read_all(self._holdings[store])
        return by_table(
            {name: summarise_by_id(name, table) for name, table in tables.items()}
        )

    def _marked(self, name: str, table: DataFrame) -> DataFrame:
        key, _ = PII_COLUMNS[name]
        ids_to_erase = self._named[key].withColumn("erased", lit(True))
        # Customer tables have one row per account, so skip hot key detection for them.
        keys_from = table.limit(0) if key == "customer_id" else table
        return lookup_join(table, ids_to_erase, key, "left", keys_from).fillna(
            {"erased": False}
        )

    def _blanked(self, name: str, table: DataFrame) -> DataFrame:
        redacted_cols = {
            column: when(~col("erased"), col(column)) for column in PII_COLUMNS[name][1]
        }
        return (
            self._marked(name, table).withColumns(redacted_cols).select(table.columns)
        )
