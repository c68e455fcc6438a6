"""Restore archived orders by parsing the raw records of their CSV backups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, isnotnull, isnull, least

from tallyhouse.functions.csv_records import split_record, try_cast_strict, unquote
from tallyhouse.session import cached
from tallyhouse.sources.schemas import ORDERS, SCHEMAS
from tallyhouse.sources.stores import Store

RESTORED = "restored_orders"
QUARANTINED = "quarantined_records"


def parse_orders(records: DataFrame) -> DataFrame:
    """Parse records into typed order columns and ``is_valid``, skipping headers and empty lines.

    A record is valid if it has the expected number of well-formed fields, has an order id, and
    every non-empty field can be cast to its column type.
    """
    schema = SCHEMAS[ORDERS]
    raw_cols = {
        field.name: unquote(get("fields", index)) for index, field in enumerate(schema)
    }
    typed_cols = {
        field.name: try_cast_strict(col(field.name), field.dataType) for field in schema
    }
    type_checks = [
        isnull(name) | value.isNotNull() for name, value in typed_cols.items()
    ]
    return (
        records.filter(~col("record_text").isin("", ",".join(schema.names)))
        .withColumn("fields", split_record("record_text", len(schema)))
        .withColumns(raw_cols)
        .withColumns(
            {"is_valid": least(isnotnull("order_id"), *type_checks), **typed_cols}
        )
        .drop("fields")
    )


def restore_orders(records: DataFrame, destination: Store) -> dict[str, DataFrame]:
    """Overwrite the restored orders and quarantine tables. Invalid records keep their raw text."""
    with cached(parse_orders(records)) as parsed:
        return destination.publish_all(
            {
                RESTORED: parsed.filter("is_valid").select(
                    *SCHEMAS[ORDERS].names, "record_id"
                ),
                QUARANTINED: parsed.filter("NOT is_valid").select(records.columns),
            }
        )
