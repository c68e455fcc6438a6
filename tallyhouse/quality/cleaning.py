"""Deduplicate the raw tables and standardise their labels.

Duplicate rows inflate revenue, and label variants split groups. Labels are matched after trimming
spaces and ignoring ASCII case. Nulls and labels with no canonical match are left unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, lit, min_by, struct, trim

from tallyhouse.functions.text import normalise_label
from tallyhouse.labels import (
    CATEGORIES,
    PAYMENT_METHODS,
    STATUSES,
    SUB_CATEGORIES,
    TIERS,
)
from tallyhouse.operators.skew import deduplicate_with_counts, lookup_join
from tallyhouse.plans.audit import by_table
from tallyhouse.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RAW_TABLES,
)
from tallyhouse.sources.scratch import materialise
from tallyhouse.sources.stores import Store

CORRECTIONS = "corrections"

# Canonical values for each table's label columns; None means use the most frequent spelling.
CANONICAL_LABELS = {
    CUSTOMERS: {"customer_segment": TIERS, "state": None},
    PRODUCTS: {
        "category": CATEGORIES,
        "sub_category": SUB_CATEGORIES,
        "supplier": None,
    },
    ORDERS: {"status": STATUSES, "payment_method": PAYMENT_METHODS},
    ORDER_ITEMS: {},
}


def clean_raw_tables(source: Store, destination: Store) -> dict[str, DataFrame]:
    """Overwrite the four cleaned tables and the ``corrections`` log; return the written tables.

    The log has one row per id and corrected label, and one per duplicated id with column name '*'.
    """
    destination.require_apart_from(source)
    cleaned, logs = {}, {}
    for name, table in source.read_all(RAW_TABLES).items():
        df = deduplicate_with_counts(table, table.columns[0])
        for label, canonical_values in CANONICAL_LABELS[name].items():
            df = _with_canonical_label(df, table, label, canonical_values)
        labels = {
            label: coalesce(f"standard_{label}", label)
            for label in CANONICAL_LABELS[name]
        }
        cleaned[name] = df.withColumns(labels).select(table.columns)
        logs[name] = _corrections(df, table.columns[0], list(labels))
    return destination.publish_all({**cleaned, CORRECTIONS: by_table(logs)})


def _with_canonical_label(
    df: DataFrame, raw_df: DataFrame, label: str, canonical_values: Sequence[str] | None
) -> DataFrame:
    """Add the canonical value as ``standard_<label>``, which may be null if no fix is needed."""
    output_col = f"standard_{label}"
    if canonical_values:
        lookup = create_map(
            *(
                lit(text)
                for value in canonical_values
                for text in (value.lower(), value)
            )
        )
        return df.withColumn(output_col, lookup[normalise_label(label)])

    variants = (
        raw_df.groupBy(label)
        .count()
        .dropna()
        .withColumn("match", normalise_label(label))
    )
    counts = variants.groupBy("match", trim(label).alias("spelling")).agg(
        F.sum("count").alias("n")
    )
    most_frequent = min_by("spelling", struct(-col("n"), "spelling")).alias(output_col)
    mapping = lookup_join(variants, counts.groupBy("match").agg(most_frequent), "match")
    corrections = materialise(
        mapping.filter(col(label) != col(output_col)).select(label, output_col),
        "spellings",
    )
    return lookup_join(df, corrections, label, "left", keys_from=raw_df)


def _corrections(df: DataFrame, key: str, labels: Sequence[str]) -> DataFrame:
    duplicate_entry = "'*', string(NULL), string(NULL), copies - 1"
    entries = [
        duplicate_entry,
        *(f"'{label}', {label}, standard_{label}, copies" for label in labels),
    ]
    columns = "column_name, old_value, new_value, rows_affected"
    stack_expr = f"stack({len(entries)}, {', '.join(entries)}) AS ({columns})"
    return df.selectExpr(f"{key} AS id", stack_expr).filter(
        "old_value != new_value OR (column_name = '*' AND rows_affected > 0)"
    )
