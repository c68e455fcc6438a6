"""Document conventions and helpers for filtering documents without shuffling their text.

These rules apply to every operator unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- A row with a null ``doc_id`` is reported under an id hashed from its text, at or above 2**62.
- Rows with the same id are one document; if they differ, the one whose text sorts last is used.
- Extra columns, regardless of name, are ignored by reports and passed through unchanged by filters.
- Empty input produces an empty result with the usual schema.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    octet_length,
    sha2,
    shiftrightunsigned,
    struct,
    to_json,
    translate,
    unhex,
    xxhash64,
)

from tallyhouse.operators.skew import lookup_join
from tallyhouse.session import configured
from tallyhouse.sources.scratch import materialise

WHITESPACE_CHARS = r"\x20\x09-\x0D"
# Keys are integers, so the broadcast hash table takes about 50 MB at this limit.
MAX_BROADCAST_KEYS = 1_000_000

_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    # Several off-heap copies of each text batch are held during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(table: DataFrame, label: str) -> DataFrame:
    """Materialise a table in the shared directory and clean up its upstream shuffle files."""
    with configured(table.sparkSession, _STAGE_SETTINGS):
        return materialise(table, label)


def document_text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def document_id() -> Column:
    fallback_id = shiftrightunsigned(xxhash64(document_text()), 2).bitwiseOR(lit(2**62))
    return coalesce(col("doc_id").cast("long"), fallback_id)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Unlike ``lower``, this never changes the text length."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per document. Only the ids and rows with duplicate ids are shuffled."""
    key = coalesce(col("doc_id").cast("long"), lit(-(2**63)))
    key_counts = docs.groupBy(key.alias("key")).count()
    duplicate_keys = key_counts.filter("count > 1").select("key")
    if duplicate_keys.count() == 0:
        return docs
    row = struct("*")
    sort_key = struct(document_text(), to_json(row))
    deduplicated = (
        filter_by_keys(docs, key, duplicate_keys)
        .select(document_id().alias("key"), row.alias("row"), sort_key.alias("rank"))
        .groupBy("key")
        .agg(max_by("row", "rank").alias("row"))
    )
    return filter_by_keys(docs, key, duplicate_keys, "left_anti").union(
        deduplicated.select("row.*")
    )


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return a unique ``doc_id`` and a ``text`` for each document, both non-null."""
    unique_docs = deduplicate_by_id(docs.select("doc_id", "text"))
    return unique_docs.select(
        document_id().alias("doc_id"), document_text().alias("text")
    )


def filter_by_keys(
    df: DataFrame, join_key: Column, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi- or anti-join ``df`` to the single-column ``keys`` on the integer ``join_key``.

    The keys are counted first and broadcast if small enough; otherwise both sides are shuffled.
    """
    keys = staged(keys.toDF("_listed"), "keys")
    lookup = broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys
    return df.join(lookup, join_key == lookup["_listed"], how)


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``excluded_docs``, leaving the rest unchanged."""
    return filter_by_keys(
        docs, document_id(), excluded_docs.select("doc_id"), "left_anti"
    )


def assign_canonical_ids(texts: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with ``n_bytes`` and ``original``, the lowest id with identical bytes."""
    digest = unhex(sha2("text", 256)).alias("digest")
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    digests = staged(texts.select("doc_id", digest, n_bytes), "digests")
    digest_groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    joined = lookup_join(digests, digest_groups.filter("n > 1"), "digest", "left")
    canonical_id = coalesce("first", "doc_id").alias("original")
    return staged(joined.select("doc_id", "n_bytes", canonical_id), "originals")
