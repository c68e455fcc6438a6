"""Exact deduplication against a persistent digest index, using only DataFrame functions.

The index is a Parquet table bucketed and sorted by digest. Each batch is reduced to one row per
digest and anti-joined against the index, and the new digests are appended. The index is never
shuffled or rewritten, and texts never leave the task that reads them.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space. Within a batch the smallest id is kept; an already indexed text keeps its existing id. See
``corpus`` for how malformed rows are handled.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace, sha2, unhex

from tallyhouse.llm.corpus import (
    WHITESPACE_CHARS,
    deduplicate_by_id,
    staged,
    get_document_texts,
    exclude_documents,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import scratch_path

# A single space is already normalised, and skipping it avoids most replacements.
_IRREGULAR_WHITESPACE = rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<!\x20))"
_LAYOUT = "_buckets"


def compute_digests(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with the SHA-256 ``digest`` of its normalised text, computed once."""
    digest = unhex(sha2(regexp_replace("text", _IRREGULAR_WHITESPACE, " "), 256))
    return staged(
        get_document_texts(docs).select("doc_id", digest.alias("digest")), "digests"
    )


class DigestIndex:
    """A persistent index that maps each digest to the ``keep_id`` of its first document.

    The index at ``path`` is opened or created; without a path it lasts as long as the application.
    ``buckets`` applies only to a new index and defaults to the number of shuffle partitions. Adding
    a batch is idempotent, so a failed job can be rerun. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ):
        self.spark = spark
        folder = Folder(spark, path or scratch_path(spark, "digest-index"))
        if not folder.names(_LAYOUT):
            folder.make("digests")
            folder.touch(f"{_LAYOUT}/{buckets or shuffle_partitions(spark)}")
        self.buckets = int(folder.names(_LAYOUT)[0])
        # Spark reads bucketing metadata only from its catalog, so register the folder as a table.
        self._name = (
            f"digest_index_{hashlib.sha256(folder.uri().encode()).hexdigest()[:24]}"
        )
        location = f"{folder.uri()}/digests".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} (digest BINARY, keep_id BIGINT) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )

    def entries(self) -> DataFrame:
        self.spark.catalog.refreshTable(self._name)
        return self.spark.table(self._name)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the entries that this batch would add to the index."""
        # Stage this, or Spark would push the anti-join below the aggregation and shuffle every duplicate.
        deduplicated = staged(
            digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id")), "firsts"
        )
        # Match the index's bucketing so that each task merges one bucket and appends one file to it.
        by_bucket = deduplicated.repartition(self.buckets, "digest")
        return by_bucket.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, digests: DataFrame) -> None:
        self.unseen(digests).write.insertInto(self._name)

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Return a copy at ``path`` with each bucket's per-batch files merged into one sorted file."""
        compacted_index = DigestIndex(self.spark, path, buckets or self.buckets)
        compacted_index.add(self.entries().withColumnRenamed("keep_id", "doc_id"))
        return compacted_index

    def resolve(self, digests: DataFrame) -> DataFrame:
        """Return ``keep_id``, ``group_size``, ``kept`` and ``digest`` for already added documents.

        ``group_size`` is the number of documents in ``digests`` with the same digest.
        """
        group_sizes = digests.groupBy("digest").agg(count("*").alias("group_size"))
        groups = group_sizes.join(self.entries().hint("merge"), "digest")
        is_kept = (col("doc_id") == col("keep_id")).alias("kept")
        resolved = lookup_join(digests, groups, "digest")
        return resolved.select("doc_id", "keep_id", "group_size", is_kept, "digest")


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Add a batch to ``index`` (a new one by default) and return its deduplicated documents."""
    index = index or DigestIndex(docs.sparkSession)
    digests = compute_digests(docs)
    index.add(digests)
    return exclude_documents(
        deduplicate_by_id(docs), index.resolve(digests).filter("NOT kept")
    )
