"""Audit replicas of a WARC archive using Merkle trees.

Each file of each replica is read once, in place, and hashed into a tree. The leaves are its
records and any unreadable bytes between them, so every stored byte is covered. Internal nodes span
ordered offset ranges, which align across replicas however a file is damaged. The audit compares the
roots and descends only into branches that differ, so an intact file costs one row per replica.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import chain, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    coalesce,
    col,
    count,
    element_at,
    explode,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.corpus import filter_by_keys, staged
from tallyhouse.llm.warc import list_archive, open_file, scan
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import scratch_path

# Bytes spanned by a node at each level. Level 0 is an extent, and the last level is the whole file.
LEVEL_SPANS = (1, 2**16, 2**22, 2**28, 2**62)
ROOT_LEVEL = len(LEVEL_SPANS) - 1

_NODE_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "intact": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "level": pa.int32(),
    }
)


def hash_replicas(
    spark: SparkSession, replicas: Mapping[str, str], destination: str | None = None
) -> DataFrame:
    """Write the replicas' tree nodes to ``destination``, partitioned by level, and return them.

    Stored trees can be audited together with later ones to detect changes to an archive over time.
    """
    listings = [
        list_archive(spark, folder).withColumn("replica", lit(name))
        for name, folder in replicas.items()
    ]
    files = reduce(DataFrame.union, listings).repartition(shuffle_partitions(spark))
    nodes = files.mapInArrow(_hash_files, from_arrow_schema(_NODE_SCHEMA))
    destination = destination or scratch_path(spark, "merkle")
    nodes.write.partitionBy("level").parquet(destination)
    return spark.read.schema(nodes.schema).parquet(destination)


def find_suspect_extents(trees: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Traverse the trees top-down to find leaves that are corrupt or differ between ``replicas``."""
    trees = trees.where(col("replica").isin(*replicas))
    all_replicas_intact = (count("*") == len(replicas)) & bool_and("intact")
    is_consistent = all_replicas_intact & (F.min("digest") == F.max("digest"))

    def find_mismatches(nodes: DataFrame) -> DataFrame:
        node_status = nodes.groupBy("file", "offset").agg(is_consistent.alias("agreed"))
        return node_status.where("NOT agreed").drop("agreed")

    nodes = trees.where(col("level") == ROOT_LEVEL)
    for level in reversed(range(ROOT_LEVEL)):
        parent_key = xxhash64(
            "file", col("offset") - col("offset") % LEVEL_SPANS[level + 1]
        )
        mismatched_keys = find_mismatches(nodes).select(xxhash64("file", "offset"))
        nodes = filter_by_keys(
            trees.where(col("level") == level), parent_key, mismatched_keys
        )
    return staged(
        nodes.join(find_mismatches(nodes), ["file", "offset"]).drop("level"), "suspects"
    )


def audit(trees: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Return one row per ``problem``, with its ``replica``, ``file``, ``offset`` and ``length``.

    - corrupt: the bytes are not a valid record, or the record's block fails its digest check.
    - lost: the replica has no intact copy of an expected record.
    - altered: the record is well-formed, but its bytes differ.
    - moved: the record is identical but at a different offset, for example after an insertion.

    The expected version of a record is the one held by the most replicas, with ties broken by the
    order of ``replicas``. ``repair_from`` names a replica that has it. Records with duplicate ids
    are paired in offset order. Identical intact replicas and empty replicas produce no rows.
    """
    suspects = find_suspect_extents(trees, replicas)
    record_keys = ["file", "record_id", "copy"]
    record_window = Window.partitionBy("replica", "file", "record_id").orderBy("offset")
    intact_records = suspects.where("intact").withColumn(
        "copy", row_number().over(record_window)
    )

    replica_names = lit(list(replicas))
    versions = intact_records.groupBy(
        *record_keys, "digest", "offset", "length", "target_uri"
    ).agg(
        (-count("*")).alias("against"),
        F.min(array_position(replica_names, col("replica")))
        .cast("int")
        .alias("holder"),
    )
    version = struct("against", "holder", "digest", "offset", "length", "target_uri")
    expected = versions.groupBy(record_keys).agg(F.min(version).alias("right"))
    problem = (
        when(col("digest").isNull(), "lost")
        .when(col("digest") != col("right.digest"), "altered")
        .when(col("offset") != col("right.offset"), "moved")
    )
    mismatches = (
        expected.withColumn("replica", explode(replica_names))
        .join(intact_records, ["replica", *record_keys], "left")
        .select(
            "replica",
            "file",
            problem.alias("problem"),
            coalesce("offset", "right.offset").alias("offset"),
            coalesce("length", "right.length").alias("length"),
            "record_id",
            "right.target_uri",
            element_at(replica_names, col("right.holder")).alias("repair_from"),
        )
        .where("problem IS NOT NULL")
    )
    corrupt = suspects.where("NOT intact").withColumn("problem", lit("corrupt"))
    return mismatches.unionByName(
        corrupt.drop("digest", "intact"), allowMissingColumns=True
    )


def _hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_info in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(file_info["folder"], file_info["file"]) as file:
            leaves = _iter_leaf_nodes(file, file_info["file"].endswith(".gz"))
            nodes = reduce(_add_parent_nodes, range(1, ROOT_LEVEL + 1), leaves)
            while rows := [{**file_info, **node} for node in islice(nodes, 4096)]:
                yield pa.RecordBatch.from_pylist(rows, _NODE_SCHEMA)


def _iter_leaf_nodes(file: BinaryIO, compressed: bool) -> Iterator[dict]:
    for extent in scan(file, compressed):
        digest = hashlib.sha256(b"\0")
        file.seek(extent.offset)
        for remaining_bytes in range(extent.length, 0, -(2**20)):
            digest.update(file.read(min(remaining_bytes, 2**20)))
        yield {
            "level": 0,
            "offset": extent.offset,
            "length": extent.length,
            "digest": digest.digest(),
            "intact": extent.intact,
            "record_id": extent.headers.get(
                "warc-record-id", "" if extent.intact else None
            ),
            "target_uri": extent.headers.get("warc-target-uri"),
        }


def _add_parent_nodes(nodes: Iterator[dict], level: int) -> Iterator[dict]:
    """Yield the input nodes, plus a parent node at ``level`` as each offset range is completed."""
    children = []
    for node in nodes:
        yield node
        if node["level"] == level - 1:
            if (
                children
                and node["offset"] // LEVEL_SPANS[level]
                != children[0]["offset"] // LEVEL_SPANS[level]
            ):
                yield _build_parent_node(children, level)
                children = []
            children.append(node)
    if children:
        yield _build_parent_node(children, level)


def _build_parent_node(children: list[dict], level: int) -> dict:
    encoded_children = (
        child["offset"].to_bytes(8, "big") + child["digest"] for child in children
    )
    return {
        "level": level,
        "offset": children[0]["offset"] // LEVEL_SPANS[level] * LEVEL_SPANS[level],
        "length": sum(child["length"] for child in children),
        "digest": hashlib.sha256(bytes([level]) + b"".join(encoded_children)).digest(),
        "intact": all(child["intact"] for child in children),
    }
