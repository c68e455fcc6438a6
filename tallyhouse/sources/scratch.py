"""Intermediate tables materialised to shared storage, so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local
from tallyhouse.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_STAGED: WeakKeyDictionary[DataFrame, tuple[Folder, str]] = WeakKeyDictionary()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """Reserve a temporary path in shared storage. Its contents are kept until Spark exits."""
    folder = _create_scratch_folder(spark, checkpoint_dir(spark))
    return f"{folder.path}/{folder.reserve(label)}"


def materialise(table: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back.

    This truncates its lineage, freezes its contents and gives the planner accurate size statistics.
    """
    spark = table.sparkSession
    folder = _create_scratch_folder(spark, checkpoint_dir(spark))
    name = folder.reserve(label)
    table.write.parquet(f"{folder.path}/{name}")
    materialised_df = spark.read.schema(table.schema).parquet(f"{folder.path}/{name}")
    _STAGED[materialised_df] = folder, name
    return materialised_df


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``materialise``. They must not be read afterwards."""
    for table in tables:
        folder, name = _STAGED.pop(table)
        folder.discard(name)


@contextmanager
def briefly_staged(table: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialise a DataFrame for the duration of a ``with`` block."""
    materialised_df = materialise(table, label)
    try:
        yield materialised_df
    finally:
        release(materialised_df)


@cache
def _create_scratch_folder(spark: SparkSession, parent: str) -> Folder:
    return Folder(spark, Folder(spark, parent).make_temporary("tallyhouse"))
