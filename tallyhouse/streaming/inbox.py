"""Read landing directories as file streams and replay stored tables through them."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, lit, monotonically_increasing_id, pmod

from tallyhouse.session import SHUFFLE_PARTITIONS, configured, shuffle_partitions
from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.stores import Store

BATCH_BYTES = 4 * 1024**3
BYTES_PER_STATE_STORE = 8 * 1024**2
DELIVERIES = 3
# Assign rows round-robin in small chunks, since adjacent rows in a real feed tend to arrive together.
ROWS_PER_TURN = 16


def read_inbox(
    spark: SparkSession, folder: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from ``folder`` recursively, using the table's declared schema.

    A backlog is processed in micro-batches of ``batch_bytes``.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    ).parquet(folder)


def replay(
    source: Store,
    table_names: Sequence[str],
    folder: str,
    job: Callable[..., DataFrame],
    num_deliveries: int = DELIVERIES,
) -> DataFrame:
    """Replay stored tables through a streaming job, to backfill or compare with a batch result.

    Rows are split, unchanged, into delivery partitions under ``folder``, which must be unused. Each
    micro-batch reads at most about one delivery. ``job`` is called with one stream per table. It
    processes the first delivery, stops, then resumes from its checkpoint to process the rest.
    Returns the job's final result.
    """
    spark = source.spark
    root = Folder(source.spark, folder)
    streams = [
        _prepare_deliveries(source, name, root, num_deliveries) for name in table_names
    ]

    def move_to_inbox(delivery_ids: range) -> None:
        for partition in (
            f"{name}/delivery={i}" for name in table_names for i in delivery_ids
        ):
            if root.has(f"waiting/{partition}"):
                root.move(f"waiting/{partition}", f"inbox/{partition}")

    # Spark never coalesces state store partitions, so use fewer of them for a small replay.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, root.size() // BYTES_PER_STATE_STORE
    )
    with configured(
        spark, {SHUFFLE_PARTITIONS: min(num_partitions, shuffle_partitions(spark))}
    ):
        move_to_inbox(range(1))
        job(*streams)
        move_to_inbox(range(1, num_deliveries))
        return job(*streams)


def _prepare_deliveries(
    source: Store, table_name: str, root: Folder, num_deliveries: int
) -> DataFrame:
    """Stage a table as delivery partitions and return a stream over its initially empty inbox."""
    delivery_id = pmod(
        floor(monotonically_increasing_id() / ROWS_PER_TURN), lit(num_deliveries)
    )
    staging_dir = f"waiting/{table_name}"
    inbox_dir = f"inbox/{table_name}"
    deliveries_df = source.read(table_name).withColumn("delivery", delivery_id)
    deliveries_df.write.partitionBy("delivery").parquet(f"{root.path}/{staging_dir}")
    max_delivery_bytes = max(
        (root.size(f"{staging_dir}/{entry}") for entry in root.names(staging_dir)),
        default=0,
    )
    root.make(inbox_dir)
    # Size each micro-batch to fit one delivery but not two.
    batch_bytes = min(max_delivery_bytes * 5 // 4 + 1, BATCH_BYTES)
    return read_inbox(source.spark, f"{root.path}/{inbox_dir}", table_name, batch_bytes)
