"""Run streaming queries that write to tables with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import SHUFFLE_PARTITIONS, configured, shuffle_partitions
from tallyhouse.sources.files import Folder
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.schemas import LONG
from tallyhouse.sources.scratch import briefly_staged

Sink = Callable[[DataFrame, int], None]

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_stream(
    stream: DataFrame, sink: Sink, home: str, interval: str | None = None
) -> None:
    """Pass each micro-batch of new or updated rows to ``sink`` until caught up or stopped.

    After a failure the last batch is replayed with the same id, so ``sink`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update").foreachBatch(sink).trigger(**trigger)
    )
    # A query copies the session config when it starts.
    with configured(
        stream.sparkSession, _state_settings(stream.sparkSession, bool(interval))
    ):
        query = writer.option("checkpointLocation", f"{home}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


class Job:
    """A streaming job whose checkpoint and keyed tables are stored under ``home``.

    Sinks tag each table write with the batch id. When a batch is replayed after a failure, its
    writes are rolled back first, so the sink always starts from the previous batch's state.
    """

    def __init__(self, spark: SparkSession, home: str, interval: str | None = None):
        self._spark = spark
        self._home = home
        self._interval = interval
        self._tables: list[KeyedTable] = []

    def table(
        self, name: str, schema: StructType, *key: str, insert_only: bool = False
    ) -> KeyedTable:
        """Open or create a keyed table managed by this job."""
        path = f"{self._home}/{name}"
        table = KeyedTable(self._spark, path, schema, key, insert_only=insert_only)
        self._tables.append(table)
        return table

    def run(self, stream: DataFrame, sink: Sink) -> None:
        def roll_back_and_process(batch_df: DataFrame, batch_id: int) -> None:
            for table in self._tables:
                table.undo(batch_id)
            sink(batch_df, batch_id)

        run_stream(stream, roll_back_and_process, self._home, self._interval)

    def run_without_copies(
        self, stream: DataFrame, dedup_keys: Sequence[str], sink: Sink
    ) -> None:
        """Run the stream into ``sink``, deduplicating on ``dedup_keys`` (the first must be an id).

        Identical rows within a batch are combined before the shuffle, however many there are. The
        batch is then anti-joined with the stored keys in its id ranges. Rows with a null key
        always pass the anti-join.
        """
        seen_keys = self.table(
            "seen", stream.select(*dedup_keys).schema, *dedup_keys, insert_only=True
        )
        # Unlike ``dropna``, this predicate is pushed down to the scan.
        keys_not_null = " AND ".join(f"`{name}` IS NOT NULL" for name in dedup_keys)

        def process_new_rows(batch_df: DataFrame, batch_id: int) -> None:
            unseen = batch_df.distinct().join(
                seen_keys.read(near=batch_df), list(dedup_keys), "left_anti"
            )
            with briefly_staged(unseen, "new-rows") as new_rows:
                sink(new_rows, batch_id)
                seen_keys.upsert(new_rows.filter(keys_not_null), batch_id)

        self.run(stream, process_new_rows)


class BatchLog:
    """A Parquet table partitioned by ``batch``. A replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = StructType(list(schema)).add("batch", LONG)
        Folder(spark, path).make()

    def append(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


def _state_settings(spark: SparkSession, keeps_running: bool) -> dict:
    """Return defaults for the state store settings that the session has not set."""
    defaults = {
        SHUFFLE_PARTITIONS: shuffle_partitions(spark),
        f"{_STATE_STORE}.providerClass": _ROCKSDB,
        f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": False,
        # Changelog checkpointing speeds up commits but slows down restarts.
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": keeps_running,
    }
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
