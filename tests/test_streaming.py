"""Test stream restarts, failures and late data. Final results are tested with the other queries."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from itertools import count
from time import monotonic, sleep

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from tallyhouse.cli import STREAM_JOBS
from tallyhouse.sources.schemas import ORDER_ITEMS, ORDER_UPDATES, ORDERS
from tallyhouse.sources.shop import open_shop
from tallyhouse.sources.stores import ParquetStore
from tallyhouse.streaming import alerts, changes, facts, ingest, queries, runner, totals
from tallyhouse.streaming.inbox import read_inbox
from tests.support import (
    make_arrow_table,
    opened_rows,
    planned_scans,
    make_records,
    rows_of,
    session,
)

COLUMNS = {
    ORDERS: "order_id customer_id order_date status",
    ORDER_ITEMS: "order_item_id order_id product_id total_amount",
    ORDER_UPDATES: "update_id order_id changed_at is_deleted status",
}


class FileStreamSource:
    """An input directory for test Parquet files and the stream that reads it."""

    def __init__(self, spark, home, table):
        self.table = table
        self.folder = home / f"inbox-{table}"
        self.numbers = count()
        self.folder.mkdir()
        self.stream = read_inbox(spark, str(self.folder), table)

    def deliver(self, *rows):
        path = self.folder / f"{next(self.numbers)}.parquet"
        pq.write_table(
            make_arrow_table(self.table, make_records(COLUMNS[self.table], *rows)), path
        )


def fail_before_checkpoint_commit(job):
    """Run a job and inject a failure after the batch write but before the checkpoint commit."""
    run_stream = runner.run_stream

    def run_with_failure(stream, sink, *args):
        def write_then_fail(batch_df, batch_id):
            sink(batch_df, batch_id)
            raise OSError("power cut")

        run_stream(stream, write_then_fail, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runner, "run_stream", run_with_failure)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job()


def test_fact_orders_count_early_and_late_items_once_after_failure(spark, tmp_path):
    orders = FileStreamSource(spark, tmp_path, ORDERS)
    items = FileStreamSource(spark, tmp_path, ORDER_ITEMS)

    def run_job():
        facts_df = facts.keep_fact_orders(orders.stream, items.stream, tmp_path)
        return rows_of(
            facts_df, "order_id", "customer_id", "total_amount", "item_count"
        )

    items.deliver((1, 10, 7, 5), (2, 99, 7, 1))
    assert run_job() == []
    orders.deliver((10, None, None, None), (11, 3, "2025-01-01", "Shipped"))
    items.deliver((1, 10, 7, 5), (3, 10, None, 2))
    fail_before_checkpoint_commit(run_job)
    orders.deliver((11, 3, "2025-01-01", "Shipped"))
    items.deliver((3, 10, None, 2), (4, 11, 7, 8))
    assert run_job() == [(10, 0, 7, 1), (11, 3, 8, 1)]


def test_each_batch_is_aggregated_once_and_scans_seen_ids_once(ranged, tmp_path):
    orders = FileStreamSource(ranged, tmp_path, ORDERS)
    items = FileStreamSource(ranged, tmp_path, ORDER_ITEMS)
    for batch_id in range(3):
        orders.deliver((batch_id, 3, "2025-01-01", "Shipped"))
        items.deliver(
            *((3 * order_id + batch_id, order_id, 7, 5) for order_id in range(150))
        )
        with planned_scans() as scans:
            facts_df = facts.keep_fact_orders(orders.stream, items.stream, tmp_path)
        # One scan each for orders, items and deduplication IDs; the first batch also computes key ranges.
        assert scans.of("/new-rows-") == (3 if batch_id else 4)
        assert scans.of("/seen/") == min(batch_id, 1)
    assert rows_of(facts_df, "order_id", "total_amount") == [(0, 15), (1, 15), (2, 15)]


def test_fact_orders_handle_null_ids_conflicting_items_and_empty_batches(
    spark, tmp_path
):
    orders = FileStreamSource(spark, tmp_path, ORDERS)
    items = FileStreamSource(spark, tmp_path, ORDER_ITEMS)

    def run_job():
        facts_df = facts.keep_fact_orders(orders.stream, items.stream, tmp_path)
        return rows_of(facts_df, "order_id", "status", "total_amount", "item_count")

    items.deliver()
    assert run_job() == []
    orders.deliver((10, 3, None, None), (10, 3, None, None), (None, 4, None, ""))
    items.deliver((1, 10, 7, 5), (1, 10, 7, 6), (2, None, 7, 1), (3, 10, None, None))
    assert run_job() == [(None, "", 1, 1), (10, None, 11, 2)]
    items.deliver((1, 10, 7, 9), (4, 10, 7, 1), (4, 10, 7, 2))
    run_job()
    items.deliver((4, 10, 7, 9))
    assert run_job() == [(None, "", 1, 1), (10, None, 14, 4)]


def test_ingest_writes_each_order_exactly_once_after_failure(spark, tmp_path):
    orders = FileStreamSource(spark, tmp_path, ORDERS)
    valid_order = (1, 5, "2025-01-01", "Shipped")
    incomplete_order = (2, None, "2025-01-01", "Shipped")
    orders.deliver(valid_order, valid_order, incomplete_order)
    fail_before_checkpoint_commit(lambda: ingest.ingest_orders(orders.stream, tmp_path))
    orders.deliver(valid_order, incomplete_order, (3, 5, "2025-01-02", "Shipped"))
    ingested_rows = rows_of(
        ingest.ingest_orders(orders.stream, tmp_path), "order_id", "destination"
    )
    assert ingested_rows == [(1, "accepted"), (2, "quarantine"), (3, "accepted")]
    assert rows_of(open_shop(spark, tmp_path).orders, "order_id") == [(1,), (3,)]


def test_late_items_update_daily_revenue_exactly_once_after_failure(
    spark, pocket, tmp_path
):
    items = FileStreamSource(spark, tmp_path, ORDER_ITEMS)
    orders_df = open_shop(spark, pocket).orders

    def run_job():
        daily_revenue_df = totals.keep_daily_revenue(items.stream, orders_df, tmp_path)
        return rows_of(daily_revenue_df, "order_date", "line_count", "revenue")

    items.deliver((1, 101, 7, 5), (2, 102, 7, 1))
    run_job()
    items.deliver((1, 101, 7, 5), (3, 103, 7, 2), (4, 999, 7, 9))
    fail_before_checkpoint_commit(run_job)
    items.deliver((3, 103, 7, 2), (5, 102, None, None))
    assert run_job() == [(date(2024, 1, 1), 2, 1), (date(2024, 1, 30), 2, 7)]


def test_kpis_are_published_after_each_batch(spark, pocket, tmp_path):
    orders = FileStreamSource(spark, tmp_path, ORDERS)
    items_df = open_shop(spark, pocket).items

    def run_and_read_kpis(*rows):
        orders.deliver(*rows)
        totals.keep_kpis(orders.stream, items_df, tmp_path)
        return spark.read.parquet(
            ParquetStore(spark, tmp_path).path(totals.KPIS)
        ).collect()

    first_order = (101, None, None, "Completed")
    assert run_and_read_kpis(first_order) == [(1, 1, 194, 194.0, 1)]

    store = ParquetStore(spark, tmp_path)
    original_write = ParquetStore.write
    failing_df = spark.range(1).select(raise_error("disk full").cast("long"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="disk full"
    ):
        patch.setattr(
            ParquetStore,
            "write",
            lambda store, name, _: original_write(store, name, failing_df),
        )
        run_and_read_kpis(first_order, (102, 0, None, None))
    assert store.read(totals.KPIS, totals.KPI_SCHEMA).collect() == [
        (1, 1, 194, 194.0, 1)
    ]
    assert run_and_read_kpis(first_order) == [(1, 2, 294, 147.0, 1)]


@pytest.mark.parametrize("name", sorted(set(STREAM_JOBS) - {"order_state"}))
def test_small_batch_avoids_full_history_scan(
    ranged, long, tmp_path, monkeypatch, name
):
    job, streaming_tables, static_tables = STREAM_JOBS[name]
    sources = [FileStreamSource(ranged, tmp_path, table) for table in streaming_tables]
    rows_read_by_batch = []
    small_batch = {
        ORDERS: (2000, 1999, "2025-01-01", "Shipped"),
        ORDER_ITEMS: (2000, 1999, 1999, 5),
        ORDER_UPDATES: (2000, 1999, "2026-03-25 09:00", False, "Shipped"),
    }

    def run_with_read_tracking(stream, sink, *args, run_stream=runner.run_stream):
        def write_and_track_reads(batch_df, batch_id):
            with opened_rows() as row_counts:
                sink(batch_df, batch_id)
            # Exclude status windows: their size is bounded by the time range, not the order count.
            rows_read_by_batch.append(
                [n for f, n in row_counts.items() if "status_windows" not in f.parts]
            )

        run_stream(stream, write_and_track_reads, *args)

    def run_job():
        static_dfs = map(ParquetStore(ranged, long).read, static_tables)
        job(*(source.stream for source in sources), *static_dfs, tmp_path / "home")

    monkeypatch.setattr(runner, "run_stream", run_with_read_tracking)
    for source in sources:
        shutil.copy(f"{long}/{source.table}.parquet", source.folder)
    run_job()
    for source in sources:
        source.deliver(small_batch[source.table])
    run_job()
    assert len(rows_read_by_batch) == 2 and sum(rows_read_by_batch[1]) < 2000 / 5


def test_replay_runs_multiple_batches_and_restarts_once(spark, long, monkeypatch):
    runs = []

    def run_with_batch_tracking(stream, sink, *args, run_stream=runner.run_stream):
        runs.append([])
        run_stream(
            stream,
            lambda batch_df, batch_id: (
                runs[-1].append(batch_id),
                sink(batch_df, batch_id),
            ),
            *args,
        )

    monkeypatch.setattr(runner, "run_stream", run_with_batch_tracking)
    assert queries.stream_ingest_orders(spark, long).count() == 2000
    assert runs == [[0], [1, 2]]


def test_alerts_fire_on_event_time_and_are_retracted_by_late_updates(spark, tmp_path):
    updates = FileStreamSource(spark, tmp_path, ORDER_UPDATES)

    def run_job():
        return rows_of(alerts.keep_stalled_orders(updates.stream, tmp_path))

    updates.deliver(
        (1, 10, "2026-01-05", False, "Processing"), (2, 11, "2026-01-07", False, None)
    )
    assert run_job() == []
    updates.deliver((3, 11, "2026-01-07 00:00:01", True, None))
    fail_before_checkpoint_commit(run_job)
    assert run_job() == [(10, datetime(2026, 1, 5), None)]
    updates.deliver(
        (4, 10, "2026-01-06", False, "Shipped"), (5, 10, "2026-01-04", True, None)
    )
    assert run_job() == []
    updates.deliver((6, 10, "2026-01-01", False, "Processing"))
    assert run_job() == [(10, datetime(2026, 1, 1), datetime(2026, 1, 4))]


def test_job_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    isolated_spark = session(spark, {})
    updates = FileStreamSource(isolated_spark, tmp_path, ORDER_UPDATES)
    updates.deliver(
        (2, 10, "2026-01-02", True, None), (1, 10, "2026-01-01", False, "Shipped")
    )
    original_conf = isolated_spark.conf.getAll
    deadline = monotonic() + 60
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            changes.keep_order_state, updates.stream, tmp_path, "1 second"
        )
        while not isolated_spark.streams.active and monotonic() < deadline:
            sleep(0.1)
        (query,) = isolated_spark.streams.active
        query.processAllAvailable()
        still_running = not future.done()
        query.stop()
    assert still_running
    assert rows_of(future.result(), "order_id", "update_id", "is_deleted") == [
        (10, 2, True)
    ]
    assert isolated_spark.conf.getAll == original_conf
