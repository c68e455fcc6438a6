"""The command line.

A STORE is a folder of Parquet tables, csv:FOLDER for CSV tables, or a JDBC URL.
"""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from tallyhouse.defaults import SEED
from tallyhouse.plans import raw, report, warehouse
from tallyhouse.plans.audit import row_counts
from tallyhouse.plans.erasure import Erasure
from tallyhouse.plans.incremental import CustomerTotals
from tallyhouse.plans.nightly import NightlyRefresh
from tallyhouse.quality import cleaning
from tallyhouse.registry import named_queries
from tallyhouse.reports.filters import OrderFilter
from tallyhouse.session import start_session
from tallyhouse.sources.database import JdbcStore
from tallyhouse.sources.schemas import (
    CUSTOMERS,
    DIM_CUSTOMERS,
    ORDER_ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PRODUCTS,
)
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.stores import CsvStore, ParquetStore, Store
from tallyhouse.streaming import alerts, changes, facts, ingest, totals
from tallyhouse.streaming.inbox import read_inbox
from tallyhouse.synthetic.dataset import Sizes, generate_dataset

Arguments = argparse.Namespace

# Each streaming job, with the tables that it reads as streams and those that stay fixed.
STREAM_JOBS = {
    "ingest_orders": (ingest.ingest_orders, [ORDERS], []),
    "fact_orders": (facts.keep_fact_orders, [ORDERS, ORDER_ITEMS], []),
    "daily_revenue": (totals.keep_daily_revenue, [ORDER_ITEMS], [ORDERS]),
    "product_profit": (totals.keep_product_profit, [ORDER_ITEMS], [PRODUCTS]),
    "customer_metrics": (totals.keep_customer_metrics, [ORDERS], [ORDER_ITEMS]),
    "kpis": (totals.keep_kpis, [ORDERS], [ORDER_ITEMS]),
    "order_state": (changes.keep_order_state, [ORDER_UPDATES], []),
    "status_windows": (changes.keep_status_windows, [ORDER_UPDATES], []),
    "stalled_orders": (alerts.keep_stalled_orders, [ORDER_UPDATES], []),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the start of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result = args.command(args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _generate(args: Arguments) -> DataFrame:
    """generate a synthetic shop"""
    backup = CsvStore(start_session(), args.backup) if args.backup else None
    sizes = Sizes(args.customers, args.products, args.orders)
    return row_counts(
        generate_dataset(
            _create_store(args, "raw"), backup, sizes, args.seed, args.as_of
        )
    )


def _load(args: Arguments) -> DataFrame:
    """replace the raw tables by a delivery"""
    return raw.load_audit(
        raw.load_raw_tables(_create_store(args, "delivery"), _create_store(args, "raw"))
    )


def _backup(args: Arguments) -> DataFrame:
    """back up the raw tables as CSV and verify the backup"""
    return raw.back_up(
        _create_store(args, "raw"), CsvStore(start_session(), args.folder)
    )


def _clean(args: Arguments) -> DataFrame:
    """copy the raw tables without repeated rows and label variants"""
    written = cleaning.clean_raw_tables(
        _create_store(args, "raw"), _create_store(args, "cleaned")
    )
    return written[cleaning.CORRECTIONS].groupBy("table_name", "column_name").count()


def _erase(args: Arguments) -> DataFrame:
    """erase the personal details of some accounts"""
    store = _create_store(args, "raw")
    holdings = {
        store: [CUSTOMERS, ORDERS, *[ORDER_UPDATES] * args.feed],
        _create_store(args, "warehouse"): [DIM_CUSTOMERS],
        **{
            CsvStore(store.spark, folder): [CUSTOMERS, ORDERS] for folder in args.backup
        },
    }
    erasure = Erasure(store.spark.read.parquet(args.accounts), holdings)
    erasure.apply()
    return (
        erasure.audit(store)
        .groupBy("table_name", "erased")
        .sum("copies", "details_left")
    )


def _build(args: Arguments) -> DataFrame:
    """rebuild the warehouse from the raw tables"""
    built = warehouse.build_warehouse(
        _create_store(args, "raw"), _create_store(args, "warehouse"), args.as_of
    )
    return warehouse.control_totals(built.tables)


def _report(args: Arguments) -> DataFrame:
    """write the dashboard's data sets"""
    source = _create_store(args, "warehouse")
    target = _create_store(args, "report")
    return report.write_sales_report(source, target, _build_order_filter(args))[
        "filtered_kpis"
    ]


def _export(args: Arguments) -> DataFrame:
    """export order facts as a date-stamped CSV"""
    chosen = _build_order_filter(args).facts_in(_create_store(args, "warehouse"))
    return report.export_orders(chosen, args.folder, args.as_of, args.single_file)


def _sql(args: Arguments) -> DataFrame:
    """answer SQL over the warehouse tables"""
    return warehouse.run_sql(_create_store(args, "warehouse"), args.text)


def _nightly(args: Arguments) -> None:
    """load, build and report in one run"""
    refresh = NightlyRefresh(
        _create_store(args, "delivery"), args.home, _build_order_filter(args)
    )
    if args.resume:
        refresh.resume()
    else:
        refresh.run(args.as_of)


def _merge(args: Arguments) -> DataFrame:
    """apply a delivery of order changes to stored order facts and customer totals"""
    shop = Shop(_create_store(args, "raw"))
    stored = CustomerTotals(start_session(), args.home)
    if not stored.is_started():
        stored.start(shop.customers, shop.orders, shop.items)
    stored.merge(_create_store(args, "delivery").read(ORDER_UPDATES))
    return stored.read()


def _stream(args: Arguments) -> DataFrame:
    """keep a table current as files are added to the Parquet tables in a folder"""
    source = ParquetStore(start_session(), args.folder)
    job, streamed, fixed = STREAM_JOBS[args.job]
    streams = [read_inbox(source.spark, source.path(name), name) for name in streamed]
    return job(*streams, *map(source.read, fixed), args.home, args.interval)


def _query(args: Arguments) -> DataFrame:
    """run a named query over a folder of source tables"""
    return named_queries()[args.name](start_session(), args.folder)


def _list(args: Arguments) -> None:
    """list the named queries"""
    for name, query in named_queries().items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def _create_store(args: Arguments, role: str) -> Store:
    spark = start_session()
    place = getattr(args, role)
    if place.startswith("jdbc:"):
        properties = (
            json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
        )
        return JdbcStore(spark, place, properties, dict(args.table))
    if place.startswith("csv:"):
        return CsvStore(spark, place.removeprefix("csv:"))
    return ParquetStore(spark, place)


def _build_order_filter(args: Arguments) -> OrderFilter:
    return OrderFilter(args.start, args.end, args.status)


def _build_parser() -> argparse.ArgumentParser:
    common, dated, filtered = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    common.add_argument(
        "--jdbc-options", type=Path, help="JSON file with user, password and so on"
    )
    common.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "OWN_NAME"),
        help="what a database calls a table, such as: shop_orders orders",
    )
    common.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    common.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    dated.add_argument("--as-of", type=date.fromisoformat, help="default: today")
    filtered.add_argument("--start", type=date.fromisoformat, help="first order date")
    filtered.add_argument("--end", type=date.fromisoformat, help="last order date")
    filtered.add_argument("--status", nargs="*", help="statuses to keep; default: all")

    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command, stores: Sequence[str] = (), options: Sequence = ()):
        name = command.__name__.lstrip("_")
        added = commands.add_parser(
            name, help=command.__doc__, parents=[common, *options]
        )
        added.set_defaults(command=command)
        for role in stores:
            added.add_argument(role, help="STORE")
        return added

    generate = add(_generate, ["raw"], [dated])
    for table, rows in vars(Sizes()).items():
        generate.add_argument(f"--{table}", type=int, default=rows)
    generate.add_argument("--seed", type=int, default=SEED)
    generate.add_argument("--backup", help="folder for CSV backups")
    add(_load, ["delivery", "raw"])
    add(_backup, ["raw"]).add_argument("folder")
    add(_clean, ["raw", "cleaned"])
    erase = add(_erase, ["raw", "warehouse"])
    erase.add_argument(
        "accounts", help="Parquet table with the customer_id of each account"
    )
    erase.add_argument(
        "--backup", nargs="*", default=[], help="folders with CSV backups"
    )
    erase.add_argument(
        "--no-feed", dest="feed", action="store_false", help="no order_updates"
    )
    add(_build, ["raw", "warehouse"], [dated])
    add(_report, ["warehouse", "report"], [filtered])
    export = add(_export, ["warehouse"], [dated, filtered])
    export.add_argument("folder")
    export.add_argument("--single-file", action="store_true")
    add(_sql, ["warehouse"]).add_argument("text")
    nightly = add(_nightly, ["delivery"], [dated, filtered])
    nightly.add_argument("home", help="folder for the raw, warehouse and report tables")
    nightly.add_argument("--resume", action="store_true", help="finish the latest run")
    add(_merge, ["raw", "delivery"]).add_argument(
        "home", help="folder for the stored tables"
    )
    stream = add(_stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("folder")
    stream.add_argument("home", help="folder for this job's checkpoint and tables")
    stream.add_argument(
        "--interval", help="keep running, with batches this far apart: '1 minute'"
    )
    query = add(_query)
    query.add_argument("name", choices=named_queries(), metavar="name")
    query.add_argument("folder")
    add(_list)
    return parser
