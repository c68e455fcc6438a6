"""Raw load, warehouse build and report as one scheduled job."""

import logging
from collections.abc import Callable
from datetime import date

from tallyhouse.plans.raw import load_raw_tables
from tallyhouse.plans.report import write_sales_report
from tallyhouse.plans.warehouse import (
    publish_dim_customers,
    publish_dim_products,
    publish_fact_orders,
)
from tallyhouse.reports.filters import OrderFilter
from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_ORDERS
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.stores import ParquetStore, Store

log = logging.getLogger(__name__)

LOAD = "load"
REPORT = "report"
STEPS = (LOAD, FACT_ORDERS, DIM_CUSTOMERS, DIM_PRODUCTS, REPORT)


class NightlyRefresh:
    """Refreshes ``raw``, ``warehouse`` and ``report`` under ``home`` from a source store.

    Each run has a numbered directory in ``runs``, with a marker file for its as-of date and one
    for each completed step. A failing step raises and writes no marker. Every step fully
    overwrites its tables, so it is safe to retry.
    """

    def __init__(
        self, source: Store, home: str, order_filter: OrderFilter = OrderFilter()
    ):
        spark = source.spark
        self.delivery = source
        self.choice = order_filter
        self.raw = ParquetStore(spark, f"{home}/raw")
        self.warehouse = ParquetStore(spark, f"{home}/warehouse")
        self.report = ParquetStore(spark, f"{home}/report")
        self._runs = Folder(spark, f"{home}/runs")

    def run(self, as_of: date | None = None, stop_after: str = REPORT) -> None:
        """Start a new run. Its as-of date stays fixed even if it ends or resumes after midnight."""
        steps = STEPS[: STEPS.index(stop_after) + 1]
        run_id = f"{int(self._latest_run() or 0) + 1:08d}"
        self._runs.touch(f"{run_id}/as_of/{as_of or date.today()}")
        self._advance(run_id, steps)

    def resume(self) -> None:
        """Resume the latest run with its original as-of date, skipping completed steps."""
        run_id = self._latest_run()
        if run_id is None:
            raise RuntimeError(f"there is no run to resume in {self._runs.path}")
        self._advance(run_id, self.pending_steps())

    def pending_steps(self) -> tuple[str, ...]:
        """Return the latest run's remaining steps. The tables are consistent once none remain."""
        run_id = self._latest_run()
        completed = self._runs.names(f"{run_id}/done") if run_id else []
        return tuple(step for step in STEPS if step not in completed)

    def _latest_run(self) -> str | None:
        return max(self._runs.names(), default=None)

    def _advance(self, run_id: str, steps: tuple[str, ...]) -> None:
        (as_of,) = self._runs.names(f"{run_id}/as_of")
        actions = self._actions(date.fromisoformat(as_of))
        for step in steps:
            actions[step]()
            self._runs.touch(f"{run_id}/done/{step}")
            log.info("run %s, as of %s: %s is done", run_id, as_of, step)

    def _actions(self, as_of: date) -> dict[str, Callable[[], object]]:
        shop, warehouse = Shop(self.raw), self.warehouse
        return {
            LOAD: lambda: load_raw_tables(self.delivery, self.raw),
            FACT_ORDERS: lambda: publish_fact_orders(shop, warehouse),
            DIM_CUSTOMERS: lambda: publish_dim_customers(
                shop, warehouse, as_of, warehouse.read(FACT_ORDERS)
            ),
            DIM_PRODUCTS: lambda: publish_dim_products(shop, warehouse),
            REPORT: lambda: write_sales_report(warehouse, self.report, self.choice),
        }
