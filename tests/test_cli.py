import pytest

from tallyhouse.cli import STREAM_JOBS, main
from tallyhouse.registry import named_queries, plain_sql
from tallyhouse.sources.stores import ParquetStore
from tests.support import SOURCE_TABLES, assert_matches_sql, data_dir


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Write a shop dataset with one directory per table, as streaming sources expect."""
    store = ParquetStore(spark, tmp_path_factory.mktemp("shop"))
    store.publish_all(ParquetStore(spark, data_dir("sf0.001")).read_all(SOURCE_TABLES))
    return store.folder


def test_end_to_end_from_generate_to_report_and_export(spark, tmp_path):
    def run_cli(command: str, *extra_args: str) -> None:
        main(
            [arg.replace("~", str(tmp_path)) for arg in command.split()]
            + list(extra_args)
        )

    run_cli(
        "generate ~/made --customers 40 --products 20 --orders 100 --backup ~/backup"
    )
    run_cli("load csv:~/backup ~/loaded")
    run_cli("clean ~/loaded ~/raw")
    run_cli("build ~/raw ~/warehouse")
    run_cli(
        "erase ~/raw ~/warehouse ~/made/shop_customers.parquet --no-feed --backup ~/backup"
    )
    run_cli(
        "report ~/warehouse csv:~/report --status Completed Shipped --output ~/kpis"
    )
    run_cli(
        "export ~/warehouse ~/export --status Completed Shipped --as-of 2025-03-04 --single-file"
    )
    run_cli(
        "sql ~/warehouse --output ~/spent",
        "SELECT sum(total_spent) AS spent FROM dim_customers",
    )
    run_cli("query revenue_reconciliation ~/made --output ~/revenue")

    kpis, spent, revenue = (
        spark.read.parquet(str(tmp_path / name)).first()
        for name in ("kpis", "spent", "revenue")
    )
    (export_file,) = (tmp_path / "export" / "orders_20250304.csv").glob("*.csv")
    assert 0 < kpis.total_orders == len(export_file.read_text().splitlines()) - 1 < 100
    assert (
        spent.spent
        == revenue.line_revenue
        == revenue.fact_revenue
        == revenue.product_revenue
    )
    assert len(list((tmp_path / "report").iterdir())) == 9
    assert not any(
        "@" in file.read_text() for file in (tmp_path / "backup").rglob("part-*")
    )


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_processes_all_available_input(spark, shop, tmp_path, job):
    main(["stream", job, shop, f"{tmp_path}/home", "--output", f"{tmp_path}/result"])
    sql = plain_sql(named_queries()[f"stream_{job}"])
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/result"), sql, shop)


def test_merge_initialises_once_and_preserves_earlier_batches(
    spark, shop, empty, tmp_path
):
    main(["merge", shop, shop, f"{tmp_path}/home"])
    main(["merge", shop, empty, f"{tmp_path}/home", "--output", f"{tmp_path}/result"])
    sql = plain_sql(named_queries()["incremental_customer_metrics"])
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/result"), sql, shop)


def test_list_describes_every_query(capsys):
    main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(named_queries())
