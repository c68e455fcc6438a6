"""Helpers for building small test tables and comparing results with reference SQL."""

import math
import os
import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources import schemas

SOURCE_TABLES = (
    *schemas.RAW_TABLES,
    schemas.ORDER_UPDATES,
    schemas.PRICE_CHANGES,
    schemas.ORDER_CSV_RECORDS,
    schemas.ORDER_ARRIVALS,
    schemas.LINE_ARRIVALS,
)
SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}

# Simulate large tables by disabling automatic broadcast joins and partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Matches cross joins, Python UDFs and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython"
    r"|Window \[.*\n(.*Sort .*\n)?.*Exchange SinglePartition"
)


def session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Create an isolated session so that settings and views do not leak into other tests."""
    new_session = spark.newSession()
    for key, value in settings.items():
        new_session.conf.set(key, value)
    return new_session


def get_executed_plan(table: DataFrame) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


def assert_scalable(table: DataFrame) -> None:
    match = UNSCALABLE_PLAN_PATTERN.search(get_executed_plan(table))
    assert not match, match.group()


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def opened_rows() -> Iterator[dict[Path, int]]:
    """Record the path and row count of each Parquet file opened within the context."""
    row_counts = {}
    original_read = DataFrameReader.parquet

    def read_and_record(reader, *paths, **options):
        df = original_read(reader, *paths, **options)
        files = (Path(urlparse(file).path) for file in df.inputFiles())
        row_counts.update({file: pq.read_metadata(file).num_rows for file in files})
        return df

    with mock.patch.object(DataFrameReader, "parquet", read_and_record):
        yield row_counts


class ScanRecorder(list[str]):
    """The root paths of recorded file scans, with one entry per scan."""

    def of(self, path_substring: str) -> int:
        return sum(path_substring in paths for paths in self)


@contextmanager
def planned_scans() -> Iterator[ScanRecorder]:
    """Record the file scans in the physical plan of each write or collect within the context."""
    scans = ScanRecorder()

    def record_scans(action):
        def wrapper(instance, *args, **options):
            df = instance._df if isinstance(instance, DataFrameWriter) else instance
            leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
            for leaf in map(leaves.apply, range(leaves.size())):
                if leaf.getClass().getSimpleName() == "FileSourceScanExec":
                    scans.append(leaf.relation().location().rootPaths().mkString(" "))
            return action(instance, *args, **options)

        return wrapper

    actions = (
        (DataFrameWriter, "parquet"),
        (DataFrameWriter, "csv"),
        (ClassicDataFrame, "collect"),
    )
    with ExitStack() as patches:
        for cls, name in actions:
            patches.enter_context(
                mock.patch.object(cls, name, record_scans(getattr(cls, name)))
            )
        yield scans


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build a table with the named schema. Missing columns are null; dates and decimals may be strings."""
    schema = to_arrow_schema(schemas.SCHEMAS[name])

    def convert(value, data_type: pa.DataType):
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_temporal(data_type):
            return (date if pa.types.is_date(data_type) else datetime).fromisoformat(
                value
            )
        return value

    assert all(set(row) <= set(schema.names) for row in rows)
    columns = {
        f.name: [convert(row.get(f.name), f.type) for row in rows] for f in schema
    }
    return pa.table(columns, schema)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_shop(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    assert set(tables) <= set(SOURCE_TABLES)
    for name in SOURCE_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(folder: str):
    """Return a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def rewrite_shop(source: str, folder: Path, **sql_overrides: str) -> str:
    """Copy a shop dataset, replacing the given tables with the results of SQL on the source."""
    folder.mkdir(parents=True, exist_ok=True)
    connection = connect_duckdb(source)
    for name in SOURCE_TABLES:
        query = sql_overrides.get(name, f"FROM {name}")
        connection.execute(f"COPY ({query}) TO '{folder}/{name}.parquet'")
    return str(folder)


def rows_of(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return in_order(
        map(tuple, (table.select(*columns) if columns else table).collect())
    )


def in_order(rows) -> list[tuple]:
    """Sort rows with nulls first, comparing floats last because they may have rounding errors."""

    def sort_key(row: tuple):
        exact_key = [
            (v is not None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return exact_key, [v for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that the schema and rows match the SQL result, including row order if the SQL sorts."""
    connection = connect_duckdb(folder)
    column_info = connection.sql(f"DESCRIBE {sql}").fetchall()
    duckdb_dtypes = [(name, data_type.lower()) for name, data_type, *_ in column_info]
    expected_dtypes = [
        (name, SPARK_TYPE_NAMES.get(data_type, data_type))
        for name, data_type in duckdb_dtypes
    ]
    assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
    normalise_rows = list if re.search("^ORDER BY", sql, re.MULTILINE) else in_order
    expected = connection.sql(sql).fetchall()
    assert_rows_equal(
        normalise_rows(map(tuple, result.collect())), normalise_rows(expected)
    )


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
