"""Compare corpus queries with plain SQL and check the plans of those that must stay in the JVM."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.llm import queries
from tallyhouse.registry import plain_sql
from tests.support import (
    assert_matches_sql,
    assert_scalable,
    data_dir,
    get_executed_plan,
)

QUERIES_WITH_SQL = [
    queries.benchmark_contamination,
    queries.exact_duplicates,
    queries.near_duplicates,
]
NATIVE_QUERIES = [
    queries.benchmark_contamination,
    queries.exact_duplicates,
    queries.secret_findings,
    queries.source_mixture,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_plain_sql(spark, query):
    assert_matches_sql(
        query(spark, data_dir("sf0.01")), plain_sql(query), data_dir("sf0.01")
    )


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_query_plans_are_jvm_only_and_scalable(spark, monkeypatch, query):
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args):
        written_dfs.append(writer._df)
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    for df in [query(spark, data_dir("sf0.001")), *written_dfs]:
        assert_scalable(df)
        assert not re.search("Python|Pandas|Arrow|ExistingRDD", get_executed_plan(df))
