"""Test every operator and stage on nulls, duplicates, column name conflicts and empty tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyhouse.llm import (
    credentials,
    decontamination,
    licenses,
    queries,
    repeats,
    token_counts,
)
from tallyhouse.llm.corpus import read_table
from tests.llm.support import make_text, write_corpus
from tests.support import session

ITEM = make_text(12, 1)
TWIN = make_text(40, 2)
LONG = make_text(30_000, 3)
ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, LONG, "en", None),
    *[(4, TWIN, "en", "web")] * 3,
    (5, TWIN, None, "web"),
    (6, ITEM, "en", "web"),
    (7, "an earlier version", "en", "web"),
    (7, f"then {make_text(40, 4)}", "en", "web"),
    (None, make_text(40, 5), "en", "web"),
    (None, make_text(40, 6), "en", "web"),
]
CONFLICTING_COLUMNS = """key row rank count size digest original component_id spans start group block epoch
    position host declared language accepted n_tokens license_matches _listed _salt a.b""".split()


def count_tokens(spark, docs, folder):
    model = Path(os.environ["TOKENIZER_DIR"], queries.DEFAULT_TOKENIZER).read_bytes()
    return token_counts.count_tokens(docs, model)


def remove_passages(spark, docs, folder):
    return decontamination.remove_contaminated_passages(
        docs, read_table(spark, folder, "benchmark")
    )


# Expected output doc_ids for each operator, one digit per row; 0 marks a row without an ID.
PASSTHROUGH_STEPS = {
    corpus_pipeline.identify_language: "0034445677",
    corpus_pipeline.drop_exact_copies: "0013467",
    corpus_pipeline.drop_near_copies: "00123467",
    corpus_pipeline.decontaminate: "00123444577",
    corpus_pipeline.mix_sources: None,
    remove_passages: "001234445677",
    count_tokens: "001234445677",
    lambda spark, docs, folder: licenses.scan_licenses(docs): "001234445677",
}
REPORTING_STEPS = {
    lambda spark, docs, folder: credentials.find_secrets(docs): "001234567",
    lambda spark, docs, folder: repeats.remove_repeats(docs): "001234567",
}
REPLACED_COLUMNS = {"epoch", "position", "n_tokens", "license_matches"}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected test cases concurrently, since no single case saturates the cores."""
    folder = write_corpus(tmp_path_factory.mktemp("odd"), ROWS, [ITEM])

    def run_operator(operator, is_empty: bool):
        isolated_spark = session(spark, {})
        docs = read_table(isolated_spark, folder, "documents").filter(
            "doc_id < 0" if is_empty else "true"
        )
        conflicting_df = docs.select(
            "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
        )
        return operator(isolated_spark, conflicting_df, folder).collect()

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            item: pool.submit(run_operator, **item.callspec.params)
            for item in selected_tests
        }


@pytest.mark.parametrize("operator", [*PASSTHROUGH_STEPS, *REPORTING_STEPS])
@pytest.mark.parametrize("is_empty", [False, True])
def test_operator_handles_edge_cases_as_documented(
    request, results, operator, is_empty
):
    rows = results[request.node].result()
    ids = "".join(
        sorted(str(row.doc_id) if row.doc_id in range(9) else "0" for row in rows)
    )
    expected = "" if is_empty else (PASSTHROUGH_STEPS | REPORTING_STEPS)[operator]
    assert ids == expected if expected is not None else set(ids) == set("034567")
    if operator in PASSTHROUGH_STEPS:
        assert all(
            row[name] == "mine"
            for row in rows
            for name in set(CONFLICTING_COLUMNS) - REPLACED_COLUMNS
        )
