"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import data_dir

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing".split(),
    "de": "ein sch ung ver ge keit zu ü au ß tz".split(),
    "fr": "eau oi é è aux ier ç que elle vi ment".split(),
}


def words(count: int, seed: int, lang: str = "en") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def make_text(count: int, seed: int, lang: str = "en") -> str:
    return " ".join(words(count, seed, lang))


def edited(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    tokens = text.split(" ")
    for position in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[position] = f"new{seed}x{position}"
    return " ".join(tokens)


def _table(rows) -> pa.Table:
    rows = rows.items() if isinstance(rows, dict) else rows
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from an id-to-text dict or rows of the leading ``DOCUMENTS`` columns."""
    return spark.createDataFrame(_table(rows)).coalesce(3)


def write_corpus(folder: Path, rows, benchmark_texts: Sequence[str] = ()) -> str:
    """Write ``rows`` as the ``documents`` table and ``benchmark_texts`` as ``benchmark``."""
    pq.write_table(_table(rows), folder / "documents.parquet")
    benchmark = (
        _table(enumerate(benchmark_texts))
        .select([0, 1])
        .rename_columns(["item_id", "text"])
    )
    pq.write_table(benchmark, folder / "benchmark.parquet")
    return str(folder)


def stored_texts(scale: str, table_name: str = "documents") -> dict:
    table = pq.read_table(f"{data_dir(scale)}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
