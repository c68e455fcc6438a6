"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. The
first four only filter rows of ``docs``; the last adds ``epoch`` and ``position``.
See ``tallyhouse.llm.corpus`` for how the stages handle nulls, duplicate rows and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import decontamination, digest_index, jaccard, language, mixing
from tallyhouse.llm.corpus import read_table, staged
from tallyhouse.sources.scratch import release


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages in ``lang`` or contain no letters.

    A document's own label may be null. If no document is labelled, all documents are kept.
    """
    return language.drop_unidentified(docs, language.fit_text_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace, and keep a single row with the smallest id."""
    return digest_index.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% Jaccard on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to balance the sources at the same total word count, with one row per sample."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for name, stage_fn in STAGES:
        docs = staged(stage_fn(spark, docs, sf_dir), name)
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs
