"""Named queries over the ``documents``, ``benchmark`` and ``pages`` tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    col,
    concat_ws,
    lower,
    octet_length,
    percentile_approx,
    sha2,
    size,
    sort_array,
    transform,
)

from tallyhouse.llm import (
    credentials,
    decontamination,
    digest_index,
    jaccard,
    language,
    licenses,
    mixing,
    repeats,
    token_counts,
)
from tallyhouse.llm.corpus import read_table

DEFAULT_TOKENIZER = "piece_bpe_32k.model"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items they match."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(col("items")).alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document, by default using a model in ``TOKENIZER_DIR``."""
    model = Path(
        model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_bytes()
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"), model)
    return counts.select("doc_id", "source", "n_tokens", "n_encoder_tokens")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document in its connected component of near-duplicates."""
    return jaccard.JaccardJoin(read_table(spark, data_dir, "documents")).components()


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with the span of every match."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    license_ids = sort_array(array_distinct("license_matches.license"))
    return scanned.select(
        "doc_id",
        _count(col("license_matches")).alias("n_matches"),
        array_join(license_ids, ",").alias("licenses"),
        array_max("license_matches.coverage").alias("best_coverage"),
        "license_matches",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mixture the size of the corpus, with its sources rebalanced."""
    return mixing.sample_mixture(read_table(spark, data_dir, "documents"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remainder."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        _count(col("spans")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Map each document to the first document with identical text, using a digest index.

    The corpus is indexed in two batches in id order, so the newer half is deduplicated against
    the stored older half in the same way as later incremental batches.
    """
    digests = digest_index.compute_digests(read_table(spark, data_dir, "documents"))
    index = digest_index.DigestIndex(spark, index_path)
    median_id = digests.agg(percentile_approx("doc_id", 0.5)).first()[0] or 0
    is_older = col("doc_id") <= median_id
    index.add(digests.filter(is_older))
    index.add(digests.filter(~is_older))
    resolved = index.resolve(digests)
    return resolved.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page, keyed by ``doc_id`` or ``page_id``.

    Document labels are only used to train the text model. Pages add markup and URL features.
    """
    docs, pages = (read_table(spark, data_dir, name) for name in ("documents", "pages"))
    records = language.extract_document_features(docs).unionByName(
        language.extract_page_features(pages), allowMissingColumns=True
    )
    return language.identify_languages(records, language.fit_text_model(docs))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret findings, with per-kind counts and a digest of the strong ones."""

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda f: concat_ws(":", f.kind, f.start, f.end))
        return array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return _count(F.filter("findings", lambda f: f.kind == kind)).alias(f"n_{kind}")

    return credentials.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_findings(rule.kind) for rule in credentials.STRONG_RULES],
        sha2(format_spans(F.filter("findings", lambda f: f.strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        _count(F.filter("findings", lambda f: f.linked)).alias("n_linked"),
    )


def _count(values: Column) -> Column:
    return size(values).cast("long")
