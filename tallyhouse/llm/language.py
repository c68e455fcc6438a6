"""Language identification by Bayesian fusion of four kinds of evidence.

    P(language | record) ~ P(text | language) * P(declared | language) * P(language | host)

The text model is naive Bayes on byte trigrams, fitted on a bounded sample of labelled rows. The
other two factors are estimated by summing the text model's soft votes per group over all records:

- Priors are smoothed hierarchically: host towards domain, domain towards top-level domain (TLD),
  and TLD towards the corpus. A country-code TLD starts with a bias towards the country's language.
- A declared language is weighted by how well it agrees with the texts that declare it, so a
  template's default value carries little weight.

Group sums are leave-one-out: they exclude the vote of the record being classified. Each row gets
its own prediction; null features count as missing evidence, and ties are broken alphabetically.
Text with no letters, or too few known trigrams, is labelled ``und`` and rejected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    create_map,
    element_at,
    exp,
    greatest,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.corpus import (
    document_id,
    document_text,
    deduplicate_by_id,
    staged,
    exclude_documents,
)
from tallyhouse.operators.skew import lookup_join

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1000
MAX_LANGUAGES = 256
MIN_CONFIDENCE = 0.65
MIN_FAMILIARITY = 0.4
# Pseudo-count, in records, that each level of the hierarchy gives to its parent's prior.
PRIOR_STRENGTH = 20.0

# Country-code TLDs, keyed by the majority language of their pages.
COUNTRY_SUFFIXES = {
    "de": "de at",
    "en": "uk us au nz ie",
    "es": "es mx ar cl pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "pt br",
    "ru": "ru",
    "zh": "cn tw",
}

_FEATURE_BITS = 16
_SMOOTHING = 0.1
# Each byte is in three trigrams, so their log-likelihoods count it three times.
_OVERLAP = 3
_INITIAL_TRUST = 0.8
_SLICE_BYTES = 2**15
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))

_MARKUP = r"(?is)<(?:(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*>)|&#?\w+;"
_DECLARED_LANGUAGE = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_HOST = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*[^/?#:.])"


@dataclass(frozen=True, eq=False)
class TextModel:
    """Naive Bayes model with a log-probability and seen flag per language and hashed trigram."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    seen: np.ndarray

    def score(self, text: str) -> list[float]:
        """Return log-likelihoods relative to the top language, followed by the familiarity.

        Familiarity is the fraction of the text's trigrams seen in training for the top language.
        """
        chunks = list(_iter_trigram_hashes(text))
        n_trigrams = sum(map(len, chunks))
        if not n_trigrams:
            return [0.0] * (len(self.languages) + 1)
        scores = sum(
            self.log_probabilities.take(c, axis=1).sum(axis=1, dtype=float)
            for c in chunks
        )
        n_seen = sum(
            np.count_nonzero(self.seen[scores.argmax()].take(c)) for c in chunks
        )
        return [*((scores - scores.max()) / _OVERLAP).tolist(), n_seen / n_trigrams]


def fit_text_model(
    docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE
) -> TextModel:
    """Fit the text model on a sample of up to roughly ``per_language`` documents per ``lang``.

    Documents are sampled by a hash of their id. Unlabelled rows are ignored; if no row has a
    label, the model's only language is ``und``.
    """
    labelled = docs.filter("lang IS NOT NULL")
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)) or {
        UNDETERMINED: 1
    }
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    languages = tuple(sorted(doc_counts))

    count_map = create_map(
        *(lit(value) for entry in doc_counts.items() for value in entry)
    )
    sample = labelled.filter(
        pmod(xxhash64(document_id()), count_map[col("lang")]) < per_language
    )
    sparse_counts = (
        sample.select("lang", make_valid_utf8(document_text()).alias("text"))
        .mapInArrow(partial(_count_trigrams, languages=languages), "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**_FEATURE_BITS))
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    smoothed = counts + _SMOOTHING
    log_probabilities = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return TextModel(languages, log_probabilities.astype(np.float32), counts > 0)


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Extract the visible ``text``, ``declared`` language and ``host`` for each ``page_id``."""
    return pages.select(
        "page_id",
        regexp_replace("html", _MARKUP, " ").alias("text"),
        lower(regexp_extract("html", _DECLARED_LANGUAGE, 1)).alias("declared"),
        regexp_extract(lower(trim("url")), _HOST, 1).alias("host"),
    )


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Extract features from plain documents, with ``declared`` empty and the source as ``host``."""
    return deduplicate_by_id(docs.select("doc_id", "text", "source")).select(
        document_id().alias("doc_id"),
        "text",
        lit("").alias("declared"),
        col("source").cast("string").alias("host"),
    )


def identify_languages(
    records: DataFrame,
    model: TextModel,
    min_confidence: float = MIN_CONFIDENCE,
    min_familiarity: float = MIN_FAMILIARITY,
) -> DataFrame:
    """Replace ``text``, ``declared`` and ``host`` with a prediction, keeping all other columns.

    Adds ``language``, its posterior ``confidence``, the text-only prediction ``text_language``,
    and an ``accepted`` flag. Existing columns with these names are overwritten.
    """
    scored = staged(_score_records(records, model, min_familiarity), "language-scores")
    n_languages = len(model.languages)
    vote_sums = array(*[F.sum(col("vote")[i]) for i in range(n_languages)])
    groups = scored.groupBy("suffix", "domain", "host", "declared").agg(
        vote_sums.alias("vote")
    )
    groups = staged(groups, "language-votes")
    totals = dict(groups.groupBy(col("declared") != "").agg(vote_sums).collect())
    declared_totals, undeclared_totals = (
        np.array(totals.get(key, [0.0] * n_languages)) for key in (True, False)
    )

    hosts = groups.groupBy("suffix", "domain", "host").agg(
        vote_sums.alias("host_votes")
    )
    for level in ("domain", "suffix"):
        hosts = lookup_join(
            hosts, groups.groupBy(level).agg(vote_sums.alias(f"{level}_votes")), level
        )
    enriched = lookup_join(
        scored, staged(hosts.drop("suffix", "domain"), "host-votes"), "host"
    )
    declared_votes = groups.groupBy("declared").agg(vote_sums.alias("declared_votes"))
    enriched = lookup_join(enriched, declared_votes, "declared", keys_from=scored)

    corpus_counts = declared_totals + undeclared_totals + 1
    prior = _suffix_prior(model.languages, corpus_counts / corpus_counts.sum())
    for level in ("suffix", "domain", "host"):
        counts = zip_with(
            _leave_one_out_votes(level), prior, lambda n, p: n + PRIOR_STRENGTH * p
        )
        enriched = _with_normalised_weights(enriched, "prior", counts)
        prior = col("prior")
    likelihoods = zip_with(
        "vote",
        _declared_language_likelihoods(model.languages, declared_totals),
        _multiply,
    )
    enriched = _with_normalised_weights(
        enriched, "posterior", zip_with(prior, likelihoods, _multiply)
    )

    def predict_language(scores_col: str) -> Column:
        position = array_position(scores_col, array_max(scores_col)).cast("int")
        language = element_at(lit(list(model.languages)), position)
        return when(col("known"), language).otherwise(UNDETERMINED)

    confidence = when(col("known"), array_max("posterior")).otherwise(0.0)
    prediction = (
        col("row")
        .withField("language", predict_language("posterior"))
        .withField("confidence", confidence)
        .withField("text_language", predict_language("vote"))
        .withField("accepted", col("known") & (confidence >= min_confidence))
    )
    # Stage the result, or a filter on the prediction would inline each level's expression into
    # the next.
    return staged(enriched.select(prediction.alias("row")), "languages").select("row.*")


def drop_unidentified(
    docs: DataFrame, model: TextModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Drop documents that are not confidently classified as one of the model's languages.

    If the model was fitted without any labels, ``docs`` is returned unchanged.
    """
    if model.languages == (UNDETERMINED,):
        return docs
    predictions = identify_languages(
        extract_document_features(docs), model, min_confidence
    )
    return exclude_documents(docs, predictions.filter("NOT accepted"))


def _score_records(
    records: DataFrame, model: TextModel, min_familiarity: float
) -> DataFrame:
    """Compute grouping keys and ``vote``: normalised text likelihoods, or zeros unless ``known``."""
    n_languages = len(model.languages)

    @arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.score(text.as_py()) for text in texts], pa.list_(pa.float64())
        )

    host = coalesce("host", lit(""))
    passthrough = struct("*").withField("language", lit(""))
    scored = records.select(
        passthrough.dropFields("text", "declared", "host").alias("row"),
        coalesce("declared", lit("")).alias("declared"),
        host.alias("host"),
        substring_index(host, ".", -2).alias("domain"),
        regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"),
        score(make_valid_utf8(document_text())).alias("scores"),
    )
    likelihoods = transform(F.slice("scores", 1, n_languages), lambda value: exp(value))
    familiarity = col("scores")[n_languages]
    is_known = (familiarity >= min_familiarity) & (familiarity > 0)
    vote = when(is_known, col("vote")).otherwise(lit([0.0] * n_languages))
    with_votes = _with_normalised_weights(scored, "vote", likelihoods)
    return with_votes.withColumns({"known": is_known, "vote": vote}).drop("scores")


def _multiply(a: Column, b: Column) -> Column:
    return a * b


def _with_normalised_weights(
    df: DataFrame, output_col: str, weights: Column
) -> DataFrame:
    """Add ``output_col`` with the weights normalised to sum to 1, or nulls if all are 0."""
    total = aggregate(output_col, lit(0.0), lambda acc, weight: acc + weight)
    with_total = df.withColumn(output_col, weights).withColumn("total", total)
    normalised = transform(output_col, lambda weight: try_divide(weight, "total"))
    return with_total.withColumn(output_col, normalised).drop("total")


def _leave_one_out_votes(group: str | Column) -> Column:
    """Subtract the record's own vote from its group's vote totals."""
    votes = col(f"{group}_votes") if isinstance(group, str) else group
    return zip_with(votes, "vote", lambda total, vote: greatest(total - vote, lit(0.0)))


def _suffix_prior(languages: tuple[str, ...], corpus_prior: np.ndarray) -> Column:
    prior = lit(corpus_prior.tolist())
    for language in sorted(set(languages) & set(COUNTRY_SUFFIXES)):
        country_prior = (1 - _INITIAL_TRUST) * corpus_prior + _INITIAL_TRUST * (
            np.array(languages) == language
        )
        has_country_suffix = col("suffix").isin(COUNTRY_SUFFIXES[language].split())
        prior = when(has_country_suffix, lit(country_prior.tolist())).otherwise(prior)
    return prior


def _declared_language_likelihoods(
    languages: tuple[str, ...], declared_totals: np.ndarray
) -> Column:
    """Estimate P(declared | language) for each language, given the record's ``declared`` value."""
    mismatch_prob = (1 - _INITIAL_TRUST) / len(languages)
    prior = transform(
        lit(list(languages)),
        lambda lang: when(lang == col("declared"), _INITIAL_TRUST).otherwise(
            mismatch_prob
        ),
    )
    smoothed = zip_with(
        _leave_one_out_votes("declared"), prior, lambda n, p: n + PRIOR_STRENGTH * p
    )
    totals = _leave_one_out_votes(lit(declared_totals.tolist()))
    likelihoods = zip_with(
        smoothed, totals, lambda n, total: n / (total + PRIOR_STRENGTH)
    )
    return when(col("declared") != "", likelihoods).otherwise(
        lit([1.0] * len(languages))
    )


def _iter_trigram_hashes(text: str) -> Iterator[np.ndarray]:
    """Yield hashes of the byte trigrams centred on each letter, in chunks of bounded size."""
    data = np.frombuffer(f" {text.lower()} ".encode().translate(_LETTERS), np.uint8)
    for start in range(0, len(data) - 2, _SLICE_BYTES):
        chunk = data[start : start + _SLICE_BYTES + 2].astype(np.uint32)
        trigrams = (chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:])[
            chunk[1:-1] != ord(" ")
        ]
        yield (trigrams * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)).astype(
            np.uint16
        )


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], languages: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), 2**_FEATURE_BITS), np.int64)
    for batch in batches:
        for label, text in zip(batch["lang"].to_pylist(), batch["text"]):
            for features in _iter_trigram_hashes(text.as_py()):
                np.add.at(counts[languages.index(label)], features, 1)
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": nonzero_indices, "n": counts.ravel()[nonzero_indices]}
    )
