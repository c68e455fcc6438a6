import math
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm.mixing import (
    MixtureConfig,
    sample_mixture,
    mix_sources,
    compute_source_weights,
)
from tests.llm.support import documents
from tests.support import rows_of

TOKENS = {"web": 900_000, "books": 90_000, "code": 9_000, None: 1_000}


def weights_at(exponent: float) -> dict:
    total = sum(tokens**exponent for tokens in TOKENS.values())
    return {source: tokens**exponent / total for source, tokens in TOKENS.items()}


def entropy_and_epochs(weights: dict) -> tuple[float, float]:
    entropy = -sum(
        weight * math.log(weight, len(weights)) for weight in weights.values()
    )
    return entropy, max(weights[source] * 1e6 / TOKENS[source] for source in TOKENS)


def uneven_corpus(spark):
    sources = ["web"] * 1500 + ["books"] * 200 + [None] * 30
    return documents(
        spark, [(n, "w " * (n % 19), "en", source) for n, source in enumerate(sources)]
    )


@pytest.mark.parametrize(
    "mixture, entropy, epochs",
    [
        (MixtureConfig(target_entropy=0.8, max_epochs=1000), 0.8, None),
        (MixtureConfig(target_entropy=0.8, max_epochs=4), None, 4),
        (MixtureConfig(target_entropy=0.1), None, 1),
        (MixtureConfig(target_entropy=1, max_epochs=1000), 1, 250),
    ],
)
def test_exponent_reaches_target_entropy_unless_capped(spark, mixture, entropy, epochs):
    sources = spark.createDataFrame(
        TOKENS.items(), "source string, source_tokens long"
    ).coalesce(1)
    rows = compute_source_weights(sources, mixture).collect()
    weights = {row.source: row.weight for row in rows}
    assert weights == pytest.approx(weights_at(rows[0].exponent))
    for actual, expected in zip(entropy_and_epochs(weights), (entropy, epochs)):
        assert expected is None or actual == pytest.approx(expected, rel=1e-4)
    assert entropy_and_epochs(weights)[1] <= mixture.max_epochs


def test_sampling_fills_quotas_and_repeats_documents_evenly(shuffling):
    mixture = MixtureConfig(
        target_entropy=0.9, max_epochs=20, budget=12_000, block_tokens=200
    )
    samples = sample_mixture(uneven_corpus(shuffling), mixture).collect()
    by_source = defaultdict(list)
    for row in samples:
        by_source[row.source].append(row)
    assert set(by_source) == {"web", "books", None}
    for source_rows in by_source.values():
        assert (
            abs(
                sum(row.n_tokens for row in source_rows)
                - source_rows[0].weight * 12_000
            )
            <= 18 / 2 + 1
        )
        assert all(row.n_tokens > 0 and 0 <= row.position < 1 for row in source_rows)
    sample_counts = Counter(row.doc_id for row in samples)
    upsampled_counts = [
        sample_counts[doc_id] for doc_id in range(1700, 1730) if doc_id % 19
    ]
    assert (
        min(upsampled_counts) > 1 and max(upsampled_counts) - min(upsampled_counts) == 1
    )
    assert max(sample_counts[doc_id] for doc_id in range(1500)) == 1
    assert len({row.block for row in by_source["web"]}) > 20


def test_mixture_depends_on_seed_but_not_partitioning(spark):
    def collect_mixture(docs, seed: int) -> list:
        mixed_df = mix_sources(docs, MixtureConfig(block_tokens=200, seed=seed))
        return rows_of(mixed_df, "doc_id", "text", "epoch", "position")

    docs = uneven_corpus(spark)
    assert (
        collect_mixture(docs.repartition(7), seed=1)
        == collect_mixture(docs, seed=1)
        != collect_mixture(docs, seed=2)
    )


def test_rejects_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError, match="more than 4.0 epochs"):
        sample_mixture(documents(spark, {1: "two words"}), MixtureConfig(budget=9))
