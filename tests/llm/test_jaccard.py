import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.jaccard import JaccardJoin
from tallyhouse.llm.prefixes import HASH_BITS, compute_prefix_bounds, compute_signatures
from tests.llm.support import collect_by_id, documents, edited, make_text, words


def shingles(text: str | None, length: int = 5) -> set:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - length + 1, 1 if tokens else 0))
    return {tuple(tokens[start : start + length]) for start in starts}


def brute_force_links(texts: dict, percent: int = 80) -> dict:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in sorted(texts.items())}
    links = {}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        if not left.isdisjoint(right) and 100 * len(left & right) >= percent * len(
            left | right
        ):
            links[a, b] = len(left & right) / len(left | right)
    return links


def brute_force_components(texts: dict, percent: int = 80) -> dict:
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in brute_force_links(texts, percent):
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles(text)), min(components[doc_id]))
        for doc_id, text in texts.items()
    }


def varied_texts() -> dict:
    long_text = make_text(3000, 1)
    chain_words = words(140, 2)
    texts = [
        long_text,
        edited(long_text, 40, 1),
        edited(long_text, 200, 2),
        long_text.upper(),
        long_text,
    ]
    texts += [" ".join(chain_words[start : start + 64]) for start in range(0, 70, 5)]
    # The first two share 4 of 5 shingles, exactly the threshold; the third falls just below it.
    texts += ["a b c d e f g h i", "a b c d e f g h", "a b c d e f g"]
    texts += [
        None,
        None,
        "",
        "",
        " \n",
        "one two",
        "ONE\ttwo ",
        "two one",
        "É é",
        "é é",
    ]
    texts += ["x " * 500, "x " * 5, "x " * 4]
    texts += [f"{make_text(60, 3)} {make_text(seed, seed)}" for seed in range(1, 20)]
    random.Random(0).shuffle(texts)
    return {3 * i - 20: text for i, text in enumerate(texts)}


def ranked_tokens(rng: np.random.Generator, levels: np.ndarray) -> np.ndarray:
    hashes = rng.integers(0, 2**HASH_BITS, len(levels))
    return np.sort(levels << HASH_BITS | hashes).astype(np.uint64)


@pytest.mark.parametrize("threshold", ["4/5", "1/2", "9/10", "1"])
def test_similar_sets_always_share_a_signature(threshold):
    threshold = Fraction(threshold)
    rng = np.random.default_rng(0)
    for _ in range(1500):
        union_size = int(rng.choice([1, 3, 5, 10, 21, 40, 100, 330]) + rng.integers(5))
        tokens = ranked_tokens(
            rng, rng.choice([1, 7, 13], union_size, p=rng.dirichlet([0.3] * 3))
        )
        # Worst case: the sets differ as much as the threshold allows, mostly in the rarest tokens.
        max_diff = int(union_size * (1 - threshold))
        diff_indices = rng.permutation(min(union_size, max_diff * rng.integers(1, 4)))[
            :max_diff
        ]
        signatures, prefixes, min_overlaps = [], [], []
        for excluded in np.split(diff_indices, [rng.integers(max_diff + 1)]):
            indices = np.delete(np.arange(union_size), excluded)
            signatures.append(
                compute_signatures(tokens[indices], len(indices), threshold)
            )
            prefix_length, min_overlap = compute_prefix_bounds(len(indices), threshold)
            prefixes.append(indices[:prefix_length])
            min_overlaps.append(min_overlap)
        assert np.intersect1d(*signatures).size
        assert np.intersect1d(*prefixes).size >= max(min_overlaps) > 0


def test_frequent_tokens_are_only_indexed_in_combinations():
    rare, frequent = (
        ranked_tokens(np.random.default_rng(1), np.full(5000, n)) for n in (1, 10)
    )
    rare_sigs, frequent_sigs = (
        compute_signatures(tokens, 5000, Fraction(4, 5)) for tokens in (rare, frequent)
    )
    assert set(rare_sigs) == set(rare[:1001])
    assert not set(frequent_sigs) & set(frequent) and len(frequent_sigs) < 3 * 5000


@pytest.mark.parametrize("percent", [80, 50])
def test_links_and_components_match_brute_force(spark, percent):
    texts = varied_texts()
    join = JaccardJoin(documents(spark, texts), percent / 100)
    components = collect_by_id(join.components(), "n_shingles", "component_id")
    assert components == brute_force_components(texts, percent)

    links = brute_force_links(texts, percent)
    canonical_ids = collect_by_id(join.members(), "original")
    expected_pairs = [
        (*pair, links[pair])
        for pair in links
        if set(pair) <= set(canonical_ids.values())
    ]
    assert sorted(map(tuple, join.pairs().collect())) == sorted(expected_pairs)
    degrees = {doc_id: sum(doc_id in pair for pair in links) for doc_id in texts}
    assert collect_by_id(join.link_counts(), "n_links") == degrees


def test_components_spanning_many_blocks_match_brute_force(shuffling):
    base_text = make_text(150, 4)
    texts = {seed: edited(base_text, seed % 6, seed) for seed in range(240)}
    texts |= {
        1000 + seed: edited(texts[seed], 2, 1000 + seed) for seed in range(0, 240, 5)
    }
    join = JaccardJoin(documents(shuffling, texts), block_documents=8)
    assert collect_by_id(
        join.components(), "n_shingles", "component_id"
    ) == brute_force_components(texts)
