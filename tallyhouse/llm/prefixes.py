"""Token-combination prefixes (Wang et al., "Local Similarity Search for Unstructured Text", 2016).

At most n - overlap of a set's n tokens can be missing from a similar set. With all sets sorted in
one global order, rarest token first, the prefixes of two similar sets must therefore intersect. A
rare token is a signature on its own. Frequent tokens would produce false candidate pairs, so they
are indexed in combinations of two or three, and the prefix is extended to compensate.
"""

from fractions import Fraction
from math import ceil
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log2, shiftleft, shiftright, shiftrightunsigned

from tallyhouse.llm.arrays import extend_hashes, ranges

# Tokens in up to 2**3 sets are indexed singly, those in up to 2**8 in pairs, the rest in triples.
CLASS_LEVELS = (3, 8)
HASH_BITS = 57

Sizes = TypeVar("Sizes", int, np.ndarray)


def ranked(token: Column, frequency: Column) -> Column:
    """Prefix a token's hash with its level, ceil(log2(frequency)), so rarer tokens sort first."""
    level_bits = shiftleft(F.ceil(log2(frequency)), HASH_BITS)
    return level_bits + shiftrightunsigned(token, 64 - HASH_BITS)


def level(ranked_token: Column) -> Column:
    return shiftright(ranked_token, HASH_BITS)


def compute_prefix_bounds(size: Sizes, threshold: Fraction) -> tuple[Sizes, Sizes]:
    """Return the extended prefix length and its minimum overlap with any similar set's prefix.

    The first k shared tokens lie within the first size - overlap + k tokens. Here k is a quarter of
    a set's minimum overlap, and a similar set's k is at least that of the smallest possible match.
    """

    def ceil_multiply(count: Sizes, fraction: Fraction) -> Sizes:
        return -(-count * fraction.numerator // fraction.denominator)

    min_overlap = ceil_multiply(size, threshold)
    return size - min_overlap + ceil_multiply(size, threshold / 4), ceil_multiply(
        min_overlap, threshold / 4
    )


def compute_signatures(
    tokens: np.ndarray, size: int, threshold: Fraction
) -> np.ndarray:
    """Compute signatures; two sets with Jaccard similarity >= ``threshold`` share at least one.

    ``size`` is the full set size, and ``tokens`` holds only the tokens that also occur in other
    sets, ``ranked`` and sorted. Combinations are formed within hash buckets of a frequency class.
    The bucket count scales with the size of the smaller set, which keeps the number of signatures
    linear in that size.
    """
    min_overlap = ceil(size * threshold)
    min_coverage = len(tokens) - min_overlap + 1
    if min_coverage <= 0:
        return tokens[:0]
    arity = np.searchsorted(CLASS_LEVELS, tokens >> HASH_BITS) + 1
    scales = range(
        _compute_scale(min_overlap, threshold), _compute_scale(size, threshold) + 1
    )
    signatures = [
        (
            _generate_prefix_combinations(tokens, arity, 2 ** (scale - 1), min_coverage)
            if scale
            else tokens[:min_coverage]
        )
        for scale in scales
    ]
    return np.unique(np.concatenate(signatures))


def _compute_scale(size: int, threshold: Fraction) -> int:
    """Return 1 + log2(buckets per class), or 0 if the set is too small for combinations.

    A bucket of pairs and a bucket of triples together hold three tokens that add no coverage, so
    the overlap must exceed that overhead.
    """
    return (ceil(size * threshold) // 4).bit_length()


def _generate_prefix_combinations(
    tokens: np.ndarray, arity: np.ndarray, n_buckets: int, min_coverage: int
) -> np.ndarray:
    """Hash the token combinations in the shortest prefix that reaches ``min_coverage``.

    A prefix's coverage is the number of tokens that must be deleted to break all its combinations.
    """
    bucket = arity * n_buckets + (tokens % n_buckets).astype(np.int64)
    bucket_order = np.argsort(bucket, kind="stable")
    rank_in_bucket = np.empty_like(bucket)
    rank_in_bucket[bucket_order] = np.arange(len(bucket)) - np.searchsorted(
        bucket[bucket_order], bucket[bucket_order]
    )
    # In a bucket of arity k, each token from the k-th onwards adds one to the coverage.
    prefix_length = (
        np.searchsorted(np.cumsum(rank_in_bucket >= arity - 1), min_coverage) + 1
    )

    prefix = bucket_order[bucket_order < prefix_length]
    tokens = tokens[prefix]
    arity = arity[prefix]
    bucket = bucket[prefix]
    bucket_end = np.searchsorted(bucket, bucket, side="right")
    last_idx = np.arange(len(prefix))
    hashes = tokens
    signatures = []
    for combination_size in range(1, len(CLASS_LEVELS) + 2):
        is_complete = arity[last_idx] == combination_size
        signatures.append(hashes[is_complete])
        n_extensions = np.where(is_complete, 0, bucket_end[last_idx] - last_idx - 1)
        last_idx = ranges(last_idx + 1, n_extensions)
        hashes = extend_hashes(np.repeat(hashes, n_extensions), tokens[last_idx])
    return np.concatenate(signatures)
