"""Small NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Equal-length arrays keyed by column name.
Entries = dict[str, np.ndarray]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

CHUNK_BYTES = 4 * 2**20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Update each sequence hash with the next element of its sequence."""
    return mix64(hashes + GOLDEN_GAMMA) ^ next_values


def hash_ngrams(words: Sequence[bytes], ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash for each n-gram of ``ngram_size`` words."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    num_ngrams = max(len(words) - ngram_size + 1, 0)
    hashes = word_hashes[:num_ngrams]
    for offset in range(1, ngram_size):
        hashes = extend_hashes(hashes, word_hashes[offset : offset + num_ngrams])
    return hashes


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def mark_singleton_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return a boolean mask of runs of length one, given the output of ``mark_run_starts``."""
    return is_run_start & np.roll(is_run_start, -1)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield tables with about ``CHUNK_BYTES`` of ``text`` each, regardless of input batch sizes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        start = 0
        for end, text_bytes in enumerate(
            pc.binary_length(batch["text"]).to_pylist(), 1
        ):
            buffered_bytes += text_bytes + 64
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.Table.from_batches([*buffer, batch[start:end]])
                buffer, buffered_bytes, start = [], 0, end
        buffer.append(batch[start:])
    if buffered_bytes:
        yield pa.Table.from_batches(buffer)
