"""A run-length Burrows-Wheeler index (r-index) of one shard of byte strings.

The transform is run-length encoded, and the suffix array is sampled only at the ends of the runs
(Gagie, Navarro and Prezza, 2020), so the index shrinks as the shard gets more repetitive. Matching
statistics are streamed through it from right to left (Boucher et al., 2021).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import mark_run_starts, mark_singleton_runs

# Symbol encoding: 0 terminates the shard, 1 terminates a string, and a byte is its value plus 2.
_SEPARATOR = 1
_SYMBOL_BITS = 9


class Matches(NamedTuple):
    """Longest common prefix (LCP) matches between suffixes and their suffix array predecessors.

    The suffix at ``position`` has rank ``row`` and shares ``length`` symbols with the suffix in the
    previous row, which starts at ``partner``.
    """

    position: np.ndarray
    row: np.ndarray
    partner: np.ndarray
    length: np.ndarray


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling, re-sorting only tied suffixes."""
    size = len(symbols)
    prefix_length = 63 // _SYMBOL_BITS
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + size]
    suffix_array = np.empty(size, np.int32)
    rank = np.empty(size, np.int32)
    rows = suffixes = np.arange(size, dtype=np.int32)
    while len(rows):
        by_key = np.argsort(keys)
        suffixes = suffixes[by_key]
        is_run_start = mark_run_starts(keys[by_key])
        suffix_array[rows] = suffixes
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, rows, 0))
        is_tied = ~mark_singleton_runs(is_run_start)
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = rank[suffixes].astype(np.int64) << 32 | rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array, rank


class RunIndex:
    """An r-index of ``strings``.

    Positions are offsets into the concatenated strings, with one separator after each string.
    """

    def __init__(self, strings: Sequence[bytes]):
        self.lengths = np.array([len(string) for string in strings])
        self.ends = np.cumsum(self.lengths + 1) - 1
        symbols = np.frombuffer(b" ".join([*strings, b" "]), np.uint8).astype("<u2") + 2
        symbols[self.ends], symbols[-1] = _SEPARATOR, 0
        self._fours = np.ndarray(
            len(symbols), "<u8", np.pad(symbols, (0, 3)), strides=(2,)
        )

        suffix_array, rank = build_suffix_array(symbols)
        self.run_starts = np.flatnonzero(mark_run_starts(symbols[suffix_array - 1]))
        self._end_samples = suffix_array[
            np.append(self.run_starts[1:], len(suffix_array)) - 1
        ]
        # The LF mapping of each run's first row, and each run's predecessor in LF order.
        self._run_targets = rank[suffix_array[self.run_starts] - 1]
        by_target = np.argsort(self._run_targets)
        self._run_before = np.empty_like(by_target)
        self._run_before[by_target] = np.roll(by_target, 1)
        self._end_rows = rank[self.ends]

    def matching_statistics(self) -> Iterator[Matches]:
        """Yield each suffix's match with its predecessor, processing all strings in lockstep.

        Within a run, both suffixes are preceded by the same symbol, so the match grows by one.
        At a run's first row, it is recomputed from the end sample of the previous run in LF order.
        """
        longest_first = np.argsort(-self.lengths)
        position = self.ends[longest_first]
        row = self._end_rows[longest_first]
        # Separator suffixes occupy consecutive rows from row 1 and start with a match length of 0.
        predecessor = self.ends[np.argsort(self._end_rows)][row - 2]
        length = np.zeros_like(position)
        for step in range(1, self.lengths.max() + 1):
            num_active = np.count_nonzero(self.lengths >= step)
            run = np.searchsorted(self.run_starts, row[:num_active], side="right") - 1
            run_offset = row[:num_active] - self.run_starts[run]
            position = position[:num_active] - 1
            predecessor = predecessor[:num_active] - 1
            length = length[:num_active] + 1
            row = self._run_targets[run] + run_offset
            at_run_start = np.flatnonzero(run_offset == 0)
            predecessor[at_run_start] = (
                self._end_samples[self._run_before[run[at_run_start]]] - 1
            )
            length[at_run_start] = self._common_length(
                position[at_run_start], predecessor[at_run_start], step
            )
            yield Matches(position, row, predecessor, length)

    def repeated(self, window: int) -> np.ndarray:
        """Return the positions whose next ``window`` bytes also occur at an earlier position."""
        long_matches = [
            [values[matches.length >= window] for values in matches]
            for matches in self.matching_statistics()
        ]
        position, row, predecessor, _ = map(np.concatenate, zip(*long_matches))
        by_row = np.argsort(row)
        position = position[by_row]
        row = row[by_row]
        predecessor = predecessor[by_row]
        # Identical windows are adjacent in suffix order, so consecutive rows form one group.
        is_group_start = mark_run_starts(row - np.arange(len(row)))
        earliest = np.minimum.reduceat(
            np.minimum(position, predecessor), np.flatnonzero(is_group_start)
        )
        occurrences = np.append(position, predecessor[is_group_start])
        return occurrences[
            occurrences != np.append(earliest[np.cumsum(is_group_start) - 1], earliest)
        ]

    def _common_length(
        self, left: np.ndarray, right: np.ndarray, limit: int
    ) -> np.ndarray:
        """Return the common prefix length for each pair of positions, capped at ``limit``."""
        length = np.full(len(left), limit)
        pending = np.arange(len(left))
        for offset in range(0, limit, 4):
            diff_bits = (
                self._fours[left[pending] + offset]
                ^ self._fours[right[pending] + offset]
            )
            has_mismatch = diff_bits != 0
            num_equal = sum(
                diff_bits[has_mismatch] << shift == 0 for shift in (48, 32, 16)
            )
            length[pending[has_mismatch]] = np.minimum(offset + num_equal, limit)
            pending = pending[~has_mismatch]
            if not len(pending):
                break
        return length
