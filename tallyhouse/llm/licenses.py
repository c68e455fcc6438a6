"""Detect and locate licence texts and notices, including modified copies.

Templates are winnowed (Schleimer, Wilkerson and Aiken, 2003) into an inverted index that is shipped
to every task and probed with each word trigram of a document. Hits that agree on a template and an
offset form a candidate, and a banded local alignment around that offset gives its span and coverage.

Words are case-insensitive runs of ASCII letters and digits, so formatting and comment markers are
ignored. Overlapping matches are resolved by highest score, then highest coverage, then earliest
start. Rows are scanned independently, without a shuffle. Null and empty texts have no matches.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.arrays import hash_ngrams
from tallyhouse.llm.license_templates import TEMPLATES

GRAM_WORDS = 3
WINNOW_GRAMS = 4
MIN_COVERAGE = 0.8
MAX_TEMPLATE_BYTES = 16 * 2**20

# A candidate must match this fraction of its template's fingerprints, and at least one.
_MIN_VOTES = 0.1
_MATCH, _EDIT = 2, -1
_NORMALISATION_TABLE = bytes(
    ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else 32 for c in range(256)
)
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "license": pa.string(),
            "coverage": pa.float64(),
        }
    )
)


class Template(NamedTuple):
    license: str
    words: list[bytes]
    required: list[bool]


class Alignment(NamedTuple):
    """A local alignment of a template with document words ``start`` to ``end`` (exclusive).

    ``matched`` counts the matching template words, and ``required`` the required ones among them.
    """

    score: int
    required: int
    matched: int
    start: int
    end: int


def _normalise_text(text: str) -> bytes:
    """Map each character to one byte: a lower-case ASCII letter, a digit, or otherwise a space."""
    return text.encode("ascii", "replace").translate(_NORMALISATION_TABLE)


def parse_template(license_id: str, text: str) -> Template:
    parts = [_normalise_text(part).split() for part in re.split(r"\{([^{}]*)\}", text)]
    words = [word for part in parts for word in part]
    if len(words) < GRAM_WORDS:
        raise ValueError(
            f"a template of {license_id} has fewer than {GRAM_WORDS} words"
        )
    return Template(
        license_id, words, [i % 2 == 1 for i, part in enumerate(parts) for _ in part]
    )


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct positions of the rightmost minimum in each window of ``width`` hashes."""
    windows = np.lib.stride_tricks.sliding_window_view(hashes, width)
    return np.unique(
        np.arange(len(windows)) + width - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align(
    template: Template, words: Sequence[bytes], min_offset: int, max_offset: int
) -> Alignment:
    """Return the best banded local alignment of ``template`` with ``words``.

    Template word i can only align with words i + ``min_offset`` to i + ``max_offset``.
    """
    best = empty = Alignment(0, 0, 0, 0, 0)
    prev_row = [empty] * (max_offset - min_offset + 2)
    for i, (template_word, is_required) in enumerate(
        zip(template.words, template.required)
    ):
        row = [empty] * len(prev_row)
        for j in range(max(i + min_offset, 0), min(i + max_offset + 1, len(words))):
            band_idx = j - i - min_offset
            diag = prev_row[band_idx]
            best_prev = max(diag, prev_row[band_idx + 1], row[band_idx - 1])
            cell = Alignment(best_prev.score + _EDIT, *best_prev[1:])
            if words[j] == template_word:
                counts = (
                    diag.score + _MATCH,
                    diag.required + is_required,
                    diag.matched + 1,
                )
                cell = max(
                    cell, Alignment(*counts, diag.start if diag.score else j, j + 1)
                )
                best = max(best, cell)
            if cell.score > 0:
                row[band_idx] = cell
        prev_row = row
    return best


class LicenseIndex:
    """Inverted index from fingerprints to their positions in (licence, text) templates."""

    def __init__(self, templates: Iterable[tuple[str, str]]):
        self._templates = [parse_template(*template) for template in templates]
        self._postings = defaultdict(list)
        self._votes_needed = []
        for template_id, template in enumerate(self._templates):
            hashes = hash_ngrams(template.words, GRAM_WORDS)
            # Use a smaller window for short notices so that a single edit cannot hide a match.
            positions = winnow(hashes, min(WINNOW_GRAMS, len(hashes) // 10 + 1))
            for pos in positions.tolist():
                self._postings[int(hashes[pos])].append((template_id, pos))
            self._votes_needed.append(len(positions) * _MIN_VOTES)
        # A sparse bitmap of the fingerprints' low bits filters out nearly all index lookups.
        self._may_hold = np.zeros(256 << len(self._postings).bit_length(), bool)
        self._may_hold[[key % len(self._may_hold) for key in self._postings]] = True

    def scan(self, text: str, min_coverage: float = MIN_COVERAGE) -> list[tuple]:
        """Return non-overlapping matches as (start, end, licence, coverage), sorted by start."""
        normalised = _normalise_text(text)
        words = normalised.split()
        candidates = []
        for template, min_offset, max_offset in self._candidates(words):
            match = align(template, words, min_offset, max_offset)
            coverage = match.matched / len(template.words)
            if coverage >= min_coverage and match.required == sum(template.required):
                candidates.append(
                    (-match.score, -coverage, match.start, match.end, template.license)
                )
        if not candidates:
            return []
        in_word = np.frombuffer(normalised, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        word_starts = boundaries[::2]
        word_ends = boundaries[1::2]
        is_covered = np.zeros(len(words), bool)
        matches = []
        for _, neg_coverage, start, end, license_id in sorted(candidates):
            if not is_covered[start:end].any():
                is_covered[start:end] = True
                matches.append(
                    (
                        int(word_starts[start]),
                        int(word_ends[end - 1]),
                        license_id,
                        -neg_coverage,
                    )
                )
        return sorted(matches)

    def _candidates(
        self, words: Sequence[bytes]
    ) -> Iterator[tuple[Template, int, int]]:
        """Yield (template, min offset, max offset) for each band with enough fingerprint hits."""
        hashes = hash_ngrams(words, GRAM_WORDS)
        offsets_by_template = defaultdict(list)
        for pos in np.flatnonzero(
            self._may_hold[hashes & (len(self._may_hold) - 1)]
        ).tolist():
            for template_id, template_pos in self._postings.get(int(hashes[pos]), ()):
                offsets_by_template[template_id].append(pos - template_pos)
        for template_id, offsets in offsets_by_template.items():
            template = self._templates[template_id]
            tolerance = len(template.words) // 5 + 1
            bands = []
            for offset in sorted(offsets):
                if not bands or offset > bands[-1][0] + tolerance:
                    bands.append([])
                bands[-1].append(offset)
            for band in bands:
                if len(band) >= self._votes_needed[template_id]:
                    yield template, band[0] - tolerance, band[-1] + tolerance


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add a ``license_matches`` column to ``docs``, overwriting it if it already exists.

    Each match has ``start`` and ``end`` offsets in code points, the ``license``, and its
    ``coverage``: the fraction of the template's words that were matched in order.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_BYTES} bytes of templates at a time"
        )
    index = LicenseIndex(templates)

    @arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [index.scan(text.as_py() or "", min_coverage) for text in texts],
            _MATCHES_TYPE,
        )

    return docs.withColumn("license_matches", scan(make_valid_utf8("text")))
