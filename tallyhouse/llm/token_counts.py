"""Count SentencePiece tokens without materialising them.

An Aho-Corasick automaton finds every piece that ends at each character. The Viterbi algorithm
stores only the best score and its token count per character, with no back pointers or token lists.
Tie-breaking follows the unigram encoders of SentencePiece and ``tokenizers``:

- Candidates are tried from the earliest start, and only a strictly better score replaces one.
- A character without its own piece scores ten less than the lowest-scoring piece and is tried last.
- It counts as one token per UTF-8 byte or, without byte fallback, one token per run of unknowns.
- Scores are summed in double precision, as in ``tokenizers``.

For a unigram model, this matches the encoder's count. A BPE encoder merges greedily instead of
taking the best path, so for BPE models each distinct word is also passed to the encoder.

Special tokens in the input are treated as plain text. Counting needs no shuffle. Null and empty
texts have 0 tokens, and each row is counted independently.
"""

import heapq
import itertools
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_PENALTY = 10.0

_WORDS = re.compile(
    f"{WORD_BOUNDARY_MARKER}*[^{WORD_BOUNDARY_MARKER}]+|{WORD_BOUNDARY_MARKER}+"
)
_BATCH_SIZE = 256
# Appending this to a serialised model stops its normaliser from adding or removing whitespace.
_PRESERVE_WHITESPACE_SPEC = bytes.fromhex("1a 04 18 00 20 00")


class PieceCounter:
    """Counts the pieces in normalised texts, processing each distinct word once per batch."""

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool,
        encode: Callable[[list[str]], list[list[int]]] | None = None,
    ):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._encode = encode
        # If no piece crosses a word boundary, each word can be segmented independently.
        self._by_word = WORD_BOUNDARY_MARKER in scores and all(
            map(_WORDS.fullmatch, scores)
        )

    def count(self, texts: Iterable[str]) -> list[list[int]]:
        """Return each text's best-path and encoder token counts (equal without ``encode``)."""
        word_to_id = defaultdict(itertools.count().__next__)
        split = _WORDS.findall if self._by_word else lambda text: [text]
        word_ids = [
            np.fromiter(map(word_to_id.__getitem__, split(text)), np.int32)
            for text in texts
        ]
        words = list(word_to_id)
        path_counts = encoder_counts = np.fromiter(
            map(self._best_path, words), np.int32
        )
        if self._encode:
            batches = (
                self._encode(words[i : i + _BATCH_SIZE])
                for i in range(0, len(words), _BATCH_SIZE)
            )
            encoder_counts = np.fromiter(
                map(len, itertools.chain.from_iterable(batches)), np.int32
            )
        return [
            [int(path_counts[ids].sum()), int(encoder_counts[ids].sum())]
            for ids in word_ids
        ]

    def _best_path(self, word: str) -> int:
        # Both lists are indexed by a path's last character; index -1 is the empty path.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * len(best_scores)
        last_unknown = None
        for end, (length, score, num_tokens) in self._matches(word):
            score += best_scores[end - length]
            if score > best_scores[end]:
                if num_tokens is None:
                    num_tokens = last_unknown != end - 1
                    last_unknown = end
                best_scores[end] = score
                counts[end] = counts[end - length] + num_tokens
        return counts[len(word) - 1]

    def _matches(self, word: str) -> Iterator[tuple[int, tuple]]:
        """Return ``(end, (length, score, num_tokens))`` matches, ordered by end, longest first."""
        if self._alphabet.issuperset(word):
            return self._automaton.iter(word)
        return heapq.merge(
            self._automaton.iter(word), self._unknowns(word), key=itemgetter(0)
        )

    def _unknowns(self, word: str) -> Iterator[tuple[int, tuple]]:
        for position, character in enumerate(word):
            if character not in self._alphabet:
                num_tokens = len(character.encode()) if self._byte_fallback else None
                yield position, (1, self._unknown_score, num_tokens)


def build_piece_counter(model: SentencePieceProcessor) -> PieceCounter:
    """Build a counter from the non-special pieces of a unigram or BPE model."""
    ids = range(len(model))
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_unused,
        model.is_byte,
    )
    regular_ids = [i for i in ids if not any(check(i) for check in special_checks)]
    scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
    byte_fallback = any(map(model.is_byte, ids))
    if _is_unigram(model):
        return PieceCounter(scores, byte_fallback)
    encoder = SentencePieceProcessor(
        model_proto=model.serialized_model_proto() + _PRESERVE_WHITESPACE_SPEC
    )
    return PieceCounter(scores, byte_fallback, partial(encoder.encode, num_threads=1))


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """Add or replace two token count columns in ``docs``, using a serialised SentencePiece model.

    ``n_tokens`` is the length of the best-scoring path through the model's vocabulary.
    ``n_encoder_tokens`` is the count from the model's encoder. For a unigram model they are equal.
    """

    @arrow_udf("array<long>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        counter = build_piece_counter(processor)
        for texts in batches:
            counts = counter.count(
                processor.normalize(value.as_py() or "") for value in texts
            )
            yield pa.array(counts, pa.list_(pa.int64()))

    token_counts = count(make_valid_utf8("text"))
    return docs.withColumns(
        {"n_tokens": token_counts[0], "n_encoder_tokens": token_counts[1]}
    )


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Probe for n-best encoding, which only unigram models support, as the type is not exposed."""
    try:
        return bool(model.nbest_encode("a", nbest_size=1))
    except RuntimeError:
        return False
