import os
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tallyhouse.llm import queries
from tallyhouse.llm.token_counts import (
    WORD_BOUNDARY_MARKER,
    count_tokens,
    build_piece_counter,
)
from tests.llm.support import collect_by_id, documents, make_text, stored_texts
from tests.support import data_dir

# Synthetic vocabularies. With so few characters and scores, most segmentations tie with another.
VOCABULARIES = st.dictionaries(
    st.text(f"ab{WORD_BOUNDARY_MARKER}é", min_size=1, max_size=4),
    st.sampled_from([-1, -2, -3]),
    min_size=1,
)
MODEL_TYPES = {"unigram": 1, "bpe": 2}


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], queries.DEFAULT_TOKENIZER).read_bytes()


def build_model(scores: dict, kind: str, byte_fallback: bool) -> SentencePieceProcessor:
    """Build a SentencePiece model by serializing the given pieces to its protobuf format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)
    ]
    trainer_spec = encode_field(
        2, bytes([0x18, MODEL_TYPES[kind], 0x98, 0x02, byte_fallback])
    )
    return SentencePieceProcessor(model_proto=b"".join(pieces) + trainer_spec)


def expected_counts(model: bytes, texts: dict) -> dict:
    encoder = SentencePieceProcessor(model_proto=model)
    vocabulary = [
        (encoder.id_to_piece(i), encoder.get_score(i)) for i in range(len(encoder))
    ]
    unigram = Unigram(vocabulary, encoder.unk_id(), byte_fallback=True)
    return {
        doc_id: (
            len(unigram.tokenize(encoder.normalize(text or ""))),
            len(encoder.encode(text or "")),
        )
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("kind", MODEL_TYPES)
@given(
    VOCABULARIES, st.booleans(), st.lists(st.text("aab é漢", max_size=30), max_size=8)
)
@settings(deadline=None, database=None, max_examples=300)
def test_counts_match_encoder_for_ties_and_unknown_characters(
    kind, scores, byte_fallback, texts
):
    encoder = build_model(scores, kind, byte_fallback)
    counts = build_piece_counter(encoder).count(map(encoder.normalize, texts))
    for text, (unigram_count, encoder_count) in zip(texts, counts, strict=True):
        assert encoder_count == len(encoder.encode(text))
        assert kind == "bpe" or unigram_count == encoder_count


def test_counts_match_both_encoders_for_edge_cases(spark, model):
    texts = [
        None,
        "",
        " ",
        "   two  blanks\n\n\ttab",
        "🛒 ゾル Ёж \0",
        "x" * 20_000,
        make_text(9000, 1),
    ]
    texts = dict(enumerate(texts))
    counts_df = count_tokens(documents(spark, texts), model)
    assert collect_by_id(counts_df, "n_tokens", "n_encoder_tokens") == expected_counts(
        model, texts
    )


def test_document_tokens_query_matches_both_encoders(spark, model):
    counts_df = queries.document_tokens(spark, data_dir("sf0.01"))
    expected = expected_counts(model, stored_texts("sf0.01"))
    assert collect_by_id(counts_df, "n_tokens", "n_encoder_tokens") == expected
