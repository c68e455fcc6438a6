import re

import pytest

from tallyhouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_passages,
)
from tests.llm.support import collect_by_id, documents, make_text, words
from tests.support import get_executed_plan

ITEM = words(14, 1)
ITEMS = [
    (10, " ".join(ITEM)),
    (9, " ".join(ITEM[2:12])),
    (3, "Two Words"),
    (3, "Two Words"),
    (4, "Élan"),
    (None, "nameless item"),
    (5, "?!"),
    (6, None),
    (7, "la " * 30),
]
TEXTS = [
    None,
    "",
    "two",
    "TWO_words",
    "élan",
    "ÉLAN, a nameless item",
    " ".join(ITEM[:9]),
    ",\n".join(ITEM[:10]).upper(),
    " ".join([*ITEM[:7], "break", *ITEM[7:]]),
    f"{make_text(20_000, 2)} {' '.join(ITEM)} two words {make_text(3, 3)} two words",
    "la " * 5000,
]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string").coalesce(1)


def brute_force(text: str | None) -> tuple:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    tokens, matched_ids = tokenize(text), set()
    hit_mask = bytearray(len(tokens))
    for item_id, item_tokens in (
        (item_id, tokenize(item)) for item_id, item in ITEMS if tokenize(item)
    ):
        n = min(len(item_tokens), 10)
        ngrams = {
            tuple(item_tokens[i : i + n]) for i in range(len(item_tokens) - n + 1)
        }
        for start in range(len(tokens)):
            if tuple(tokens[start : start + n]) in ngrams:
                hit_mask[start : start + n] = b"x" * n
                matched_ids.add(item_id)
    spans = [match.span() for match in re.finditer(b"x+", hit_mask)]
    return (
        len(tokens),
        hit_mask.count(b"x"),
        spans,
        sorted(map(str, matched_ids - {None})),
    )


@pytest.mark.parametrize("max_bytes, is_broadcast", [(2**20, True), (100, False)])
def test_contamination_matches_brute_force_with_and_without_broadcast(
    shuffling, max_bytes, is_broadcast
):
    benchmark = shuffling.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents(shuffling, dict(enumerate(TEXTS)))
    result = find_contamination(docs, benchmark, max_broadcast_bytes=max_bytes)
    assert ("BroadcastHashJoin" in get_executed_plan(result)) == is_broadcast
    expected = dict(enumerate(map(brute_force, TEXTS)))
    assert collect_by_id(result, "n_words", "n_hit", "spans", "items") == expected


def test_removes_contaminated_passages_and_preserves_other_text(spark, benchmark):
    texts = {
        1: f"« Before: {' '.join(ITEM)}. Amid\ttwo words",
        2: "Two words! After.",
        3: None,
    }
    cleaned = remove_contaminated_passages(documents(spark, texts), benchmark)
    assert collect_by_id(cleaned, "text") == {
        1: "« Before: Amid\t",
        2: "After.",
        3: None,
    }


@pytest.mark.parametrize("max_share, kept", [(0.0, {3}), (0.5, {1, 3})])
def test_drops_documents_above_contamination_threshold(
    spark, benchmark, max_share, kept
):
    docs = documents(spark, {1: "just two words here", 2: "two words here", 3: "clean"})
    assert (
        set(collect_by_id(drop_contaminated(docs, benchmark, max_share=max_share)))
        == kept
    )
