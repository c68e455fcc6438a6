import hashlib
import os
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries, recurrence
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.run_index import RunIndex
from tests.llm.support import collect_by_id, documents, edited, make_text, stored_texts
from tests.support import data_dir

STRINGS = st.lists(
    st.lists(st.sampled_from(b"\0a\xff"), min_size=1).map(bytes), min_size=1
)


def brute_force(texts: dict, window: int = 100) -> dict:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = (
            len(data),
            [run.span() for run in re.finditer(b"x+", removal_mask)],
            kept_bytes,
        )
    return result


def varied_texts() -> dict:
    passage = make_text(80, 1)
    line = make_text(11, 2)
    rng = random.Random(0)
    texts = [
        None,
        "",
        "short",
        "short",
        "q" * 99,
        "q" * 100,
        "q" * 101,
        "ab" * 20_000,
        "é漢" * 90,
    ]
    texts += [
        passage,
        passage,
        passage[:100],
        passage[7:106],
        passage[3:104],
        passage * 3,
    ]
    texts += [make_text(20_000, 3), edited(make_text(20_000, 3), 600, 1), "=" * 70_000]
    # These two would match the passage if a window could cross a document boundary.
    texts += [make_text(30, 4) + passage[200:260], passage[260:320] + make_text(30, 5)]
    texts += [
        f"{make_text(4, seed % 40)} {line} {make_text(20, seed % 70)}"
        for seed in range(120)
    ]
    texts += ["".join(rng.choices("01", k=rng.randint(90, 400))) for _ in range(20)]
    return dict(enumerate(texts, -5))


@given(STRINGS)
@settings(deadline=None, database=None)
def test_matching_statistics_agree_with_naive_suffix_array(strings):
    symbols = [value for string in strings for value in (*string, -1)]
    suffix_array = sorted(
        range(len(symbols) + 1), key=lambda position: symbols[position:]
    )
    stats = [
        row for batch in RunIndex(strings).matching_statistics() for row in zip(*batch)
    ]
    assert len(stats) == sum(map(len, strings))
    for position, row, predecessor, length in stats:
        suffix = symbols[position : symbols.index(-1, position)]
        assert suffix_array[row] == position
        assert length == len(
            os.path.commonprefix([suffix, symbols[suffix_array[row - 1] :]])
        )
        assert length == 0 or predecessor == suffix_array[row - 1]


@given(STRINGS, st.integers(1, 6))
@settings(deadline=None, database=None)
def test_index_flags_duplicate_windows_after_first_occurrence(strings, window):
    seen, expected, offset = set(), [], 0
    for string in strings:
        for start in range(len(string) - window + 1):
            if string[start : start + window] in seen:
                expected.append(offset + start)
            seen.add(string[start : start + window])
        offset += len(string) + 1
    assert sorted(RunIndex(strings).repeated(window)) == expected


def test_duplicates_add_at_most_two_runs():
    single_index, duplicated_index = (
        RunIndex([make_text(200, 1).encode()] * copies) for copies in (1, 100)
    )
    assert len(duplicated_index.run_starts) <= len(single_index.run_starts) + 2


@pytest.mark.parametrize(
    "window, shard_bytes", [(100, 2**20), (100, 2**12), (12, 2**13)]
)
def test_remove_repeats_matches_brute_force(shuffling, window, shard_bytes):
    texts = varied_texts()
    result = remove_repeats(documents(shuffling, texts), window, shard_bytes)
    assert collect_by_id(result, "n_bytes", "spans", "kept") == brute_force(
        texts, window
    )


def test_multi_stage_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(recurrence, "KEYS_PER_BUCKET", 200)
    monkeypatch.setattr(recurrence, "MAX_FAN_OUT", 3)
    result = remove_repeats(documents(spark, varied_texts()))
    assert collect_by_id(result, "n_bytes", "spans", "kept") == brute_force(
        varied_texts()
    )


def test_repeated_substrings_query_matches_brute_force(spark):
    expected = {
        doc_id: (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in brute_force(
            stored_texts("sf0.01")
        ).items()
    }
    result = queries.repeated_substrings(spark, data_dir("sf0.01"))
    assert (
        collect_by_id(result, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
