import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.license_templates import TEMPLATES
from tallyhouse.llm.licenses import LicenseIndex, Template, align, winnow
from tests.llm.support import collect_by_id, make_text, stored_texts
from tests.support import data_dir

INDEX = LicenseIndex(TEMPLATES)
WORDINGS = [(name, text.replace("{", "").replace("}", "")) for name, text in TEMPLATES]
WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=12)
NOTICES = {
    "Apache-2.0": "Apache License, Version 2.0",
    "CC-BY-NC-4.0": "under CC BY-NC 4.0",
    "GPL-3.0-only": "GNU General Public License, version 3",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
    "MIT": "under the MIT License",
}


@pytest.mark.parametrize("name, wording", WORDINGS, ids=[name for name, _ in WORDINGS])
def test_each_template_matches_with_exact_span_and_license(name, wording):
    notice = "\n * ".join(wording.upper().split()).rstrip(".")
    prefix = f"🛒 {make_text(50, 1)}: "
    matches = INDEX.scan(f"{prefix}{notice}. {make_text(50, 2)}")
    assert matches == [(len(prefix), len(prefix) + len(notice), name, 1.0)]


def test_edited_license_matches_with_partial_coverage():
    full_text = max((text for name, text in WORDINGS if name == "MIT"), key=len)
    words = full_text.replace("/", " ").split()
    edited_words = [
        *words[:10],
        "inserted",
        "words",
        *words[10:30],
        "other",
        *words[35:],
    ]
    ((*_, name, coverage),) = INDEX.scan(" ".join(edited_words))
    assert (name, coverage) == ("MIT", (len(words) - 5) / len(words))
    assert INDEX.scan(" ".join(words[: len(words) * 2 // 3])) == []


def test_other_versions_and_plain_prose_do_not_match():
    assert (
        INDEX.scan(
            f"Licensed under the Apache License, Version 1.1. {make_text(50_000, 3)}"
        )
        == []
    )


def test_matches_every_occurrence_of_repeated_notices():
    assert (
        len(INDEX.scan("All rights reserved. Released under the MIT License. " * 300))
        == 600
    )
    assert len(INDEX.scan("All rights reserved. " * 300)) == 300


@given(WORDS, WORDS)
@settings(deadline=None, database=None)
def test_wide_band_alignment_matches_full_smith_waterman_score(template_words, words):
    scores = np.zeros((len(template_words) + 1, len(words) + 1), int)
    for i, j in np.ndindex(len(template_words), len(words)):
        diagonal = scores[i, j] + (2 if template_words[i] == words[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    assert (
        align(
            Template("", template_words, [False] * len(template_words)), words, -12, 12
        ).score
        == scores.max()
    )


@given(st.lists(st.integers(0, 9), min_size=4))
@settings(deadline=None, database=None)
def test_winnowing_selects_minimum_hash_in_every_window(hashes):
    positions = winnow(np.array(hashes), 4)
    for start in range(len(hashes) - 3):
        assert min(hashes[start : start + 4]) in [
            hashes[p] for p in positions if start <= p < start + 4
        ]


def test_license_query_matches_substring_search(spark):
    licenses_by_id = collect_by_id(
        queries.license_matches(spark, data_dir("sf0.01")), "licenses"
    )
    for doc_id, text in stored_texts("sf0.01").items():
        normalized = " ".join(text.replace("|", " ").lower().split())
        assert licenses_by_id[doc_id] == ",".join(
            name for name in NOTICES if NOTICES[name].lower() in normalized
        )
