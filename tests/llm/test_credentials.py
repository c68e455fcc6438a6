"""Tests for secret detection. All keys, passwords and hosts are fake."""

import hashlib
import random
import re

from tallyhouse.llm import queries
from tallyhouse.llm.credentials import find_secrets
from tests.llm.support import (
    collect_by_id,
    documents,
    make_text,
    stored_texts,
    write_corpus,
)

KEY_ID = "AKIA" + "TEST" * 4
BARE_KEY = "madeUp+Key/0" * 3 + "abCD"
BASE_RULES = {
    "assign": r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
    "access": "(AKIA[A-Z0-9]+)",
    "hex": "([0-9a-f]+)",
}
MIN_LENGTHS = {"assign": 12, "access": 18, "hex": 16}


def brute_force(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern) in enumerate(BASE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= MIN_LENGTHS[kind]
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = [serialized.count(kind) for kind in BASE_RULES]
    return *counts, hashlib.sha256(serialized.encode()).hexdigest()


def test_strong_findings_match_brute_force(spark, tmp_path):
    fragments = ["Token", "api_key", "=", ": ", '"', " ", "🛒é", "\n\n", "zz"]
    fragments += ["AKIA", KEY_ID, "0123abcd"]
    rng = random.Random(0)
    texts = [
        None,
        "",
        f"{make_text(30_000, 1)} {KEY_ID} " * 3,
        *stored_texts("sf0.01").values(),
    ]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    result = queries.secret_findings(
        spark, write_corpus(tmp_path, dict(enumerate(texts)))
    )
    expected = dict(enumerate(map(brute_force, texts)))
    assert (
        collect_by_id(result, "n_assign", "n_access", "n_hex", "base_sha256")
        == expected
    )


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        "user=alice": [],
        "password=tiger": [],
        BARE_KEY: [],
        "user=alice host=db.test": [],
        "password=tiger secret=lions": [],
        "user=alice password=tiger": ["account+", "short_secret+"],
        f"{KEY_ID}\n{BARE_KEY}": ["access+", "bare_key+"],
        f"{KEY_ID}\n\n{BARE_KEY}": ["access"],
        "[one]\nuser=alice\n[two]\npassword=tiger\n10.0.0.1:80": [
            "short_secret+",
            "address+",
        ],
        "see https://api.test/v1, token: made-up-long-token": ["url+", "assign+"],
        "user=alice" + " " * 200 + "password=tiger": ["account+", "short_secret+"],
        "user=alice" + " " * 201 + "password=tiger": [],
    }
    findings = collect_by_id(
        find_secrets(documents(spark, dict(enumerate(cases)))), "findings"
    )
    kinds = {
        text: [f.kind + "+" * f.linked for f in findings[n]]
        for n, text in enumerate(cases)
    }
    assert kinds == cases


def test_linking_many_candidates_matches_brute_force(spark):
    rng, text, candidates, scope = random.Random(1), "", [], 0
    for _ in range(1500):
        part = rng.choice(["user=alice", "password=tiger"])
        candidates.append((len(text), len(text) + len(part), part, scope))
        gap = rng.choice([" " + "🛒" * rng.randrange(40)] * 9 + ["\n\n"])
        text, scope = text + part + gap, scope + (gap == "\n\n")
    expected = [
        (start, end)
        for start, end, part, scope in candidates
        if any(
            max(a - end, start - b) <= 25
            for a, b, p, s in candidates
            if p != part and s == scope
        )
    ]
    (findings,) = collect_by_id(
        find_secrets(documents(spark, {1: text}), max_gap=25), "findings"
    ).values()
    assert [(finding.start, finding.end) for finding in findings] == expected
