"""Detect secrets and multi-part credentials using only DataFrame functions.

Each rule matches one of three roles: identifier, secret or endpoint. Strong matches are always
reported. Weak matches, such as a user name, a short password or a URL, are not sensitive on their
own. They are reported only if a complementary match is nearby in the same scope: a secret for an
identifier or endpoint, and either of those for a secret. Blank lines, ``---`` lines and
``[section]`` headings start a new scope.

Offsets are zero-based code point positions with an exclusive end. See ``corpus`` for how malformed
rows are handled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.llm.corpus import staged, get_document_texts

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_GAP = 200


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost, non-overlapping matches of a Java ``pattern``.

    Matches that do not contain the ``confirm`` regex are dropped. ``pattern`` must not match the
    empty string.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    confirm: str = ""


_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_ASSIGNMENT_PREFIX = (
    f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}"
)
_ASSIGNMENT = f"{_SECRET_ASSIGNMENT_PREFIX}{_VALUE_CHAR}+"
_BASE64 = "[A-Za-z0-9+/]"
_PORT = "(?::[0-9]+)?"

STRONG_RULES = (
    Rule(
        "assign",
        SECRET,
        _ASSIGNMENT,
        True,
        f"^{_SECRET_ASSIGNMENT_PREFIX}{_VALUE_CHAR}{{12}}",
    ),
    Rule("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}", True),
    Rule("hex", SECRET, "[0-9a-f]{16,}", True),
)
WEAK_RULES = (
    Rule(
        "short_secret",
        SECRET,
        _ASSIGNMENT,
        confirm=f"^{_SECRET_ASSIGNMENT_PREFIX}{_VALUE_CHAR}{{4,11}}$",
    ),
    Rule(
        "bare_key",
        SECRET,
        f"(?<!{_BASE64}){_BASE64}{{40}}(?!{_BASE64})",
        confirm="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9+/])",
    ),
    Rule(
        "account",
        IDENTIFIER,
        f"(?i:user(?:_?name)?|login|(?:client|account|key)_?id){_ASSIGNMENT_OPERATOR}[A-Za-z0-9_.@-]{{3,}}",
    ),
    Rule(
        "url", ENDPOINT, r"""\b[A-Za-z][A-Za-z0-9+]{1,15}://[^\s"'<>]*[^\s"'<>.,;)]"""
    ),
    Rule(
        "host",
        ENDPOINT,
        f"(?i:host(?:name)?|server){_ASSIGNMENT_OPERATOR}[A-Za-z0-9.-]{{3,}}+(?!://){_PORT}",
    ),
    Rule(
        "address",
        ENDPOINT,
        r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]+)?(?!\.?[0-9])",
    ),
)
RULES = (*STRONG_RULES, *WEAK_RULES)

_SCOPE_BREAK = Rule(
    "", "", r"\n[\x20\t]*+(?:---|\[[^\[\]\n]{1,80}\])?[\x20\t\r]*+(?=\n)"
)


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, max_gap: int = MAX_GAP
) -> DataFrame:
    """Return each ``doc_id`` with its ``findings``, sorted by start offset and then rule order.

    A finding has ``start``, ``end``, ``kind``, ``role``, ``strong`` and ``linked``, which is true
    if a complementary match is within ``max_gap`` characters in the same scope.
    """
    scanned = staged(
        get_document_texts(docs).select("doc_id", _scan(rules).alias("matches")),
        "matches",
    )
    matches = staged(_extract_confirmed_matches(scanned, rules), "credential-parts")
    reported = _link_matches(matches, max_gap).filter("strong OR linked")
    finding = struct("start", "rule", "end", "kind", "role", "strong", "linked")
    sorted_findings = transform(
        sort_array(collect_list(finding)), lambda f: f.dropFields("rule")
    )
    findings_by_doc = reported.groupBy("doc_id").agg(sorted_findings.alias("findings"))
    all_docs = scanned.select("doc_id").join(findings_by_doc, "doc_id", "left")
    return all_docs.withColumn("findings", coalesce("findings", array()))


def _scan(rules: Sequence[Rule]) -> Column:
    """Build an array column of all rule matches and scope breaks in ``text``."""
    # Prefilter with a single regex, since nothing is reported without a strong match or a secret.
    prefilter_patterns = dict.fromkeys(
        rule.pattern for rule in rules if rule.strong or rule.role == SECRET
    )
    is_candidate = col("text").rlike(
        "|".join(f"(?:{pattern})" for pattern in prefilter_patterns)
    )
    matches = [
        _matches(rule, rule_index)
        for rule_index, rule in enumerate((*rules, _SCOPE_BREAK))
    ]
    return when(is_candidate, concat(*matches))


def _extract_confirmed_matches(scanned: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per confirmed match, with its offsets and scope number."""
    matches = scanned.select("doc_id", inline("matches")).repartition("doc_id")
    rule_window = Window.partitionBy("doc_id", "rule").orderBy("index")
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    is_break = col("rule") == len(rules)
    rule_columns = {
        name: get(lit([getattr(rule, name) for rule in rules]), "rule")
        for name in ("kind", "role", "strong")
    }
    return (
        matches.withColumn("end", F.sum(col("gap") + col("length")).over(rule_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", count_if(is_break).over(doc_window))
        .filter(col("confirmed") & ~is_break)
        .select("doc_id", "scope", "rule", "start", "end")
        .withColumns(rule_columns)
    )


def _matches(rule: Rule, rule_index: int) -> Column:
    """Return a rule's matches with their lengths and preceding gaps; a running sum gives offsets."""
    pairs = arrays_zip(
        regexp_extract_all("text", lit(rule.pattern), 0).alias("match"),
        split("text", rule.pattern).alias("gap"),
    )
    return transform(
        F.filter(pairs, lambda pair: pair["match"].isNotNull()),
        lambda pair, index: struct(
            lit(rule_index).alias("rule"),
            index.alias("index"),
            length(pair["gap"]).alias("gap"),
            length(pair["match"]).alias("length"),
            pair["match"].rlike(rule.confirm).alias("confirmed"),
        ),
    )


def _link_matches(matches: DataFrame, max_gap: int) -> DataFrame:
    """Add a ``linked`` flag using a range join against nearby complementary matches.

    The join key includes a bin as wide as the search distance. Matches of one rule don't overlap,
    so each bin holds a bounded number of matches however many a document has. Broadcast joins are
    avoided because the matches compress so well that Spark greatly underestimates their size.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        width = max_gap + 1
        return explode(sequence(floor(start / width), floor(end / width))).alias("bin")

    is_secret = col("role") == SECRET
    low = col("start") - max_gap
    high = col("end") + max_gap
    search_ranges = matches.select(
        struct("doc_id", "scope", (~is_secret).alias("secret")).alias("side"),
        explode_bins(low, high),
        low.alias("low"),
        high.alias("high"),
    )
    join_key = struct("doc_id", "scope", is_secret.alias("secret")).alias("side")
    match_keys = ["doc_id", "rule", "start"]
    linked = (
        matches.select(
            *match_keys, "end", join_key, explode_bins(col("start"), col("end"))
        )
        .join(search_ranges.hint("merge"), ["side", "bin"])
        .filter((col("start") <= col("high")) & (col("end") >= col("low")))
        .select(*match_keys, lit(True).alias("linked"))
        .distinct()
    )
    return matches.join(linked.hint("merge"), match_keys, "left").fillna(
        {"linked": False}
    )
