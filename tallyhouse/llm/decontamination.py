"""Detect and remove benchmark contamination using only DataFrame functions.

The benchmark n-grams are broadcast as a hash table. A single pass over the corpus probes it with
every word n-gram, and hits are verified by comparing the words to rule out hash collisions. Only
hits and one row per document are shuffled. A benchmark too large to broadcast uses a shuffle join.

Words are runs of ASCII letters, digits and non-ASCII characters, with only A to Z lowercased. An
item shorter than the window is a single n-gram, and an item without words matches nothing. Items
that share an id count once; items with a null ``item_id`` produce hits but are not listed. See
``corpus`` for how malformed rows are handled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.corpus import (
    ascii_lower,
    document_id,
    document_text,
    staged,
    get_document_texts,
    exclude_documents,
)

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 128 * 2**20

_DELIMITERS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_DELIMITERS}]+"
_WORD_START = f"(?<=[{_DELIMITERS}])(?=[^{_DELIMITERS}])"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``n_words``, ``n_hit`` and the matched ``spans`` and ``items`` for each document.

    Spans are maximal runs of zero-based word positions with an exclusive end. ``items`` holds
    the matched benchmark ``item_id`` values as sorted strings.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    benchmark_ngrams, lengths = _build_benchmark_ngrams(
        benchmark, window, max_broadcast_bytes
    )
    doc_ngrams = _extract_ngrams(get_document_texts(docs), "doc_id", lengths)
    is_match = col("gram") == col("test_gram")
    # Always keep each document's first n-gram so that clean documents are reported too.
    hits = (
        doc_ngrams.join(benchmark_ngrams, "key", "left")
        .filter(is_match | (col("start") == 0))
        .select(
            "doc_id",
            "n_words",
            when(is_match, struct("start", size("gram").alias("length"))).alias("hit"),
            when(is_match, col("item_id")).alias("item_id"),
        )
    )
    hit_positions = transform(
        collect_set("hit"), lambda hit: sequence(hit.start, hit.start + hit.length - 1)
    )
    hits_by_doc = hits.groupBy("doc_id", "n_words").agg(
        sort_array(array_distinct(flatten(hit_positions))).alias("positions"),
        sort_array(collect_set("item_id")).alias("items"),
    )
    return hits_by_doc.select(
        "doc_id",
        col("n_words").cast("long"),
        size("positions").cast("long").alias("n_hit"),
        _runs(col("positions")).alias("spans"),
        "items",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_share: float = 0.0,
) -> DataFrame:
    """Drop documents whose fraction of contaminated words exceeds ``max_share``."""
    contamination = find_contamination(docs, benchmark, window)
    return exclude_documents(
        docs, contamination.filter(col("n_hit") > col("n_words") * max_share)
    )


def remove_contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated words and their trailing punctuation and whitespace from ``text``."""
    contaminated = find_contamination(docs, benchmark, window).filter("n_hit > 0")
    spans_by_doc = staged(
        contaminated.select(col("doc_id").alias("key"), "spans"), "contaminated"
    )
    keyed_docs = docs.select(document_id().alias("key"), struct("*").alias("row"))
    text, spans = col("row.text"), col("spans")
    cleaned_text = when(spans.isNull(), text).otherwise(_remove_spans(text, spans))
    cleaned_row = col("row").withField("text", cleaned_text).alias("row")
    return (
        keyed_docs.join(spans_by_doc, "key", "left").select(cleaned_row).select("row.*")
    )


def _build_benchmark_ngrams(
    benchmark: DataFrame, window: int, max_bytes: int
) -> tuple[DataFrame, list[int]]:
    """Return the benchmark n-grams, with a broadcast hint if they fit, and their distinct lengths."""
    items = benchmark.select(
        col("item_id").cast("string"), document_text().alias("text")
    )
    ngrams = _extract_ngrams(items, "item_id", [window]).filter("n_words > 0")
    ngrams = ngrams.select("key", col("gram").alias("test_gram"), "item_id").distinct()
    ngrams = staged(ngrams, "test-grams")
    row_bytes = octet_length(concat_ws("", "item_id", "test_gram")) + 16 * window + 80
    total_bytes, lengths = ngrams.agg(
        F.sum(row_bytes), collect_set(size("test_gram"))
    ).first()
    return broadcast(ngrams) if (total_bytes or 0) <= max_bytes else ngrams, sorted(
        lengths
    ) or [window]


def _extract_ngrams(texts: DataFrame, id_col: str, lengths: Sequence[int]) -> DataFrame:
    """Return each n-gram of the given lengths with its hash ``key``; a shorter text is one n-gram."""
    words = regexp_extract_all(ascii_lower(col("text")), lit(_WORD), 0)
    starts = sequence(lit(0), greatest(size("words") - col("length"), lit(0)))
    ngram = F.slice("words", col("start") + 1, col("length"))
    return (
        texts.select(id_col, words.alias("words"))
        .withColumn("length", explode(lit(list(lengths))))
        .withColumn("start", explode(starts))
        .select(id_col, size("words").alias("n_words"), "start", ngram.alias("gram"))
        .withColumn("key", xxhash64("gram"))
    )


def _runs(positions: Column) -> Column:
    """Collapse sorted, distinct positions into maximal consecutive (start, end) ranges."""
    run_starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda a, b: struct(a.alias("start"), (b + 1).alias("end")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    # With a space prepended, segment 0 is whatever precedes the first word and segment i + 1 is word i.
    segments = split(concat(lit(" "), text), _WORD_START)
    starts = array_prepend(transform(spans, lambda span: span.end + 1), 0)

    def select_clean_segments(segments: Column) -> Column:
        ends = array_append(
            transform(spans, lambda span: span.start + 1), size(segments)
        )
        return flatten(
            zip_with(starts, ends, lambda a, b: F.slice(segments, a + 1, b - a))
        )

    # Passing the segments through ``transform`` splits the text once instead of once per span.
    return substr(
        array_join(transform(array(segments), select_clean_segments)[0], ""), lit(2)
    )
