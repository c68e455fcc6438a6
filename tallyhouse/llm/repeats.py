"""Exact substring deduplication using run-length Burrows-Wheeler indexes.

A byte is removed if it lies in a window of ``window`` bytes that also occurs earlier: in a document
with a smaller id, or at a smaller offset in the same document. Windows never cross documents, may
overlap, and are matched against the original input. Texts are processed as UTF-8 bytes, so removing
a span can split a character.

A single index of the whole corpus is too large, and comparing every pair of shards is quadratic.
The data is therefore sharded by content, so that identical windows land in the same shard:

1. Each window selects an anchor (minimizer), a short substring chosen by hash. Consecutive windows
   with the same anchor form a piece. A piece whose anchor is unique in the corpus has no repeats.
2. The remaining pieces are deduplicated, keeping the first occurrence, and sharded by anchor.
3. Each shard, now small and repetitive, gets a ``RunIndex``. Its matching statistics find the long
   matches, which identify each window's first occurrence. All other step 2 windows are removed.

If an anchor has too many distinct pieces for one shard, they are split into single windows, which
are sharded by their own hash. Long texts are processed in segments. See ``corpus`` for how
irregular rows are handled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    Entries,
    extend_hashes,
    ranges,
    mark_run_starts,
    mix64,
)
from tallyhouse.llm.corpus import (
    filter_by_keys,
    staged,
    get_document_texts,
    assign_canonical_ids,
    exclude_documents,
)
from tallyhouse.llm.recurrence import screen_recurring_keys
from tallyhouse.llm.run_index import RunIndex
from tallyhouse.session import shuffle_partitions

WINDOW_BYTES = 100
SHARD_BYTES = 2**20
SEGMENT_BYTES = 2**16

# Anchors are chosen this many windows at a time, so that a rank and an offset fit 16 bits each.
_SLICE = 2**15
_WINDOW_RANGE_SCHEMA = "doc_id long, start int, count int"


def find_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each ``doc_id`` that contains repeats, with the maximal byte ``spans`` to remove."""
    if not 8 <= window <= _SLICE:
        raise ValueError(f"a window must have 8 to {_SLICE} bytes")
    texts = get_document_texts(docs)
    doc_map = assign_canonical_ids(texts).filter(col("n_bytes") >= window)
    is_duplicate = col("doc_id") != col("original")
    canonical_texts = exclude_documents(texts, doc_map.filter(is_duplicate))
    total_bytes = doc_map.filter(~is_duplicate).agg(F.sum("n_bytes")).first()[0] or 0

    candidates = screen_recurring_keys(
        _split_into_segments(canonical_texts, window),
        partial(_extract_anchor_entries, window=window),
        {"start": np.int32, "count": np.uint16},
        _select_recurring_entries,
        f"{_WINDOW_RANGE_SCHEMA}, anchor long",
        expected_keys=2 * total_bytes // (window - _get_anchor_length(window) + 2),
    )
    piece_list = collect_list(struct("start", "count", "anchor")).alias("pieces")
    relative_start = col("start") % SEGMENT_BYTES
    by_segment = candidates.groupBy(
        "doc_id", (col("start") - relative_start).alias("offset")
    )
    candidates = staged(by_segment.agg(piece_list), "suspects")
    content = substring("text", relative_start + 1, col("count") + window - 1)
    pieces = (
        _split_into_segments(texts, window)
        .join(candidates, ["doc_id", "offset"])
        .select("doc_id", "text", inline("pieces"))
        .withColumn("bytes", content)
    )
    first_occurrences = _find_first_occurrences(
        staged(_deduplicate_pieces(pieces), "pieces"), window, shard_bytes
    )
    weighted_ranges = _with_multiplicity(
        candidates.select("doc_id", inline("pieces")), 1
    ).union(first_occurrences)

    full_span = array(
        struct(lit(0).alias("start"), col("n_bytes").cast("int").alias("end"))
    )
    return _merge_repeated_spans(weighted_ranges, window).union(
        doc_map.filter(is_duplicate).select("doc_id", full_span)
    )


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return every ``doc_id`` with ``n_bytes``, the removed ``spans`` and the ``kept`` bytes."""
    repeats = staged(find_repeats(docs, window, shard_bytes), "repeats")
    texts = get_document_texts(docs).withColumn("text", col("text").cast("binary"))
    affected_text = when(isnotnull("spans"), col("text"))
    return texts.join(repeats, "doc_id", "left").select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        coalesce(
            arrow_udf(_remove_spans, "binary")(affected_text, "spans"), "text"
        ).alias("kept"),
    )


def _split_into_segments(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping byte segments by ``offset``; each window fits in exactly one."""
    last_start = greatest(octet_length("text") - window, lit(0))
    segment = substring("text", col("offset") + 1, SEGMENT_BYTES + window - 1)
    return (
        texts.withColumn("text", col("text").cast("binary"))
        .withColumn("offset", explode(sequence(lit(0), last_start, lit(SEGMENT_BYTES))))
        .withColumn("text", segment)
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes | None, text_spans: pa.ListScalar) -> bytes | None:
        if text is None:
            return None
        starts, ends = (column.to_pylist() for column in text_spans.values.flatten())
        return b"".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, None])
        )

    return pa.array(
        [
            remove_from_text(text.as_py(), text_spans)
            for text, text_spans in zip(texts, spans)
        ],
        pa.binary(),
    )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Keep the first occurrence of each distinct piece, combining duplicates before the shuffle."""
    first_occurrence = F.min(struct("doc_id", "start", "count")).alias("first")
    return (
        pieces.groupBy("anchor", "bytes")
        .agg(first_occurrence)
        .select("anchor", "bytes", "first.*")
    )


def _with_multiplicity(pieces: DataFrame, multiplicity: int) -> DataFrame:
    return pieces.select("doc_id", "start", "count", lit(multiplicity).alias("times"))


def _find_first_occurrences(
    pieces: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return window ranges whose ``times`` sum to -1 for a first occurrence and to 0 otherwise."""
    anchor_sizes = pieces.groupBy("anchor").agg(
        F.sum(col("count") + window).alias("load")
    )
    hot_anchors = staged(
        anchor_sizes.filter(col("load") > shard_bytes // 4).select("anchor"), "crowded"
    )
    anchor = col("anchor")
    hot_pieces = filter_by_keys(pieces, anchor, hot_anchors)
    window_content = substring("bytes", col("offset") + 1, window)
    windows = hot_pieces.withColumn(
        "offset", explode(sequence(lit(0), col("count") - 1))
    )
    windows = windows.select(
        xxhash64(window_content).alias("anchor"),
        window_content.alias("bytes"),
        "doc_id",
        (col("start") + col("offset")).alias("start"),
        lit(1).alias("count"),
    )
    recurring = windows.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1")
    candidates = staged(
        filter_by_keys(windows, anchor, recurring.select("anchor")), "windows"
    )

    to_index = filter_by_keys(pieces, anchor, hot_anchors, "left_anti").union(
        _deduplicate_pieces(candidates)
    )
    total_bytes = (
        pieces.union(candidates).agg(F.sum(col("count") + window)).first()[0] or 0
    )
    num_partitions = shuffle_partitions(pieces.sparkSession)
    num_shards = num_partitions * (total_bytes // (num_partitions * shard_bytes) + 1)
    first_windows = (
        to_index.withColumn("shard", pmod(anchor, lit(num_shards)).cast("int"))
        .repartitionById(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_first_windows(shard, window), _WINDOW_RANGE_SCHEMA
        )
    )
    return (
        _with_multiplicity(first_windows, -1)
        .union(_with_multiplicity(hot_pieces, -1))
        .union(_with_multiplicity(candidates, 1))
    )


def _merge_repeated_spans(weighted_ranges: DataFrame, window: int) -> DataFrame:
    """Merge the windows whose ``times`` sum to 1 into maximal byte spans."""
    endpoints = "array(struct(start AS at, times), struct(start + count AS at, -times AS times))"
    deltas = weighted_ranges.select("doc_id", inline(expr(endpoints))).groupBy(
        "doc_id", "at"
    )
    deltas = deltas.agg(F.sum("times").alias("step")).filter("step != 0")

    def collect_positions(delta: int, position: Column) -> Column:
        return sort_array(collect_list(when(col("step") == delta, position)))

    bounds = deltas.groupBy("doc_id").agg(
        collect_positions(1, col("at")).alias("starts"),
        collect_positions(-1, col("at") + window - 1).alias("ends"),
    )
    starts = F.filter(
        "starts", lambda pos, i: coalesce(pos > get("ends", i - 1), lit(True))
    )
    ends = F.filter(
        "ends", lambda pos, i: coalesce(pos < get("starts", i + 1), lit(True))
    )
    spans = arrays_zip(starts.alias("start"), ends.alias("end"))
    return bounds.select("doc_id", spans.alias("spans"))


def _get_anchor_length(window: int) -> int:
    """Return the anchor length in bytes: about a third of the window, as a multiple of 8."""
    return 8 * max(window // 24, 1)


def _extract_anchor_entries(segments: pa.Table, window: int) -> Entries:
    """Split segments into pieces and return each piece's anchor hash, start and window count."""
    doc_ids, offsets = (segments[name].to_numpy() for name in ("doc_id", "offset"))
    texts = segments["text"].to_pylist()
    data = b"".join([*texts, bytes(window)])
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    run_starts, anchors = _find_minimizers(
        words, len(data) - window + 1, window - _get_anchor_length(window) + 1
    )

    bounds = np.cumsum([0, *map(len, texts)])
    segment_idx = np.searchsorted(bounds[:-1], anchors, side="right") - 1
    start = np.maximum(run_starts, bounds[segment_idx])
    count = (
        np.minimum(
            np.append(run_starts[1:], len(data)), bounds[segment_idx + 1] - window + 1
        )
        - start
    )
    anchors, segment_idx, start, count = (
        values[count > 0] for values in (anchors, segment_idx, start, count)
    )
    key = words[anchors]
    for offset in range(8, _get_anchor_length(window), 8):
        key = extend_hashes(key, words[anchors + offset])
    start += offsets[segment_idx] - bounds[segment_idx]
    return {
        "key": mix64(key),
        "doc_id": doc_ids[segment_idx],
        "start": start,
        "count": count,
    }


def _find_minimizers(
    words: np.ndarray, num_windows: int, num_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the minimizer changes, and each new minimizer's position.

    The minimizer is the word with the smallest hash among a window's first ``num_candidates``
    words. Ties go to the leftmost word, so the choice depends only on the window's bytes.
    """
    run_starts, anchors = [], []
    offsets = np.arange(_SLICE + num_candidates, dtype=np.uint32)
    for slice_start in range(0, num_windows, _SLICE):
        hashes = (
            words[
                slice_start : min(slice_start + _SLICE, num_windows)
                + num_candidates
                - 1
            ]
            * GOLDEN_GAMMA
        )
        minima = (hashes >> 48).astype(np.uint32) << 16 | offsets[: len(hashes)]
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        changes = np.flatnonzero(mark_run_starts(minima))
        run_starts.append(changes + slice_start)
        anchors.append((minima[changes] & 0xFFFF).astype(np.int64) + slice_start)
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)
    is_new_anchor = mark_run_starts(anchors)
    return run_starts[is_new_anchor], anchors[is_new_anchor]


def _select_recurring_entries(entries: Entries) -> Entries:
    doc_id, start, count, key = (
        entries[name][entries["recurs"]] for name in ("doc_id", "start", "count", "key")
    )
    return dict(
        doc_id=doc_id, start=start, count=count.astype(np.int32), anchor=key.astype(int)
    )


def _find_first_windows(shard: pa.Table, window: int) -> pa.Table:
    """Return the ranges of windows in a shard that have no earlier occurrence."""
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    index = RunIndex(shard["bytes"].to_pylist())
    piece_starts = index.ends - index.lengths
    is_first = np.zeros(index.ends[-1] + 1, np.int8)
    is_first[ranges(piece_starts, index.lengths - window + 1)] = 1
    is_first[index.repeated(window)] = 0
    low, high = np.flatnonzero(np.diff(is_first, prepend=0)).reshape(-1, 2).T
    piece_idx = np.searchsorted(index.ends, low)
    start = shard["start"].to_numpy()[piece_idx] + low - piece_starts[piece_idx]
    columns = [
        shard["doc_id"].take(piece_idx),
        start.astype(np.int32),
        (high - low).astype(np.int32),
    ]
    return pa.table(columns, ["doc_id", "start", "count"])
