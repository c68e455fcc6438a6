"""Detect hashed keys that occur more than once across a corpus.

Most of a corpus has no duplicates, so this pass serves as a cheap prefilter. Each text has hundreds
of keys, so they are shuffled as packed arrays instead of as rows. With very many buckets those
arrays would be tiny, so keys are then shuffled to groups of buckets first and repacked there.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    Entries,
    mark_run_starts,
    mix64,
    mark_singleton_runs,
    iter_text_chunks,
)
from tallyhouse.session import shuffle_partitions

Layout = Mapping[str, type]

KEYS_PER_BUCKET = 2**20
MAX_FAN_OUT = 4096

_STRETCH = 4096


def screen_recurring_keys(
    texts: DataFrame,
    extract: Callable[[pa.Table], Entries],
    extra_fields: Layout,
    summarise: Callable[[Entries], Entries],
    schema: str,
    expected_keys: int,
) -> DataFrame:
    """Extract entries from all texts, flag duplicate keys in ``recurs``, and summarise per bucket.

    ``extract`` converts rows with a binary ``text`` into arrays: a 64-bit ``key``, its ``doc_id``
    and the ``extra_fields``. ``summarise`` receives one bucket's entries, with keys truncated to 32
    bits, and returns columns matching ``schema``. The flag has no false negatives, and false
    positives are very rare.
    """
    n_partitions = shuffle_partitions(texts.sparkSession)
    buckets, group_size = max(-(-expected_keys // KEYS_PER_BUCKET), n_partitions), 1
    while group_size * MAX_FAN_OUT < buckets:
        group_size *= MAX_FAN_OUT
    layout = {"key": np.uint32, "recurs": np.bool_, "doc_id": np.int64, **extra_fields}
    shuffle_layout = {**layout, "bucket": np.uint32} if group_size > 1 else layout
    packed_schema = ", ".join(
        ["`group` int", *(f"`{name}` binary" for name in shuffle_layout)]
    )

    def extract_and_pack(
        batches: Iterator[pa.RecordBatch], group_size: int
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield _pack(
                _assign_buckets(extract(chunk), buckets), shuffle_layout, group_size
            )

    def repack(
        batches: Iterator[pa.RecordBatch], group_size: int
    ) -> Iterator[pa.RecordBatch]:
        return (
            _pack(_unpack(batch, shuffle_layout), shuffle_layout, group_size)
            for batch in batches
        )

    def summarise_bucket(table: pa.Table) -> pa.Table:
        entries = _unpack(table, layout)
        is_duplicate, _ = _mark_duplicate_keys(entries["key"])
        return pa.table(
            summarise({**entries, "recurs": entries["recurs"] | is_duplicate})
        )

    # An entry's bucket depends on its chunk, so sort to keep chunks deterministic on task retries.
    df = texts.sortWithinPartitions(texts.drop("text").columns)
    df = df.mapInArrow(partial(extract_and_pack, group_size=group_size), packed_schema)
    while group_size := group_size // MAX_FAN_OUT:
        rebalanced = df.hint("rebalance", "group").sortWithinPartitions("group")
        df = rebalanced.mapInArrow(
            partial(repack, group_size=group_size), packed_schema
        )
    return (
        df.repartitionById(n_partitions, "group")
        .groupBy("group")
        .applyInArrow(summarise_bucket, schema)
    )


def _mark_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for keys that occur more than once and for each key's first occurrence."""
    order = np.argsort(keys)
    is_run_start = mark_run_starts(keys[order])
    in_duplicate_run = ~mark_singleton_runs(is_run_start)
    is_duplicate = np.zeros_like(is_run_start)
    is_duplicate[order[in_duplicate_run]] = True
    is_first = ~is_duplicate
    is_first[
        np.minimum.reduceat(
            order[in_duplicate_run], np.flatnonzero(is_run_start[in_duplicate_run])
        )
    ] = True
    return is_duplicate, is_first


def _assign_buckets(entries: Entries, buckets: int) -> Entries:
    is_duplicate, is_first = _mark_duplicate_keys(entries["key"])
    # Only a key's first entry in each chunk is bucketed by key. The rest are known duplicates and
    # are bucketed by document segment, which avoids skew from hot keys.
    segment_id = entries["doc_id"] ^ (np.arange(len(is_duplicate)) // _STRETCH << 40)
    partition_key = np.where(
        is_first, entries["key"], mix64(segment_id.view(np.uint64))
    )
    return {
        **entries,
        "recurs": is_duplicate,
        "bucket": (partition_key >> 32) % buckets,
    }


def _pack(entries: Entries, layout: Layout, group_size: int) -> pa.RecordBatch:
    """Serialise entries into one row per ``group`` of buckets, with a binary column per field."""
    group = entries["bucket"] // group_size
    order = np.argsort(
        group.astype(np.min_scalar_type(group.max(initial=0))), kind="stable"
    )
    group_starts = np.flatnonzero(mark_run_starts(group[order]))
    columns = {"group": group[order[group_starts]].astype(np.int32)}
    for name, dtype in layout.items():
        values = entries[name][order].astype(dtype)
        offsets = (np.append(group_starts, len(order)) * values.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(group_starts), buffers)
    return pa.record_batch(columns)


def _unpack(packed: pa.Table | pa.RecordBatch, layout: Layout) -> Entries:
    return {
        n: np.frombuffer(b"".join(packed[n].to_pylist()), dtype)
        for n, dtype in layout.items()
    }
