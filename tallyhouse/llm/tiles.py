"""Exact pairwise Jaccard similarity between the sets of two small blocks, using matrix products."""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tallyhouse.llm.arrays import Entries, mark_run_starts
from tallyhouse.llm.corpus import staged
from tallyhouse.operators.skew import lookup_join

_MATRIX_CELLS = 2**22
_BLOCK_FIELDS = ("doc_id", "size", "tokens", "copies")


class Block(NamedTuple):
    """A block of sets, flattened into ``tokens``; ``rows`` maps each token to its set's index."""

    ids: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    rows: np.ndarray
    copies: np.ndarray | None


class TileReporter(NamedTuple):
    """An output schema and a row builder for two blocks and their link and similarity matrices."""

    schema: str
    rows: Callable[[Block, Block, np.ndarray, np.ndarray], Entries]


def verify_tiles(
    tiles: DataFrame, blocks: DataFrame, threshold: Fraction, report: TileReporter
) -> DataFrame:
    """Find the links in each tile and convert them to rows with ``report``.

    A tile is a pair of blocks ``a`` and ``b``. A link is a pair of sets that meets ``threshold``.
    """
    joined = tiles = staged(tiles.distinct(), "tiles")
    available_fields = blocks.schema["sets"].dataType.elementType.names
    block_struct = struct(
        *[
            col("sets")[name].alias(name)
            for name in _BLOCK_FIELDS
            if name in available_fields
        ]
    )
    for side in ("a", "b"):
        side_blocks = blocks.select(
            col("block").alias(side), block_struct.alias(f"block_{side}")
        )
        joined = lookup_join(joined, side_blocks, side, keys_from=tiles)
    compare = partial(_compare_blocks, threshold=threshold, report=report)
    return joined.select("block_a", "block_b").mapInArrow(compare, report.schema)


def _compare_blocks(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, report: TileReporter
) -> Iterator[pa.RecordBatch]:
    def compare_pair(left: Block, right: Block) -> Entries:
        intersection = _compute_intersection_sizes(left, right)
        union = left.sizes[:, None] + right.sizes - intersection
        linked = intersection * threshold.denominator >= union * threshold.numerator
        return report.rows(left, right, linked, intersection / union)

    for batch in batches:
        sides = [map(_read_block, batch[name]) for name in ("block_a", "block_b")]
        results = list(map(compare_pair, *sides))
        yield pa.record_batch(
            {
                name: np.concatenate([result[name] for result in results])
                for name in results[0]
            }
        )


def _read_block(block: pa.StructScalar) -> Block:
    ids, sizes, token_sets = (
        block[name].values for name in ("doc_id", "size", "tokens")
    )
    rows = np.arange(len(ids)).repeat(np.diff(token_sets.offsets.to_numpy()))
    copies = block["copies"].values.to_numpy() if "copies" in block else None
    return Block(
        ids.to_numpy(), sizes.to_numpy(), token_sets.flatten().to_numpy(), rows, copies
    )


def _compute_intersection_sizes(left: Block, right: Block) -> np.ndarray:
    """Count the tokens that each set in ``left`` shares with each set in ``right``."""
    num_left = len(left.ids)
    num_rows = len(left.ids) + len(right.ids)
    tokens = np.append(left.tokens, right.tokens)
    order = np.argsort(tokens)
    rows = np.append(left.rows, right.rows + num_left)[order]
    columns = np.cumsum(mark_run_starts(tokens[order])) - 1
    intersection = np.zeros((num_left, num_rows - num_left), np.int64)
    chunk_width = _MATRIX_CELLS // num_rows
    for start in range(0, columns[-1] + 1, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        matrix = np.zeros((num_rows, columns[chunk][-1] + 1 - start), np.float32)
        matrix[rows[chunk], columns[chunk] - start] = 1
        intersection += (matrix[:num_left] @ matrix[num_left:].T).astype(np.int64)
    return intersection


def _deduplicate_links(left: Block, right: Block, linked: np.ndarray) -> np.ndarray:
    """Drop symmetric duplicates and self-links when a block is compared with itself."""
    return np.triu(linked, 1) if left.ids[0] == right.ids[0] else linked


def _extract_links(
    left: Block, right: Block, linked: np.ndarray, similarity: np.ndarray
) -> Entries:
    rows, columns = np.nonzero(_deduplicate_links(left, right, linked))
    a, b = np.sort([left.ids[rows], right.ids[columns]], axis=0)
    return {"a": a, "b": b, "similarity": similarity[rows, columns]}


def _compute_degrees(left: Block, right: Block, linked: np.ndarray, _) -> Entries:
    """Count the documents linked to each set, weighting each neighbour by its ``copies``."""
    unique_links = _deduplicate_links(left, right, linked)
    degrees = np.append(unique_links @ right.copies, left.copies @ unique_links)
    return {"original": np.append(left.ids, right.ids), "n": degrees}


def _compute_spanning_links(
    left: Block, right: Block, linked: np.ndarray, _
) -> Entries:
    """Link each document to the smallest id in its connected component within the tile."""
    sentinel = np.iinfo(np.int64).max
    left_labels, right_labels = left.ids, right.ids
    while True:
        right_labels = np.minimum(
            right_labels, np.where(linked.T, left_labels, sentinel).min(axis=1)
        )
        new_labels = np.minimum(
            left_labels, np.where(linked, right_labels, sentinel).min(axis=1)
        )
        if np.array_equal(new_labels, left_labels):
            break
        left_labels = new_labels
    edges = np.unique(
        [np.append(left_labels, right_labels), np.append(left.ids, right.ids)], axis=1
    )
    a, b = edges[:, edges[0] != edges[1]]
    return {"a": a, "b": b}


LINKS = TileReporter("a long, b long, similarity double", _extract_links)
DEGREES = TileReporter("original long, n long", _compute_degrees)
SPANNING_LINKS = TileReporter("a long, b long", _compute_spanning_links)
