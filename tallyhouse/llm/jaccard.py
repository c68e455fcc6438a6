"""Exact Jaccard self-join on word shingles, using token-combination prefix filtering.

1. Identical texts are represented by their first (canonical) document.
2. Two similar sets share many tokens within their extended prefixes, even when ordered by hash.
   A text with too few recurring prefix tokens cannot have a match, which prunes most of a corpus.
3. The shingles of the remaining texts are sorted by frequency, and similar texts are packed into
   blocks of bounded size.
4. Blocks are indexed by the signatures from ``prefixes``. Two blocks that share a signature form a
   tile, and a tile's intersections are counted exactly with one matrix product.

A large cluster of near-duplicates therefore costs a few tiles per block instead of a row per pair.
Words are split on ASCII whitespace, with only A to Z lowercased. A text shorter than a shingle is a
single shingle, and a text without words matches nothing. Shingles are compared as 57-bit hashes.
See ``corpus`` for how malformed rows are handled.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    Entries,
    hash_ngrams,
    mark_run_starts,
    iter_text_chunks,
)
from tallyhouse.llm.corpus import (
    deduplicate_by_id,
    filter_by_keys,
    staged,
    get_document_texts,
    assign_canonical_ids,
    exclude_documents,
)
from tallyhouse.llm.prefixes import (
    level,
    ranked,
    compute_prefix_bounds,
    compute_signatures,
)
from tallyhouse.llm.recurrence import screen_recurring_keys
from tallyhouse.llm.tiles import DEGREES, LINKS, SPANNING_LINKS, verify_tiles
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.skew import lookup_join, tiled_join

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_DOCUMENTS = 256
# A signature in more blocks than this is hot: its tiles are deferred until components are known.
HOT_SIGNATURE_BLOCKS = 8

# Each document counts as at least this many tokens, which bounds both rows and bytes per block.
_TOKENS_PER_SLOT = 512
_BYTES_PER_WORD = 5


class JaccardJoin:
    """Find documents whose shingle sets have a Jaccard similarity of at least ``threshold``."""

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = THRESHOLD,
        shingle_words: int = SHINGLE_WORDS,
        block_documents: int = BLOCK_DOCUMENTS,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and a shingle needs a word"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._block_documents = block_documents
        texts = get_document_texts(docs).withColumn("text", col("text").cast("binary"))
        self._members = assign_canonical_ids(texts)
        pruned_docs = self._loners(texts, shingle_words)
        canonical_ids = self._members.filter("doc_id = original").select("doc_id")
        candidates = filter_by_keys(
            texts, col("doc_id"), canonical_ids.join(pruned_docs, "doc_id", "left_anti")
        )
        compute_shingles = partial(_iter_shingle_batches, words=shingle_words)
        sets = candidates.mapInArrow(
            compute_shingles, "doc_id long, size long, tokens array<long>"
        )
        sets = staged(sets, "shingles")
        self._sizes = pruned_docs.union(sets.select("doc_id", "size"))
        self._sets = staged(self._rarest_first(sets), "ordered-shingles")

    def members(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``original``, its canonical id in pairs."""
        with_sizes = lookup_join(
            self._members, self._sizes.toDF("original", "n_shingles"), "original"
        )
        canonical_id = when(col("n_shingles") > 0, col("original")).otherwise(
            col("doc_id")
        )
        return with_sizes.select("doc_id", "n_shingles", canonical_id.alias("original"))

    def pairs(self) -> DataFrame:
        """Return matching pairs of distinct texts: canonical ids ``a`` < ``b`` and ``similarity``.

        A cluster of m near-duplicates has up to m * (m - 1) / 2 pairs; ``components`` avoids that.
        """
        blocks, postings = self._index(self._sets)
        return verify_tiles(
            _find_candidate_tiles(postings, postings), blocks, self._threshold, LINKS
        )

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_links``, the number of other documents it matches.

        Exact duplicates are included. Pairs are counted within their tiles and never materialised.
        """
        members = staged(self.members(), "members")
        copy_counts = members.groupBy("original").count().toDF("doc_id", "copies")
        blocks, postings = self._index(self._sets.join(copy_counts, "doc_id"))
        near_match_counts = verify_tiles(
            _find_candidate_tiles(postings, postings), blocks, self._threshold, DEGREES
        )
        exact_match_counts = copy_counts.selectExpr("doc_id", "copies - 1")
        counts = (
            near_match_counts.union(exact_match_counts)
            .groupBy("original")
            .agg(F.sum("n").alias("n_links"))
        )
        return lookup_join(members, counts, "original").select("doc_id", "n_links")

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its component's minimum id.

        Blocks with a hot signature are initially compared only with that signature's first block.
        This connects most of a large cluster, so tiles within one component can then be skipped.
        """
        blocks, postings = self._index(self._sets)
        first_block = F.min("block").alias("b")
        signature_stats = postings.groupBy("signature").agg(
            count("*").alias("n"), first_block
        )
        hot_signatures = staged(
            signature_stats.filter(col("n") > HOT_SIGNATURE_BLOCKS).drop("n"), "crowded"
        )
        cold_postings = lookup_join(postings, hot_signatures, "signature", "left_anti")
        star_tiles = lookup_join(postings, hot_signatures, "signature").select(
            col("block").alias("a"), "b"
        )
        tiles = (
            _find_candidate_tiles(cold_postings, cold_postings, DataFrame.join)
            .union(star_tiles)
            .union(star_tiles.select("a", "a"))
        )
        components = connected_components(
            verify_tiles(tiles, blocks, self._threshold, SPANNING_LINKS)
        )
        if not hot_signatures.isEmpty():
            hot_blocks = filter_by_keys(
                blocks, col("block"), star_tiles.select("a").distinct()
            )
            components = self._close(
                components, hot_blocks.select(inline("sets")), hot_signatures
            )

        component_lookup = components.select(col("node").alias("original"), "component")
        labelled = lookup_join(
            self.members(),
            component_lookup,
            "original",
            "left",
            keys_from=self._members,
        )
        component_id = coalesce("component", "original").alias("component_id")
        return labelled.select("doc_id", "n_shingles", component_id)

    def _close(
        self, components: DataFrame, sets: DataFrame, hot_signatures: DataFrame
    ) -> DataFrame:
        """Merge components by comparing sets that share a hot signature but not a large component."""
        large_components = components.filter(
            col("size") * HOT_SIGNATURE_BLOCKS > self._block_documents
        )
        labelled = sets.join(
            large_components.selectExpr("node AS doc_id", "component"), "doc_id", "left"
        )
        blocks, postings = self._index(labelled, col("component"))
        postings = filter_by_keys(
            postings, col("signature"), hot_signatures.select("signature")
        )
        counts = (
            postings.filter("settled IS NOT NULL")
            .groupBy("signature", "settled")
            .count()
        )
        largest_component = max_by("settled", struct("count", "settled")).alias(
            "settled"
        )
        dominant_components = counts.groupBy("signature").agg(largest_component)
        non_dominant_postings = lookup_join(
            postings, dominant_components, ["signature", "settled"], "left_anti"
        )
        edges = verify_tiles(
            _find_candidate_tiles(non_dominant_postings, postings),
            blocks,
            self._threshold,
            SPANNING_LINKS,
        )
        return connected_components(edges.union(components.select("node", "component")))

    def _loners(self, texts: DataFrame, words: int) -> DataFrame:
        """Return the id and ``size`` of canonical documents with too few shared shingles to match."""
        is_duplicate = col("doc_id") != col("original")
        total_bytes = (
            self._members.filter(~is_duplicate).agg(F.sum("n_bytes")).first()[0] or 0
        )
        partial_surpluses = screen_recurring_keys(
            exclude_documents(texts, self._members.filter(is_duplicate)),
            partial(_extract_prefix_entries, words=words, threshold=self._threshold),
            {"size": np.int32},
            partial(_compute_overlap_surpluses, threshold=self._threshold),
            "doc_id long, size long, surplus long",
            compute_prefix_bounds(total_bytes // _BYTES_PER_WORD, self._threshold)[0],
        )
        doc_totals = partial_surpluses.groupBy("doc_id").agg(
            *(F.sum(c).alias(c) for c in ("size", "surplus"))
        )
        return staged(doc_totals.filter("surplus < 0").drop("surplus"), "loners")

    def _rarest_first(self, sets: DataFrame) -> DataFrame:
        """Keep each set's shared ``tokens``, ranked by global frequency, and drop sets with too few.

        ``family`` is a MinHash of the tokens of near-median frequency, used only to assign blocks.
        """
        tokens = sets.select("doc_id", "size", explode("tokens").alias("token"))
        token_counts = tokens.groupBy("token").count().filter("count > 1")
        shared_tokens = token_counts.select(
            "token", ranked(col("token"), col("count")).alias("ranked")
        )
        median_level = level(get("tokens", size("tokens") / 2))
        typical_tokens = F.filter(
            "tokens", lambda token: F.abs(level(token) - median_level) <= 1
        )
        min_hash = array_min(transform(typical_tokens, lambda token: xxhash64(token)))
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            lookup_join(tokens, shared_tokens, "token")
            .groupBy("doc_id", "size")
            .agg(sort_array(collect_list("ranked")).alias("tokens"))
            .filter(
                size("tokens").cast("long") * denominator >= col("size") * numerator
            )
            .withColumn("family", min_hash)
        )

    def _index(
        self, sets: DataFrame, known_component: Column | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Pack ``sets`` into blocks and return them along with one posting per block and signature.

        Sets with a ``known_component`` share blocks only with sets in the same component.
        """
        known_component = (
            lit(None).cast("long") if known_component is None else known_component
        )
        slots = greatest(size("tokens") / _TOKENS_PER_SLOT, lit(1.0))
        keyed_sets = sets.select(
            known_component.alias("settled"),
            coalesce(known_component, "family").alias("kin"),
            slots.alias("slots"),
            struct("*").alias("set"),
        )
        n_blocks = ceil(F.sum("slots") / self._block_documents).alias("blocks")
        salt = pmod(xxhash64("set.doc_id"), col("blocks"))
        block_id = xxhash64(col("settled").isNull(), "kin", salt).alias("block")
        with_block_counts = lookup_join(
            keyed_sets, keyed_sets.groupBy("kin").agg(n_blocks), "kin"
        )
        blocks = with_block_counts.groupBy(block_id, "settled").agg(
            collect_list("set").alias("sets")
        )
        blocks = staged(blocks, "blocks")
        postings = blocks.mapInArrow(
            partial(_compute_block_signatures, threshold=self._threshold),
            "signature long, block long, settled long, holders long",
        )
        return blocks, staged(postings, "postings")


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Keep only the document with the smallest id in each cluster of near-duplicates."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, JaccardJoin(docs, threshold).components().filter("doc_id != component_id")
    )


def _find_candidate_tiles(
    probes: DataFrame, postings: DataFrame, join_fn: Callable = tiled_join
) -> DataFrame:
    """Return block pairs ``a`` <= ``b`` in which two documents share a signature.

    Pairs within the same known component are skipped. The default ``join_fn`` spreads hot
    signatures across tasks; a plain join is sufficient when there are none.
    """
    other_postings = postings.selectExpr(
        "signature", "block AS other", "settled AS other_settled"
    )
    return (
        join_fn(probes, other_postings, ["signature"])
        .filter(
            "(block != other OR holders > 1) AND (settled = other_settled) IS NOT TRUE"
        )
        .select(
            least("block", "other").alias("a"), greatest("block", "other").alias("b")
        )
    )


def _hash_shingles(text: bytes, length: int) -> np.ndarray:
    words = text.lower().split()
    hashes = np.sort(hash_ngrams(words, min(length, len(words))))
    return hashes[mark_run_starts(hashes)]


def _extract_prefix_entries(rows: pa.Table, words: int, threshold: Fraction) -> Entries:
    """Return each set's screening prefix tokens; only the first entry carries the set's size."""
    sets = [_hash_shingles(text.as_py(), words) for text in rows["text"]]
    sizes = np.array([len(tokens) for tokens in sets])
    prefix_lengths, _ = compute_prefix_bounds(sizes, threshold)
    keys = np.concatenate(
        [tokens[:length] for tokens, length in zip(sets, prefix_lengths)]
    )
    doc_ids = rows["doc_id"].to_numpy().repeat(prefix_lengths)
    return {
        "key": keys,
        "doc_id": doc_ids,
        "size": sizes.repeat(prefix_lengths) * mark_run_starts(doc_ids),
    }


def _compute_overlap_surpluses(entries: Entries, threshold: Fraction) -> Entries:
    """Return rows that sum to each set's recurring token count minus the overlap a match needs."""
    mask = entries["recurs"] | (entries["size"] > 0)
    doc_ids = entries["doc_id"][mask]
    sizes = entries["size"][mask].astype(np.int64)
    _, min_overlap = compute_prefix_bounds(sizes, threshold)
    return {
        "doc_id": doc_ids,
        "size": sizes,
        "surplus": entries["recurs"][mask] - min_overlap,
    }


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    for rows in iter_text_chunks(batches):
        sets = [
            _hash_shingles(text.as_py(), words).view(np.int64) for text in rows["text"]
        ]
        sizes = [len(tokens) for tokens in sets]
        yield pa.record_batch(
            {"doc_id": rows["doc_id"].to_numpy(), "size": sizes, "tokens": sets}
        )


def _compute_block_signatures(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    def compute_set_signatures(row: pa.StructScalar) -> np.ndarray:
        tokens = row["tokens"].values.to_numpy().view(np.uint64)
        return compute_signatures(tokens, row["size"].as_py(), threshold)

    for batch in batches:
        block_signatures = [
            np.unique(
                np.concatenate([compute_set_signatures(row) for row in sets.values]),
                return_counts=True,
            )
            for sets in batch["sets"]
        ]
        hashes, doc_counts = map(np.concatenate, zip(*block_signatures))
        block_indices = np.arange(len(block_signatures)).repeat(
            [len(signatures) for signatures, _ in block_signatures]
        )
        block_columns = {
            name: batch[name].take(block_indices) for name in ("block", "settled")
        }
        yield pa.record_batch(
            {"signature": hashes.view(np.int64), **block_columns, "holders": doc_counts}
        )
