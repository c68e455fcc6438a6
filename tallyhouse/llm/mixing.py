"""Temperature sampling of sources under a token budget, using only DataFrame functions.

A source with a fraction p of the tokens gets a weight proportional to p ** exponent: 1 preserves
the corpus distribution and 0 gives uniform weights. The exponent is lowered by bisection until the
weights reach a target entropy or the smallest source would exceed the epoch limit.

Each source is hash-partitioned into blocks. Every epoch reads the blocks in its own permutation
until the source's quota is reached, so no document repeats before the rest of its source has been
sampled. A large source has many blocks, which spreads it over many tasks.

A null ``source`` is treated as a separate source, and documents without tokens are never sampled.
The result depends on the seed, not on partitioning. See ``corpus`` for other edge cases.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from tallyhouse.llm.corpus import (
    WHITESPACE_CHARS,
    document_id,
    document_text,
    deduplicate_by_id,
    staged,
)
from tallyhouse.operators.skew import lookup_join

# One job evaluates all 31 midpoints of five bisection steps; four jobs give 2 ** -20 precision.
_SECTIONS = 32
_SEARCH_JOBS = 4
# A single task sorts a source's blocks, so cap their number and use larger blocks beyond it.
_MAX_BLOCKS = 2**16


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for sampling a mixture.

    ``target_entropy`` is a fraction of the entropy of uniform weights. ``max_epochs`` limits how
    often a source is read, and takes precedence if the two conflict. ``budget`` is in tokens and
    defaults to the size of the corpus.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 2**16
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must lie between 0 and 1")
        if self.max_epochs <= 0 or self.block_tokens < 1 or (self.budget or 0) < 0:
            raise ValueError("max_epochs, block_tokens and budget must be positive")


def compute_source_weights(
    sources: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``quota`` columns; ``source_tokens`` must be positive."""
    tokens = col("source_tokens")
    n_sources, total_tokens, min_tokens = sources.agg(
        count("*"), F.sum(tokens), F.min(tokens)
    ).first()
    total_tokens = total_tokens or 1
    budget = total_tokens if config.budget is None else config.budget
    if n_sources and budget > config.max_epochs * total_tokens:
        raise ValueError(
            f"{budget} tokens take more than {config.max_epochs} epochs of {total_tokens}"
        )
    share = tokens / total_tokens
    exponent = 1.0
    if n_sources > 1:
        target_entropy = config.target_entropy * math.log(n_sources)
        max_weight = config.max_epochs * min_tokens / max(budget, 1)
        exponent = _bisect_exponent(
            sources.select(share.alias("share")), target_entropy, max_weight
        )
    normaliser = sources.agg(F.sum(F.pow(share, exponent))).first()[0] or 1.0
    weight = F.pow(share, exponent) / normaliser
    quota = F.round(weight * budget).cast("long")
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def _bisect_exponent(
    shares: DataFrame, target_entropy: float, max_weight: float
) -> float:
    """Find the largest exponent that reaches ``target_entropy``, or else the smallest allowed.

    ``max_weight`` caps the weight of the smallest source, which is the most oversampled.
    Both its weight and the entropy increase as the exponent decreases.
    """
    raw_weight = F.pow("share", "exponent")
    normaliser = F.sum(raw_weight)
    stop_conditions = [
        (
            log(normaliser) - F.sum(raw_weight * log(raw_weight)) / normaliser
            >= target_entropy
        ).alias("flat_enough"),
        (F.min(raw_weight) / normaliser > max_weight).alias("too_repeated"),
    ]
    low, high, exceeds_limit = 0.0, 1.0, False
    for _ in range(_SEARCH_JOBS):
        step = (high - low) / _SECTIONS
        candidates = lit([low + step * i for i in range(_SECTIONS + 1)])
        evaluated = (
            shares.withColumn("exponent", explode(candidates))
            .groupBy("exponent")
            .agg(*stop_conditions)
        )
        lower_bounds = evaluated.filter("flat_enough OR too_repeated").select(
            "exponent", "too_repeated"
        )
        low, exceeds_limit = max(lower_bounds.collect(), default=(low, False))
        if low == 1.0:
            return low
        high = low + step
    return high if exceeds_limit else low


def sample_mixture(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return one row per sampled document and epoch; sort by ``position`` for the read order.

    Columns: ``doc_id``, ``source``, ``n_tokens``, the source's ``weight`` and the ``exponent``,
    zero-based ``epoch``, ``block``, and ``position``, the fraction of the source's quota consumed
    before that block. ``token_count`` gives a document's size and defaults to its word count. Each
    source meets its quota to within half a document.
    """
    if token_count is None:
        token_count = regexp_count(document_text(), lit(f"[^{WHITESPACE_CHARS}]+"))
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("source")).alias("group")
    n_tokens = token_count.cast("long").alias("n_tokens")
    doc_sizes = deduplicate_by_id(docs).select(
        document_id().alias("doc_id"), source_key, n_tokens
    )
    doc_sizes = staged(doc_sizes, "sizes").filter("n_tokens > 0")
    sources = doc_sizes.groupBy("group").agg(F.sum("n_tokens").alias("source_tokens"))
    sources = compute_source_weights(staged(sources, "sources"), config)

    n_blocks = least(ceil(col("source_tokens") / config.block_tokens), lit(_MAX_BLOCKS))
    doc_hash = xxhash64(lit(config.seed), "doc_id")
    doc_blocks = lookup_join(doc_sizes, sources, "group").withColumn(
        "block", pmod(doc_hash, n_blocks)
    )
    block_reads = _schedule_block_reads(doc_blocks, config.seed)
    token_offset = _exclusive_cumsum(
        "n_tokens", Window.partitionBy("group", "block").orderBy(doc_hash, "doc_id")
    )
    return (
        doc_blocks.withColumn("ahead", token_offset)
        .join(block_reads, ["group", "block"])
        .filter("2 * (spent + ahead) + n_tokens <= 2 * quota")
        .withColumn("position", col("spent") / col("quota"))
        .select(
            "doc_id",
            "group.source",
            "n_tokens",
            "weight",
            "exponent",
            "epoch",
            "block",
            "position",
        )
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return each row of ``docs`` once per time it is sampled, with ``epoch`` and ``position``.

    Existing columns with those two names are overwritten.
    """
    samples = sample_mixture(docs, config, token_count).select(
        "doc_id", "epoch", "position"
    )
    unique_docs = deduplicate_by_id(docs).drop("epoch", "position")
    keyed_docs = unique_docs.select(
        document_id().alias("doc_id"), struct("*").alias("row")
    )
    return keyed_docs.join(samples, "doc_id").select("row.*", "epoch", "position")


def _schedule_block_reads(doc_blocks: DataFrame, seed: int) -> DataFrame:
    """Return the block reads within each source's quota, with the tokens ``spent`` before each."""
    blocks = doc_blocks.groupBy("group", "block", "source_tokens", "quota").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    epochs = sequence(
        lit(0), expr("cast(greatest(quota - 1, 0) div source_tokens AS int)")
    )
    sort_key = xxhash64(lit(seed), "group", "epoch", "block")
    epoch_window = Window.partitionBy("group", "epoch").orderBy(sort_key, "block")
    token_offset = col("epoch") * col("source_tokens") + _exclusive_cumsum(
        "block_tokens", epoch_window
    )
    return (
        blocks.withColumn("epoch", explode(epochs))
        .withColumn("spent", token_offset)
        .filter("spent < quota")
        .select("group", "block", "epoch", "spent")
    )


def _exclusive_cumsum(column: str, window: Window) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(column).over(cumulative_window) - col(column)
