"""Joins and deduplication that stay balanced under heavy key skew."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    first,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialise

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10
# A key is hot once it reaches one task's share of the sample or this share, whichever is lower.
HOT_SHARE = 0.001
# Salts are hashed to partitions, so an even load requires several salts per partition.
SALTS_PER_PARTITION = 16
MAX_SALTS = 2**16
TILE_ROWS = 1000
# Config key for the on-disk bytes processed per task. Rows from a compressed file take over ten
# times as much space in a hash table or sort buffer, and a task often holds several of those.
TASK_BYTES = "spark.tallyhouse.taskBytes"
DEFAULT_TASK_BYTES = 4 * 2**20
# Upper limit on the task count, unless the session has more shuffle partitions than this.
MAX_TASKS = 10_000

_SALT = "_salt"
_TILES = ("_left_tile", "_right_tile")


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of ``columns``, stored as hashes with their shares of the rows.

    These only affect partitioning, so a misclassified key never changes a result.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    shares: tuple[float, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def under(self, *columns: str) -> "HotKeys":
        """Return the same hot keys under different column names."""
        return HotKeys(columns, self.hashes, self.shares)

    def match(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return self._among(self.hashes)

    def salts(self, num_partitions: int) -> Column:
        """Return the number of salts for a row's key: a power of two that scales with its share."""
        hashes_by_salt_count = defaultdict(list)
        for key_hash, share in zip(self.hashes, self.shares):
            target_salts = int(share * num_partitions * SALTS_PER_PARTITION)
            hashes_by_salt_count[min(2 ** target_salts.bit_length(), MAX_SALTS)].append(
                key_hash
            )
        num_salts = when(~self.match(), 1)
        for count, hashes in hashes_by_salt_count.items():
            num_salts = num_salts.when(self._among(hashes), count)
        return num_salts

    def _among(self, hashes: Sequence[int]) -> Column:
        # Build a SQL string, because ``isin`` would make a JVM call for each of thousands of values.
        columns_sql = ", ".join(f"`{name}`" for name in self.columns)
        hashes_sql = ", ".join(map(str, hashes))
        return expr(f"xxhash64({columns_sql}) IN ({hashes_sql})" if hashes else "false")


def is_small(table: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= table.sparkSession._jconf.autoBroadcastJoinThreshold()


def task_count(table: DataFrame) -> int | None:
    """Return the task count that splits the largest source of ``table`` into fixed-size parts.

    Returns None, leaving the choice to Spark, if one task per core is enough or no size is known.
    """
    spark = table.sparkSession
    sources = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [sources.apply(i).stats().sizeInBytes() for i in range(sources.size())]
    unknown_size = spark._jconf.defaultSizeInBytes()
    max_size = max((size for size in sizes if size < unknown_size), default=0)
    target_tasks = (
        max_size // int(spark.conf.get(TASK_BYTES, str(DEFAULT_TASK_BYTES))) + 1
    )
    if target_tasks <= spark.sparkContext.defaultParallelism:
        return None
    return min(target_tasks, max(MAX_TASKS, shuffle_partitions(spark)))


def deal(table: DataFrame, tasks: int | None, *key: str) -> DataFrame:
    """Repartition by a non-skewed ``key`` into ``tasks`` partitions, as given by ``task_count``.

    Spark coalesces partitions by compressed size, regardless of downstream memory use.
    An explicit partition count prevents this.
    """
    return table.repartition(tasks, *key) if tasks else table.repartition(*key)


def find_hot_keys(
    table: DataFrame, *columns: str, rows_each: str | None = None
) -> HotKeys:
    """Find the hot keys of a table, including null, from a sample of its key columns.

    For pre-aggregated input with one row per key, ``rows_each`` names the row count column.
    The number of hot keys is at most the shuffle partition count or 1,000, whichever is greater.
    """
    if is_small(table):
        return HotKeys(columns)
    key_hash = xxhash64(*columns).alias("hash")
    if rows_each:
        counts = table.select(
            key_hash, (col(rows_each) * SAMPLE_FRACTION).alias("count")
        )
    else:
        counts = (
            table.select(key_hash)
            .sample(SAMPLE_FRACTION, seed=0)
            .groupBy("hash")
            .count()
        )
    shares = counts.withColumn(
        "share", col("count") / counts.agg(F.sum("count")).scalar()
    )
    min_share = min(1 / shuffle_partitions(table.sparkSession), HOT_SHARE)
    is_hot = (col("share") >= min_share) & (col("count") >= MIN_SAMPLED_ROWS)
    share_by_hash = dict(
        sorted(shares.filter(is_hot).select("hash", "share").collect())
    )
    return HotKeys(columns, tuple(share_by_hash), tuple(share_by_hash.values()))


def salted_join(
    df: DataFrame,
    table: DataFrame,
    hot_keys: HotKeys,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join ``df`` to a ``table`` that is unique on ``hot_keys.columns``, salting the hot keys.

    Each hot row gets one salt, and the few matching rows of ``table`` are replicated for all salts.
    The salt is a hash of the row's first non-key column, usually its id, and its partition id, which
    separates identical rows. Unlike a random salt, it is stable across task retries.
    ``how`` is inner or any left join. With ``tasks``, the join uses at least that many partitions.
    """
    join_keys = list(hot_keys.columns)
    if not hot_keys:
        return (deal(df, tasks, *join_keys) if tasks else df).join(
            table, join_keys, how
        )
    if df.select(join_keys).dtypes != table.select(join_keys).dtypes:
        raise TypeError(
            f"{join_keys} must have the same types on both sides, to hash alike"
        )
    num_salts = hot_keys.salts(shuffle_partitions(df.sparkSession))
    non_key_cols = [name for name in df.columns if name not in join_keys]
    row_salt = pmod(F.hash(spark_partition_id(), *non_key_cols[:1]), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted = df.withColumn(_SALT, row_salt)
    if tasks:
        salted = deal(salted, tasks, *join_keys, _SALT)
    return salted.join(
        table.withColumn(_SALT, all_salts), [*join_keys, _SALT], how
    ).drop(_SALT)


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one row per key. Either side may be any size.

    A table within the broadcast threshold is left for Spark to broadcast. Otherwise both sides are
    shuffled with the hot keys salted, over ``tasks`` if given. If ``df`` is expensive to compute,
    pass a cheaper table with the same key distribution as ``keys_from`` to sample instead.
    """
    join_keys = (on,) if isinstance(on, str) else tuple(on)
    if is_small(table):
        return df.join(table, list(join_keys), how)
    hot_keys = find_hot_keys(df if keys_from is None else keys_from, *join_keys)
    return salted_join(df, table, hot_keys, how, tasks)


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join two tables in which a key may have many distinct rows on both sides.

    Each side of a large key is hashed into tiles of about ``tile_rows``, and the tile pairs are
    distributed over all tasks, so that none gets a whole key. Both sides are read more than once.
    """
    sides = dict(zip(_TILES, (left, right)))
    left_keys, right_keys = (
        df.select(*on, lit(name).alias("_side")) for name, df in sides.items()
    )
    agg_exprs = (
        ceil(count_if(col("_side") == name) / tile_rows).alias(name) for name in sides
    )
    tile_counts = left_keys.union(right_keys).groupBy(*on).agg(*agg_exprs)
    large_keys = materialise(
        tile_counts.filter(col(_TILES[0]) * col(_TILES[1]) > 1), "large-keys"
    )
    if large_keys.isEmpty():
        return left.join(right, list(on))

    def assign_tiles(tile_col: str, other_tile_col: str) -> DataFrame:
        df = sides[tile_col]
        return (
            lookup_join(df, large_keys, on, "left")
            .fillna(1, list(_TILES))
            .withColumn(tile_col, pmod(xxhash64(*df.columns), col(tile_col)))
            .withColumn(
                other_tile_col, explode(sequence(lit(0), col(other_tile_col) - 1))
            )
            # Fix the partition count, since Spark would size partitions by input rather than output.
            .repartition(shuffle_partitions(df.sparkSession), *on, *_TILES)
        )

    return (
        assign_tiles(*_TILES)
        .join(assign_tiles(*reversed(_TILES)), [*on, *_TILES])
        .drop(*_TILES)
    )


def deduplicate_with_counts(table: DataFrame, *key: str) -> DataFrame:
    """Return one row per key, with its number of ``copies``. Rows sharing a key must be identical.

    Duplicates are partially aggregated before the shuffle, so they do not cause skew.
    """
    first_values = [
        first(name).alias(name) for name in table.columns if name not in key
    ]
    return table.groupBy(*key).agg(*first_values, F.count("*").alias("copies"))


def repartition_distinct(table: DataFrame, tasks: int, hot_keys: HotKeys) -> DataFrame:
    """Deduplicate on the single column of ``hot_keys`` and repartition into ``tasks`` partitions.

    Rows sharing a key must be identical. Duplicates are found by sorting each partition, which a
    join on the same key would do anyway.
    """
    (key,) = hot_keys.columns

    def deduplicate(df: DataFrame, *group_by: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(key))
        return (
            df.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy", _SALT)
        )

    if hot_keys:
        table = deduplicate(
            _salted_repartition(table, tasks, key, [hot_keys]), key, _SALT
        )
    return deduplicate(deal(table, tasks, key), key)


def aggregate_groups(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]],
    tasks: int | None,
    *hot_key_sets: HotKeys,
) -> DataFrame:
    """Aggregate by high-cardinality ``keys``, whose groups need ``tasks`` partitions to fit.

    ``aggregations`` maps each non-key column to an aggregate that can merge its own partial results,
    such as sum or min, because rows matching any of ``hot_key_sets`` are pre-aggregated by salt.
    Groups are partitioned by the first key, so a join or window on it needs no further shuffle.
    """
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in aggregations.items()]
    if tasks and any(hot_key_sets):
        df = (
            _salted_repartition(df, tasks, keys[0], hot_key_sets)
            .groupBy(*keys, _SALT)
            .agg(*agg_exprs)
        )
    return (deal(df, tasks, keys[0]) if tasks else df).groupBy(*keys).agg(*agg_exprs)


def _salted_repartition(
    df: DataFrame, tasks: int, key: str, hot_key_sets: Sequence[HotKeys]
) -> DataFrame:
    """Repartition by ``key``, salting hot rows with their source partition id."""
    salt = coalesce(
        *(when(hot_keys.match(), spark_partition_id()) for hot_keys in hot_key_sets)
    )
    return deal(df.withColumn(_SALT, salt), tasks, key, _SALT)
