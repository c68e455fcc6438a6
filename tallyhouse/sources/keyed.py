"""Upserts on plain Parquet, with a cost proportional to the change rather than the table size."""

import json
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, percentile_approx, row_number
from pyspark.sql.types import StructType

from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import BOOLEAN, LONG, schema_of

# Session config keys and their defaults.
RANGE_ROWS = "spark.tallyhouse.keyedTable.rangeRows"
KEEP_VERSIONS = "spark.tallyhouse.keyedTable.keepVersions"
_DEFAULTS = {RANGE_ROWS: 2**22, KEEP_VERSIONS: 32}

# Range ids wrap around, which caps the partition count regardless of the key distribution.
MAX_RANGES = 2**16

_RANGE = "key_range"
_COMMITS = "_commits"

Layers = dict[str, list[str]]


class _Snapshot(NamedTuple):
    """A table version: the key range width and each range's layer directories, oldest first."""

    version: int = -1
    width: int = 0
    ranges: Layers = {}

    def entries(self) -> set[str]:
        layers = {
            layer for range_layers in self.ranges.values() for layer in range_layers
        }
        return layers | {layer.partition("/")[0] for layer in layers}


class KeyedTable:
    """A table with one row per non-null key, range-partitioned by the first key column.

    An upsert writes only the changed rows, as a new layer in each affected range. A range is
    compacted into one layer after ``compact_every`` changes. A write becomes visible once its
    commit marker exists, so readers never see a partial write. Concurrent writers are not
    supported. If the first key column is not a long, the table has a single range. A table without
    a key can only be replaced.

    Set ``insert_only`` only if no upsert deletes a row or contains an existing key. Layers are then
    read directly, without resolving the latest row for each key.

    The first write makes an extra pass to derive the range width from its keys. If its rows are
    expensive to compute, pass a cheaper DataFrame with a similar key distribution as ``keys_from``.
    This does not affect the results.

    A writer deletes its own files once they have been unreferenced for ``KEEP_VERSIONS`` writes.
    ``superseded`` lists the unreferenced directories left by earlier writers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        compact_every: int = 16,
        insert_only: bool = False,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema.toNullable()
        self.key = list(key)
        self.compact_every = compact_every
        self.insert_only = insert_only
        self._is_ranged = bool(key) and schema[key[0]].dataType == LONG
        self._last_used: dict[str, int] = {}

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the ranges of the keys in ``near``."""
        snapshot, _ = self._snapshots()
        range_ids = list(snapshot.ranges)
        if near is not None and len(range_ids) > 1:
            range_ids = [
                n
                for (n,) in near.select(self._range(snapshot.width))
                .distinct()
                .collect()
            ]
        return self._overlay(snapshot.ranges, range_ids)

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(0).select(null_columns).limit(0)

    def matching(self, df: DataFrame, unique: bool = False) -> DataFrame:
        """Return the stored rows that match ``df`` on the key columns it contains.

        Set ``unique`` to skip deduplication if ``df`` has no duplicate keys.
        """
        join_keys = [name for name in self.key if name in df.columns]
        keys_df = df.select(join_keys)
        return self.read(df).join(
            keys_df if unique else keys_df.distinct(), join_keys, "left_semi"
        )

    def between(self, low: int, high: int) -> DataFrame:
        """Return the rows whose first key column is between ``low`` and ``high``, inclusive."""
        snapshot, _ = self._snapshots()
        range_ids = range(
            low // (snapshot.width or 1), high // (snapshot.width or 1) + 1
        )
        df = self._overlay(
            snapshot.ranges, (n % MAX_RANGES for n in range_ids[:MAX_RANGES])
        )
        return df.filter(col(self.key[0]).between(low, high))

    def combined_with(
        self, new_df: DataFrame, *aggregates: Column, unique: bool = False
    ) -> DataFrame:
        """Aggregate ``new_df`` by key, together with the matching stored rows.

        ``new_df`` is read up to three times. Set ``unique`` if it has no duplicate keys, to skip
        partial aggregation before the shuffle.
        """
        df = new_df.unionByName(self.matching(new_df, unique), allowMissingColumns=True)
        return (
            (df.repartition(*self.key) if unique else df)
            .groupBy(self.key)
            .agg(*aggregates)
        )

    def next_version(self) -> int:
        return self._snapshots()[0].version + 1

    def has_version(self, version: int) -> bool:
        """Return whether this version or a later one has been committed."""
        return version < self.next_version()

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        keys_from: DataFrame | None = None,
    ) -> None:
        """Overwrite the table with ``df``."""
        current, _ = self._snapshots()
        empty_snapshot = _Snapshot(self._following(current, version))
        self._commit(
            self._with_layer(empty_snapshot, df, lit(False), keys_from), current
        )

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        delete_when: Column | None = None,
        keys_from: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, deleting the rows that match ``delete_when``. Expects one row per key."""
        current, _ = self._snapshots()
        is_deleted = lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        updated = current._replace(version=self._following(current, version))
        updated = self._with_layer(updated, df, is_deleted, keys_from)
        to_keep = {
            n: ls for n, ls in updated.ranges.items() if len(ls) <= self.compact_every
        }
        if to_compact := updated.ranges.keys() - to_keep.keys():
            compacted_df = self._overlay(updated.ranges, to_compact)
            updated = self._with_layer(
                updated._replace(ranges=to_keep), compacted_df, lit(False)
            )
        self._commit(updated, current)

    def undo(self, version: int) -> None:
        """Roll back ``version`` if it is the latest, so that a failed step can be retried."""
        current, previous = self._snapshots()
        if current.version == version:
            self._commit(previous, previous)

    def superseded(self) -> list[str]:
        """List directories unused by the current and previous versions, for a retention job."""
        used = set().union(*(snapshot.entries() for snapshot in self._snapshots()))
        write_dirs = [name for name in self.folder.names() if name[0].isdigit()]
        layers = [
            f"{name}/{entry}"
            for name in used & {*write_dirs}
            for entry in self.folder.names(name)
        ]
        unused = {
            *write_dirs,
            *(layer for layer in layers if f"/{_RANGE}=" in layer),
        } - used
        return [f"{self.folder.path}/{name}" for name in sorted(unused)]

    def _overlay(self, ranges: Layers, range_ids: Iterable) -> DataFrame:
        selected = [
            ranges[range_id] for range_id in map(str, range_ids) if range_id in ranges
        ]
        if not selected:
            return self.empty()

        def read_layers(layers: list[str]) -> DataFrame:
            file_schema = StructType(
                [*self.schema, *schema_of(_version=LONG, _deleted=BOOLEAN)]
            )
            paths = [f"{self.folder.path}/{layer}" for layer in layers]
            return self.spark.read.schema(file_schema).parquet(*paths)

        if self.insert_only:
            return read_layers(
                [layer for layers in selected for layer in layers]
            ).select(self.schema.names)
        df = read_layers([layers[0] for layers in selected])
        if delta_layers := [layer for layers in selected for layer in layers[1:]]:
            changes_df = read_layers(delta_layers)
            row_num = row_number().over(
                Window.partitionBy(*self.key).orderBy(desc("_version"))
            )
            latest_df = (
                changes_df.withColumn("_age", row_num).filter("_age = 1").drop("_age")
            )
            df = df.join(
                changes_df.select(self.key), self.key, "left_anti"
            ).unionByName(latest_df)
        return df.filter("NOT _deleted").select(self.schema.names)

    def _with_layer(
        self,
        snapshot: _Snapshot,
        df: DataFrame,
        is_deleted: Column,
        keys_from: DataFrame | None = None,
    ) -> _Snapshot:
        width = (
            snapshot.width or self._fitting_width(keys_from) or self._fitting_width(df)
        )
        layer_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema),
            lit(snapshot.version).cast(LONG).alias("_version"),
            is_deleted.alias("_deleted"),
            self._range(width).alias(_RANGE),
        )
        write_dir = self.folder.reserve(f"{snapshot.version:012d}")
        sorted_df = layer_df.hint("rebalance", _RANGE).sortWithinPartitions(
            _RANGE, *self.key
        )
        sorted_df.write.parquet(f"{self.folder.path}/{write_dir}", partitionBy=_RANGE)
        ranges, self._last_used[write_dir] = dict(snapshot.ranges), snapshot.version
        for entry in self.folder.names(write_dir):
            if range_id := entry.partition(f"{_RANGE}=")[2]:
                ranges[range_id] = [*ranges.get(range_id, []), f"{write_dir}/{entry}"]
                self._last_used[f"{write_dir}/{entry}"] = snapshot.version
        return _Snapshot(snapshot.version, width, ranges)

    def _fitting_width(self, df: DataFrame | None) -> int:
        """Estimate the range width from the key density in ``df``, or return 0 if unknown."""
        if df is None or not self._is_ranged:
            return 0
        count, bounds = df.agg(
            F.count("*"), percentile_approx(self.key[0], [0.1, 0.9])
        ).first()
        if not count:
            return 0
        key_spacing = max((bounds[1] - bounds[0]) // count, 1)
        return min(key_spacing * self._setting(RANGE_ROWS), 2**62)

    def _range(self, width: int) -> Column:
        if not width:
            return lit(0)
        # ``div`` truncates towards zero, but range ids use floor division.
        key = self.key[0]
        return expr(f"pmod({key} div {width} - int({key} % {width} < 0), {MAX_RANGES})")

    def _following(self, current: _Snapshot, version: int | None) -> int:
        if version is not None and version <= current.version:
            raise ValueError(f"{self.folder.path} is already past version {version}")
        return current.version + 1 if version is None else version

    def _snapshots(self) -> list[_Snapshot]:
        """Load the current and previous snapshots from the latest commit marker."""
        markers = self.folder.names(_COMMITS)
        if not markers:
            return [_Snapshot(), _Snapshot()]
        commit_data = json.loads(self.folder.read_text(f"{_COMMITS}/{markers[-1]}"))
        return [_Snapshot(*snapshot) for snapshot in commit_data]

    def _commit(self, current: _Snapshot, previous: _Snapshot) -> None:
        latest_marker = max(self.folder.names(_COMMITS), default="0")
        marker = self.folder.reserve(
            f"{_COMMITS}/{int(latest_marker.split('-')[0]) + 1:012d}"
        )
        self.folder.write_text(marker, json.dumps([current, previous]))

        in_use = {marker} | (self._last_used.keys() & current.entries())
        self._last_used |= dict.fromkeys(in_use, current.version)
        cutoff = min(current.version - self._setting(KEEP_VERSIONS), previous.version)
        for name in [
            name for name, last_used in self._last_used.items() if last_used < cutoff
        ]:
            self.folder.discard(name)
            del self._last_used[name]

    def _setting(self, name: str) -> int:
        return int(self.spark.conf.get(name, None) or _DEFAULTS[name])


def begin_step(*tables: KeyedTable) -> int:
    """Return the next version for ``tables``, which must be written in the given order.

    A step is committed once its last table is written. Anything a failed step wrote to the other
    tables is rolled back.
    """
    version = tables[-1].next_version()
    for table in tables[:-1]:
        table.undo(version)
    return version
