"""Deterministic sampling of rows from a table that may be too large to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode, when

from tallyhouse.functions.draws import DeterministicRandom
from tallyhouse.operators.ranking import Ranking
from tallyhouse.operators.skew import is_small

_SLOT = "_slot"


class RowSampler:
    """Samples rows of ``table``, indexed as slots 0 to ``size`` - 1 by the unique integer ``key``.

    Each draw picks a slot and fetches its row with an equi-join. The join keys are uniform, so
    there is no skew. Contiguous keys map directly to slots, which avoids the sort; if the key is
    also the only column, the join is skipped too.
    """

    def __init__(self, table: DataFrame, key: str):
        self.size, min_key, max_key = table.agg(
            count("*"), F.min(key), F.max(key)
        ).first()
        self._table = table
        self._key = key
        self._first = min_key or 0
        self._gapless = not self.size or max_key - min_key + 1 == self.size

    def draw_one(self, df: DataFrame, rng: DeterministicRandom) -> DataFrame:
        """Join each row of ``df`` to one row of the table, sampled with replacement."""
        return self._fetch(df.withColumn(_SLOT, rng.below("slot", self.size)))

    def draw_distinct(
        self, df: DataFrame, rng: DeterministicRandom, count_col: str, at_most: int
    ) -> DataFrame:
        """Join each row of ``df`` to ``count_col`` distinct samples, numbered from 0 by ``pick``.

        Floyd's algorithm makes every subset equally likely with one draw per pick. Values of
        ``count_col`` must not exceed ``at_most`` or the size of the sampled table.
        """
        slot_cols = []
        for pick in range(at_most):
            max_slot = lit(self.size + pick) - col(count_col)
            candidate = rng.below(f"slot/{pick}", max_slot + 1)
            slot = when(candidate.isin(*map(col, slot_cols)), max_slot).otherwise(
                candidate
            )
            slot_cols.append(f"{_SLOT}_{pick}")
            df = df.withColumn(slot_cols[-1], slot)
        picks = df.select("*", posexplode(array(*slot_cols)).alias("pick", _SLOT))
        return self._fetch(picks.filter(col("pick") < col(count_col)).drop(*slot_cols))

    def _fetch(self, draws: DataFrame) -> DataFrame:
        if not self._gapless:
            ranking = Ranking(self._table, self._key)
            indexed = ranking.select("*", (ranking.position - 1).alias(_SLOT))
            return _join_draws(draws, indexed, _SLOT).drop(_SLOT)
        keyed = draws.withColumn(self._key, col(_SLOT) + self._first).drop(_SLOT)
        return (
            keyed
            if self._table.columns == [self._key]
            else _join_draws(keyed, self._table, self._key)
        )


def _join_draws(draws: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Join without broadcasting ``draws``, whose size estimate ignores any upstream explode."""
    return draws.join(table.hint("broadcast" if is_small(table) else "merge"), on)
