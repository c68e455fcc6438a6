"""Mergeable bitsets for exact distinct counts of integer ids.

Ids are grouped into blocks of 64, and each block stores one bit per id seen. Unlike a distinct
count, a bitset can be rolled up further or stored as streaming state.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, coalesce, expr, lit, shiftright


def id_block(id_col: str) -> Column:
    """Return the block index of an id, for use as a grouping key."""
    return shiftright(id_col, 6)


def id_bitset_agg(id_col: str) -> Column:
    """Aggregate the ids in a block into a bitset. Results can be merged with ``bit_or``."""
    return bit_or(expr(f"shiftleft(1L, int({id_col} & 63))"))


def count_ids(bitset_col: str) -> Column:
    """Count the ids across bitsets, each of which must belong to a different block."""
    return coalesce(F.sum(bit_count(bitset_col)), lit(0))
