"""Joins with lookup tables that are usually small, but grow with the fleet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    get,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

# At this row count, a hash table of a few key columns takes less than 100 MB.
MAX_BROADCAST_ROWS = 1_000_000

# Bitmap sizing: longs per row, target keys per row, and the key count per row above which the
# false positive rate is too high for the filter to be useful.
_LONGS_PER_ROW = 8
_KEYS_PER_ROW = 16
_MAX_KEYS_PER_ROW = 256


def few(row_count: float) -> bool:
    """Return whether ``row_count`` narrow rows are within the broadcast threshold."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count``, an upper bound on the size of ``df``, allows it."""
    return broadcast(df) if few(row_count) else df


def split_by_keys(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], lookup_count: float
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may be in ``lookup`` and those whose key cannot be.

    ``rows`` is scanned twice but not shuffled: only a bounded-size bitmap (a single-hash Bloom
    filter) is broadcast. If ``lookup_count`` is too large for the bitmap, all rows are returned
    as possible matches.
    """
    if lookup_count > MAX_BROADCAST_ROWS * _MAX_KEYS_PER_ROW:
        return rows, rows.limit(0)
    if not lookup_count:
        return rows.limit(0), rows
    key_hash = xxhash64(*key)
    n_slots = min(int(lookup_count) // _KEYS_PER_ROW + 1, MAX_BROADCAST_ROWS)
    slot = shiftrightunsigned(key_hash, 32) % n_slots
    word_index = (shiftrightunsigned(key_hash, 6) % _LONGS_PER_ROW).cast("int")
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    words = [
        bit_or(when(word_index == i, mask).otherwise(0)) for i in range(_LONGS_PER_ROW)
    ]
    bitmap = broadcast(
        lookup.groupBy(slot.alias("_slot")).agg(array(words).alias("_bits"))
    )
    joined = rows.join(bitmap, slot == col("_slot"), "left")
    is_set = coalesce(get("_bits", word_index), lit(0)).bitwiseAND(mask) != 0
    return joined.filter(is_set)[rows.columns], joined.filter(~is_set)[rows.columns]


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, ids: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on integer ``ids`` so that Spark can split a hot key across tasks.

    Spark splits a skewed join only if no upstream or downstream aggregate shares its partitioning.
    Joining on the ids' bitwise complements ensures this, at no cost if ``lookup`` is broadcast.
    """
    join_keys = {f"_not_{name}": bitwise_not(name) for name in ids}
    keyed_lookup = lookup.withColumns(join_keys).drop(*ids)
    joined = rows.withColumns(join_keys).join(keyed_lookup, list(join_keys), how)
    return joined.select(*ids, *joined.drop(*ids, *join_keys).columns)
