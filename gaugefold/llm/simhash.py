"""SimHash fingerprints of word sets (Charikar, 2002), using only built-in functions."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    expr,
    posexplode,
    shiftrightunsigned,
)

# Sums dominate the cost, so each packs several per-bit counters into one long: first eight 8-bit
# counters, over batches of words small enough to avoid overflow, then two 32-bit counters.
_BYTE_LSB_MASK = 0x0101010101010101
_HALF_LSB_MASK = 1 << 32 | 1
_MAX_WEIGHT = 4
_WORDS_PER_RUN = 127 // _MAX_WEIGHT
_CARRY_BIT = 30


def with_simhash(
    df: DataFrame, keys: Sequence[str], words: Column, n_longs: int
) -> DataFrame:
    """Return ``keys`` and ``simhash``, an array of ``n_longs`` longs. Keys must be unique per row.

    Each distinct word has a weight of one per two bytes, capped at four, so that short common words
    do not dominate. No shuffle is needed if ``df`` is partitioned by a subset of the keys.
    """
    exploded = df.select(*keys, posexplode(array_distinct(words)).alias("at", "word"))
    weighted_hashes = exploded.selectExpr(
        *keys,
        f"at div {_WORDS_PER_RUN} AS run",
        f"least(shiftright(octet_length(word) + 1, 1), {_MAX_WEIGHT}L) AS weight",
        *[f"xxhash64(word, {n}) AS hash{n}" for n in range(n_longs)],
    )
    sums_8bit = [
        f"sum((shiftrightunsigned(hash{n}, {bit}) & {_BYTE_LSB_MASK}) * weight) AS bytes{n}_{bit}"
        for n, bit in product(range(n_longs), range(8))
    ]
    sums_32bit = [
        f"sum(shiftright(bytes{n}_{bit % 8}, {bit // 8 * 8}) & {0xFF * _HALF_LSB_MASK}) AS t{n}_{bit}"
        for n, bit in product(range(n_longs), range(32))
    ]
    # Adding the bias sets a 32-bit counter's carry bit iff it exceeds half the total weight.
    bias = f"({(1 << _CARRY_BIT) - 1} - shiftright(sum(weight), 1)) * {_HALF_LSB_MASK} AS bias"

    def build_vote_sql(n: int, bit: int) -> str:
        return f"shiftleft(shiftright(t{n}_{bit} + bias, {_CARRY_BIT}) & {_HALF_LSB_MASK}, {bit})"

    # Codegen emits one method per aggregate; one for all bits is too large for the JVM to compile.
    def pack_majority_bits(n: int) -> Column:
        groups = (
            " | ".join(build_vote_sql(n, bit) for bit in range(i, 32, 4))
            for i in range(4)
        )
        return expr(" | ".join(f"bit_or({bits})" for bits in groups))

    return (
        weighted_hashes.groupBy(*keys, "run")
        .agg(F.sum("weight").alias("weight"), *map(expr, sums_8bit))
        .groupBy(*keys)
        .agg(expr(bias), *map(expr, sums_32bit))
        .groupBy(*keys)
        .agg(array(*map(pack_majority_bits, range(n_longs))).alias("simhash"))
    )


def simhash_blocks(simhash: Column, n_longs: int) -> Column:
    """Split a fingerprint into 32-bit blocks, each a long with its block index in the high bits.

    Fingerprints whose Hamming distance is less than the number of blocks must share a block.
    """
    blocks = [
        shiftrightunsigned(simhash[n // 2], n % 2 * 32) for n in range(2 * n_longs)
    ]
    return array(
        *[block.bitwiseAND(2**32 - 1) + (n << 32) for n, block in enumerate(blocks)]
    )


def hamming_distance(left: Column, right: Column, n_longs: int) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return sum(bit_count(left[n].bitwiseXOR(right[n])) for n in range(n_longs))
