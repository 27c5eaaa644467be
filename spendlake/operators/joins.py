"""Join helpers for size-checked broadcasts and bounded-size Bloom filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A table of fixed-width keys with at most this many rows takes a few tens of megabytes.
MAX_BROADCAST_KEYS = 500_000
# A Bloom filter is broadcast as one row per 64-bit word.
BLOOM_FILTER_WORDS = MAX_BROADCAST_KEYS


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint if the fixed-width `df` is small. Counts it if `row_count` is omitted."""
    row_count = df.count() if row_count is None else row_count
    return F.broadcast(df) if row_count <= MAX_BROADCAST_KEYS else df


def with_bloom_filter_match(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Add `may_match`, true whenever the 64-bit hash `key` is in the `key` column of `keys_df`.

    The keys are broadcast as a Bloom filter, so `df` is never shuffled, however many there are.
    False positives are possible, and their rate rises as the filter fills.
    """
    bloom_filter = keys_df.groupBy(_bloom_word_index(F.col("key")).alias("word")).agg(
        F.bit_or(_bloom_bit_mask(F.col("key"))).alias("bits")
    )
    joined = df.join(
        F.broadcast(bloom_filter), _bloom_word_index(key) == F.col("word"), "left"
    )
    may_match = (
        F.col("bits").bitwiseAND(_bloom_bit_mask(key)).eqNullSafe(_bloom_bit_mask(key))
    )
    return joined.select(*df.columns, may_match.alias("may_match"))


def _bloom_word_index(key: Column) -> Column:
    return F.pmod(F.shiftright(key, 18), F.lit(BLOOM_FILTER_WORDS))


def _bloom_bit_mask(key: Column) -> Column:
    """Build a mask of three bit positions from the low 18 key bits unused by `_bloom_word_index`."""
    positions = (
        F.shiftright(key, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    one = F.lit(1).cast("bigint")
    first, second, third = (
        F.call_function("shiftleft", one, position) for position in positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)
