"""Join a lookup table to documents, using a Bloom filter to avoid shuffling unmatched texts."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.distributed.lookup import Lookup

# The Bloom filter sets three bits of one 64-bit word per key and is capped at _MOST_WORDS words.
# Above _MOST_KEYS_PER_WORD keys per word, its false positive rate is too high to be useful.
_MOST_WORDS = 2**21
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 32


def join_with_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a materialized lookup table to documents on their unique `key`.

    Supports `inner`, `semi`, `left` and `anti` joins. If the table is too large to broadcast, a
    size-bounded Bloom filter is broadcast instead, and only candidate matches are shuffled. If the
    table would saturate the filter, all documents are shuffled.
    """
    lookup = Lookup.of(lookup_df, ["key"])
    rows_per_key = F.lit(1)
    if (
        lookup.fits_broadcast
        or (n_keys := lookup_df.count()) > _MOST_WORDS * _MOST_KEYS_PER_WORD
    ):
        return lookup.join(rows, how, rows_per_key)

    word_index = F.pmod(
        F.xxhash64("key"), F.lit(min(n_keys // _KEYS_PER_WORD + 1, _MOST_WORDS))
    )
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(_bloom_key_mask()).alias("_bits")
    )
    probed_df = rows.join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    might_match = (
        F.col("_bits").bitwiseAND(_bloom_key_mask()).eqNullSafe(_bloom_key_mask())
    )
    joined = lookup.join(
        probed_df.filter(might_match).select(rows.columns), how, rows_per_key
    )
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(
        probed_df.filter(~might_match).select(rows.columns), allowMissingColumns=True
    )


def _bloom_key_mask() -> Column:
    bits = (
        F.expr(f"shiftleft(1L, int(xxhash64(key, {seed}) & 63))") for seed in range(3)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
