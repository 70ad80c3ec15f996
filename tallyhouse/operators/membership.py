"""Key membership tests on a large table, using a Bloom filter to avoid shuffling non-matching rows.

A key set too large to broadcast still fits in a Bloom filter of bounded size. Only rows that pass the
filter reach the exact join, so false positives affect shuffle volume but never the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null
from tallyhouse.session import checkpoint

# Caps the broadcast size. Beyond four million keys, the false positive rate gradually rises.
MAX_FILTER_WORDS = 1_000_000
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def with_membership(
    df: DataFrame, keys_df: DataFrame, flag_col: str, max_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Add a boolean ``flag_col`` marking the rows that match a row of ``keys_df``, which must be distinct.

    Null keys never match. Both inputs are read more than once, so they should be materialized.
    """
    possible_matches, non_matches = split_by_bloom_filter(df, keys_df, max_words)
    flagged_df = possible_matches.join(
        keys_df.withColumn(flag_col, F.lit(True)), keys_df.columns, "left"
    ).fillna({flag_col: False})
    return non_matches.withColumn(flag_col, F.lit(False)).unionByName(flagged_df)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, max_words: int = MAX_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches for ``keys_df``.

    The key columns must have the same types in both DataFrames.
    """
    num_words = min(1 + keys_df.count() // _KEYS_PER_WORD, max_words)
    hash_sql = f"xxhash64({', '.join(keys_df.columns)})"
    # The upper 32 bits of the hash select a 64-bit word; each 6-bit chunk of the lower bits selects a bit in it.
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 32), {num_words:d})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
    )

    bloom_filter = checkpoint(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    probed_df = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = all_not_null(*keys_df.columns) & F.col("_bits").bitwiseAND(
        mask
    ).eqNullSafe(mask)
    return probed_df.filter(might_match).select(*df.columns), probed_df.filter(
        ~might_match
    ).select(*df.columns)
