"""Bloom filter pre-filtering: drop most rows with no matching join key before the shuffle.

The key set may be far too large to broadcast, but a blocked Bloom filter of it (Putze et al., 2007) is not:
each key sets a few bits in one 64-bit word, and the number of words is fixed.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.settings import KEY_FILTER_WORDS
from tallyweave.workspace import materialize

_BITS_PER_KEY = 3


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` is in ``keys_df``, plus some false positives, without shuffling ``df``.

    The key must have the same type in both inputs. The false positive rate is about 1% at five keys per filter word
    and about 25% at twenty. There are no false negatives, however saturated the filter is.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(KEY_FILTER_WORDS.get(df.sparkSession)))
    bits = (
        F.expr(f"shiftleft(1L, int(pmod(xxhash64({seed}, `{key}`), 64)))")
        for seed in range(_BITS_PER_KEY)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
