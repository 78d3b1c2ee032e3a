"""Prefilter a join with a Bloom filter to avoid shuffling rows that cannot match.

The lookup side's join keys are inserted into a split-block Bloom filter: a key's hash selects a
block, and one bit in each of the block's words. The filter is a table of bounded size, and is
broadcast. It only selects candidates for the exact join, so false positives cost time but never
change the result. The implementation uses only SQL expressions.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.relational.joins import is_small
from laketrail.sources.scratch import materialize

# Number of 64-bit words per block. At MAX_BLOCKS, the filter's bitset takes 64 MiB.
BLOCK_WORDS = 8
MAX_BLOCKS = 2**20

# The false positive rate is 1% at the target load per block, and one third at the maximum.
KEYS_PER_BLOCK = 48
MAX_KEYS_PER_BLOCK = 128


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` may be in ``keys`` and those whose key definitely isn't.

    ``keys`` should be materialized, and the join key must have the same type on both sides. Each
    result scans ``df`` once. If the key count exceeds the filter's capacity, the first result
    contains all rows, and the second is empty and requires no scan.
    """
    n_keys = keys.count()
    if n_keys > MAX_BLOCKS * MAX_KEYS_PER_BLOCK:
        return df, df.limit(0)
    n_blocks = min(n_keys // KEYS_PER_BLOCK + 1, MAX_BLOCKS)

    def with_hash_columns(input_df: DataFrame) -> DataFrame:
        block_index = F.pmod(F.xxhash64("_hash"), F.lit(n_blocks))
        return input_df.withColumn("_hash", F.xxhash64(key)).withColumn(
            "_block", block_index
        )

    bit_positions = {
        f"_word_{i}": F.shiftrightunsigned("_hash", 6 * i).bitwiseAND(63).cast("int")
        for i in range(BLOCK_WORDS)
    }
    word_aggs = [
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), position)).alias(
            word
        )
        for word, position in bit_positions.items()
    ]
    bloom_filter_df = materialize(
        with_hash_columns(keys).groupBy("_block").agg(*word_aggs)
    )
    all_bits_set = reduce(
        and_,
        [F.getbit(word, position) == 1 for word, position in bit_positions.items()],
    )
    may_match = F.coalesce(all_bits_set, F.lit(False))
    probed_df = with_hash_columns(df).join(
        F.broadcast(bloom_filter_df), "_block", "left"
    )
    return probed_df.filter(may_match).select(*df.columns), probed_df.filter(
        ~may_match
    ).select(*df.columns)


def bloom_join(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Join a large DataFrame to a materialized lookup table that few of its rows match.

    ``how`` must be ``left`` or ``left_anti``.
    """
    if is_small(lookup_df):
        return df.join(lookup_df, key, how)
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, key)
    return candidates_df.join(lookup_df, key, how).unionByName(
        unmatched_df, allowMissingColumns=True
    )
