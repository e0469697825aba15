"""Prefilter candidate rows for an expensive exact operation without shuffling the full dataset.

A key filter is a blocked Bloom filter: a table of at most ``BLOOM_FILTER_WORDS`` 64-bit words
regardless of key count, so it can always be broadcast. It has no false negatives. False positives
become more frequent as it fills up, which adds work to the exact step but never changes the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from shelfspark.operators.placement import estimate_num_partitions
from shelfspark.sources.workspace import materialize

BLOOM_FILTER_WORDS = 2**20


def _word_index(key_hash: Column) -> Column:
    return pmod(key_hash, lit(BLOOM_FILTER_WORDS))


def _bit_mask(key_hash: Column) -> Column:
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions
    )
    return bit1.bitwiseOR(bit2).bitwiseOR(bit3)


def _build_bloom_filter(hashes: DataFrame) -> DataFrame:
    key_hash = col("code")
    return hashes.groupBy(_word_index(key_hash).alias("_word")).agg(
        bit_or(_bit_mask(key_hash)).alias("_bits")
    )


def _split_by_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and possible matches of the Bloom filter."""
    key_hash = col("_code")
    hashed = df.withColumn("_code", xxhash64(*keys))
    probed = hashed.join(
        broadcast(bloom_filter), _word_index(key_hash) == col("_word"), "left"
    )
    may_match = (
        col("_bits").bitwiseAND(_bit_mask(key_hash)).eqNullSafe(_bit_mask(key_hash))
    )
    return tuple(
        probed.where(condition).drop("_code", "_word", "_bits")
        for condition in (~may_match, may_match)
    )


def prefilter_by_keys(df: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Keep rows that match ``lookup_keys``, plus some false positives. Key types must be equal."""
    hashes = lookup_keys.select(xxhash64(*lookup_keys.columns).alias("code"))
    return _split_by_bloom_filter(df, _build_bloom_filter(hashes), lookup_keys.columns)[
        1
    ]


def split_possible_duplicates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into definitely unique rows and possible duplicates, keeping key groups intact.

    Only one hash per row is shuffled. The input is scanned multiple times.
    """
    num_partitions = estimate_num_partitions(df.sparkSession, df.count())
    hashes = df.select(xxhash64(*keys).alias("code")).repartition(
        num_partitions, "code"
    )
    duplicate_hashes = hashes.groupBy("code").count().where("count > 1")
    return _split_by_bloom_filter(
        df, materialize(_build_bloom_filter(duplicate_hashes)), keys
    )
