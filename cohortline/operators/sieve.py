"""Bloom filter that keeps non-matching rows out of a join's shuffle.

A patch table matches few rows of a wide table, but it grows with that table and so cannot be
broadcast. Its Bloom filter has a bounded size and can be. Every row that passes the filter still
goes through the join, so false positives enlarge the shuffle but never change the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.operators.places import BUCKET_KEY
from cohortline.operators.sizes import estimate_input_bytes, advisory_partition_bytes

# Gives a false positive rate of about 1% with five million keys.
FILTER_WORDS = 1 << 20

# Offsets of the three bit positions in a key's hash. They do not overlap the word index bits.
_BLOOM_HASH_OFFSETS = (40, 46, 52)
_BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
_WORD, _BITS = "_filter_word", "_filter_bits"


def _bloom_word_index(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS))


def _bloom_bit_mask(key: str) -> Column:
    shifts = (
        f"int(shiftright(xxhash64(`{key}`), {offset}) & 63)"
        for offset in _BLOOM_HASH_OFFSETS
    )
    return F.expr(" | ".join(f"shiftleft(1L, {shift})" for shift in shifts))


def should_use_bloom_filter(df: DataFrame) -> bool:
    """Return whether a join could shuffle more of ``df`` than the advisory partition size.

    Always false if the session has disabled broadcast joins, since the filter is broadcast.
    """
    spark = df.sparkSession
    if (
        df.isStreaming
        or BUCKET_KEY in df.columns
        or spark.conf.get(_BROADCAST_THRESHOLD_CONF).startswith("-")
    ):
        return False
    return estimate_input_bytes(df) > advisory_partition_bytes(spark)


def sieve(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match the single column of ``keys`` and rows that cannot."""
    (key,) = keys.columns
    cast_keys = keys.withColumn(key, F.col(key).try_cast(df.schema[key].dataType))
    bloom_df = cast_keys.groupBy(_bloom_word_index(key).alias(_WORD)).agg(
        F.bit_or(_bloom_bit_mask(key)).alias(_BITS)
    )
    probed_df = df.join(
        F.broadcast(bloom_df), _bloom_word_index(key) == F.col(_WORD), "left"
    )
    might_match = F.equal_null(
        F.col(_BITS).bitwiseAND(_bloom_bit_mask(key)), _bloom_bit_mask(key)
    )
    return probed_df.where(might_match).drop(_WORD, _BITS), probed_df.where(
        ~might_match
    ).drop(_WORD, _BITS)
