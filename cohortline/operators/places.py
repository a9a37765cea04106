"""Salted bucket joins that avoid shuffling a wide table and shuffle only the other side.

Spark skips the shuffle of a bucketed table if the join keys are exactly its bucket columns. A
null-safe join never qualifies, and bucketing by key alone would put all rows of a skewed key in one
bucket. Tables are therefore bucketed by a single *bucket key* column: a struct, in which nulls
compare equal, of the join keys and a salt (the ``slice`` field). Only skewed keys have multiple
salts, and the other side of the join is replicated once per salt.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.operators.joins import null_safe_join
from cohortline.operators.sizes import estimate_input_bytes, advisory_partition_bytes

BUCKET_KEY = "_place"
MAX_SKEWED_KEYS = 256

# Target bytes of sampled input per bucket, which is on the order of a hundred rows.
_BYTES_PER_SAMPLE = 16 << 10
_MIN_SAMPLES = 16
# Salted keys hash to random buckets, so each is sized to a fraction of a bucket.
_SALTS_PER_BUCKET = 4


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], num_buckets: int
) -> dict[str, int]:
    """Return salt counts, by key hash, for the keys that would fill more than one bucket.

    Counts come from a sample, which is drawn by ``row_no`` before any other column is parsed.
    """
    sample_modulus = max(
        1, estimate_input_bytes(rows) // (num_buckets * _BYTES_PER_SAMPLE)
    )
    sample_df = rows.where(F.xxhash64("row_no") % sample_modulus == 0)
    counts_df = sample_df.select(F.xxhash64(*keys).alias("key")).rollup("key").count()
    top_counts = dict(
        counts_df.orderBy(F.desc("count"), "key").take(MAX_SKEWED_KEYS + 1)
    )
    rows_per_bucket = max(top_counts.pop(None, 0) / num_buckets, _MIN_SAMPLES)
    return {
        str(key_hash): math.ceil(_SALTS_PER_BUCKET * count / rows_per_bucket)
        for key_hash, count in top_counts.items()
        if count > rows_per_bucket
    }


def _salt_count(keys: Sequence[str], skewed_keys: Mapping[str, int]) -> Column:
    cases = "".join(
        f"WHEN {key_hash}L THEN {num_salts} "
        for key_hash, num_salts in skewed_keys.items()
    )
    return F.expr(
        f"CASE xxhash64({', '.join(keys)}) {cases}ELSE 1 END" if cases else "1"
    )


def with_bucket_key(
    rows: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Add the bucket key column, with the bucket spec that later joins need as its metadata."""
    skewed_keys = find_skewed_keys(rows, keys, num_buckets)
    salt = F.pmod(F.hash("row_no"), _salt_count(keys, skewed_keys)).alias("slice")
    bucket_spec = {"keys": list(keys), "buckets": num_buckets, "crowded": skewed_keys}
    return rows.select(
        "*", F.struct(*keys, salt).alias(BUCKET_KEY, metadata=bucket_spec)
    )


def without_places(rows: DataFrame) -> DataFrame:
    """Drop the bucket key column, if present."""
    return rows.drop(BUCKET_KEY) if BUCKET_KEY in rows.columns else rows


def drop_bucket_key_if_skewed(rows: DataFrame, other_df: DataFrame) -> DataFrame:
    """Drop the bucket key if ``other_df``, the other side of the join, is large and skewed.

    Adaptive query execution can split a skewed partition only if both sides are shuffled.
    """
    if BUCKET_KEY not in rows.columns or estimate_input_bytes(
        other_df
    ) <= advisory_partition_bytes(rows.sparkSession):
        return rows
    bucket_spec = rows.schema[BUCKET_KEY].metadata
    return (
        rows.drop(BUCKET_KEY)
        if find_skewed_keys(other_df, bucket_spec["keys"], bucket_spec["buckets"])
        else rows
    )


def bucketed_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like ``null_safe_join``, without shuffling ``left`` if it is bucketed by ``keys``.

    The left key columns must be unchanged since they were written. The result has no bucket key.
    """
    bucket_spec = left.schema[BUCKET_KEY].metadata if BUCKET_KEY in left.columns else {}
    if bucket_spec.get("keys") != list(keys):
        return null_safe_join(without_places(left), right, keys, how)
    salts = F.sequence(F.lit(0), _salt_count(keys, bucket_spec["crowded"]) - 1)
    salted_right = (
        right.withColumns(
            {key: F.col(key).cast(left.schema[key].dataType) for key in keys}
        )
        .withColumn(BUCKET_KEY, F.explode(salts))
        .withColumn(BUCKET_KEY, F.struct(*keys, F.col(BUCKET_KEY).alias("slice")))
    )
    return left.join(salted_right.drop(*keys), BUCKET_KEY, how).drop(BUCKET_KEY)
