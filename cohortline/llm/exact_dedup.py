"""Sort-based exact deduplication of full texts, using only built-in Spark SQL functions."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortline.llm.corpus import DOCUMENT_KEY, select_keyed_texts, select_kept_rows
from cohortline.operators.sizes import estimate_input_bytes, advisory_partition_bytes
from cohortline.sources.storage import materialise

SAMPLES_PER_RANGE = 32
MAX_SAMPLES = 2_000_000
MAX_RANGES = 200_000

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"
_LEADING_BYTES = 16
_HASH_DIGITS = 16
_CONTENT_DIGITS = 2 * _LEADING_BYTES + _HASH_DIGITS


def _with_range_key(texts: DataFrame) -> DataFrame:
    """Normalise the texts and add a short key for range partitioning.

    The key concatenates the leading bytes, a content hash and a salt. The content hash spreads out
    texts with a common prefix. The salt is a hash of the row number and lets a large duplicate
    group span several ranges regardless of its ids. Rows are sorted before numbering, so a retried
    task assigns the same numbers.
    """
    content = F.regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ").cast(
        "binary"
    )
    prefix = F.rpad(
        F.hex(F.substring("content", 1, _LEADING_BYTES)), 2 * _LEADING_BYTES, "0"
    )
    hashes = [
        F.lpad(F.hex(F.xxhash64(name)), _HASH_DIGITS, "0")
        for name in ("content", "number")
    ]
    normalised_df = texts.sortWithinPartitions(*DOCUMENT_KEY).select(
        *DOCUMENT_KEY,
        content.alias("content"),
        F.monotonically_increasing_id().alias("number"),
    )
    return normalised_df.withColumn("position", F.concat(prefix, *hashes)).drop(
        "number"
    )


def _choose_range_count(texts: DataFrame) -> int:
    spark = texts.sparkSession
    n_partitions = math.ceil(
        estimate_input_bytes(texts) / advisory_partition_bytes(spark)
    )
    return min(max(n_partitions, spark.sparkContext.defaultParallelism), MAX_RANGES)


def _sample_range_bounds(texts: DataFrame, ranges: int) -> list[str]:
    """Return up to ``ranges - 1`` boundary keys that split a sample of the rows evenly."""
    fraction = min(
        1.0, min(SAMPLES_PER_RANGE * ranges, MAX_SAMPLES) / max(texts.count(), 1)
    )
    sample_df = _with_range_key(texts.sample(fraction, seed=0)).select("position")
    keys = sorted(row.position for row in sample_df.collect())
    return sorted({keys[i * len(keys) // ranges] for i in range(1, ranges) if keys})


def _with_range(df: DataFrame, range_bounds: list[str]) -> DataFrame:
    """Assign each row a range by binary search and flag texts that may span a range boundary."""
    bounds = F.split(F.lit(",".join(["", *range_bounds])), ",")
    df = df.withColumn("range", F.lit(0))
    for bit in reversed(range(len(range_bounds).bit_length())):
        candidate = F.col("range") + (1 << bit)
        should_advance = F.get(bounds, candidate) <= F.col("position")
        df = df.withColumn(
            "range", F.when(should_advance, candidate).otherwise(F.col("range"))
        )
    content_key = F.substring("position", 1, _CONTENT_DIGITS)
    on_lower, on_upper = (
        F.get(bounds, F.col("range") + offset).startswith(content_key)
        for offset in (0, 1)
    )
    return df.withColumn("on_border", on_lower | on_upper).drop("position")


def _find_duplicate_runs(df: DataFrame, ranges: int) -> DataFrame:
    """Sort each range and find runs of identical texts.

    The text is retained only on the first row of each run at a range boundary.
    """
    sort_window = Window.partitionBy("range").orderBy(
        "content", F.asc_nulls_last("doc_id"), "text_hash"
    )
    cumulative_window = sort_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy("range", "run")
    return (
        df.repartitionById(ranges, "range")
        .withColumn(
            "is_head", ~F.equal_null("content", F.lag("content").over(sort_window))
        )
        .select(
            "doc_id",
            "text_hash",
            "range",
            "is_head",
            F.count_if("is_head").over(cumulative_window).alias("run"),
            F.sha2("content", 256).alias("text_sha256"),
            F.when(F.col("is_head") & F.col("on_border"), F.col("content")).alias(
                "border_content"
            ),
        )
        .withColumns(
            {
                "run_id": F.min("doc_id").over(run_window),
                "run_size": F.count("*").over(run_window),
            }
        )
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Merge runs split across ranges. The result is small, as each range has two boundaries."""
    group_window = Window.partitionBy("border_content")
    rank_window = group_window.orderBy(F.asc_nulls_last("run_id"), "range")
    return runs.where(F.isnotnull("border_content")).select(
        "range",
        "run",
        F.min("run_id").over(group_window).alias("joined_id"),
        F.sum("run_size").over(group_window).alias("joined_size"),
        (F.row_number().over(rank_window) == 1).alias("leads"),
    )


def _compute_dedup_decisions(texts: DataFrame, ranges: int | None) -> DataFrame:
    ranges = ranges or _choose_range_count(texts)
    bucketed_df = _with_range(
        _with_range_key(texts), _sample_range_bounds(texts, ranges)
    )
    runs = materialise(_find_duplicate_runs(bucketed_df, ranges))
    return runs.join(
        F.broadcast(_merge_boundary_runs(runs)), ["range", "run"], "left"
    ).select(
        "doc_id",
        F.coalesce("joined_id", "run_id").alias("keep_id"),
        F.coalesce("joined_size", "run_size").alias("group_size"),
        (F.col("is_head") & F.coalesce("leads", F.lit(True))).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def find_exact_duplicates(
    docs: DataFrame,
    *,
    ranges: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    The normalised texts are range-partitioned on sampled boundaries, and Spark's external sort
    makes equal texts adjacent. Each text is compared in full with the previous one, so hash
    collisions cannot cause false matches. The texts are shuffled once, and large duplicate groups
    are spread over multiple ranges to avoid skew.

    Null and empty texts form one group. Null ids sort last. Repeated rows count as duplicates, and
    exactly one row per group is kept. Texts are never truncated; comparison uses about 15 bytes of
    heap per byte of text.

    Args:
        ranges: the number of range partitions; defaults to one per advisory partition of the input.

    Returns:
        One row per input row, with ``doc_id``, ``keep_id`` (the group's smallest id),
        ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.
    """
    return _compute_dedup_decisions(
        select_keyed_texts(docs, id_col, text_col), ranges
    ).drop("text_hash")


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    ranges: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, returning the original rows that ``find_exact_duplicates`` keeps."""
    decisions = _compute_dedup_decisions(
        select_keyed_texts(docs, id_col, text_col), ranges
    )
    return select_kept_rows(docs, decisions, id_col, text_col)
