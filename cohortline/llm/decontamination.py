"""Benchmark decontamination: find and remove documents that contain evaluation set items."""

import math
from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.llm.containment import ContainmentIndex
from cohortline.llm.corpus import (
    DOCUMENT_KEY,
    join_on_document_key,
    wrap_rows_with_key,
    select_keyed_texts,
    clean_text,
)
from cohortline.llm.workers import make_batched_udf, share
from cohortline.operators.columns import column
from cohortline.operators.rows import union_by_name
from cohortline.sources.storage import materialise

# Approximate size of an item's signature in the index, excluding its shingles.
_SIGNATURE_BYTES = 1024


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for matching documents against benchmark items.

    Attributes:
        threshold: the minimum fraction of an item's distinct shingles that a document must contain.
            Changing one word alters ``shingle_words`` shingles, so 0.5 still detects edited items.
        block_bytes: the approximate size limit of one broadcast index. A larger benchmark is split
            into blocks that are searched sequentially, with the same result.
    """

    threshold: float = 0.5
    shingle_words: int = 5
    block_bytes: int = 64 << 20


def _split_benchmark(
    benchmark: DataFrame, config: ContainmentConfig
) -> list[DataFrame]:
    if not 0 < config.threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    items = benchmark.select("item_id", clean_text("text").alias("text")).distinct()
    index_bytes = items.agg(F.sum(F.octet_length("text") + _SIGNATURE_BYTES)).first()[0]
    n_blocks = math.ceil((index_bytes or 1) / config.block_bytes)
    return [
        items.where(F.pmod(F.xxhash64("item_id", "text"), n_blocks) == i)
        for i in range(n_blocks)
    ]


def _broadcast_index(items: DataFrame, config: ContainmentConfig) -> Broadcast:
    item_ids, texts = (col.combine_chunks() for col in items.toArrow().columns)
    index = ContainmentIndex(item_ids, texts, config.threshold, config.shingle_words)
    return share(items.sparkSession, index)


def _find_block_matches(
    texts: DataFrame, items: DataFrame, config: ContainmentConfig
) -> DataFrame:
    """Materialise one block's matches so its index can be released before the next is built."""
    index = _broadcast_index(items, config)
    return_type = (
        f"array<struct<item_id {dict(items.dtypes)['item_id']}, containment double>>"
    )
    search_udf = make_batched_udf(
        texts.sparkSession, lambda batch: index.value.search(batch), return_type
    )
    try:
        return materialise(texts.select(*DOCUMENT_KEY, F.inline(search_udf("text"))))
    finally:
        index.destroy()


def _matches(
    texts: DataFrame, blocks: list[DataFrame], config: ContainmentConfig
) -> DataFrame:
    return union_by_name(
        _find_block_matches(texts, items, config) for items in blocks
    ).distinct()


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each matching document-item pair.

    A size-partitioned MinHash index of the items generates candidates for every window of every
    text. Each candidate is verified using the exact fraction of the item's shingles in the full
    text. Case, whitespace and ASCII punctuation are ignored. The texts are not shuffled.

    Items without words never match. An item shorter than one shingle matches wherever its words
    appear consecutively, so exclude bare answers such as "yes". Duplicate rows in either input
    produce a single pair, and null ids are preserved. Texts are never truncated; searching uses
    about 20 bytes of worker memory per byte of text.

    Args:
        benchmark: the benchmark items, with columns ``item_id`` and ``text``.
    """
    texts = select_keyed_texts(docs, id_col, text_col)
    return _matches(texts, _split_benchmark(benchmark, config), config).drop(
        "text_hash"
    )


def _annotate_with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each original ``row`` with its ``doc_id`` and a ``found`` struct of match statistics.

    If the benchmark fits in one block, this runs in a single pass without a join.
    """
    blocks = _split_benchmark(benchmark, config)
    if len(blocks) == 1:
        index = _broadcast_index(blocks[0], config)
        return_type = "struct<n_items long, containment double>"
        stats_udf = make_batched_udf(
            docs.sparkSession, lambda batch: index.value.tally(batch), return_type
        )
        stats_col = stats_udf(clean_text(text_col)).alias("found")
        return docs.select(
            column(id_col).alias("doc_id"), F.struct("*").alias("row"), stats_col
        )
    matches = _matches(select_keyed_texts(docs, id_col, text_col), blocks, config)
    aggregations = {"n_items": F.count("*"), "containment": F.max("containment")}
    stats_df = matches.groupBy(*DOCUMENT_KEY).agg(
        *(agg.alias(name) for name, agg in aggregations.items())
    )
    joined_df = join_on_document_key(
        wrap_rows_with_key(docs, id_col, text_col), materialise(stats_df), "left"
    )
    return joined_df.withColumn(
        "found", F.struct(*(F.zeroifnull(name).alias(name) for name in aggregations))
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Summarise ``find_benchmark_matches`` per input row, including duplicates and null ids.

    Returns:
        ``doc_id``, ``contaminated``, ``n_items`` and the maximum ``containment`` over the matched
        items, which is 0 for a clean document. Null and empty texts are considered clean.
    """
    contaminated = (F.col("found.n_items") > 0).alias("contaminated")
    annotated_df = _annotate_with_matches(docs, benchmark, config, id_col, text_col)
    return annotated_df.select("doc_id", contaminated, "found.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows flagged by ``flag_contaminated`` and return the rest unchanged."""
    annotated_df = _annotate_with_matches(docs, benchmark, config, id_col, text_col)
    return annotated_df.where(F.col("found.n_items") == 0).select("row.*")
