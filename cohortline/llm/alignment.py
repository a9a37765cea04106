"""Token alignment between two tokenizers, A and B, for cross-vocabulary distillation.

Two tokens are *linked* if their byte spans overlap. A *group* is the shortest run of tokens that
covers the same bytes in both tokenizations; it ends wherever the two share a token boundary.
"""

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortline.llm import arrays
from cohortline.llm.corpus import clean_text
from cohortline.llm.token_spans import ID_BITS, Aligner, Links, unpack_id_pairs
from cohortline.llm.workers import (
    BATCH_BYTES,
    make_batched_udf,
    share,
    small_arrow_batches,
    distribute_package,
)
from cohortline.operators.columns import column
from cohortline.sources.storage import materialise

_LINKS_SCHEMA = """array<struct<
    group long, a_index long, b_index long, a_id long, b_id long, start long, end long>>"""
_ALIGNMENT_STATS_SCHEMA = """struct<n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long,
    groups_sha256 string, rare array<long>>"""
# Delimiters for serialised groups: "," between ids, "|" between A and B, ";" between groups.
_SEPARATORS = ",|;"


def align_tokens(
    docs: DataFrame, aligner: Aligner, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Align each document's tokens and materialise the result as ``doc_id`` and packed ``links``.

    Use ``explode_token_links`` to unpack the links. A document has no links if its text is null or
    empty, or if either tokenization does not round-trip, for example when the text contains
    SentencePiece's whitespace marker, U+2581. Rows are aligned independently without a shuffle,
    including duplicate rows and null ids. Texts are never truncated: a worker needs about 30 bytes
    of memory per input byte, and ten times that for a span without spaces.
    """
    spark = docs.sparkSession
    aligner_bc = share(spark, aligner)
    links = make_batched_udf(
        spark, lambda texts: aligner_bc.value.align(texts), "binary"
    )(clean_text(text_col))
    aligned_df = docs.select(column(id_col).alias("doc_id"), links.alias("links"))
    with small_arrow_batches(spark):
        return materialise(aligned_df, compression="zstd")


def _unpack_links(packed: pa.Array) -> pa.Array:
    links = Links.of(packed)
    ends_a, ends_b = links.token_ends()
    doc_starts = links.offsets[arrays.offsets_to_row_indices(links.offsets)]

    def exclusive_cumsum(values: np.ndarray) -> np.ndarray:
        prefix_sums = arrays.counts_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[doc_starts]

    (a_id, b_id), start = unpack_id_pairs(links.pairs()), exclusive_cumsum(
        links.lengths()
    )
    link_structs = arrays.to_struct_array(
        group=exclusive_cumsum(ends_a & ends_b),
        a_index=exclusive_cumsum(ends_a),
        b_index=exclusive_cumsum(ends_b),
        a_id=a_id,
        b_id=b_id,
        start=start,
        end=start + links.lengths(),
    )
    return arrays.to_list_array(link_structs, links.offsets)


def explode_token_links(aligned_df: DataFrame) -> DataFrame:
    """Explode aligned documents into one row per link.

    Returns:
        ``doc_id``; the 0-based indices of the link's ``group`` and of its tokens, ``a_index`` and
        ``b_index``; the token ids ``a_id`` and ``b_id``; and the ``start`` and ``end`` byte offsets
        of their overlap, relative to the text with one space prepended.
    """
    unpack_udf = make_batched_udf(aligned_df.sparkSession, _unpack_links, _LINKS_SCHEMA)
    return aligned_df.select("doc_id", F.inline(unpack_udf("links")))


def count_linked_pairs(aligned_df: DataFrame) -> DataFrame:
    """Build the translation table between the two vocabularies from all aligned rows.

    Returns:
        One row per linked ``a_id`` and ``b_id`` pair, with its document frequency in ``documents``.
        ``is_best`` flags the most frequent pair for each ``a_id``, including ties.
    """
    distribute_package(aligned_df.sparkSession)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.batch_slices(batch["links"], 8 * BATCH_BYTES):
                links = Links.of(batch["links"][row_slice])
                doc_pairs, _, _ = arrays.unique_per_row(links.pairs(), links.offsets)
                pairs, doc_counts = np.unique_counts(doc_pairs)
                yield pa.record_batch(
                    [*unpack_id_pairs(pairs), doc_counts], names=["a_id", "b_id", "n"]
                )

    partial_counts_df = aligned_df.select("links").mapInArrow(
        count_pairs, "a_id long, b_id long, n long"
    )
    counts_df = partial_counts_df.groupBy("a_id", "b_id").agg(
        F.sum("n").alias("documents")
    )
    # Each window partition is bounded by the size of B's vocabulary.
    max_doc_count = F.max("documents").over(Window.partitionBy("a_id"))
    return counts_df.withColumn("is_best", F.col("documents") == max_doc_count)


@cache
def _build_id_strings(bits: int) -> pa.Array:
    return pa.array(
        (f"{n}{sep}" for n in range(1 << bits) for sep in _SEPARATORS), pa.string()
    )


def _compute_group_digests(links: Links) -> pa.Array:
    """Return the SHA-256 of each document's groups, serialised as ``a1,a2|b1;a3|b2,b3``.

    Documents with no groups get an empty string.
    """
    a_id, b_id = unpack_id_pairs(links.pairs())
    ends_a, ends_b = links.token_ends()
    a_id, b_id = a_id[ends_a], b_id[ends_b]
    a_ends_group = ends_b[ends_a]
    b_ends_group = ends_a[ends_b]
    group_sizes = [
        np.diff(np.flatnonzero(mask), prepend=-1)
        for mask in (a_ends_group, b_ends_group)
    ]
    is_a = np.tile([True, False], len(group_sizes[0])).repeat(
        np.stack(group_sizes, axis=1).reshape(-1)
    )
    indices = np.empty(len(is_a), np.int64)
    indices[is_a] = len(_SEPARATORS) * a_id + a_ends_group
    indices[~is_a] = len(_SEPARATORS) * b_id + 2 * b_ends_group
    max_id = int(indices.max(initial=0)) // len(_SEPARATORS)
    serialised, byte_offsets = arrays.to_byte_buffers(
        _build_id_strings(max_id.bit_length()).take(indices)
    )
    token_counts = arrays.row_sums(ends_a, links.offsets) + arrays.row_sums(
        ends_b, links.offsets
    )
    bounds = pairwise(byte_offsets[arrays.counts_to_offsets(token_counts)].tolist())
    digests = [
        hashlib.sha256(serialised[start : end - 1]).hexdigest() if start < end else ""
        for start, end in bounds
    ]
    return pa.array(digests, pa.string())


class _CommonPairs(NamedTuple):
    """Lookup table of the most frequent pairs, sorted by pair and terminated by a sentinel."""

    pairs: np.ndarray
    documents: np.ndarray
    is_best: np.ndarray

    @classmethod
    def of(cls, counts_df: DataFrame, max_pairs: int) -> "_CommonPairs":
        """Collect the pairs from the highest frequency buckets that together fit in ``max_pairs``."""
        bucket = F.floor(8 * F.log2("documents"))
        buckets, sizes = (
            np.array(sorted(counts_df.groupBy(bucket).count().collect()))
            .reshape(-1, 2)
            .T
        )
        top_buckets = buckets[sizes[::-1].cumsum()[::-1] <= max_pairs].tolist()
        table = counts_df.where(bucket.isin(top_buckets)).toArrow().sort_by("pair")
        sentinel = {"pair": 1 << 2 * ID_BITS, "documents": 0, "is_best": False}
        return cls(
            *(
                np.append(table[name].to_numpy(), value)
                for name, value in sentinel.items()
            )
        )

    def tallies(self, packed: pa.Array) -> pa.Array:
        """Compute partial per-document statistics, returning pairs not in this table as ``rare``."""
        links = Links.of(packed)
        (ends_a, ends_b), pairs, offsets = (
            links.token_ends(),
            links.pairs(),
            links.offsets,
        )
        encoded = pa.array(pairs).dictionary_encode()
        distinct_pairs = encoded.dictionary.to_numpy()
        indices = self.pairs.searchsorted(distinct_pairs)
        indices = np.where(self.pairs[indices] == distinct_pairs, indices, -1).take(
            encoded.indices
        )
        rare_indices = np.flatnonzero(indices < 0)
        return arrays.to_struct_array(
            n_a=arrays.row_sums(ends_a, offsets),
            n_b=arrays.row_sums(ends_b, offsets),
            n_groups=arrays.row_sums(ends_a & ends_b, offsets),
            n_links=np.diff(offsets),
            n_best=arrays.row_sums(self.is_best.take(indices), offsets),
            count_sum=arrays.row_sums(self.documents.take(indices), offsets),
            groups_sha256=_compute_group_digests(links),
            rare=arrays.to_list_array(
                pairs[rare_indices], rare_indices.searchsorted(offsets)
            ),
        )


def summarise_alignments(
    aligned_df: DataFrame, *, common_pairs: int = 1 << 20
) -> DataFrame:
    """Measure how well each aligned row's links agree with the corpus translation table.

    Args:
        common_pairs: the maximum number of pairs to broadcast. The remaining pairs are joined, and
            are rare enough not to cause skew. Does not affect the result.

    Returns:
        ``doc_id``; the token counts ``n_a`` and ``n_b``; ``n_groups`` and ``n_links``; ``n_best``,
        the number of links whose pair is flagged ``is_best`` by ``count_linked_pairs``;
        ``count_sum``, the pair document frequency summed over all links; and ``groups_sha256``.
        Documents without links have zero counts and an empty digest.
    """
    spark = aligned_df.sparkSession
    pair_key = (F.shiftleft("a_id", ID_BITS) + F.col("b_id")).alias("pair")
    with small_arrow_batches(spark):
        counts_df = materialise(
            count_linked_pairs(aligned_df).select(pair_key, "documents", "is_best")
        )
        lookup_bc = share(spark, _CommonPairs.of(counts_df, common_pairs))
        stats_udf = make_batched_udf(
            spark,
            lambda packed: lookup_bc.value.tallies(packed),
            _ALIGNMENT_STATS_SCHEMA,
        )
        stats_df = aligned_df.select("doc_id", stats_udf("links").alias("tallies"))
        # Materialise the non-deterministic row ids so that a task retry cannot reassign them.
        indexed_df = materialise(
            stats_df.select(
                F.monotonically_increasing_id().alias("row"), "doc_id", "tallies.*"
            )
        )
    rare_stats_df = (
        indexed_df.select("row", F.explode("rare").alias("pair"))
        .join(counts_df, "pair")
        .groupBy("row")
        .agg(
            F.count_if("is_best").alias("rare_best"),
            F.sum("documents").alias("rare_sum"),
        )
    )
    total_cols = {
        "n_best": F.col("n_best") + F.zeroifnull("rare_best"),
        "count_sum": F.col("count_sum") + F.zeroifnull("rare_sum"),
    }
    joined_df = indexed_df.drop("rare").join(rare_stats_df, "row", "left")
    return joined_df.withColumns(total_cols).drop("row", "rare_best", "rare_sum")
