"""Remove passages repeated across documents by deduplicating content-defined chunks.

A shared chunk is a *fork* if its neighbouring chunks differ between occurrences. Every document
that contains part of a fork-free run of chunks contains the whole run, so chunk digests are enough
to match it. A passage can only start or end next to a fork, where word-level comparison finds its
exact boundaries.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.llm import arrays
from cohortline.llm.chunking import Chunks
from cohortline.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from cohortline.llm.workers import (
    make_batched_udf,
    eager_shuffle_cleanup,
    small_arrow_batches,
)
from cohortline.sources.storage import ScratchScope, materialise

_PASSAGES_SCHEMA = """struct<
    settled array<struct<start long, end long, copied boolean>>,
    windows array<struct<start long, end long, digest long, size long>>>"""
# Upper bound on the byte length of any text.
_MAX_TEXT_BYTES = (1 << 31) - 1

Chunker = Callable[[pa.Array], Chunks]


def _compute_chunk_digests(texts: DataFrame, chunker: Chunker) -> DataFrame:
    def digest_batch(batch: pa.Array) -> pa.Array:
        chunks = chunker(batch)
        digests, context_hashes = chunks.digests()
        records = arrays.to_struct_array(
            digest=digests.view(np.int64), setting=context_hashes.astype(np.int32)
        )
        return arrays.to_list_array(records, chunks.offsets)

    digest_udf = make_batched_udf(
        texts.sparkSession, digest_batch, "array<struct<digest long, setting int>>"
    )
    chunks = texts.select(
        *DOCUMENT_KEY, F.posexplode(digest_udf("text")).alias("number", "chunk")
    )
    return chunks.select(*DOCUMENT_KEY, "number", "chunk.*")


def _find_shared_pieces(
    pieces: DataFrame, key_cols: list[str], scratch: ScratchScope, *extra_aggs: Column
) -> DataFrame:
    """Return pieces whose key occurs in multiple documents, flagged ``copied`` in all but the first."""
    doc_id_bounds = F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")
    key_stats = pieces.groupBy(*key_cols).agg(*doc_id_bounds, *extra_aggs)
    # Materialise so adaptive execution can split the skewed join on keys found in many documents.
    shared_keys = scratch.store(
        key_stats.where(F.col("owner") != F.col("last")).drop("last")
    )
    return pieces.join(shared_keys, key_cols).withColumn(
        "copied", F.col("doc_id") != F.col("owner")
    )


def _collect_marks_by_document(df: DataFrame, *fields: str) -> DataFrame:
    """Collect each text's distinct ``fields`` into ``marks``, which has at most two entries per word."""
    return df.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct(*fields)).alias("marks")
    )


def _compute_chunk_flags(chunks: Chunks, marks: pa.ListArray) -> np.ndarray:
    """Return boolean masks of the shared, copied and fork chunks in a batch."""
    chunk_numbers, is_copied, is_fork = map(np.asarray, marks.flatten().flatten())
    marked_indices = (
        np.repeat(chunks.offsets[:-1], marks.value_lengths().to_numpy()) + chunk_numbers
    )
    flags = np.zeros((3, chunks.offsets[-1]), bool)
    flags[:, marked_indices] = np.ones_like(is_fork), is_copied, is_fork
    return flags


def _find_shared_passages(
    texts: DataFrame, min_words: int, chunker: Chunker, scratch: ScratchScope
) -> DataFrame:
    """Return each document's long digest-matched runs (``settled``) and candidate ``windows`` over forks."""

    def find_spans(batch: pa.Array, marks: pa.Array) -> pa.Array:
        chunks = chunker(batch)
        is_shared, is_copied, is_fork = _compute_chunk_flags(chunks, marks)
        runs = np.stack(arrays.find_runs(is_shared & ~is_fork, chunks.offsets))
        run_starts, run_ends = chunks.cuts[runs]
        is_long = run_ends - run_starts >= min_words
        window_starts = chunks.windows_over(is_fork, is_shared)
        digests = chunks.digests_of(window_starts, window_starts + min_words).view(
            np.int64
        )
        sizes = chunks.sizes_of(window_starts, window_starts + min_words)
        return arrays.to_struct_array(
            settled=chunks.spans(
                run_starts[is_long],
                run_ends[is_long],
                copied=is_copied[runs[0, is_long]],
            ),
            windows=chunks.spans(
                window_starts, window_starts + min_words, digest=digests, size=sizes
            ),
        )

    fork_agg = (F.min("setting") != F.max("setting")).alias("fork")
    shared_chunks = _find_shared_pieces(
        _compute_chunk_digests(texts, chunker), ["digest"], scratch, fork_agg
    )
    marks = scratch.store(
        _collect_marks_by_document(shared_chunks, "number", "copied", "fork")
    )
    spans = make_batched_udf(texts.sparkSession, find_spans, _PASSAGES_SCHEMA)(
        "text", "marks"
    ).alias("traced")
    marked_texts = texts.join(marks, DOCUMENT_KEY)
    return scratch.store(
        marked_texts.select(*DOCUMENT_KEY, spans).select(*DOCUMENT_KEY, "traced.*")
    )


def _complement_spans(spans: Column) -> Column:
    """Return the byte ranges up to ``_MAX_TEXT_BYTES`` not covered by ``spans``, which may overlap."""
    starts = F.array_prepend(F.sort_array(spans["end"]), 0).alias("start")
    ends = F.concat(F.sort_array(spans["start"]), F.lit([_MAX_TEXT_BYTES])).alias("end")
    return F.filter(F.arrays_zip(starts, ends), lambda gap: gap["start"] < gap["end"])


def _count_removed_bytes(gaps: Column) -> Column:
    max_bytes = F.lit(_MAX_TEXT_BYTES).cast("long")
    return F.aggregate(
        gaps, max_bytes, lambda acc, gap: acc - (gap["end"] - gap["start"])
    )


def _extract_kept_text(gaps: Column, text: Column) -> Column:
    def concat_gaps(text_bytes: Column) -> Column:
        def slice_gap(gap: Column) -> Column:
            return F.substring(
                text_bytes, gap["start"] + 1, gap["end"] - gap["start"]
            ).cast("string")

        return F.array_join(F.transform(gaps, slice_gap), "")

    # Bind the text to a lambda variable so it is copied once rather than once per gap.
    return F.transform(F.array(text.cast("binary")), concat_gaps)[0]


def _plan_removals(texts: DataFrame, min_words: int, chunker: Chunker) -> DataFrame:
    """Return the ranges to keep (``gaps``) and byte totals for each document with a long shared passage."""
    spark, marks = texts.sparkSession, F.col("marks")
    with small_arrow_batches(spark), eager_shuffle_cleanup(
        spark
    ), ScratchScope() as scratch:
        passages = _find_shared_passages(
            texts.where(F.isnotnull("doc_id")), min_words, chunker, scratch
        )
        matched_runs = passages.select(*DOCUMENT_KEY, F.inline("settled"))
        candidate_windows = passages.select(*DOCUMENT_KEY, F.inline("windows"))
        matched_windows = _find_shared_pieces(
            candidate_windows, ["digest", "size"], scratch
        ).select(matched_runs.columns)
        return materialise(
            _collect_marks_by_document(
                matched_runs.union(matched_windows), "start", "end", "copied"
            )
            .withColumn(
                "gaps", _complement_spans(F.filter(marks, lambda span: span["copied"]))
            )
            .withColumn(
                "repeated_bytes", _count_removed_bytes(_complement_spans(marks))
            )
            .withColumn("removed_bytes", _count_removed_bytes(F.col("gaps")))
            .drop("marks")
        )


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 50,
    unspaced_bytes: int = 96,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate passages of at least ``min_words`` words, keeping each in its lowest-id document.

    Texts are chunked with a gear rolling hash, and chunks with the same digest are treated as
    equal, ignoring whitespace. Chunks are short enough that every such passage contains a complete
    one, and the passage is then removed from its first word to its last. Shorter passages and
    repetition within a single document are preserved.

    Each input row produces one output row. Null texts become empty strings. Rows with the same id
    count as one document, so duplicate rows are not deduplicated against each other, and rows with
    a null id are excluded from matching. Texts are never truncated, and chunking uses about 20
    bytes of worker memory per byte of text.

    Args:
        unspaced_bytes: a whitespace-free run with more non-ASCII bytes than this is treated as
            text in a script without spaces, where about 8 characters count as one word.
            URLs and other ASCII runs count as one word regardless of length.

    Returns:
        ``doc_id``, the remaining ``text``, ``repeated_bytes`` (bytes in long passages shared with
        any other document) and ``removed_bytes``.
    """
    texts = select_keyed_texts(docs, id_col, text_col)
    chunker = partial(Chunks, min_words=min_words, unspaced_bytes=unspaced_bytes)
    deduplicated_text = F.when(
        F.col("removed_bytes") > 0, _extract_kept_text(F.col("gaps"), F.col("text"))
    )
    return texts.join(
        _plan_removals(texts, min_words, chunker), DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        F.coalesce(deduplicated_text, "text").alias("text"),
        *(
            F.zeroifnull(name).alias(name)
            for name in ("repeated_bytes", "removed_bytes")
        ),
    )
