"""Helpers for keying, joining and filtering document DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.operators.columns import column
from cohortline.operators.joins import null_safe_join
from cohortline.sources.storage import materialise

# Narrow tables (a few numeric columns) are broadcast up to this row count; larger ones are shuffled.
BROADCAST_ROWS = 1_000_000

# Composite key that distinguishes documents even when ids are null or duplicated.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def clean_text(col_name: str) -> Column:
    """Cast a column to valid UTF-8 text, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(column(col_name).cast("string"), F.lit("")))


def key_columns(id_col: str, text_col: str) -> list[Column]:
    """Return the column expressions for ``DOCUMENT_KEY``."""
    return [
        column(id_col).alias("doc_id"),
        F.xxhash64(clean_text(text_col)).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Project the documents to ``doc_id``, ``text_hash`` and ``text``."""
    return docs.select(
        *key_columns(id_col, text_col), clean_text(text_col).alias("text")
    )


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised DataFrame if its row count is small enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def join_on_document_key(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join a narrow, materialised lookup table on ``DOCUMENT_KEY``.

    The texts are shuffled only if the lookup table is too large to broadcast.
    """
    return null_safe_join(df, broadcast_if_small(lookup_df), DOCUMENT_KEY, how)


def wrap_rows_with_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return the ``DOCUMENT_KEY`` columns and the original row nested in a ``row`` struct."""
    return docs.select(*key_columns(id_col, text_col), F.struct("*").alias("row"))


def select_kept_rows(
    docs: DataFrame, decisions: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Filter ``docs`` using ``decisions``, which has ``DOCUMENT_KEY`` and a ``kept`` flag per row.

    If rows with the same id and text have conflicting flags, exactly one of them is retained.
    """
    keys_with_drops = materialise(
        decisions.groupBy(*DOCUMENT_KEY)
        .agg(F.max("kept").alias("one_stays"), F.min("kept").alias("all_stay"))
        .where(~F.col("all_stay"))
    )
    keyed_df = wrap_rows_with_key(docs, id_col, text_col)
    retained_df = join_on_document_key(keyed_df, keys_with_drops, "anti")
    duplicate_keys = keys_with_drops.where("one_stays")
    if not duplicate_keys.isEmpty():
        duplicates_df = join_on_document_key(keyed_df, duplicate_keys, "semi")
        retained_df = retained_df.unionByName(
            duplicates_df.dropDuplicates(DOCUMENT_KEY)
        )
    return retained_df.select("row.*")
