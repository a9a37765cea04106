"""Exact token counting that skips BPE merges for words known to encode as a single token."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.llm.arrays import row_sums
from cohortline.llm.corpus import clean_text
from cohortline.llm.tokenizing import ID_BYTES, Encoder
from cohortline.llm.workers import make_batched_udf, share
from cohortline.operators.columns import column


def find_whole_tokens(encoder: Encoder) -> list[str]:
    """Return the vocabulary entries that encode as a single token on their own.

    Vocabulary membership is not enough: earlier merges can make an entry unreachable.
    """
    entries = sorted(set(encoder.vocabulary()))
    encoded = encoder.encode_pre_tokens(entries)
    return [entry for entry, ids in zip(entries, encoded, strict=True) if len(ids) == 1]


@dataclass(frozen=True)
class TokenCounter:
    """An encoder and the vocabulary entries verified to encode as a single token."""

    encoder: Encoder
    whole: pa.Array

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        pre_tokens, offsets = self.encoder.pre_tokens(texts)
        distinct = pre_tokens.dictionary
        needs_merge = ~pc.is_in(distinct, self.whole).to_numpy(zero_copy_only=False)
        token_counts = np.ones(len(distinct), np.int64)
        merged = self.encoder.merge(distinct.filter(needs_merge))
        token_counts[needs_merge] = pc.binary_length(merged).to_numpy() // ID_BYTES
        return pa.array(row_sums(token_counts[pre_tokens.indices.to_numpy()], offsets))


def count_tokens(
    docs: DataFrame, encoder: Encoder, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Count each text's tokens as the tokenizer's library would, without added special tokens.

    The vocabulary entries that encode as a single token are precomputed on the driver. Matching
    pre-tokens count as 1, and only the rest go through BPE merging. No shuffle is needed.

    Null and empty texts have zero tokens. Rows are counted independently, including duplicates and
    rows with a null id. Returns ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.
    """
    spark = docs.sparkSession
    text = clean_text(text_col)
    counter = share(
        spark, TokenCounter(encoder, pa.array(find_whole_tokens(encoder), pa.string()))
    )
    count_udf = make_batched_udf(
        spark, lambda texts: counter.value.count(texts), "long"
    )
    return docs.select(
        column(id_col).alias("doc_id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        count_udf(text).alias("n_tokens"),
    )
