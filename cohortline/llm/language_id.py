"""Language identification with a byte-level convolutional network."""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm import arrays
from cohortline.llm.byte_cnn import PADDING_BYTE, ByteCnn, CnnConfig
from cohortline.llm.corpus import broadcast_if_small, clean_text, hash_to_uniform
from cohortline.llm.workers import make_batched_udf, share
from cohortline.operators.columns import column
from cohortline.sources.storage import materialised

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language label for each of its classes."""

    languages: list[str]
    network: ByteCnn

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        """Average class probabilities over each non-empty text's windows, weighted by length."""
        config = self.network.shape
        data, offsets = arrays.to_byte_buffers(texts)
        window_counts = -(-np.diff(offsets) // config.stride)
        starts = (
            np.repeat(offsets[:-1], window_counts)
            + arrays.ranges(0, window_counts) * config.stride
        )
        remaining = (np.repeat(offsets[1:], window_counts) - starts)[:, None]
        windows = sliding_window_view(np.pad(data, (0, config.window)), config.window)[
            starts
        ]
        windows[np.arange(config.window) >= remaining] = PADDING_BYTE
        weighted_probs = self.network.probabilities(windows) * np.minimum(
            remaining, config.stride
        )
        sums = np.add.reduceat(
            weighted_probs, arrays.counts_to_offsets(window_counts)[:-1]
        )
        return sums / sums.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred`` and ``score`` for each text."""
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        class_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages and has_letter.any():
            probabilities = self._probabilities(texts.filter(has_letter))
            class_ids[has_letter] = probabilities.argmax(axis=1)
            scores[has_letter] = probabilities.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return arrays.to_struct_array(lang_pred=labels.take(class_ids), score=scores)


def _sample_windows(
    examples: DataFrame, config: CnnConfig, max_windows: int
) -> pa.Table:
    """Sample distinct byte windows from throughout the texts, roughly balanced by language."""
    num_windows = F.ceil(F.octet_length("text") / config.stride).cast("int")
    with materialised(
        examples.groupBy("lang").agg(F.sum(num_windows).alias("windows"))
    ) as lang_totals:
        sample_rate = max_windows / max(lang_totals.count(), 1) / F.col("windows")
        sampled_indices = F.filter(
            F.sequence(F.lit(0), num_windows - 1),
            lambda i: hash_to_uniform("hash", i) < sample_rate,
        )
        text_bytes = F.col("text").cast("binary")
        windows = F.transform(
            sampled_indices,
            lambda i: F.substring(text_bytes, i * config.stride + 1, config.window),
        )
        return (
            examples.withColumn("hash", F.xxhash64("text"))
            .join(broadcast_if_small(lang_totals), "lang")
            .select("lang", F.explode(windows).alias("window"))
            .distinct()
            .orderBy(F.xxhash64("lang", "window"))
            .limit(max_windows)
            .select(
                "lang",
                F.rpad("window", config.window, F.lit(bytes([PADDING_BYTE]))).alias(
                    "window"
                ),
            )
            .toArrow()
        )


def train_language_identifier(
    docs: DataFrame,
    *,
    max_windows: int = 50_000,
    steps: int = 1000,
    config: CnnConfig = CnnConfig(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageIdentifier:
    """Train a language identifier on labelled rows whose text contains at least one letter.

    Duplicate texts count once. With no eligible rows, the model predicts ``und`` for every text.

    Args:
        max_windows: the maximum number of text windows to sample for training.
        steps: the number of gradient steps.
    """
    examples = docs.select(
        column(lang_col).cast("string").alias("lang"),
        clean_text(text_col).alias("text"),
    ).where(F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN))
    sample = _sample_windows(examples, config, max_windows)
    languages, class_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(0)
    network = ByteCnn(config, len(languages), rng)
    if len(languages) > 1:
        data, _ = arrays.to_byte_buffers(sample["window"].combine_chunks())
        network.fit(data.reshape(-1, config.window), class_ids, steps, rng)
    return LanguageIdentifier(languages.tolist(), network)


def _build_prediction_column(
    spark: SparkSession, identifier: LanguageIdentifier, text_col: str
) -> Column:
    broadcast_model = share(spark, identifier)
    return_type = "struct<lang_pred string, score double>"
    return make_batched_udf(
        spark, lambda texts: broadcast_model.value.predict(texts), return_type
    )(clean_text(text_col))


def identify_languages(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Predict each document's language from its text alone, using all of its windows.

    Text that is null or has no letters gets ``und`` with score 0. Ties are broken alphabetically.
    Rows are scored independently, including duplicates and rows with null ids. Texts are never
    truncated and need about 5 bytes of worker memory per input byte.

    Returns:
        ``doc_id``, ``lang_pred`` and ``score``, that language's mean probability over the text.
    """
    prediction = _build_prediction_column(
        docs.sparkSession, identifier, text_col
    ).alias("prediction")
    return docs.select(column(id_col).alias("doc_id"), prediction).select(
        "doc_id", "prediction.*"
    )


def filter_by_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    *,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with at least ``min_score``.

    If the identifier has no trained languages and ``languages`` is not set, only texts without
    letters are dropped.

    Args:
        languages: the languages to keep; defaults to all languages seen in training.
    """
    if not identifier.languages and languages is None:
        return docs.where(clean_text(text_col).rlike(_LETTER_PATTERN))
    allowed_languages = set(
        identifier.languages if languages is None else languages
    ) - {UNDETERMINED}
    prediction = _build_prediction_column(docs.sparkSession, identifier, text_col)
    is_allowed = prediction["lang_pred"].isin(sorted(allowed_languages))
    return docs.where(is_allowed & (prediction["score"] >= min_score))
