"""A quality classifier: a linear support vector machine over naive Bayes n-gram features."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.llm import arrays, nbsvm
from cohortline.llm.corpus import (
    broadcast_if_small,
    select_keyed_texts,
    clean_text,
    hash_to_uniform,
)
from cohortline.llm.learning import sigmoid
from cohortline.llm.workers import (
    BATCH_BYTES,
    make_batched_udf,
    eager_shuffle_cleanup,
    share,
    distribute_package,
)
from cohortline.operators.columns import column
from cohortline.sources.storage import ScratchScope

# One in this many labelled texts is held out from training to calibrate margins into probabilities.
CALIBRATION_MODULUS = 8

_SAMPLE_BUCKETS = 1 << 16
_SAMPLE_BUCKETS_PER_HALVING = 1 << 10
_ROW_BYTES = 256


@dataclass(frozen=True)
class QualityClassifier:
    """Log-count ratios, SVM weights, and the linear calibration from margins to log odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the signed SVM margin of each text."""
        features, offsets = nbsvm.extract_ngram_features(texts, len(self.ratios))
        terms = (
            nbsvm.scale_features(features, offsets, self.ratios)
            * self.weights[features]
        )
        return arrays.row_sums(terms, offsets) + self.bias

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text."""
        return pa.array(sigmoid(self.slope * self.margins(texts) + self.intercept))


def _count_document_frequencies(examples: DataFrame, buckets: int) -> np.ndarray:
    """Count each feature's document frequency per label, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * buckets, np.int64)
        for batch in batches:
            for batch_slice in arrays.batch_slices(batch["text"], BATCH_BYTES):
                features, offsets = nbsvm.extract_ngram_features(
                    batch["text"][batch_slice], buckets
                )
                labels = np.repeat(
                    batch["label"][batch_slice].to_numpy(), np.diff(offsets)
                )
                np.add.at(counts, labels * buckets + features, 1)
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "texts": counts[nonzero_cells]})

    partial_counts = examples.select("label", "text").mapInArrow(
        count_partition, "cell long, texts long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("texts").alias("texts")).toArrow()
    counts = np.zeros(2 * buckets, np.int64)
    counts[totals["cell"].to_numpy()] = totals["texts"].to_numpy()
    return counts.reshape(2, buckets)


def _sample_examples(examples: DataFrame, max_bytes: int) -> pa.Table:
    """Sample deduplicated, untruncated examples up to ``max_bytes``, sorted by text hash and label.

    Texts are hashed into buckets of exponentially decreasing size, so that some buckets fit the
    budget for a corpus of any size. Buckets that still fit are selected greedily, smallest first.
    """
    bucket_col = F.floor(
        -F.log2(1 - hash_to_uniform("text_hash")) * _SAMPLE_BUCKETS_PER_HALVING
    )
    examples = examples.withColumn("lot", bucket_col)
    size = (F.octet_length("text") + _ROW_BYTES).alias("size")
    example_sizes = examples.select("lot", "label", "text_hash", size).distinct()
    bucket_sizes = example_sizes.groupBy("lot").sum("size").collect()
    remaining_bytes = max_bytes
    bucket_mask = bytearray(_SAMPLE_BUCKETS)
    for bucket, bucket_bytes in sorted(bucket_sizes, reverse=True):
        if bucket_bytes <= remaining_bytes:
            bucket_mask[bucket], remaining_bytes = 1, remaining_bytes - bucket_bytes
    is_sampled = F.substring(F.lit(bytes(bucket_mask)), F.col("lot") + 1, 1) == F.lit(
        b"\x01"
    )
    sample = examples.where(is_sampled).dropDuplicates(["text_hash", "label"]).toArrow()
    return sample.sort_by([("text_hash", "ascending"), ("label", "ascending")])


def _split_text_batches(examples: pa.Table) -> list[pa.Array]:
    texts = examples["text"].combine_chunks()
    return [
        texts[batch_slice] for batch_slice in arrays.batch_slices(texts, BATCH_BYTES)
    ]


def _fit_classifier(
    sample: pa.Table, ratios: np.ndarray, cost: float
) -> QualityClassifier:
    is_calibration = sample["calibrates"].to_numpy()
    train_set = sample.filter(~is_calibration)
    calibration_set = sample.filter(is_calibration)
    vectors = [
        vector
        for texts in _split_text_batches(train_set)
        for vector in nbsvm.to_sparse_vectors(
            *nbsvm.extract_ngram_features(texts, len(ratios)), ratios
        )
    ]
    signed_labels = 2 * train_set["label"].to_numpy() - 1
    classifier = QualityClassifier(
        ratios, *nbsvm.fit_linear_svm(vectors, signed_labels, len(ratios), cost)
    )
    margins = np.concatenate(
        [[], *map(classifier.margins, _split_text_batches(calibration_set))]
    )
    slope, intercept = nbsvm.fit_calibration(
        margins, calibration_set["label"].to_numpy()
    )
    return replace(classifier, slope=slope, intercept=intercept)


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_sample_bytes: int = 24 << 20,
    buckets: int = 1 << 18,
    min_documents: int = 3,
    cost: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityClassifier:
    """Train a binary quality classifier on texts labelled 0 or 1.

    The log-count ratios are computed over all labelled texts except the calibration holdout. The
    SVM and the calibration are fitted on a deduplicated sample of bounded size.

    Labels that are null, neither 0 nor 1, conflicting or without a matching document are ignored.
    With no labels every score is 0.5, and with only one class all scores are biased towards it.

    Args:
        labels: a DataFrame with ``id_col`` and ``label_col``.
        max_sample_bytes: the maximum sample size, in bytes of text.
        buckets: the number of hash buckets for n-gram features.
        min_documents: the minimum number of labelled texts a feature must occur in to be used.
        cost: the weight of the hinge loss relative to the regularisation term.
    """
    distribute_package(docs.sparkSession)
    label = column(label_col).try_cast("double")
    consistent_labels = (
        labels.where(label.isin(0, 1))
        .groupBy(column(id_col).alias("doc_id"))
        .agg(F.min(label).cast("int").alias("label"), F.max(label).alias("highest"))
        .where(F.col("label") == F.col("highest"))
    )
    is_calibration = (F.pmod("text_hash", CALIBRATION_MODULUS) == 0).alias("calibrates")
    with eager_shuffle_cleanup(docs.sparkSession), ScratchScope() as scratch:
        label_lookup = broadcast_if_small(
            scratch.store(consistent_labels.drop("highest"))
        )
        labelled = select_keyed_texts(docs, id_col, text_col).join(
            label_lookup, "doc_id"
        )
        # Materialise so the corpus is read and joined only once for the three passes that follow.
        examples = scratch.store(
            labelled.select("label", "text", "text_hash", is_calibration)
        )
        counts = _count_document_frequencies(
            examples.where(~F.col("calibrates")), buckets
        )
        sample = _sample_examples(examples, max_sample_bytes)
    return _fit_classifier(sample, nbsvm.log_count_ratios(counts, min_documents), cost)


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its text.

    Null and empty texts have no n-grams, so their score comes from the bias term. Rows are scored
    independently, including duplicates and rows with a null id. Texts are never truncated, and
    scoring uses about 20 bytes of worker memory per byte of text.
    """
    shared_classifier = share(docs.sparkSession, classifier)
    score_udf = make_batched_udf(
        docs.sparkSession, lambda texts: shared_classifier.value.scores(texts), "double"
    )
    return docs.select(
        column(id_col).alias("doc_id"), score_udf(clean_text(text_col)).alias("score")
    )
