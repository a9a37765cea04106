"""Tests for the quality classifier. All spam examples are synthetic."""

import math
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortline.llm import arrays, jobs, nbsvm, quality
from cohortline.llm.quality import score_quality, train_quality_classifier
from cohortline.operators.rows import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def spam(seed):
    return (
        f"{generate_text(20, seed)} BUY NOW!!! cheap pills {generate_text(20, -seed)}"
    )


def labels(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, quality int")
    )


def test_log_count_ratios_reflect_class_counts_and_ignore_rare_features():
    ratios = nbsvm.log_count_ratios(
        np.array([[9, 1, 4, 1], [1, 9, 4, 1]]), min_documents=3
    )
    assert ratios.tolist() == pytest.approx([-np.log(5), np.log(5), 0, 0])


def test_ngram_features_are_binary_and_independent_of_batching():
    texts = pa.array(["a b a b a", "", "a b a b a b a"])
    features, offsets = nbsvm.extract_ngram_features(texts, 1 << 20)
    first, empty, longer = np.split(features, offsets[1:-1])
    assert (first.tolist(), empty.tolist()) == (longer.tolist(), [])
    assert len(first) == 4 + 3


def test_coordinate_descent_minimises_regularised_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(200, 4)) / 2
    signs = np.where(points @ [2, -1, 0, 1] + rng.normal(0.3, 0.5, 200) > 0, 1, -1)
    signed_points = np.column_stack([points, np.ones(200)]) * signs[:, None]

    def objective(weights):
        return weights @ weights / 2 + np.maximum(1 - signed_points @ weights, 0).sum()

    weights = np.zeros(5)
    for step in range(1, 20_000):
        weights -= (
            weights - signed_points[signed_points @ weights < 1].sum(axis=0)
        ) / (step + 100)
    fitted = nbsvm.fit_linear_svm(
        [(np.arange(4), point) for point in points], signs, 4, cost=1.0
    )
    assert objective(np.append(*fitted)) == pytest.approx(objective(weights), rel=0.005)


def reference_hashed_ngrams(text, num_buckets):
    """Return the hashed n-gram features of a text, computed without vectorisation."""

    def char_class(byte):
        char = chr(byte) if byte < 0x80 else "a"
        return ord(
            re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", char)))
        )

    def hash_word(word):
        data = np.frombuffer(word, np.uint8)
        return int(arrays.hash_spans(data, np.array([0]), np.array([len(word)]))[0])

    words = (text or "").encode().split()
    features = set()
    shapes = [
        char_class(w[0]) << 9 | char_class(w[-1]) << 1 | (w == prev)
        for prev, w in pairwise([b"", *words])
    ]
    for tokens, max_order in ((list(map(hash_word, words)), 2), (shapes, 3)):
        for end, order in product(range(1, len(tokens) + 1), range(1, max_order + 1)):
            ngram_hash = np.zeros(1, np.uint64)
            for token in tokens[max(end - order, 0) : end]:
                ngram_hash = arrays.mix64(
                    ngram_hash * arrays.GOLDEN_RATIO_64 + np.uint64(token)
                )
            features.add((int(ngram_hash[0]) >> 32) * num_buckets >> 32)
    return features


def test_ratios_and_scores_match_reference_implementation(spark):
    rows = [(n, generate_text(40, n) if n % 2 else spam(n)) for n in range(40)]
    docs = documents(spark, rows)
    classifier = train_quality_classifier(
        docs, labels(spark, [(n, n % 2) for n, _ in rows])
    )
    ratios = classifier.ratios
    counts = np.zeros((2, len(classifier.ratios)), int)
    for row in docs.where(
        F.pmod(F.xxhash64("text"), quality.CALIBRATION_MODULUS) > 0
    ).collect():
        counts[
            row.doc_id % 2, list(reference_hashed_ngrams(row.text, len(ratios)))
        ] += 1
    assert (ratios == nbsvm.log_count_ratios(counts, 3)).all()

    def reference_score(text):
        features = reference_hashed_ngrams(text, len(ratios))
        norm = math.hypot(*(ratios[feature] for feature in features)) or 1
        margin = (
            sum(ratios[n] / norm * classifier.weights[n] for n in features)
            + classifier.bias
        )
        return 1 / (1 + math.exp(-classifier.slope * margin - classifier.intercept))

    texts = [spam(99), generate_text(60, 99), "BUY BUY now", *EDGE_CASE_TEXTS[:12]]
    actual = sorted(
        score_quality(documents(spark, enumerate(texts)), classifier).collect()
    )
    assert [row.score for row in actual] == pytest.approx(
        list(map(reference_score, texts)), abs=1e-5
    )


def test_job_is_accurate_without_leaking_held_out_labels(
    spark, corpus_dir, corpus, tmp_path
):
    true_labels = dict(corpus.sql("SELECT doc_id, quality FROM labels").fetchall())
    rows = jobs.quality_scores(spark, corpus_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in true_labels
    }
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for n, predicted in held_out.items()
                    if true_labels[n] == label
                ]
            )
            > 0.85
        )

    flipped = [
        {"doc_id": n, "quality": label ^ (n in held_out)}
        for n, label in true_labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    assert_rows_equal(jobs.quality_scores(spark, str(tmp_path)), rows)


def test_handles_edge_case_rows_and_labels(spark):
    rows = [(n, generate_text(40, n) if n % 2 else spam(n)) for n in range(100, 160)]
    rows += [*enumerate(EDGE_CASE_TEXTS), rows[0], (None, "a")]
    label_rows = [(n, n % 2) for n in range(100, 160)]
    label_rows += [label_rows[0], (101, 0), (0, None), (1, 7), (None, 1), (999, 1)]
    classifier = train_quality_classifier(
        documents(spark, rows), labels(spark, label_rows)
    )
    unseen = [
        (-1, spam(1)),
        (-2, generate_text(40, 2)),
        (-3, f"{generate_text(30_000, 3)} {spam(3)}"),
    ]
    unseen += [(-4, generate_text(30_000, 3))]
    scored = score_quality(documents(spark, [*rows, *unseen]), classifier).collect()
    scores = dict(scored)
    assert len(scored) == len(rows) + len(unseen)
    assert all(0 < score < 1 for score in scores.values())
    assert scores[-1] < 0.2 < 0.8 < scores[-2]
    assert scores[-3] < scores[-4]
    assert scores[0] == scores[1] == scores[2]


def test_sampling_respects_size_limit_and_deduplicates(spark):
    rows = [(n, generate_text(100, n % 200)) for n in range(600)] + [
        (600, "long " * 50_000)
    ]
    examples = documents(spark, rows).select(
        "text", F.xxhash64("text").alias("text_hash"), "label"
    )
    texts = quality._sample_examples(examples, 50_000)["text"].to_pylist()
    assert len(set(texts)) == len(texts)
    assert 25_000 < sum(map(len, texts)) <= 50_000


@pytest.mark.parametrize(
    ("label", "low", "high"), [(None, 0.5, 0.5), (0, 0, 0.3), (1, 0.7, 1)]
)
def test_handles_single_class_or_null_labels(spark, label, low, high):
    docs = documents(spark, [(n, generate_text(30, n)) for n in range(6)])
    classifier = train_quality_classifier(
        docs, labels(spark, [(n, label) for n in range(5)])
    )
    assert all(
        low <= row.score <= high for row in score_quality(docs, classifier).collect()
    )


def test_empty_input(spark, no_documents):
    classifier = train_quality_classifier(no_documents, labels(spark, []))
    assert score_quality(no_documents, classifier).collect() == []
