"""Tests for the byte-level CNN and language identification."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortline.llm import jobs, language_id
from cohortline.llm.byte_cnn import PADDING_BYTE, ByteCnn, CnnConfig
from cohortline.llm.language_id import (
    LanguageIdentifier,
    identify_languages,
    filter_by_language,
    train_language_identifier,
)
from cohortline.operators.rows import create_local_df
from tests.llm.gradients import assert_gradients_match_numerical, to_noisy_float64
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_text(80, n, language), language)
        for language in SYLLABLES
        for n in range(10)
    ]
    rows += [(None, "xx"), ("123", "xx"), (generate_text(50, 1), None), rows[0]]
    return train_language_identifier(make_labelled_df(spark, rows), steps=150)


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    network = ByteCnn(
        CnnConfig(widths=(1, 3), filters=4, embedding=3, stride=10), 3, rng
    )
    to_noisy_float64(network.weights, rng)
    windows = rng.integers(0, 256, (6, 12))
    labels = np.arange(6) % 3

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    assert_gradients_match_numerical(
        network.weights, compute_loss, network.gradients(windows, labels), rng
    )


def test_job_is_accurate_on_held_out_documents(spark, corpus_dir, corpus):
    labels = dict(corpus.sql("SELECT doc_id, lang FROM documents").fetchall())
    rows = jobs.language_predictions(spark, corpus_dir).collect()
    assert {row[:2] for row in rows} == {
        (n, zlib.crc32(str(n).encode()) % 5 == 0) for n in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def reference_language_probabilities(network, text):
    """Compute language probabilities with explicit loops over windows, filters and bytes."""
    weights = network.weights
    config = network.shape
    data = text.encode()
    total = 0
    for start in range(0, len(data), config.stride):
        window = data[start : start + config.window].ljust(
            config.window, bytes([PADDING_BYTE])
        )
        embedded, features = weights["embedding"][list(window)], []
        for filter_index, width in enumerate(np.repeat(config.widths, config.filters)):
            kernel = weights["filters"][: width * config.embedding, filter_index]
            pooled = max(
                embedded[pos : pos + width].ravel() @ kernel
                for pos in range(config.stride)
            )
            features.append(max(pooled + weights["filter_bias"][filter_index], 0))
        exp_logits = np.exp(features @ weights["output"] + weights["output_bias"])
        total += exp_logits / exp_logits.sum() * min(len(data) - start, config.stride)
    return total / len(data)


def test_predictions_match_reference_implementation(spark, identifier):
    texts = [
        "a",
        f"{generate_text(20, 1)} {generate_text(12, 2, 'ru')}",
        f"{generate_text(30, 3, 'de')} {generate_text(25, 4)}",
    ]
    probs = [
        reference_language_probabilities(identifier.network, text) for text in texts
    ]
    actual = sorted(
        identify_languages(documents(spark, enumerate(texts)), identifier).collect()
    )
    assert [row.lang_pred for row in actual] == [
        identifier.languages[p.argmax()] for p in probs
    ]
    assert [row.score for row in actual] == pytest.approx(
        [p.max() for p in probs], abs=1e-4
    )


def test_tie_resolves_to_first_language():
    network = ByteCnn(CnnConfig(), 2, np.random.default_rng(0))
    network.weights["output"][:] = 0
    predicted = LanguageIdentifier(["de", "en"], network).predict(pa.array(["text"]))
    assert predicted.to_pylist() == [{"lang_pred": "de", "score": 0.5}]


def test_held_out_labels_do_not_affect_predictions(spark, small_snapshot, tmp_path):
    docs = jobs.read_table(spark, small_snapshot, "documents")
    corrupted_lang = F.when(jobs.held_out(jobs.CLASSIFIER_FOLDS), "xx").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", corrupted_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows_equal(
        *(jobs.language_predictions(spark, path) for path in (small_snapshot, tmp_path))
    )


def test_prediction_uses_full_text(spark, identifier):
    text = f"{generate_text(2000, 20, 'en')} {generate_text(30_000, 21, 'de')}"
    (row,) = identify_languages(documents(spark, [(1, text)]), identifier).collect()
    assert (row.lang_pred, row.score) == ("de", pytest.approx(0.95, abs=0.03))


def test_edge_case_rows_get_trained_language_or_undetermined(spark, identifier):
    assert identifier.languages == ["de", "en", "ru"]
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "a"), (None, "...")]
    actual = identify_languages(documents(spark, rows), identifier)
    expected_undetermined = [
        (n, not any(map(str.isalpha, text or ""))) for n, text in rows
    ]
    assert_rows_equal(
        actual.selectExpr("doc_id", "lang_pred = 'und' AND score = 0"),
        expected_undetermined,
    )


def test_filter_drops_mixed_undetermined_and_excluded_languages(spark, identifier):
    monolingual = [
        (1, generate_text(60, 30)),
        (1, generate_text(60, 30)),
        (None, generate_text(60, 31, "ru")),
    ]
    mixed = f"{generate_text(400, 32, 'en')} {generate_text(300, 33, 'de')}"
    docs = documents(spark, [*monolingual, (3, mixed), (4, None), (5, "12 34")])
    assert_rows_equal(
        filter_by_language(docs, identifier), documents(spark, monolingual)
    )
    assert_rows_equal(
        filter_by_language(docs, identifier, languages=["ru"]),
        documents(spark, monolingual[2:]),
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [(generate_text(400, n), "en") for n in range(100)] + [
        (generate_text(300, 1, "de"), "de")
    ] * 3
    examples = make_labelled_df(spark, rows).select("text", "lang")
    first, second = (
        language_id._sample_windows(examples.repartition(n), CnnConfig(), 200)
        for n in (1, 5)
    )
    assert first == second
    assert len(first) <= 200
    assert first["lang"].to_pylist().count("de") == -(-len(rows[-1][0].encode()) // 128)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("a", "en")], ("en", 1.0))]
)
def test_training_with_zero_or_one_language(spark, rows, expected):
    identifier = train_language_identifier(make_labelled_df(spark, rows))
    assert_rows_equal(
        identify_languages(documents(spark, [(1, "text")]), identifier),
        [(1, *expected)],
    )
    filtered_df = filter_by_language(
        documents(spark, [(1, "text"), (2, "1")]), identifier
    )
    assert_rows_equal(filtered_df.select("doc_id"), [(1,)])


def test_empty_input(no_documents, identifier):
    assert identify_languages(no_documents, identifier).collect() == []
