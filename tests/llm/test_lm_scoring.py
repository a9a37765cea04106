"""Tests for the GRU language model and document scoring."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortline.llm import arrays, job_sql, jobs, lm_scoring
from cohortline.llm.gru import EOS_ID, Gru
from cohortline.llm.lexicon import (
    END_TOKEN,
    NUM_SPELLING_BUCKETS,
    Lexicon,
    tokens_of,
    unpack_units,
)
from cohortline.llm.lm_scoring import TrainingConfig, score_with_language_model
from tests.llm.gradients import assert_gradients_match_numerical, to_noisy_float64
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal

SMALL_MODEL_CONFIG = {"units": 32, "classes": 4}


@pytest.fixture
def network():
    network = Gru.untrained(np.arange(1.0, 13) ** 3, hidden=5, classes=3)
    to_noisy_float64(network.weights, np.random.default_rng(0))
    return network


def reference_log10_probability(network, sequence):
    """Compute the log10 probability of a sequence using the standard GRU equations."""
    weights = network.weights
    state = np.zeros(5)
    previous = EOS_ID
    total = 0.0
    for unit in sequence:
        inputs = [*weights["embedding"][previous], 1]
        update, reset = np.split(
            1 / (1 + np.exp(-weights["gates"] @ [*inputs, *state])), 2
        )
        candidate = np.tanh(
            weights["input"] @ inputs + reset * (weights["recurrent"] @ state)
        )
        state = update * state + (1 - update) * candidate
        rank = network.ranks[unit]
        class_index = sum(network.class_starts <= rank) - 1
        start, end = network.class_starts[class_index : class_index + 2]
        softmax_levels = (weights["classes"], class_index), (
            weights["members"][start:end],
            rank - start,
        )
        for layer, target in softmax_levels:
            exp_logits = np.exp(layer @ [*state, 1])
            total += math.log10(exp_logits[target] / exp_logits.sum())
        previous = unit
    return total


@pytest.mark.parametrize("sharpness", [1, 50])
def test_windowed_batch_scoring_matches_sequential_reference(network, sharpness):
    rng = np.random.default_rng(1)
    network.weights["members"] *= sharpness
    sequences = [
        [*rng.integers(1, 12, size), EOS_ID] for size in (2100, *range(60), *[1] * 1100)
    ]
    offsets = arrays.counts_to_offsets(np.array(list(map(len, sequences))))
    actual = network.log_likelihoods(
        np.concatenate(sequences).astype(np.uint16), offsets
    )
    assert actual.tolist() == pytest.approx(
        [reference_log10_probability(network, seq) for seq in sequences]
    )


def test_backpropagation_matches_numerical_gradients(network):
    batch = [[3, 7, 7, EOS_ID, 11, 2], [5, 1, 9, 4, 8, 8]]
    targets = np.array(batch).T
    inputs = np.vstack([[EOS_ID, EOS_ID], targets[:-1]])
    mask = np.arange(12).reshape(6, 2) < 11
    gradients, _ = network.gradients(inputs, targets, mask, network.blank_state(2))

    def compute_loss():
        sequences = [batch[0][:4], batch[0][4:], batch[1][:5]]
        return (
            -sum(reference_log10_probability(network, seq) for seq in sequences)
            * math.log(10)
            / 11
        )

    assert_gradients_match_numerical(
        network.weights, compute_loss, gradients, np.random.default_rng(2)
    )


def test_unit_masses_equal_summed_smoothed_token_counts():
    texts = pa.array([generate_text(3000, 1), "a a\0 a. A", ""])
    tokens, _ = tokens_of(texts)
    keys, first_indices, counts = np.unique(
        tokens, return_index=True, return_counts=True
    )
    assert len(keys) == len(set(generate_text(3000, 1).split())) + 4
    top_indices = np.lexsort([-counts, keys != END_TOKEN])[:100]
    lexicon = Lexicon.of(keys[top_indices], counts[top_indices], units=32)
    bucket_counts = (
        np.bincount(keys % NUM_SPELLING_BUCKETS, weights, NUM_SPELLING_BUCKETS)
        for weights in (counts, None)
    )
    units, _ = unpack_units(lexicon.encode(texts).field("units"))
    unseen_mass = [0] * 16 + [0.1] * 16
    expected = np.bincount(units[first_indices], counts + 0.1, 32) + unseen_mass
    assert lexicon.unit_masses(*bucket_counts) == pytest.approx(expected)


def test_job_counts_match_sql_and_model_beats_unigram_baseline_on_held_out_texts(
    spark, corpus_dir, corpus, corpus_texts
):
    folds = [
        {"doc_id": n, "held_out": zlib.crc32(str(n).encode()) % 10 == 0}
        for n in corpus_texts
    ]
    corpus.register("folds", pa.Table.from_pylist(folds))
    rows = jobs.language_model_scores(spark, corpus_dir).collect()
    assert_rows_equal(
        [row[:-1] for row in rows], corpus.sql(job_sql.TOKEN_COUNT_SCORES).fetchall()
    )
    assert (
        np.mean([row.base_score < row.score < 0 for row in rows if row.held_out]) > 0.9
    )


def test_model_learns_word_order(spark):
    sentence = "one two three four five six seven eight nine ten"
    reversed_sentence = " ".join(reversed(sentence.split()))
    docs = documents(
        spark,
        [(-1, sentence), (-2, reversed_sentence), *((n, sentence) for n in range(900))],
    )
    scored = score_with_language_model(
        docs, F.col("doc_id") >= 0, TrainingConfig(**SMALL_MODEL_CONFIG, phases=2)
    )
    reversed_row, ordered_row = scored.where("doc_id < 0").orderBy("doc_id").collect()
    assert ordered_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < ordered_row.base_score < 3 * ordered_row.score


def test_edge_case_scores_match_for_broadcast_and_joined_counts(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "a"),
        (None, "A unseen"),
        (-1, f"{generate_text(40, 1)} new"),
    ]
    rows += [
        (20, " ".join(f"w{n} " * (20 + n) for n in range(20))),
        (21, generate_text(300, 2)),
    ]
    tokenized = [
        (n, [*(text or "").encode().lower().split(), None]) for n, text in rows
    ]
    counts = Counter(
        token for n, tokens in tokenized if n is not None and n >= 0 for token in tokens
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            n,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            base_score,
        )
        for n, tokens in tokenized
        for base_score in [
            sum(math.log10((counts[token] + 0.1) / total) for token in tokens)
        ]
    ]
    docs = documents(spark, rows, partitions=1)
    results = [
        score_with_language_model(docs, F.col("doc_id") >= 0, config).collect()
        for config in (
            TrainingConfig(**SMALL_MODEL_CONFIG, phases=1, common_words=n)
            for n in (25, 1000)
        )
    ]
    assert_rows_equal([row[:-1] for row in results[0]], expected)
    assert_rows_equal(*results)


def test_scores_are_independent_of_partitioning_and_batch_size(spark, settings):
    rows = [(n % 150, generate_text(20 + n % 150, n % 150)) for n in range(160)]
    results = []
    config = TrainingConfig(**SMALL_MODEL_CONFIG, phases=2, shard_tokens=2500)
    for partitions, batch_rows in ((1, 10_000), (16, 7)):
        settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
        docs = documents(spark, rows := rows[::-1], partitions)
        scored = score_with_language_model(docs, F.lit(True), config)
        results.append([row.score for row in sorted(scored.collect())])
    assert results[0] == pytest.approx(results[1], rel=1e-6)


def test_score_combines_network_and_within_unit_token_probabilities(spark, monkeypatch):
    captured = {}

    def make_spy(name):
        original = getattr(lm_scoring, name)
        return lambda *args: captured.setdefault(name, original(*args))

    for name in ("_lexicon", "_trained"):
        monkeypatch.setattr(lm_scoring, name, make_spy(name))
    texts = [generate_text(400, 1), "", f"{generate_text(30, 1)} unseen"]
    config = TrainingConfig(**SMALL_MODEL_CONFIG, hidden=5, phases=1)
    docs = documents(spark, enumerate(texts))
    actual = sorted(
        score_with_language_model(docs, F.col("doc_id") < 2, config).collect()
    )

    def get_unit(token):
        return int(
            unpack_units(captured["_lexicon"].encode(pa.array([token])).field("units"))[
                0
            ][0]
        )

    counts = Counter(token for text in texts[:2] for token in [*text.split(), ""])
    masses = Counter(dict.fromkeys(range(16, 32), 0.1))
    for token, count in counts.items():
        masses[get_unit(token)] += count + 0.1
    for row, text in zip(actual, texts, strict=True):
        tokens = [*text.split(), ""]
        within_unit_score = sum(
            math.log10((counts[token] + 0.1) / masses[get_unit(token)])
            for token in tokens
        )
        network_score = reference_log10_probability(
            captured["_trained"], map(get_unit, tokens)
        )
        assert row.score == pytest.approx(network_score + within_unit_score, rel=1e-5)


def test_scores_are_finite_without_training_rows(spark):
    docs = documents(spark, [(1, "two words")])
    (row,) = score_with_language_model(
        docs, F.lit(False), TrainingConfig(**SMALL_MODEL_CONFIG, phases=1)
    ).collect()
    assert row == (1, 3, 0, 0, pytest.approx(0), pytest.approx(-3 * math.log10(32)))


def test_empty_input(no_documents):
    assert (
        score_with_language_model(
            no_documents, F.lit(True), TrainingConfig(phases=1)
        ).collect()
        == []
    )
