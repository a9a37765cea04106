"""Tests that operators process a very long text in full within their documented memory limits."""

import tracemalloc
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortline.llm import jobs, nbsvm
from cohortline.llm.alignment import align_tokens, summarise_alignments
from cohortline.llm.bag_minhash import Bags, compute_band_keys
from cohortline.llm.byte_cnn import ByteCnn, CnnConfig
from cohortline.llm.chunking import Chunks
from cohortline.llm.containment import ContainmentIndex
from cohortline.llm.exact_dedup import find_exact_duplicates
from cohortline.llm.filter_audit import evaluate_filters
from cohortline.llm.language_id import LanguageIdentifier
from cohortline.llm.lexicon import tokens_of
from cohortline.llm.tiered_packing import pack_in_tiers
from cohortline.llm.token_counts import count_tokens
from cohortline.llm.token_spans import load_aligner
from cohortline.llm.tokenizing import load_encoder
from tests.llm.support import generate_text
from tests.llm.tokens import library

PASSAGE, REPEATS = generate_text(20_000, 0), 144


def identify(texts):
    network = ByteCnn(CnnConfig(), 2, np.random.default_rng(0))
    return LanguageIdentifier(["de", "en"], network).predict(texts)


def search(texts):
    items = pa.array([generate_text(14, 1), generate_text(2, 2)])
    return ContainmentIndex(pa.array([1, 2]), items, 0.5, 5).tally(texts)


# Each operator's workload and its documented memory limit, in bytes per input byte.
WORKLOADS = {
    "tokenising": (
        lambda texts: load_encoder(jobs.BYTE_LEVEL_TOKENIZER).encode(texts),
        15,
    ),
    "alignment": (
        lambda texts: load_aligner(
            jobs.BYTE_LEVEL_TOKENIZER, jobs.COUNTING_TOKENIZER
        ).align(texts),
        30,
    ),
    "quality": (lambda texts: nbsvm.extract_ngram_features(texts, 1 << 18), 20),
    "near copies": (lambda texts: compute_band_keys(Bags.of(texts, 5), 32, 6), 20),
    "passages": (lambda texts: Chunks(texts, 50, 96).digests(), 20),
    "language model": (tokens_of, 20),
    "quotes": (search, 20),
    "language": (identify, 5),
}


@pytest.fixture(scope="module")
def long_text():
    text = " ".join([PASSAGE] * REPEATS)
    assert len(text) > 20e6
    return text


@pytest.mark.parametrize("name", WORKLOADS)
def test_peak_memory_stays_within_limit_for_20mb_text(long_text, name):
    (workload, max_memory_ratio), texts = WORKLOADS[name], pa.array([long_text])
    tracemalloc.start()
    try:
        workload(texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak / len(long_text) < max_memory_ratio


@pytest.fixture(scope="module")
def long_document(spark, long_text, tmp_path_factory):
    path = tmp_path_factory.mktemp("long") / "documents.parquet"
    pq.write_table(
        pa.table({"doc_id": [1], "text": [long_text], "source": ["web"]}), path
    )
    return spark.read.parquet(str(path))


def test_sql_operators_process_full_text(long_document, long_text):
    digest = sha256(long_text.encode()).hexdigest()
    assert find_exact_duplicates(long_document).collect() == [(1, 1, 1, True, digest)]
    assert evaluate_filters(long_document).first()[2:] == (
        False,
        True,
        False,
        False,
        False,
    )


def test_tokenizing_operators_process_full_text(long_document):
    files = jobs.BYTE_LEVEL_TOKENIZER, jobs.COUNTING_TOKENIZER
    (encoder_a, encoder_b), (reference_a, reference_b) = map(load_encoder, files), map(
        library, files
    )
    n_a = len(reference_a(f" {PASSAGE}"))
    n_b = len(reference_b(PASSAGE))
    assert count_tokens(long_document, encoder_b).first().n_tokens == REPEATS * n_b
    summary = summarise_alignments(
        align_tokens(long_document, load_aligner(*files))
    ).first()
    assert (summary.n_a, summary.n_b) == (REPEATS * n_a, REPEATS * n_b)
    (packed_length,) = (
        pack_in_tiers(long_document, encoder_a).groupBy().sum("length").first()
    )
    assert packed_length == len(reference_a(PASSAGE)) + (REPEATS - 1) * n_a + 1
