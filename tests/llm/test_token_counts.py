"""Tests that per-word encoding and token counts match the tokenizer libraries on full texts."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from cohortline.llm import arrays, jobs, tokenizing
from cohortline.llm.token_counts import TokenCounter, count_tokens, find_whole_tokens
from cohortline.llm.tokenizing import UnsupportedTokenizerError, load_encoder
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.llm.tokens import library
from tests.support import assert_rows_equal

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_pre_token_encoding_matches_full_text_encoding(file, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_ENTRIES", 4000)
    rng = random.Random(0)
    parts = [*"    \n\r\t\x1f\x85\u00a0\u1680\u2028\u205f\u3000▁aZé\u0301ßΣ1.,'漢"]
    parts += ["the", "'s", "<s>", "<|endoftext|>", "Word", "!!"]
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(6000)]
    latin1_chars = [*map(chr, range(0x20, 0x100)), *" " * 40]
    texts += ["".join(rng.choices(latin1_chars, k=30)) for _ in range(3000)]
    encoder = load_encoder(file)
    encode = library(file)
    for start in range(0, len(texts), 500):
        batch = texts[start : start + 500]
        ids = arrays.to_list_array(*encoder.encode(pa.array(batch)))
        assert ids.to_pylist() == list(map(encode, batch))


def test_whole_tokens_skip_bpe_merges(monkeypatch):
    encoder = load_encoder(TOKENIZER_FILES[0])
    merge_inputs = []
    counter = TokenCounter(encoder, pa.array(find_whole_tokens(encoder)))
    original_merge = encoder.merge
    monkeypatch.setattr(
        encoder,
        "merge",
        lambda pre_tokens: merge_inputs.extend(pre_tokens.to_pylist())
        or original_merge(pre_tokens),
    )
    text = "the house of the zzyzxq"
    assert counter.count(pa.array([text])).to_pylist() == [
        len(library(TOKENIZER_FILES[0])(text))
    ]
    assert merge_inputs == [" zzyzxq"]


def test_whole_tokens_exclude_entries_unreachable_by_bpe_merges(tmp_path):
    vocabulary = {
        entry: n for n, entry in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tiny.json"))
    assert find_whole_tokens(load_encoder("tiny.json", tmp_path)) == [
        "a",
        "ab",
        "b",
        "bc",
        "c",
    ]


def test_rejects_tokenizer_with_tokens_spanning_word_boundaries(tmp_path):
    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])).save(
        str(tmp_path / "tiny.json")
    )
    with pytest.raises(UnsupportedTokenizerError):
        load_encoder("tiny.json", tmp_path)


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_counts_tokens_for_each_edge_case_row(spark, file):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "a"), (None, generate_text(30_000, 1))]
    encode = library(file)
    expected = [
        (n, len((text or "").encode()), len(encode(text or ""))) for n, text in rows
    ]
    assert_rows_equal(
        count_tokens(documents(spark, rows), load_encoder(file)), expected
    )


def test_job_counts_tokens_for_every_document(spark, corpus_dir, corpus_texts):
    encode = library(jobs.COUNTING_TOKENIZER)
    counts = {
        n: (len(text.encode()), len(encode(text))) for n, text in corpus_texts.items()
    }
    expected = [
        (n, num_bytes, num_tokens, num_tokens > 4096)
        for n, (num_bytes, num_tokens) in counts.items()
    ]
    assert_rows_equal(jobs.token_counts(spark, corpus_dir), expected)


def test_empty_input(no_documents):
    assert count_tokens(no_documents, load_encoder(TOKENIZER_FILES[0])).collect() == []
