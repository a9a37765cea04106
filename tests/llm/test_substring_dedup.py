"""Tests for content-defined chunking and substring deduplication."""

import random
import re
import time
from collections import defaultdict
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from cohortline.llm import jobs
from cohortline.llm.chunking import GEAR_TABLE, Chunks, compute_gear_hashes
from cohortline.llm.substring_dedup import remove_repeated_passages
from cohortline.sources.storage import materialise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    words,
)
from tests.support import assert_rows_equal


def get_chunk_digests(*texts):
    return Chunks(pa.array(texts), 50, 96).digests()[0].tolist()


def brute_force_substring_dedup(texts, min_words=50):
    """Yield the expected rows by comparing all sliding windows of `min_words` words."""

    def hash_windows(text):
        words = text.split()
        return [
            hash(tuple(words[start : start + min_words]))
            for start in range(len(words) - min_words + 1)
        ]

    doc_ids_by_window = defaultdict(set)
    for doc_id, text in texts.items():
        for window in hash_windows(text):
            doc_ids_by_window[window].add(doc_id)
    for doc_id, text in texts.items():
        tokens = re.findall(r"\s*\S+\s*", text) or [text]
        repeated, removed = np.zeros((2, len(tokens)), bool)
        for start, window in enumerate(hash_windows(text)):
            if len(doc_ids_by_window[window]) > 1:
                repeated[start : start + min_words] = True
                removed[start : start + min_words] |= (
                    min(doc_ids_by_window[window]) < doc_id
                )
        byte_counts = (
            len("".join(compress(tokens, mask)).encode())
            for mask in (repeated, removed)
        )
        yield doc_id, "".join(compress(tokens, ~removed)), *byte_counts


def assert_matches_brute_force(spark, texts):
    assert_rows_equal(
        remove_repeated_passages(documents(spark, texts.items())),
        brute_force_substring_dedup(texts),
    )


def test_gear_hashes_match_reference_rolling_hash():
    data = generate_text(50, 1).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) & 0xFFFF
        expected.append(rolling_hash)
    assert compute_gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_chunks_are_valid_utf8_cover_text_and_are_independent_of_batching():
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        generate_text(500, 1, "ru").replace(" ", ""),
    ]
    texts += [" ".join(str(n**9)) for n in range(1000, 1100)]
    chunks = Chunks(pa.array(texts), 50, 96)
    boundaries = chunks.cuts
    assert np.diff(boundaries).max() == chunks.longest == 24
    for text, spans in zip(
        texts, chunks.spans(boundaries[:-1], boundaries[1:]).to_pylist(), strict=True
    ):
        parts = [text.encode()[span["start"] : span["end"]].decode() for span in spans]
        assert "".join(parts) == (text if text.strip() else "")
    assert get_chunk_digests(*texts) == [
        digest for text in texts for digest in get_chunk_digests(text)
    ]


def test_insertion_changes_only_adjacent_chunks():
    before = generate_text(1500, 1)
    after = generate_text(1500, 2)
    original = get_chunk_digests(f"{before} {after}")
    assert len(original) > 200
    assert (
        len(set(original) - set(get_chunk_digests(f"{before} something new {after}")))
        <= 3
    )


def test_job_matches_brute_force(spark, corpus_dir, corpus_texts):
    assert_rows_equal(
        jobs.texts_without_repeats(spark, corpus_dir),
        brute_force_substring_dedup(corpus_texts),
    )


def test_removes_duplicates_of_at_least_fifty_words_ignoring_whitespace(spark):
    rng, texts = random.Random(0), {}
    for n in range(900):
        passage = generate_text(49 + n // 300, f"passage {n // 3}")
        passage = passage.replace(" ", rng.choice([" ", "\n", "  "]))
        unique_parts = (
            words(rng.choice([0, 1, 5, 90]), f"{n} {side}") for side in "ab"
        )
        texts[n] = f" {passage} ".join(
            " ".join(f"{w}{n}" for w in part) for part in unique_parts
        )
    modified_ids = {row[0] for row in brute_force_substring_dedup(texts) if row[3]}
    assert modified_ids == {n for n in range(300, 900) if n % 3}
    assert_matches_brute_force(spark, texts)


@pytest.mark.parametrize("length", [50, 7])
def test_threshold_depends_on_word_count_not_word_length(spark, length):
    rng, texts = random.Random(0), {}
    word_generators = [
        lambda: rng.choice("01"),
        lambda: str(rng.randrange(10)),
        lambda: str(rng.randrange(10, 100)),
        lambda: f"https://example.com/{rng.getrandbits(rng.choice([200, 2000])):x}",
    ]
    for n in range(0, 480, 2):
        make_word, num_words = word_generators[n // 120], rng.choice(
            [length * 3 // 5, length - 1, length, length]
        )
        passage = [make_word() for _ in range(num_words)]
        for doc_id in (n, n + 1):
            before, after = (
                [make_word() for _ in range(rng.choice([0, 3, 40]))] for _ in "ab"
            )
            texts[doc_id] = " ".join(before + passage + after)
    cleaned = remove_repeated_passages(
        documents(spark, texts.items()), min_words=length
    )
    assert_rows_equal(cleaned, brute_force_substring_dedup(texts, length))


def test_deduplicates_overlapping_excerpts_and_edited_copies_at_exact_word_boundaries(
    spark,
):
    rng = random.Random(1)
    source = words(1500, "source")

    def sample_excerpt():
        start = rng.randrange(len(source))
        return " ".join(source[start : start + rng.randint(10, 120)])

    texts = {n: " ".join(sample_excerpt() for _ in range(4)) for n in range(0, 80, 2)}
    texts |= {
        n: replace_words(generate_text(400, 1), *rng.sample(range(400), 4), tag=n)
        for n in range(1, 40, 2)
    }
    assert_matches_brute_force(spark, texts)


def test_short_matches_from_different_documents_are_not_merged(spark):
    source = words(100, 1)
    texts = {n: " ".join(source[20 * n : 20 * n + 45]) for n in range(4)} | {
        9: " ".join(source)
    }
    cleaned = remove_repeated_passages(documents(spark, texts.items()))
    assert_rows_equal(cleaned, [(n, text, 0, 0) for n, text in texts.items()])


def test_periodic_text_uses_actual_match_length(spark):
    assert_matches_brute_force(
        spark, {1: "again " * 30, 2: "again " * 900, 3: "again " * 60}
    )


def test_removes_long_duplicate_from_text_without_whitespace(spark):
    passage, *unique_parts = (
        generate_text(400, n, "ru").replace(" ", "") for n in range(3)
    )
    rows = [(1, passage), (2, passage.join(unique_parts))]
    first, second = sorted(remove_repeated_passages(documents(spark, rows)).collect())
    assert first.text == passage
    assert second.text.startswith(unique_parts[0]) and second.text.endswith(
        unique_parts[1]
    )
    assert second.removed_bytes > 0.95 * len(passage.encode())


def test_handles_edge_case_rows(spark):
    shared = generate_text(80, 1)
    long_text = generate_text(30_000, 2)
    self_repeating = f"{generate_text(90, 3)} " * 2
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, shared),
        (20, shared),
        (None, shared),
    ]
    unchanged_rows += [
        (21, long_text),
        (22, self_repeating),
        (23, "a"),
        (24, ""),
        (30, "same id, other text"),
    ]
    cleaned = remove_repeated_passages(
        documents(spark, [*unchanged_rows, (30, shared), (31, long_text)])
    )
    expected = [(n, text or "", 0) for n, text in unchanged_rows]
    expected += [(30, "", len(shared)), (31, "", len(long_text))]
    assert_rows_equal(cleaned.drop("repeated_bytes"), expected)


def test_materialised_stages_clean_up_shuffle_files(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        paths = map(Path, disk_manager.getAllFiles().mkString("\n").splitlines())
        return {path for path in paths if path.suffix == ".data"}

    docs = materialise(
        documents(spark, [(n, generate_text(20_000, n // 2)) for n in range(6)])
    )
    existing_files = list_shuffle_files()
    remove_repeated_passages(docs)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files:
        assert time.monotonic() < deadline


def test_empty_input(no_documents):
    assert remove_repeated_passages(no_documents).collect() == []
