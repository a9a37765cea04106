"""Tests for token alignment against a brute-force comparison of full-text encodings."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, groupby

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortline.llm import jobs, token_spans
from cohortline.llm.alignment import (
    align_tokens,
    count_linked_pairs,
    summarise_alignments,
    explode_token_links,
)
from cohortline.llm.token_spans import Links, load_aligner, unpack_id_pairs
from cohortline.llm.tokenizing import UnsupportedTokenizerError
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal

TOKENIZER_FILES = jobs.BYTE_LEVEL_TOKENIZER, jobs.COUNTING_TOKENIZER
EDGE_CASE_ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            generate_text(300, 1, "ru"),
            generate_text(300, 1, "de"),
            "𠜎ꙮ ก็ 𝔘",
        ]
    ),
    (4, "a"),
    (None, "the other, the same"),
]


class BruteForceAligner:
    """Reference aligner that uses only token bytes, not the tokenizer libraries' offsets."""

    def __init__(self):
        a_path, b_path = (
            os.path.join(os.environ["TOKENIZER_DIR"], file) for file in TOKENIZER_FILES
        )
        self.a = Tokenizer.from_file(a_path)
        self.b = SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        self.hidden = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]

    def a_bytes(self, token_id):
        codes = map(ord, self.a.id_to_token(token_id))
        return bytes(code if code < 256 else self.hidden[code - 256] for code in codes)

    def b_bytes(self, token_id):
        piece = self.b.id_to_piece(token_id)
        is_byte = piece.startswith("<0x")
        return (
            bytes([int(piece[1:-1], 16)])
            if is_byte
            else piece.replace("▁", " ").encode()
        )

    def links(self, text):
        """Return ``(group, a_index, b_index, a_id, b_id, start, end)`` for each link."""
        if not text:
            return []
        a_ids = self.a.encode(f" {text}", add_special_tokens=False).ids
        b_ids = self.b.encode(text)
        sides = list(map(self.a_bytes, a_ids)), list(map(self.b_bytes, b_ids))
        if any(b"".join(side) != f" {text}".encode() for side in sides):
            return []
        shared_boundaries = set.intersection(
            *(set(accumulate(map(len, side))) for side in sides)
        )
        byte_to_token = (
            [n for n, token in enumerate(side) for _ in token] for side in sides
        )
        links, group, start = [], 0, 0
        for (i, j), overlap in groupby(zip(*byte_to_token, strict=True)):
            end = start + len(list(overlap))
            links.append((group, i, j, a_ids[i], b_ids[j], start, end))
            group = group + (end in shared_boundaries)
            start = end
        return links

    def summaries(self, rows):
        aligned = [(doc_id, self.links(text)) for doc_id, text in rows]
        counts = Counter(
            pair for _, links in aligned for pair in {link[3:5] for link in links}
        )
        max_counts = {a_id: n for (a_id, _), n in reversed(counts.most_common())}
        for doc_id, links in aligned:
            groups = [list(group) for _, group in groupby(links, lambda link: link[0])]
            serialized = ";".join(
                f"{join_token_ids(group, 1)}|{join_token_ids(group, 2)}"
                for group in groups
            )
            yield (
                doc_id,
                *(len({link[field] for link in links}) for field in (1, 2, 0)),
                len(links),
                sum(counts[link[3:5]] == max_counts[link[3]] for link in links),
                sum(counts[link[3:5]] for link in links),
                hashlib.sha256(serialized.encode()).hexdigest() if links else "",
            )


def join_token_ids(group, side):
    return ",".join({link[side]: str(link[side + 2]) for link in group}.values())


@pytest.fixture(scope="module")
def brute_force():
    return BruteForceAligner()


@pytest.fixture(scope="module")
def aligner():
    return load_aligner(*TOKENIZER_FILES)


@pytest.fixture(scope="module")
def odd_alignments(spark, aligner):
    return align_tokens(documents(spark, EDGE_CASE_ROWS), aligner)


def test_job_matches_brute_force(spark, corpus_dir, corpus_texts, brute_force):
    expected = brute_force.summaries(corpus_texts.items())
    assert_rows_equal(jobs.token_alignments(spark, corpus_dir), expected)


def test_edge_case_links_have_exact_byte_spans(odd_alignments, brute_force):
    expected = [
        (doc_id, *link)
        for doc_id, text in EDGE_CASE_ROWS
        for link in brute_force.links(text)
    ]
    assert_rows_equal(explode_token_links(odd_alignments), expected)


@pytest.mark.parametrize("common_pairs", [0, 40, 1 << 20])
def test_joined_and_broadcast_pair_counts_match(
    odd_alignments, brute_force, common_pairs
):
    summaries = summarise_alignments(
        odd_alignments, common_pairs=common_pairs
    ).collect()
    assert_rows_equal(summaries, brute_force.summaries(EDGE_CASE_ROWS))
    assert {row.doc_id for row in summaries if row[1:] == (0, 0, 0, 0, 0, 0, "")} == {
        0,
        1,
        7,
    }


def test_tied_pairs_are_all_marked_best_and_counted_once_per_document(
    spark, aligner, brute_force
):
    pairs = {link[3:5] for link in brute_force.links("12345 12345")}
    assert len({a_id for a_id, _ in pairs}) < len(pairs)
    counts = count_linked_pairs(
        align_tokens(documents(spark, [(1, "12345 12345")]), aligner)
    )
    assert_rows_equal(counts, [(*pair, 1, True) for pair in pairs])


def test_random_texts_match_brute_force_when_cache_overflows(brute_force, monkeypatch):
    monkeypatch.setattr(token_spans, "MEMO_ENTRIES", 500)
    rng = random.Random(0)
    aligner = load_aligner(*TOKENIZER_FILES)
    parts = [*"    \n\t\r\x00\x1c\x85\xa0 ​�́aé'sя漢𠜎😀1.▁", "<s>", "<|endoftext|>"]
    for _ in range(20):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(200)]
        links = Links.of(aligner.align(pa.array(texts)))
        expected = list(map(brute_force.links, texts))
        assert links.offsets.tolist() == [0, *accumulate(map(len, expected))]
        actual = list(
            zip(*unpack_id_pairs(links.pairs()), links.lengths(), strict=True)
        )
        assert actual == [
            (*link[3:5], link[6] - link[5])
            for doc_links in expected
            for link in doc_links
        ]


def test_aligner_requires_byte_level_tokenizer_and_sentencepiece_model():
    with pytest.raises(UnsupportedTokenizerError, match="must be byte-level"):
        load_aligner(jobs.PACKING_TOKENIZER, jobs.COUNTING_TOKENIZER)


def test_empty_input(no_documents, aligner):
    aligned = align_tokens(no_documents, aligner)
    assert (
        summarise_alignments(aligned).isEmpty()
        and explode_token_links(aligned).isEmpty()
    )
