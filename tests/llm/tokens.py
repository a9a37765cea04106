"""Test helpers for reference tokenization of full texts and validation of packed sequences."""

import os
import struct
from itertools import accumulate

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortline.llm import jobs


def library(file):
    """Return a function that encodes text to token IDs using the tokenizer library directly."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    if file.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def expected_pieces(rows, capacity):
    encode = library(jobs.PACKING_TOKENIZER)
    for doc_id, text in rows:
        ids = [*encode(text or ""), 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), struct.pack(
                f"<{len(piece_tokens)}I", *piece_tokens
            )


def count_valid_sequences(packed, capacity):
    sequences = {}
    for row in packed:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements), strict=True)
        assert [0, *accumulate(lengths)][:-1] == list(offsets)
        assert sum(lengths) <= capacity
    return len(sequences)
