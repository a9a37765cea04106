"""Tokenizer wrappers that encode and cache by pre-token, so each distinct word is encoded once.

A pre-token is a word with its leading whitespace. The supported tokenizers never merge across
pre-token boundaries, so the token IDs of a text are the concatenated IDs of its pre-tokens.
"""

import os
import re
import string
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import compress, cycle
from operator import not_
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortline.llm.arrays import build_byte_mask, to_byte_buffers, from_byte_buffers
from cohortline.llm.memo import BoundedCache

# Maximum number of encoded pre-tokens cached per worker. The cache stays under 100 MB.
MEMO_ENTRIES = 1 << 21
ID_BYTES = 4

_CALL_SIZE = 512
# Second-to-last UTF-8 byte of all non-ASCII whitespace and of SentencePiece's space marker, U+2581.
_UNICODE_SPACE_BYTE_MASK = build_byte_mask(b"\x80\x81\x96\x9a\xc2")
# Edge cases that detect tokenizers that merge or normalise across pre-token boundaries.
_PROBE_TEXTS = [
    "It's of the  same\n kind,\n\n  or 1 000 ",
    " a \t b  ",
    " ",
    "é  ▁ x ́y",
    "",
]

# Most pre-tokens are plain words: a space, Latin letters and optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation.replace("'", "").replace("<", "")
_PLAIN_WORD_PATTERN = re.compile(f"( [{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)")


class UnsupportedTokenizerError(ValueError):
    """Raised when a tokenizer cannot be used to encode pre-tokens independently."""


class Encoder(ABC):
    """A picklable tokenizer wrapper that caches encoded pre-tokens on the executors."""

    def __init__(self, content: bytes):
        self.content = content

    def __reduce__(self):
        return type(self), (self.content,)

    @abstractmethod
    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        """Encode whole texts with the underlying tokenizer, without adding special tokens."""

    @abstractmethod
    def vocabulary(self) -> list[str]:
        """Return the vocabulary entries in pre-token form."""

    def encode_pre_tokens(self, pre_tokens: list[str]) -> list[list[int]]:
        """Return the token IDs that each pre-token has when it appears within a text."""
        return self.encode_texts(pre_tokens)

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into dictionary-encoded pre-tokens and return them with per-text offsets."""
        data, offsets = to_byte_buffers(texts)
        spaces = np.flatnonzero(data[1:] == ord(" ")) + 1
        prev_bytes = data[spaces - 1]
        after_space = (prev_bytes <= ord(" ")) | (
            (prev_bytes >= 0x80) & _UNICODE_SPACE_BYTE_MASK[data[spaces - 2]]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[~after_space]] = True
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_byte_buffers(
            data, boundaries, pa.string()
        ).dictionary_encode(), boundaries.searchsorted(offsets)

    @cached_property
    def _memo(self) -> BoundedCache:
        return BoundedCache(MEMO_ENTRIES)

    def _merge_anew(self, pre_tokens: pa.Array) -> pa.Array:
        ids = pa.array(
            self.encode_pre_tokens(pre_tokens.to_pylist()), pa.list_(pa.uint32())
        )
        data = ids.values.to_numpy().astype("<u4")
        return from_byte_buffers(data, ID_BYTES * ids.offsets.to_numpy(), pa.binary())

    def merge(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token IDs of distinct pre-tokens as bytes, encoding only cache misses."""
        return self._memo.recall(pre_tokens, self._merge_anew, _CALL_SIZE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the per-text offsets."""
        pre_tokens, offsets = self.pre_tokens(texts)
        data, byte_offsets = to_byte_buffers(
            self.merge(pre_tokens.dictionary).take(pre_tokens.indices)
        )
        return data.view("<u4"), byte_offsets[offsets] // ID_BYTES

    def splits_at_blanks(self) -> bool:
        """Check that no token spans pre-tokens and probe texts encode the same split or whole."""
        if any(re.search(r"\S ", entry) for entry in self.vocabulary()):
            return False
        ids, _ = self.encode(pa.array(_PROBE_TEXTS))
        return ids.tolist() == [
            token for text in self.encode_texts(_PROBE_TEXTS) for token in text
        ]


class JsonEncoder(Encoder):
    """Encoder for a Hugging Face tokenizers ``.json`` file."""

    @cached_property
    def _library(self) -> Tokenizer:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _model_inputs(self, text: str) -> list[str]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    @cached_property
    def _plain_spelling(self) -> dict[int, str] | None:
        """Translation table that reproduces preprocessing of plain words, or None if unsafe."""
        characters = f" {_LETTERS}{_PUNCTUATION}"
        char_map = {ord(char): "".join(self._model_inputs(char)) for char in characters}
        probes = [
            (f" {a}z{a}{a}", f"{b}{b}.") for a, b in zip(_LETTERS, cycle(_PUNCTUATION))
        ]
        is_equivalent = all(
            self._model_inputs("".join(parts))
            == [part.translate(char_map) for part in parts]
            for parts in [*probes, (f" {_LETTERS}", _PUNCTUATION)]
        )
        added_tokens = self._library.get_added_tokens_decoder().values()
        may_match_added_token = any(
            set(token.content) <= set(characters) for token in added_tokens
        )
        return char_map if is_equivalent and not may_match_added_token else None

    def encode_pre_tokens(self, pre_tokens: list[str]) -> list[list[int]]:
        """Encode pre-tokens. Plain words skip normalisation, which costs 4x as much as merging."""
        char_map = self._plain_spelling
        tokenize = self._library.model.tokenize

        def encode_part(part: str) -> list[int]:
            return (
                [token.id for token in tokenize(part.translate(char_map))]
                if part
                else []
            )

        matches = [
            char_map and _PLAIN_WORD_PATTERN.fullmatch(pre_token)
            for pre_token in pre_tokens
        ]
        fallback_ids = iter(
            self.encode_texts(list(compress(pre_tokens, map(not_, matches))))
        )
        return [
            (
                encode_part(match[1]) + encode_part(match[2])
                if match
                else next(fallback_ids)
            )
            for match in matches
        ]

    def vocabulary(self) -> list[str]:
        suffix = getattr(self._library.model, "end_of_word_suffix", None)
        entries = self._library.decode_batch(
            [[token_id] for token_id in range(self._library.get_vocab_size())]
        )
        if suffix:
            return [
                " " + entry.removesuffix(suffix) for entry in entries if suffix in entry
            ]
        return entries


class SentencePieceEncoder(Encoder):
    """Encoder for a SentencePiece ``.model`` file. SentencePiece prepends a space to every text."""

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        return self._library.encode(texts, num_threads=1)

    def encode_pre_tokens(self, pre_tokens: list[str]) -> list[list[int]]:
        return self.encode_texts([pre_token[1:] for pre_token in pre_tokens])

    def vocabulary(self) -> list[str]:
        pieces = map(self._library.id_to_piece, range(self._library.vocab_size()))
        return [piece.replace("▁", " ") for piece in pieces if "▁" in piece]

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        return super().pre_tokens(
            pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
        )


def load_encoder(file: str, tokenizer_dir: str | None = None) -> Encoder:
    """Load a ``.json`` or ``.model`` tokenizer file on the driver.

    Args:
        file: an absolute path, or a path relative to ``tokenizer_dir``.
        tokenizer_dir: defaults to the ``TOKENIZER_DIR`` environment variable.

    Raises:
        UnsupportedTokenizerError: if the file type is unsupported or tokens can span words.
    """
    path = Path(tokenizer_dir or os.environ.get("TOKENIZER_DIR", ""), file)
    encoder_classes = {".json": JsonEncoder, ".model": SentencePieceEncoder}
    if path.suffix not in encoder_classes:
        raise UnsupportedTokenizerError(f"{path} is neither a .json nor a .model file")
    encoder = encoder_classes[path.suffix](path.read_bytes())
    if not encoder.splits_at_blanks():
        raise UnsupportedTokenizerError(f"{path} does not encode texts word by word")
    return encoder
