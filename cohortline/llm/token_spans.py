"""Byte-level alignment of the tokens that two tokenizers produce for the same texts.

Both libraries report token offsets, but only at character granularity. When several tokens share a
multibyte character, ``tokenizers`` gives each of them the whole character, while ``sentencepiece``
gives it only to the last. The reported spans are therefore coarse boundaries, and the boundaries
between them are refined using each token's bytes.
"""

import json
import os
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortline.llm import arrays
from cohortline.llm.memo import BoundedCache
from cohortline.llm.tokenizing import (
    JsonEncoder,
    SentencePieceEncoder,
    UnsupportedTokenizerError,
    load_encoder,
)

# A link is the byte range where a token of A overlaps a token of B. It is packed into 64 bits, from
# high to low: the two ids, its length in bytes, and flags for whether A's and B's tokens end there.
LINK_BYTES = 8
ID_BITS = 23
_LENGTH_BITS = 16
_PAIR_SHIFT = _LENGTH_BITS + 2

# Number of aligned pre-tokens cached per worker, which takes under 150 MB.
MEMO_ENTRIES = 1_750_000

_LINKS_PER_ENTRY = 6
_PRE_TOKENS_PER_CALL = 64
_PRE_TOKEN_BATCH_SIZE = 4096
# Bytes that byte-level vocabularies map to themselves. The rest map to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = {chr(byte): bytes([byte]) for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + n): bytes([byte])
    for n, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}


class Links(NamedTuple):
    """The ordered links for a batch of texts, with per-text offsets."""

    packed: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Links":
        """Read a binary column of packed links."""
        data, offsets = arrays.to_byte_buffers(column)
        return cls(data.view("<u8"), offsets // LINK_BYTES)

    def pairs(self) -> np.ndarray:
        """Return each link's two token ids as one integer, with B's in the lowest ``ID_BITS``."""
        return (self.packed >> np.uint64(_PAIR_SHIFT)).view(np.int64)

    def lengths(self) -> np.ndarray:
        """Return the length of each link in bytes."""
        return self.packed.view(np.int64) >> 2 & (1 << _LENGTH_BITS) - 1

    def token_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the links that end a token of A and those that end a token of B."""
        flags = self.packed.astype(np.uint8)
        return flags & 2 > 0, flags & 1 > 0


def unpack_id_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``Links.pairs`` into A's and B's token ids."""
    return pairs >> ID_BITS, pairs & (1 << ID_BITS) - 1


class _Tokens(NamedTuple):
    """Token ids, their library-reported end offsets in bytes, and whether each offset is exact."""

    ids: np.ndarray
    coarse_ends: np.ndarray
    is_exact: np.ndarray

    def refined(
        self, vocab_bytes: pa.Array, pre_tokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact end offsets and a mask of the pre-tokens that round-trip through their tokens."""
        data, byte_offsets = arrays.to_byte_buffers(vocab_bytes.take(self.ids))
        last_exact = np.maximum.accumulate(
            self.is_exact * np.arange(1, len(byte_offsets))
        )
        ends = (
            np.append(0, self.coarse_ends)[last_exact]
            + byte_offsets[1:]
            - byte_offsets[last_exact]
        )
        first_token_idx = self.coarse_ends.searchsorted(
            arrays.to_byte_buffers(pre_tokens)[1], side="right"
        )
        decoded = arrays.from_byte_buffers(
            data, byte_offsets[first_token_idx], pa.binary()
        )
        return ends, pc.equal(decoded, pre_tokens.view(pa.binary())).to_numpy(
            zero_copy_only=False
        )


def _flatten_token_spans(
    ids: list[list[int]], spans: list[list[tuple]], base_offsets: np.ndarray
) -> tuple:
    """Flatten per-text tokens into ids, starts and ends, shifting spans by each text's base offset."""
    bounds = np.fromiter(
        chain.from_iterable(chain.from_iterable(spans)), np.int64
    ).reshape(-1, 2)
    bounds += np.repeat(base_offsets, list(map(len, ids)))[:, None]
    return np.fromiter(chain.from_iterable(ids), np.int64), *bounds.T


def _concat_pre_tokens(pre_tokens: pa.Array) -> pa.Array:
    """Concatenate pre-tokens to reduce call overhead, except where one could merge with the next."""
    data, offsets = arrays.to_byte_buffers(pre_tokens)
    may_merge = pc.match_substring_regex(pre_tokens, r"[\pZ\pC▁]$").to_numpy(
        zero_copy_only=False
    )
    is_boundary = np.append(True, may_merge)
    is_boundary[::_PRE_TOKENS_PER_CALL] = is_boundary[-1] = True
    return arrays.from_byte_buffers(data, offsets[is_boundary], pa.string())


class Aligner:
    """Aligns a byte-level tokenizer A with a SentencePiece model B. Picklable for use on executors.

    B prepends a space to every text, so A's input gets one too. Neither merges across words, so
    each distinct word is aligned only once. Both treat special token strings as plain text.
    """

    def __init__(self, a: JsonEncoder, b: SentencePieceEncoder):
        self._a, self._b = a, b

    def __reduce__(self):
        return type(self), (self._a, self._b)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Disable the post-processor, which would trim whitespace from the spans.
        overrides = dict.fromkeys(["post_processor", "truncation", "padding"])
        tokenizer = Tokenizer.from_str(
            json.dumps(json.loads(self._a.content) | overrides)
        )
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._b.content)

    @cached_property
    def spellings(self) -> tuple[pa.Array, pa.Array]:
        """Lookup tables from token id to bytes, for A and for B."""
        model = self._model

        def entry_to_bytes(entry: str | None) -> bytes:
            return b"".join(
                _UNICODE_TO_BYTE.get(char) or char.encode() for char in entry or ""
            )

        def piece_id_to_bytes(piece_id: int) -> bytes:
            piece = model.id_to_piece(piece_id).replace("▁", " ")
            return (
                bytes.fromhex(piece[3:5]) if model.is_byte(piece_id) else piece.encode()
            )

        entries = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        pieces = map(piece_id_to_bytes, range(model.vocab_size()))
        return pa.array(map(entry_to_bytes, entries), pa.binary()), pa.array(
            pieces, pa.binary()
        )

    @cached_property
    def _memo(self) -> BoundedCache:
        return BoundedCache(MEMO_ENTRIES, value_bytes=LINK_BYTES * _LINKS_PER_ENTRY)

    def _a_tokens(self, texts: pa.Array) -> _Tokens:
        """Tokenise with A, whose spans are in characters. An end is exact unless the next token overlaps."""
        data, offsets = arrays.to_byte_buffers(texts)
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        encodings = self._tokenizer.encode_batch(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [enc.ids for enc in encodings]
        spans = [enc.offsets for enc in encodings]
        ids, starts, ends = _flatten_token_spans(
            ids, spans, char_offsets.searchsorted(offsets[:-1])
        )
        return _Tokens(
            ids, char_offsets[ends], ends <= np.append(starts[1:], len(char_offsets))
        )

    def _b_tokens(self, texts: pa.Array) -> _Tokens:
        """Tokenise with B, whose spans are in bytes after its prefix space. An end is exact if it advances."""
        unprefixed = [text[1:] for text in texts.view(pa.binary()).to_pylist()]
        encodings = self._model.encode(
            unprefixed, return_type="offset_mapping", num_threads=1
        )
        ids = [enc["ids"] for enc in encodings]
        spans = [enc["offsets"] for enc in encodings]
        base_offsets = arrays.to_byte_buffers(texts)[1][:-1] + 1
        ids, _, ends = _flatten_token_spans(ids, spans, base_offsets)
        return _Tokens(ids, ends, np.diff(ends, prepend=0) > 0)

    def _link(self, pre_tokens: pa.Array) -> pa.Array:
        """Return each pre-token's packed links, empty if either tokenizer fails to round-trip it."""
        texts = _concat_pre_tokens(pre_tokens)
        bounds = arrays.to_byte_buffers(pre_tokens)[1]
        a = self._a_tokens(texts)
        b = self._b_tokens(texts)
        a_ends, a_round_trips = a.refined(self.spellings[0], pre_tokens)
        b_ends, b_round_trips = b.refined(self.spellings[1], pre_tokens)
        flags = np.zeros(bounds[-1] + 1, np.uint8)
        valid_tokens = []
        for tokens, ends, flag in ((a, a_ends, 2), (b, b_ends, 1)):
            is_valid = (a_round_trips & b_round_trips)[
                bounds.searchsorted(tokens.coarse_ends) - 1
            ]
            flags[ends[is_valid]] |= flag
            valid_tokens.append((tokens.ids[is_valid], ends[is_valid]))
        link_ends = np.flatnonzero(flags)
        a_ids, b_ids = (ids[ends.searchsorted(link_ends)] for ids, ends in valid_tokens)
        offsets = link_ends.searchsorted(bounds, side="right")
        lengths = np.minimum(
            np.diff(link_ends, prepend=0),
            link_ends - bounds[arrays.offsets_to_row_indices(offsets)],
        )
        packed = (
            (a_ids << ID_BITS | b_ids) << _PAIR_SHIFT | lengths << 2 | flags[link_ends]
        )
        return arrays.from_byte_buffers(
            packed.astype("<u8"), LINK_BYTES * offsets, pa.binary()
        )

    def align(self, texts: pa.Array) -> pa.Array:
        """Return each text's packed links, empty if either tokenizer fails to round-trip any part of it."""
        pre_tokens, offsets = self._b.pre_tokens(texts)
        distinct_links = self._memo.recall(
            pre_tokens.dictionary, self._link, _PRE_TOKEN_BATCH_SIZE
        )
        data, bounds = arrays.to_byte_buffers(distinct_links.take(pre_tokens.indices))
        links = arrays.from_byte_buffers(data, bounds[offsets], pa.binary())
        is_unaligned = arrays.row_sums(np.diff(bounds) == 0, offsets) > 0
        return pc.if_else(is_unaligned, b"", links) if is_unaligned.any() else links


def load_aligner(a_file: str, b_file: str, tokenizer_dir: str | None = None) -> Aligner:
    """Load a byte-level ``.json`` tokenizer and a SentencePiece ``.model`` via ``load_encoder``.

    Raises:
        UnsupportedTokenizerError: if either has the wrong type or its tokens can span words.
    """
    a = load_encoder(a_file, tokenizer_dir)
    b = load_encoder(b_file, tokenizer_dir)
    decoder = isinstance(a, JsonEncoder) and json.loads(a.content)["decoder"]
    if not (
        decoder
        and decoder["type"] == "ByteLevel"
        and isinstance(b, SentencePieceEncoder)
    ):
        raise UnsupportedTokenizerError(
            f"{a_file} must be byte-level and {b_file} SentencePiece"
        )
    return Aligner(a, b)
