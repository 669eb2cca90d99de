"""Tokenize texts by splitting them into pieces and caching the token ids of each distinct piece.

Byte-level pre-tokenizers never let a token cross from non-whitespace into whitespace, or from a letter into
punctuation, so a text can be split there. Its token ids are those of its pieces, most of which are already cached.
"""

import os
from array import array
from collections.abc import Callable, Iterable
from itertools import batched, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from martwright.llm.arrays import (
    GOLDEN,
    to_list_array,
    lengths_to_offsets,
    mix64,
    ranges,
)

PUNCTUATION = '.,;:!?)"#$%&*'

# By default, an encoder caches up to a million pieces of at most 23 bytes and 11 token ids each, using 72 MB.
SLOT_BITS, KEY_BYTES, SLOT_IDS = 20, 24, 11

_BLANK, _MARK, _LETTER = 1, 2, 3
_BYTE_CLASSES = np.zeros(256, np.uint8)
(
    _BYTE_CLASSES[[*b" \n"]],
    _BYTE_CLASSES[[*PUNCTUATION.encode()]],
    _BYTE_CLASSES[[*range(65, 91), *range(97, 123)]],
) = (_BLANK, _MARK, _LETTER)


def require_splittable(config: dict[str, Any]) -> None:
    """Raise ValueError if splitting a text could change its token ids under this tokenizer config."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not splits_words
        or pre_tokenizer["add_prefix_space"]
        or config.get("normalizer")
    ):
        raise ValueError(
            "The tokenizer must be byte-level, with no normalizer and no prefix space."
        )
    for token in config.get("added_tokens", []):
        has_delimiter = any(
            character.isspace() or character in PUNCTUATION
            for character in token["content"]
        )
        if has_delimiter or token["lstrip"] or token["rstrip"] or token["single_word"]:
            raise ValueError(
                f"The added token {token['content']!r} would not survive cutting the text."
            )


def _get_bytes_and_offsets(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's offsets into them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_into_pieces(texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Return the pieces of all texts and each text's offsets into them. Ambiguous byte sequences are not split."""
    content, offsets = _get_bytes_and_offsets(
        texts.fill_null("").cast(pa.large_string())
    )
    byte_classes = _BYTE_CLASSES.take(content)
    space_idx, punct_idx = (
        3 + np.flatnonzero(byte_classes[3:] == byte_class)
        for byte_class in (_BLANK, _MARK)
    )
    # Non-ASCII whitespace starts with byte C2 or E1 to E3. C3 starts a letter, except for U+00D7 and U+00F7.
    may_follow_space = (
        (content[space_idx - 1] <= 0x20)
        | (content[space_idx - 2] == 0xC2)
        | (content[space_idx - 3] - 0xE1 < 3)
    )
    follows_letter = (byte_classes[punct_idx - 1] == _LETTER) | (
        content[punct_idx - 2] == 0xC3
    ) & (content[punct_idx - 1] | 0x20 != 0xB7)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[space_idx[~may_follow_space]] = is_boundary[
        punct_idx[follows_letter]
    ] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
    )
    return pieces, np.searchsorted(boundaries, offsets)


def _pad_rows(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Convert ragged rows to a matrix, truncating or zero-padding each row to `width`."""
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(values, (0, width)), width
    )
    return windows[offsets[:-1]] * (np.arange(width) < np.diff(offsets)[:, None])


class PieceEncoder:
    """Encodes arrays of texts as lists of token ids, given a function that encodes a list of pieces.

    Uses a fixed-size, direct-mapped cache. Each piece hashes to one slot, which stores its bytes and token ids until
    a colliding piece evicts it.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], Iterable[bytes]],
        slot_bits: int = SLOT_BITS,
    ):
        """`encode_pieces` must return each piece's token ids as packed 32-bit integers."""
        self._encode_pieces = encode_pieces
        self._slot_bits = slot_bits
        self._keys = np.zeros((1 << slot_bits, KEY_BYTES // 8), np.uint64)
        self._counts_and_ids = np.zeros((1 << slot_bits, 1 + SLOT_IDS), np.int32)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        pieces, offsets = split_into_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        ids, starts, counts = self._encode_distinct(dict_encoded.dictionary)
        indices = dict_encoded.indices.to_numpy()
        lengths = counts.take(indices)
        return to_list_array(
            ids[ranges(starts.take(indices), lengths)],
            lengths_to_offsets(lengths)[offsets],
        )

    def _encode_distinct(
        self, pieces: pa.LargeStringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, each piece's start offset in it, and each piece's token count."""
        content, offsets = _get_bytes_and_offsets(pieces)
        keys = _pad_rows(content, offsets, KEY_BYTES)
        sizes = np.minimum(np.diff(offsets), KEY_BYTES)
        keys[:, -1] = sizes
        keys = keys.view(np.uint64)
        slots = mix64(mix64(keys[:, 0]) + keys[:, 1] * GOLDEN + keys[:, 2]) >> (
            64 - self._slot_bits
        )
        entries = self._counts_and_ids[slots]
        misses = np.flatnonzero((self._keys[slots] != keys).any(axis=1))

        encoded = list(
            self._encode_pieces(
                pieces.take(misses).to_numpy(zero_copy_only=False).tolist()
            )
        )
        new_ids = np.frombuffer(b"".join(encoded), np.int32)
        new_offsets = lengths_to_offsets(list(map(len, encoded))) // 4
        entries[misses] = np.column_stack(
            [np.diff(new_offsets), _pad_rows(new_ids, new_offsets, SLOT_IDS)]
        )
        cacheable = misses[
            (sizes[misses] < KEY_BYTES) & (entries[misses, 0] <= SLOT_IDS)
        ]
        to_cache = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        self._keys[slots[to_cache]], self._counts_and_ids[slots[to_cache]] = (
            keys[to_cache],
            entries[to_cache],
        )

        starts = 1 + entries.shape[1] * np.arange(len(pieces))
        starts[misses] = entries.size + new_offsets[:-1]
        return np.concatenate([entries.ravel(), new_ids]), starts, entries[:, 0].copy()


class LibraryTokenizer:
    """Encodes pieces with the `tokenizers` library, given a tokenizer's JSON definition."""

    def __init__(self, description: str):
        # A Spark task gets one core, but the library would start a thread, each with its own cache, per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(description)
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )

    def _encode(self, text: str) -> bytes:
        return array(
            "i",
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        ).tobytes()

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Encode pieces, concatenating those the pre-tokenizer will split again to amortize the per-call overhead."""
        batchable = [
            piece for piece in pieces if piece[0] in " \n" and not piece[-1].isspace()
        ]
        ids = b"".join(self._encode("".join(batch)) for batch in batched(batchable, 64))
        token_offsets = lengths_to_offsets(
            self._token_bytes[np.frombuffer(ids, np.int32)]
        )
        boundaries = 4 * np.searchsorted(
            token_offsets,
            _get_bytes_and_offsets(pa.array(batchable, pa.large_string()))[1],
        )
        encoded = dict(
            zip(
                batchable,
                (ids[start:end] for start, end in pairwise(boundaries.tolist())),
                strict=True,
            )
        )
        return [encoded.get(piece) or self._encode(piece) for piece in pieces]
