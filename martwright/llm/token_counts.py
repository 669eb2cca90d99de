"""Compute exact token counts with as few BPE merges as possible.

Texts are split into pre-tokens at boundaries that no token can span. A pre-token that is in the vocabulary is not
necessarily a single token, since the merge rules may never produce it. Each vocabulary entry is therefore encoded once
before the job to find those that encode to one token. Tasks count these as 1 and run BPE only on the remaining
pre-tokens, deduplicated per batch. No text is shuffled, and no token ids are stored.
"""

import json
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martwright.llm.arrays import lengths_to_offsets, row_sums
from martwright.llm.pieces import (
    LibraryTokenizer,
    split_into_pieces,
    require_splittable,
)
from martwright.llm.runtime import BATCH_BYTES, prepare, slice_batches

# Appended to a serialised SentencePiece model, this overrides three normaliser fields to disable the character map,
# dummy prefix and whitespace trimming. Already normalised pre-tokens then reach the BPE merge step unchanged.
WITHOUT_NORMALISATION = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"

_PAIR_SLOTS = 1 << 22


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _pair_slots(code_points: np.ndarray) -> np.ndarray:
    """Hash each adjacent character pair to a slot. A collision only skips a split and does not affect token counts."""
    return (code_points[:-1] * np.uint32(40503) + code_points[1:]) & np.uint32(
        _PAIR_SLOTS - 1
    )


class SentencePieceTokenizer:
    """A SentencePiece BPE model. Merges apply across the whole text, so split points are derived from the vocabulary.

    It is safe to split between two characters that are never adjacent in a vocabulary piece. Runs of unknown characters
    are not split, because without byte fallback each run is a single token.
    """

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        self._merges = SentencePieceProcessor(model_proto=model + WITHOUT_NORMALISATION)
        pieces = self.vocabulary()
        code_points = _code_points("".join(pieces))
        piece_ends = lengths_to_offsets(list(map(len, pieces)))[1:-1]
        self._known = np.zeros(sys.maxunicode + 1, bool)
        self._joined = np.zeros(_PAIR_SLOTS, bool)
        self._known[code_points] = self._joined[
            np.delete(_pair_slots(code_points), piece_ends - 1)
        ] = True

    def vocabulary(self) -> list[str]:
        reserved_checks = (
            self._model.is_control,
            self._model.is_unknown,
            self._model.is_byte,
        )
        regular_ids = [
            piece_id
            for piece_id in range(len(self._model))
            if not any(check(piece_id) for check in reserved_checks)
        ]
        return self._model.id_to_piece(regular_ids)

    def cut(self, texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Split texts into a flat array of pre-tokens and return it with per-text offsets."""
        normalised = [
            self._model.normalize(text)
            for text in texts.fill_null("").cast(pa.large_binary()).to_pylist()
        ]
        content = b"".join(normalised)
        offsets = lengths_to_offsets(list(map(len, normalised)))
        code_points = _code_points(content.decode())
        is_known = self._known.take(code_points)
        can_split = (is_known[:-1] | is_known[1:]) & ~self._joined.take(
            _pair_slots(code_points)
        )
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1][
            np.frombuffer(content, np.uint8)[1:] & 0xC0 != 0x80
        ] = can_split
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
        )
        return pre_tokens, np.searchsorted(boundaries, offsets)

    def merge(self, pre_tokens: list[str]) -> list[int]:
        """Apply BPE merges and return the token count of each pre-token."""
        return list(map(len, self._merges.encode(pre_tokens, num_threads=1)))


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer in the JSON format of the `tokenizers` library."""

    def __init__(self, model: bytes):
        config = json.loads(model) | {"truncation": None, "padding": None}
        require_splittable(config)
        self._description = json.dumps(config)
        self._merges = LibraryTokenizer(self._description)

    def vocabulary(self) -> list[str]:
        tokenizer = Tokenizer.from_str(self._description)
        return [
            tokenizer.decode([token_id], skip_special_tokens=False)
            for token_id in tokenizer.get_vocab().values()
        ]

    def cut(self, texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Split texts into a flat array of pre-tokens and return it with per-text offsets."""
        return split_into_pieces(texts)

    def merge(self, pre_tokens: list[str]) -> list[int]:
        """Apply BPE merges and return the token count of each pre-token."""
        return [
            len(packed_ids) // 4
            for packed_ids in self._merges.encode_pieces(pre_tokens)
        ]


@dataclass(frozen=True)
class TokenCounter:
    """A serialised tokenizer and its `whole_tokens`, the vocabulary entries verified to encode to a single token."""

    kind: type[SentencePieceTokenizer | ByteLevelTokenizer]
    model: bytes
    whole_tokens: pa.LargeStringArray

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a SentencePiece `.model` or byte-level `.json` tokenizer and find its single-token vocabulary entries."""
        tokenizer_cls = (
            ByteLevelTokenizer
            if Path(path).suffix == ".json"
            else SentencePieceTokenizer
        )
        model = Path(path).read_bytes()
        tokenizer = tokenizer_cls(model)
        vocab = tokenizer.vocabulary()
        whole_tokens = {
            entry
            for entry, count in zip(vocab, tokenizer.merge(vocab), strict=True)
            if count == 1
        }
        return cls(
            tokenizer_cls, model, pa.array(sorted(whole_tokens), pa.large_string())
        )

    def count(self, batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
        """Yield the per-text token counts for each batch."""
        tokenizer = self.kind(self.model)
        for texts in batches:
            pre_tokens, offsets = tokenizer.cut(texts)
            encoded = pre_tokens.dictionary_encode()
            merge_indices = pc.indices_nonzero(
                pc.invert(pc.is_in(encoded.dictionary, self.whole_tokens))
            )
            counts = np.ones(len(encoded.dictionary), np.int64)
            counts[merge_indices.to_numpy()] = tokenizer.merge(
                encoded.dictionary.take(merge_indices).to_numpy(False).tolist()
            )
            yield row_sums(counts.take(encoded.indices.to_numpy()), offsets)


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add an `n_tokens` column that matches the tokenizer library's count for the full, untruncated text.

    No BOS or EOS token is added, and special tokens within a text follow the library's default handling. Null or empty
    texts have 0 tokens. Duplicate rows are each counted, and empty input returns an empty DataFrame.
    """
    broadcast_counter = prepare(docs.sparkSession).sparkContext.broadcast(counter)

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            pa.array, broadcast_counter.value.count(slice_batches(batches, BATCH_BYTES))
        )

    return docs.withColumn("n_tokens", count_tokens_udf("text"))
