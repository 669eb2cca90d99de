"""Byte-level BPE encoding and decoding that produces the same ids as the `tokenizers` library for the same file.

Short words are merged using contiguous arrays of tokens and adjacent-pair ranks. Each step scans for the lowest rank,
merges that pair and recomputes the two neighbouring ranks. Words with the same token count are vectorized as rows of
one matrix. Scanning is quadratic, so long words, which are rare, use a heap to apply the same merges in the same
order.
"""

import heapq
import json
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from martwright.llm.arrays import lengths_to_offsets
from martwright.llm.pieces import PieceEncoder, require_splittable
from martwright.llm.runtime import prepare, slice_batches
from martwright.llm.tables import expand_struct

SHORT_WORD_BYTES = 96

# Each task caches 2**18 pieces, using 18 MB.
CACHE_BITS = 18

# Pre-tokenization pattern used by byte-level tokenizers.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that map to their own code point in the vocabulary. The rest map to consecutive code points starting at 256.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def _pre_tokenize(text: str) -> list[str]:
    """Split text into words. Use `tokenizers` for unknown characters, as regex engines differ in Unicode version."""
    if text.isascii() or text.lstrip().isprintable():
        return WORD.findall(text)
    return [
        text[start:end]
        for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


class BytePairCodec:
    """BPE vocabulary and merge rules loaded from a tokenizer file, which only needs to exist on the driver."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_bytes())
        require_splittable(config)
        model = config["model"]
        if model["type"] != "BPE" or any(
            model.get(option) for option in UNSUPPORTED_OPTIONS
        ):
            raise ValueError(f"{path} is not a plain BPE model.")
        vocab = model["vocab"]
        remapped = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        char_to_byte = {chr(b): b for b in PRINTABLE_BYTES} | {
            chr(256 + n): b for n, b in enumerate(remapped)
        }
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int64,
        )

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added_token = (
            regex.compile(r"(\L<added>)", added=self._added)
            if self._added
            else regex.compile("(?!)")
        )
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        # The last entry is an empty placeholder for out-of-vocabulary ids.
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)], pa.binary()
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges] + [1 << 62]
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        self._no_merge = len(merges)
        self._pair_ranks = np.argsort(pairs)
        self._pairs = pairs[self._pair_ranks]
        self._rank_of = {pair: rank for rank, pair in enumerate(pairs.tolist())}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], self._no_merge
        )

    def _merge_once(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the leftmost pair with the lowest rank in each row and recompute the neighbouring ranks."""
        rows = np.arange(len(tokens))
        merge_pos = ranks.argmin(axis=1)
        width = tokens.shape[1] - 1
        merged = self._merged_ids[ranks[rows, merge_pos]]
        shift_mask = np.arange(width) >= merge_pos[:, None]
        tokens = np.where(shift_mask, tokens[:, 1:], tokens[:, :-1])
        ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
        tokens[rows, merge_pos] = merged
        for pair_pos in (merge_pos - 1, merge_pos):
            row = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 1))
            ranks[row, pair_pos[row]] = self._ranks(
                tokens[row, pair_pos[row]], tokens[row, pair_pos[row] + 1]
            )
        return tokens, ranks

    def _merge_short(self, words: list[bytes]) -> list[bytes]:
        """Merge in batches of decreasing width. Add words at their byte length and remove them once fully merged."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = lengths_to_offsets(lengths)
        byte_ids = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        encoded = np.empty(len(words), object)
        max_width = lengths.max(initial=1)
        indices = np.empty(0, int)
        tokens = np.empty((0, max_width), int)
        ranks = np.empty((0, max_width - 1), int)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_tokens = byte_ids[offsets[new_indices, None] + np.arange(width)]
            indices = np.concatenate([indices, new_indices])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )
            done = ranks.min(axis=1, initial=self._no_merge) == self._no_merge
            encoded[indices[done]] = (
                tokens[done]
                .astype(np.int32)
                .view(f"V{4 * width}")
                .ravel()
                .astype(object)
            )
            if width > 1:
                indices, (tokens, ranks) = indices[~done], self._merge_once(
                    tokens[~done], ranks[~done]
                )
        return encoded.tolist()

    def _merge_long(self, word: bytes) -> bytes:
        """Merge a word using a heap and a linked list of tokens. The sentinel -1 marks both ends and removed tokens."""
        tokens = [-1, *self._byte_ids[np.frombuffer(word, np.uint8)].tolist(), -1]
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))

        def get_pair_rank(pos: int) -> int:
            return self._rank_of.get(
                tokens[pos] << 32 | tokens[next_pos[pos]], self._no_merge
            )

        heap = sorted((get_pair_rank(pos), pos) for pos in range(len(word)))
        while heap[0][0] < self._no_merge:
            rank, pos = heapq.heappop(heap)
            if rank == get_pair_rank(pos):
                tokens[pos], tokens[next_pos[pos]] = int(self._merged_ids[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                heapq.heappush(heap, (get_pair_rank(pos), pos))
                heapq.heappush(heap, (get_pair_rank(prev_pos[pos]), prev_pos[pos]))
        return array("i", (token for token in tokens if token >= 0)).tobytes()

    def _words(self, piece: str) -> list[str]:
        if not self._added_token.search(piece):
            return _pre_tokenize(piece)
        segments = self._added_token.split(piece)
        return [
            word
            for text in segments
            for word in ([text] if text in self._added else _pre_tokenize(text))
        ]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Encode each piece as a byte string of 32-bit token ids."""
        piece_words = [self._words(piece) for piece in pieces]
        word_bytes = {
            word: word.encode() for word in set(chain.from_iterable(piece_words))
        }
        short_words = {
            word: content
            for word, content in word_bytes.items()
            if len(content) <= SHORT_WORD_BYTES
        }
        encoded = dict(
            zip(short_words, self._merge_short(list(short_words.values())), strict=True)
        )
        encoded |= {
            word: self._merge_long(word_bytes[word])
            for word in word_bytes.keys() - short_words.keys()
        }
        encoded |= {
            token: array("i", [token_id]).tobytes()
            for token, token_id in self._added.items()
        }
        return [b"".join(map(encoded.get, words)) for words in piece_words]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        row_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        data = memoryview(tokens.buffers()[2])
        byte_offsets = np.frombuffer(tokens.buffers()[1], np.int32)[row_offsets]
        texts = [
            str(data[start:end], "utf-8", "replace")
            for start, end in pairwise(byte_offsets.tolist())
        ]
        return pa.array(texts, pa.string())


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a `token_ids` column by encoding each text in full, without a shuffle.

    Null text yields an empty list. No special tokens are inserted, but any present in the text map to their ids.
    """
    codec_bc = prepare(docs.sparkSession).sparkContext.broadcast(codec)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            PieceEncoder(codec_bc.value.encode_pieces, CACHE_BITS),
            slice_batches(batches),
        )

    return docs.withColumn("token_ids", encode("text"))


def decode_texts(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a `decoded` column by decoding `token_ids`, including special tokens.

    A null list yields an empty string, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec_bc = prepare(encoded.sparkSession).sparkContext.broadcast(codec)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return codec_bc.value.decode(id_lists)

    return encoded.withColumn("decoded", decode("token_ids"))


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Combine `encode_texts` and `decode_texts`, using one Python worker per task instead of two.

    Null or empty text yields empty `token_ids` and `decoded`. Texts are never truncated, duplicate rows are each
    encoded, and empty input produces empty output.
    """
    codec_bc = prepare(docs.sparkSession).sparkContext.broadcast(codec)

    @arrow_udf("token_ids array<int>, decoded string")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in map(
            PieceEncoder(codec_bc.value.encode_pieces, CACHE_BITS),
            slice_batches(batches),
        ):
            yield pa.StructArray.from_arrays(
                [id_lists, codec_bc.value.decode(id_lists)], ["token_ids", "decoded"]
            )

    return expand_struct(docs, round_trip("text"))
