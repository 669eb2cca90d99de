"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm.bpe import (
    SHORT_WORD_BYTES,
    BytePairCodec,
    decode_texts,
    encode_and_decode,
    encode_texts,
)
from martwright.llm.pieces import LibraryTokenizer, PieceEncoder
from martwright.llm.queries import tokenizer_file
from tests.llm.corpus import documents
from tests.support import frame, rows

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000\0'aé語😀1.…!×÷",
    "  ",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
    "<|end",
    "²",
]


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(tokenizer_file())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


def _assert_same_ids(codec, library, texts):
    expected = [
        encoded.ids
        for encoded in library.encode_batch_fast(texts, add_special_tokens=False)
    ]
    actual = PieceEncoder(codec.encode_pieces)(
        pa.array(["left out", *texts], pa.string())[1:]
    ).to_pylist()
    assert [
        text
        for text, ids, expected_ids in zip(texts, actual, expected, strict=True)
        if ids != expected_ids
    ] == []


@pytest.fixture(scope="module")
def piecewise_library(library):
    return PieceEncoder(LibraryTokenizer(library.to_str()).encode_pieces)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=6)
)
def test_encoding_matches_library_for_arbitrary_text(
    codec, library, piecewise_library, texts
):
    _assert_same_ids(codec, library, texts)
    assert piecewise_library(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_character_classes_match_library(codec, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    samples = [f"{chr(code_point)}'s " for code_point in code_points]
    _assert_same_ids(
        codec,
        library,
        ["".join(samples[start : start + 16]) for start in range(0, len(samples), 16)],
    )


def test_merges_match_library_for_short_and_long_words(codec, library):
    rng = random.Random(0)
    lengths = (SHORT_WORD_BYTES - 1, SHORT_WORD_BYTES, SHORT_WORD_BYTES + 1, 5000)
    words = [
        "".join(rng.choices(letters, k=n))
        for letters in ("a", "ab", "thein", "=-", "01")
        for n in lengths
    ]
    _assert_same_ids(codec, library, words)


def test_piece_cache_handles_slot_collisions_and_oversized_pieces(codec, library):
    rng = random.Random(2)
    encoder = PieceEncoder(codec.encode_pieces, slot_bits=2)
    words = [
        "a",
        "a\0",
        "a\0\0",
        "the",
        "語" * 7,
        *("x" * 21 + suffix for suffix in ("", "y", "yz", "yy", "yyy")),
    ]
    for _ in range(100):
        text = " ".join(rng.choices(words, k=6))
        assert encoder(pa.array([text])).to_pylist() == [library.encode(text).ids]


def test_decoding_matches_library_for_arbitrary_ids(spark, codec, library):
    rng = random.Random(1)
    id_lists = [
        rng.choices([*range(90, 260), 50255, 50256, 50257, 99999], k=length)
        for length in range(60)
    ]
    tokens_df = frame(
        spark,
        "n long, token_ids array<int>",
        enumerate([*id_lists, None, [None, -4, 64]]),
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert rows(decode_texts(tokens_df, codec), "n", "decoded") == list(
        enumerate([*expected, "", "a"])
    )


def test_edge_case_documents_round_trip(spark, codec, library):
    texts = [
        (None, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, "long one " * 150_000),
        (4, "z" * 100_000),
    ]
    docs = documents(spark, texts)
    expected = [
        (doc_id, library.encode(text or "").ids, text or "", "own")
        for doc_id, text in texts
    ]
    for decoded in (
        decode_texts(encode_texts(docs, codec), codec),
        encode_and_decode(docs, codec),
    ):
        assert rows(decoded, "doc_id", "token_ids", "decoded", "token") == expected


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(Path(tokenizer_file()).read_bytes()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="normalizer"):
        BytePairCodec(str(tmp_path / "changed.json"))
