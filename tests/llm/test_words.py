"""Tests for array-based word tokenization against a regex reference."""

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.arrays import pack_bits, unpack_bits_at
from martwright.llm.runtime import split_by_size
from martwright.llm.words import WORD_PATTERN, Words


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aAbé É,\n\0語1😀", max_size=12), max_size=5))
def test_words_and_hashes_match_lowercased_regex_tokens(texts):
    words = Words(texts)
    expected = [regex.findall(WORD_PATTERN, (text or "").lower()) for text in texts]
    tokens = words.spelled(np.arange(len(words.starts)))
    assert (tokens, words.counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    assert words.hashes.tolist() == [Words([token]).hashes[0] for token in tokens]
    bigrams = [
        bigram for doc_tokens in expected for bigram in zip(doc_tokens, doc_tokens[1:])
    ]
    hashes = words.ngrams(2)[0].tolist()
    assert (
        len(set(hashes))
        == len(set(bigrams))
        == len(set(zip(bigrams, hashes, strict=True)))
    )


@settings(deadline=None, database=None)
@given(st.integers(1, 56), st.lists(st.integers(0, 2**56 - 1)))
def test_packed_bits_support_random_access(width, values):
    packed = np.frombuffer(
        pack_bits(np.array(values, np.uint64), width) + bytes(8), np.uint8
    )
    reversed_values = unpack_bits_at(packed, width, np.arange(len(values))[::-1])
    assert reversed_values.tolist() == [value % 2**width for value in values[::-1]]


def test_split_by_size_puts_oversized_element_in_its_own_slice():
    assert list(split_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
