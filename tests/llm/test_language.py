"""Tests for language identification on synthetic languages with different alphabets and on held-out documents."""

import random
from functools import reduce

import numpy as np
import pytest
import regex

from martwright.llm.arrays import GOLDEN, mix64
from martwright.llm.language import (
    BUCKET_BITS,
    NGRAM_SIZES,
    LanguageModel,
    build_codewords,
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from martwright.llm.queries import document_languages
from tests.llm.corpus import documents, random_words, with_conflicting_columns
from tests.support import frame, rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {
    f"l{i}": "abcdefghijklmnopqrstuvwxyzäöü"[2 * i : 2 * i + 9] for i in range(10)
}


def _generate_text(rng: random.Random, language: str, n_words: int) -> str:
    return " ".join(random_words(rng, n_words, ALPHABETS[language]))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    examples = [
        (doc_id, _generate_text(rng, lang, 200), lang)
        for doc_id, lang in enumerate([*ALPHABETS] * 40)
    ]
    invalid = [(None, "abc", None), (1, None, "none"), (2, "123", "digits")]
    return train_language_model(
        with_conflicting_columns(frame(spark, LABELLED_SCHEMA, examples + invalid)),
        rows_per_language=30,
    )


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (3, 2), (4, 4), (6, 16), (7, 10), (100, 14)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codewords = build_codewords(languages)
    assert (
        min(
            (left != right).sum()
            for i, left in enumerate(codewords)
            for right in codewords[:i]
        )
        >= distance
    )


def test_corrects_single_bit_errors():
    codewords = build_codewords(4)
    model = LanguageModel(
        list("abcd"), codewords, np.zeros(0), np.full(codewords.shape, 1 / 7)
    )
    for language, codeword in enumerate(codewords):
        assert (
            model.distances(codeword * (1 - 2 * np.eye(7))).argmin(axis=1).tolist()
            == [language] * 7
        )


def test_unreliable_bits_are_downweighted_per_language():
    codewords = np.array([[1, 1, 1], [-1, -1, -1.0]])
    bit_weights = np.array([[0.9, 0.05, 0.05], [1 / 3] * 3])
    assert (
        LanguageModel(["a", "b"], codewords, np.zeros(0), bit_weights)
        .distances(np.array([[1, -1, -1.0]]))
        .argmin()
        == 0
    )


def test_classifies_unseen_text_in_ten_languages(spark, model):
    rng = random.Random(1)
    languages = [*ALPHABETS] * 10
    docs = documents(
        spark,
        [
            (doc_id, _generate_text(rng, lang, 20))
            for doc_id, lang in enumerate(languages)
        ],
    )
    assert model.languages == [*ALPHABETS]
    assert rows(identify_languages(docs, model), "doc_id", "lang_pred") == list(
        enumerate(languages)
    )


def _reference_decode(model: LanguageModel, text: str) -> tuple[str, float]:
    """Return the language and score of `text` by enumerating its n-grams and computing the loss for each codeword."""
    words = [f"\0{word}\0" for word in regex.findall(r"\p{L}+", text.lower())]
    ngrams = [
        word[i : i + size]
        for word in words
        for size in NGRAM_SIZES
        for i in range(len(word) - size + 1)
    ]
    hashes = [
        reduce(lambda acc, char: acc * int(GOLDEN) + ord(char), ngram, len(ngram))
        for ngram in ngrams
    ]
    buckets = mix64(np.array([value % 2**64 for value in hashes], np.uint64)) >> (
        64 - BUCKET_BITS
    )
    losses = (
        np.maximum(1 - model.code * model.weights[:, buckets].mean(axis=1), 0)
        * model.trust
    ).sum(axis=1)
    return model.languages[losses.argmin()], max(1 - losses.min(), 0)


def test_predictions_match_reference_decoder(spark, model):
    rng = random.Random(3)
    texts = [
        ", 7 ".join(
            _generate_text(rng, lang, rng.randint(1, 9)) for lang in ALPHABETS
        ).title()
        for _ in range(40)
    ]
    predictions = identify_languages(documents(spark, enumerate(texts)), model)
    for text, language, score in rows(predictions, "text", "lang_pred", "score"):
        assert (language, pytest.approx(score, abs=1e-4)) == _reference_decode(
            model, text
        )


def test_ties_are_broken_alphabetically_and_flagged_ambiguous(spark):
    tied_model = LanguageModel(
        ["aa", "zz"],
        build_codewords(2),
        np.zeros((1, 1 << BUCKET_BITS)),
        np.ones((2, 1)),
    )
    predictions = identify_languages(documents(spark, [(1, "word")]), tied_model)
    assert rows(predictions, "lang_pred", "ambiguous") == [("aa", True)]


def test_handles_edge_case_and_mixed_language_texts(spark, model):
    rng = random.Random(2)
    mixed_text = _generate_text(rng, "l0", 5000) + " " + _generate_text(rng, "l9", 5000)
    long_text = (
        _generate_text(rng, "l0", 30_000)
        + " "
        + _generate_text(rng, "l5", 300_000).upper()
    )
    docs = documents(
        spark,
        [
            (None, None),
            (1, ""),
            (1, ""),
            (2, "12 + 3 😀"),
            (3, mixed_text),
            (4, long_text),
        ],
    )
    actual = rows(
        identify_languages(docs, model),
        "doc_id",
        "rejected",
        "ambiguous",
        "lang_pred",
        "score",
    )
    assert actual[:4] == [(doc_id, True, False, "und", 0) for doc_id in (None, 1, 1, 2)]
    assert actual[4][:3] == (3, True, True) and actual[4][4] < actual[5][4] <= 1
    assert actual[5][:4] == (4, False, False, "l5")
    assert rows(drop_unidentified(docs, model), "doc_id", "score") == [(4, "own")]


@pytest.mark.parametrize(
    ("examples", "language"), [([], "und"), ([(1, "only one", "xx")], "xx")]
)
def test_model_with_at_most_one_language_accepts_text_with_letters(
    spark, examples, language
):
    model = train_language_model(frame(spark, LABELLED_SCHEMA, examples))
    predictions = identify_languages(documents(spark, [(1, "word")]), model)
    assert rows(predictions, "lang_pred", "rejected") == [(language, False)]


def test_accuracy_on_held_out_documents(spark, data_dir):
    ground_truth = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    held_out = (
        document_languages(spark, str(data_dir / "sf0.01"))
        .join(ground_truth, "doc_id")
        .where("held_out")
    )
    [(count, accuracy)] = rows(held_out, "count(*)", "avg(int(lang = lang_pred))")
    assert 200 < count < 300 and accuracy >= 0.99
