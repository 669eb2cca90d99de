"""Language identification by error-correcting output codes.

Each language gets a codeword. For every bit, a linear classifier over hashed character n-grams learns to separate the
languages that have it set from the rest. A text is assigned the codeword nearest to its margins, so some classifiers
may be wrong without changing the prediction. Distance is loss-weighted (Escalera, Pujol and Radeva, 2010): for each
language, a bit is weighted by its classifier's accuracy on that language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    get,
    lit,
    pmod,
    xxhash64,
)

from martwright.llm.arrays import (
    GOLDEN,
    to_list_array,
    lengths_to_offsets,
    mix64,
    ranges,
    row_sums,
)
from martwright.llm.runtime import prepare, slice_batches
from martwright.llm.tables import expand_struct
from martwright.llm.words import LETTERS_PATTERN, Words

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3, 4)
MIN_MARGIN = 0.05

# These two limit the size of the broadcast model: one megabyte per codeword bit, and at most 64 bits by default.
BUCKET_BITS = 18
MAX_LANGUAGES = 256

PREDICTION_SCHEMA = (
    "lang_pred string, score double, margin double, ambiguous boolean, rejected boolean"
)


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for up to 6, otherwise the best of 200 random codes."""
    if n_languages <= 6:
        splits = np.arange(max(1, (1 << max(n_languages - 1, 0)) - 1))
        return np.where(
            (2 * splits + 1) >> np.arange(n_languages)[:, None] & 1, 1.0, -1.0
        )
    rng = np.random.default_rng(0)
    n_bits = 8 * (n_languages - 1).bit_length()
    candidates = (rng.choice([-1.0, 1.0], (n_languages, n_bits)) for _ in range(200))
    return min(candidates, key=lambda code: np.triu(code @ code.T, 1).max())


def _ngram_buckets(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the hash buckets of every distinct word's n-grams and the per-word offsets.

    N-grams include the word boundaries.
    """
    _, word_indices = words.vocabulary
    starts = words.starts[word_indices] - 1
    lengths = words.ends[word_indices] - words.starts[word_indices] + 2
    for size in NGRAM_SIZES:
        counts = np.maximum(lengths - size + 1, 0)
        ngram_starts = ranges(starts, counts)
        hashes = np.full(len(ngram_starts), size, np.uint64)
        for shift in range(size):
            hashes = hashes * GOLDEN + words.folded[ngram_starts + shift]
        yield (mix64(hashes) >> (64 - BUCKET_BITS)).view(np.int64), lengths_to_offsets(
            counts
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `code` and `trust` have shape (languages, bits); `weights` has shape (bits, buckets)."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, words: Words) -> np.ndarray:
        """Return the mean n-gram weight for each text and bit. Its sign is the predicted bit."""
        word_ids, _ = words.vocabulary
        ngrams = list(_ngram_buckets(words))
        totals = [
            sum(row_sums(bit_weights[buckets], offsets) for buckets, offsets in ngrams)
            for bit_weights in self.weights
        ]
        counts = row_sums(
            sum(np.diff(offsets) for _, offsets in ngrams)[word_ids], words.bounds
        )
        sums = np.stack(
            [
                row_sums(word_totals.take(word_ids), words.bounds)
                for word_totals in totals
            ],
            axis=1,
        )
        return sums / np.maximum(counts, 1)[:, None]

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the reliability-weighted hinge loss of each text's margins against each language's codeword."""
        losses = [
            np.maximum(1 - margins * codeword, 0) @ reliability
            for codeword, reliability in zip(self.code, self.trust, strict=True)
        ]
        return np.reshape(losses, (len(self.languages), len(margins))).T


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in slice_batches(batches):
        labels = batch["label"].to_numpy()
        for label in np.unique(labels):
            words = Words(
                batch["text"].filter(labels == label).to_pylist(), LETTERS_PATTERN
            )
            word_counts = np.bincount(words.vocabulary[0])
            for buckets, offsets in _ngram_buckets(words):
                bucket_counts = np.bincount(
                    buckets, np.repeat(word_counts, np.diff(offsets)), 1 << BUCKET_BITS
                )
                totals[label] = totals.get(label, 0.0) + bucket_counts
    for label, counts in totals.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "label": np.full(len(buckets), label),
                "bucket": buckets,
                "n": counts[buckets],
            }
        )


def _fit_bit_classifiers(examples: DataFrame, codewords: np.ndarray) -> np.ndarray:
    """Fit linear combinations of log-likelihood ratios so that each language's mean margins match its codeword."""
    partial_counts = examples.mapInArrow(
        _count_ngrams, "label long, bucket long, n double"
    )
    counts = (
        partial_counts.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    frequencies = np.zeros((len(codewords), 1 << BUCKET_BITS), np.float32)
    frequencies[counts["label"].to_numpy(), counts["bucket"].to_numpy()] = counts[
        "n"
    ].to_numpy()
    frequencies /= np.maximum(frequencies.sum(axis=1, keepdims=True), 1)
    background = 0.02 * frequencies.sum(axis=0) / max(len(codewords), 1) + 1e-7
    log_ratios = np.log1p(frequencies / background)
    return (
        np.linalg.lstsq(frequencies @ log_ratios.T, codewords, rcond=1e-5)[0].T.astype(
            np.float32
        )
        @ log_ratios
    )


def _estimate_bit_reliability(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    """Estimate each bit's accuracy per language, normalised to sum to one for each language."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def count_correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        correct = np.zeros(broadcast_model.value.code.shape)
        for batch in slice_batches(batches):
            labels = batch["label"].to_numpy()
            margins = broadcast_model.value.margins(
                Words(batch["text"].to_pylist(), LETTERS_PATTERN)
            )
            np.add.at(correct, labels, margins * broadcast_model.value.code[labels] > 0)
        yield pa.record_batch(
            {"cells": to_list_array(correct.ravel(), np.array([0, correct.size]))}
        )

    cells = examples.mapInArrow(count_correct, "cells array<double>").selectExpr(
        "posexplode(cells) AS (cell, n)"
    )
    correct = np.ones(model.code.shape)
    for cell, n in cells.groupBy("cell").sum("n").collect():
        correct.flat[cell] += n
    return correct / correct.sum(axis=1, keepdims=True)


def train_language_model(
    docs: DataFrame, rows_per_language: int = 20_000, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Train on the full text of documents that have a non-null `lang` and contain at least one letter.

    A language with more than `rows_per_language` such rows is downsampled to about that many by row hash.
    Only counts are collected to the driver. With no such rows the model has no languages. Fitting takes a few megabytes
    per language, so more than `max_languages` is treated as a likely labelling error and raises ValueError.
    """
    prepare(docs.sparkSession)
    labelled = docs.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    row_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(row_counts) > max_languages:
        raise ValueError(
            f"The column lang has more than {max_languages} values. Raise max_languages to learn them."
        )
    label = array_position(lit(list(row_counts)).cast("array<string>"), col("lang")) - 1
    sample_key = pmod(
        xxhash64("doc_id", "text"),
        get(lit(list(row_counts.values())).cast("array<long>"), label),
    )
    examples = labelled.where(sample_key < rows_per_language).select(
        label.alias("label"), "text"
    )
    codewords = build_codewords(len(row_counts))
    model = LanguageModel(
        list(row_counts),
        codewords,
        _fit_bit_classifiers(examples, codewords),
        np.ones(codewords.shape),
    )
    return replace(model, trust=_estimate_bit_reliability(examples, model))


def _predict_batch(
    model: LanguageModel, texts: pa.Array, min_margin: float
) -> pa.StructArray:
    words = Words(texts.to_pylist(), LETTERS_PATTERN)
    # Pad with two "no language" sentinel distances, so that there is always a nearest and a second nearest.
    distances = np.pad(
        model.distances(model.margins(words)), ((0, 0), (0, 2)), constant_values=1e9
    )
    nearest, second_nearest = np.sort(distances, axis=1)[:, :2].T
    has_prediction = (words.counts > 0) & bool(model.languages)
    margin = np.where(has_prediction, np.minimum(second_nearest - nearest, 1), 0)
    ambiguous = has_prediction & (margin < min_margin)
    columns = {
        "lang_pred": pa.array([UNDETERMINED, *model.languages]).take(
            has_prediction * (distances.argmin(axis=1) + 1)
        ),
        "score": np.where(has_prediction, np.clip(1 - nearest, 0, 1), 0).round(6),
        "margin": margin.round(6),
        "ambiguous": ambiguous,
        "rejected": ambiguous | (words.counts == 0),
    }
    return pa.record_batch(columns).to_struct_array()


def _prediction_column(
    docs: DataFrame, model: LanguageModel, min_margin: float
) -> Column:
    broadcast_model = prepare(docs.sparkSession).sparkContext.broadcast(model)

    @arrow_udf(PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _predict_batch(broadcast_model.value, texts, min_margin)
            for texts in slice_batches(batches)
        )

    return predict("text")


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add language prediction columns based on each document's full text, without a shuffle.

    `lang_pred` is the nearest codeword's language, with ties broken by name. `score` is one minus its distance and
    `margin` is the gap to the second nearest, both from 0 to 1. A margin below `min_margin`, as in an evenly mixed
    text, is `ambiguous`. A null text or one with no letters is `und` with a score of 0. Both cases are `rejected`.
    A model with no languages predicts `und` for every text and marks none ambiguous. Empty input returns no rows.
    """
    return expand_struct(docs, _prediction_column(docs, model, min_margin))


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Filter out the documents that `identify_languages` rejects, preserving the input schema."""
    return docs.where(~_prediction_column(docs, model, min_margin)["rejected"])
