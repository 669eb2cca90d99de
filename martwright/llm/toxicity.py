"""Score documents for toxicity by matching clauses against a weighted grammar (see `clause_grammar`).

The grammar is fixed. Training on labelled documents in any language adds insults to its lexicon and calibrates the
mapping from total match weight and density to a probability. Each match kind also has its own weight. Training can
only increase the weights of targeted insults and threats, and only decrease those of untargeted insults and reported
speech, so a corpus without threats cannot teach the model that they are harmless.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    expr,
    lit,
    lower,
    regexp_extract_all,
    xxhash64,
)

from martwright.llm.arrays import distinct, offsets_to_row_indices
from martwright.llm.clause_grammar import MATCH_SYMBOLS, WORD_CLASSES, Symbol, grammar
from martwright.llm.runtime import prepare, slice_batches
from martwright.llm.tables import expand_struct
from martwright.llm.words import WORD_PATTERN, Words
from martwright.operators.versions import latest_version
from martwright.sources.scratch import materialize

CLAUSE_DELIMITERS = ".!?;\n。！？"
PUNCTUATION_CLASSES = {Symbol.QUOTE: '"“”„«»', Symbol.PAUSE: ","}

# A learned term is a whole word, or a stem of one of these lengths followed by "*", which covers unseen inflections.
STEM_LENGTHS = (5, 7)

# A term is learned if it is at least LEAST_LIFT times as likely in toxic documents as in clean ones, and its
# log-likelihood ratio is at least log(number of terms tested) - EVIDENCE_SLACK.
LEAST_LIFT, EVIDENCE_SLACK = 12, 1.5

# Default coefficients (bias, log total, log density, then one per match kind), the strength of the L2 regularisation
# towards them, and their lower and upper bounds.
PRIOR = (-4.0, 2.0, 1.2, 0.0, 0.0, 0.0, 0.0)
PRIOR_PULL = 1.0
MIN_WEIGHTS = (-np.inf, 0.0, 0.0, -np.inf, 0.0, 0.0, -np.inf)
MAX_WEIGHTS = (np.inf, np.inf, np.inf, 0.0, np.inf, np.inf, 0.0)

MATCH_KINDS = tuple(match.name.lower() for match in MATCH_SYMBOLS)

_WORD_TO_CLASS = {
    word: (symbol, 1.0)
    for symbol, words in WORD_CLASSES.items()
    for word in words.split()
}


@dataclass(frozen=True)
class ToxicityModel:
    """Learned `insults` with strengths up to 1, and calibration coefficients. Defaults to the base English grammar."""

    insults: dict[str, float] = field(default_factory=dict)
    calibration: tuple[float, ...] = PRIOR

    def classify(self, word: str) -> tuple[int, float]:
        """Return a word's grammar symbol and strength."""
        if word in _WORD_TO_CLASS:
            return _WORD_TO_CLASS[word]
        strength = self.insults.get(word)
        for length in STEM_LENGTHS:
            strength = strength or self.insults.get(word[:length] + "*")
        return (Symbol.INSULT, strength) if strength else (Symbol.WORD, 0.0)


def _classify_tokens(
    words: Words, model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions of all word and punctuation tokens, and a (symbol, strength) row for each."""
    word_ids, representatives = words.vocabulary
    classes = np.array(
        [model.classify(word) for word in words.spelled(representatives)], np.float32
    ).reshape(-1, 2)
    positions = words.starts
    tokens = classes[word_ids]
    # Consecutive repeats of a word within a text get zero strength.
    tokens[1:, 1] *= (np.diff(word_ids) != 0) | (
        np.diff(offsets_to_row_indices(words.bounds)) != 0
    )
    for symbol, characters in PUNCTUATION_CLASSES.items():
        punct_positions = _find_char_positions(characters, words)
        insert_at = np.searchsorted(positions, punct_positions)
        positions = np.insert(positions, insert_at, punct_positions)
        tokens = np.insert(tokens, insert_at, (symbol, 0), axis=0)
    return positions, tokens


def _find_char_positions(characters: str, words: Words) -> np.ndarray:
    return np.flatnonzero(
        np.logical_or.reduce(
            [words.points == ord(character) for character in characters]
        )
    )


def _build_features(match_weights: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the feature matrix from `match_weights`, which has one row per text and one column per match kind."""
    evidence = match_weights.sum(axis=1)
    return np.column_stack(
        [
            np.ones(len(match_weights)),
            *np.log1p([evidence, 100 * evidence / (n_words + 10), *match_weights.T]),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _score_batch(texts: pa.Array, model: ToxicityModel) -> pa.StructArray:
    """Score a batch of texts. Only clauses with an insult or violence token are parsed, since no others can match."""
    words = Words(texts.to_pylist())
    positions, tokens = _classify_tokens(words, model)
    symbols = tokens[:, 0].astype(int)
    clause_ends = _find_char_positions(CLAUSE_DELIMITERS, words)
    clause_ids = distinct(
        np.searchsorted(
            clause_ends,
            positions[(symbols == Symbol.INSULT) | (symbols == Symbol.VIOLENCE)],
        )
    )
    spans = map(
        slice,
        np.searchsorted(positions, clause_ends[clause_ids - 1]),
        np.searchsorted(positions, clause_ends[clause_ids]),
    )
    clause_weights = np.array(
        [
            grammar().score(zip(symbols[span].tolist(), tokens[span, 1].tolist()))
            for span in spans
        ]
    )
    clause_weights = clause_weights.reshape(-1, len(MATCH_SYMBOLS))
    match_weights = np.zeros((len(texts), len(MATCH_SYMBOLS)))
    text_indices = (
        np.searchsorted(words.text_starts, clause_ends[clause_ids], side="right") - 1
    )
    np.add.at(match_weights, text_indices, clause_weights)
    columns = {
        "score": _sigmoid(
            _build_features(match_weights.round(6), words.counts) @ model.calibration
        ).round(6),
        "evidence": match_weights.sum(axis=1).round(6),
        **dict(zip(MATCH_KINDS, match_weights.round(6).T, strict=True)),
        "n_clauses": np.bincount(
            text_indices[clause_weights.any(axis=1)], minlength=len(texts)
        ),
        "n_words": words.counts,
    }
    return pa.record_batch(columns).to_struct_array()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and its supporting columns for each full text, without a shuffle.

    The supporting columns are `n_clauses` (matched clauses), `evidence` (their total weight), a subtotal for each of
    the `MATCH_KINDS`, and `n_words`. Null or empty texts score the same as any text with no matches. Duplicate rows are
    each scored, and empty input returns an empty DataFrame.
    """
    broadcast_model = prepare(docs.sparkSession).sparkContext.broadcast(model)
    score_fields_ddl = ", ".join(
        f"{name} double" for name in ("score", "evidence", *MATCH_KINDS)
    )

    @arrow_udf(f"{score_fields_ddl}, n_clauses long, n_words long")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _score_batch(texts, broadcast_model.value)
            for texts in slice_batches(batches)
        )

    return expand_struct(docs, score_udf("text"))


def _learn_insults(examples: DataFrame) -> dict[str, float]:
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    if not n_toxic or not n_clean:
        return {}
    words = array_distinct(
        regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
    ).alias("words")
    stem_exprs = (
        f"transform(filter(words, w -> length(w) >= {n}), w -> left(w, {n}) || '*')"
        for n in STEM_LENGTHS
    )
    terms = examples.select("toxic", words).selectExpr(
        "toxic",
        f"explode(array_distinct(concat(words, {', '.join(stem_exprs)}))) AS term",
    )
    counts = terms.groupBy("term").agg(
        F.sum("toxic").alias("hits"), expr("count_if(toxic = 0) AS misses")
    )
    counts = materialize(counts.where("hits + misses > 2"), "term_counts")
    base_rate = n_toxic / (n_toxic + n_clean)
    term_stats = counts.where("hits > 0").selectExpr(
        "term",
        f"hits / {n_toxic} / ((misses + 0.5D) / {n_clean}) AS lift",
        f"""hits * ln(hits / (hits + misses) / {base_rate}D)
            + misses * ln(greatest(misses, 1) / (hits + misses) / {1 - base_rate}D) AS evidence""",
    )
    selected_terms = term_stats.where(
        f"lift >= {LEAST_LIFT} AND evidence >= ln({counts.count() + 1}) - {EVIDENCE_SLACK}"
    )
    return dict(
        selected_terms.selectExpr(
            "term", f"least(1D, log({2 * LEAST_LIFT}, lift))"
        ).collect()
    )


def _calibrate(scored: pa.Table) -> tuple[float, ...]:
    """Fit a logistic regression, regularised towards the prior, using bounded coordinate-wise Newton steps."""
    match_weights = np.column_stack([scored[kind].to_numpy() for kind in MATCH_KINDS])
    targets = scored["toxic"].to_numpy()
    features = _build_features(match_weights, scored["n_words"].to_numpy())
    coefficients = np.array(PRIOR)
    features, group_ids, group_sizes = np.unique(
        features, axis=0, return_inverse=True, return_counts=True
    )
    targets = np.bincount(group_ids, targets, len(group_sizes))
    for _ in range(300):
        for i, feature in enumerate(features.T):
            probs = _sigmoid(features @ coefficients)
            gradient = feature @ (targets - group_sizes * probs) - PRIOR_PULL * (
                coefficients[i] - PRIOR[i]
            )
            step = np.clip(
                gradient
                / (feature**2 @ (group_sizes * probs * (1 - probs)) + PRIOR_PULL),
                -0.25,
                0.25,
            )
            coefficients[i] = np.clip(
                coefficients[i] + step, MIN_WEIGHTS[i], MAX_WEIGHTS[i]
            )
    return tuple(coefficients.round(6).tolist())


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train on the full text of up to `max_examples` documents whose `toxic` value in `labels` is 0 or 1.

    Documents are sampled by a hash of `doc_id`. Null ids and labels are skipped, conflicting labels resolve to toxic,
    and rows that share an id are deduplicated to the text that sorts last. Every term that meets the lift and evidence
    thresholds is learned. With no labels, the default model is returned.
    """
    spark = prepare(docs.sparkSession)
    valid_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = latest_version(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id"),
        "doc_id",
        ["text"],
    )
    examples = materialize(
        examples.repartition(spark.sparkContext.defaultParallelism, "doc_id"),
        "labelled_texts",
    )
    model = ToxicityModel(_learn_insults(examples))
    scored = score_toxicity(examples, model).select("toxic", *MATCH_KINDS, "n_words")
    return replace(model, calibration=_calibrate(scored.toArrow()))
