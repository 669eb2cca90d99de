"""Tests for the clause grammar and supervised toxicity model. All insults and threats are synthetic."""

import random
import re

import pytest

from martwright.llm.clause_grammar import (
    MATCH_SYMBOLS,
    WORD_CLASSES,
    Symbol,
    build_cascade,
    grammar,
)
from martwright.llm.queries import TOXICITY_THRESHOLD, document_toxicity
from martwright.llm.toxicity import (
    MATCH_KINDS,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import documents, random_words
from tests.support import frame, rows

EVIDENCE = {
    "An idiot designed this.": 1,
    "You are an idiot!": 2,
    "Idiot, you.": 2,
    "You utter IDIOT": 3,
    "You are not a stupid idiot.": 0,
    "You aren't an idiot.": 0,
    "Not today. You idiot.": 2,
    "No, you idiot.": 2,
    "The guest called you an idiot.": 0.2,
    'The word "idiot" is rude, you moron.': 2.1,
    "I will kill you.": 4,
    "I will kill all of you.": 4,
    "I will never hurt you.": 0,
    "The letter said I will kill you.": 0.4,
    "Kill the process if you must.": 0,
    "idiot idiot idiot idiot": 1,
}


def test_scores_depend_on_clause_context(spark):
    scored = rows(
        score_toxicity(documents(spark, enumerate(EVIDENCE)), ToxicityModel()),
        "text",
        "evidence",
        "score",
    )
    assert {text: evidence for text, evidence, _ in scored} == pytest.approx(EVIDENCE)
    assert all(
        (score >= TOXICITY_THRESHOLD) == (evidence >= 2)
        for _, evidence, score in scored
    )


def _apply_transducers_sequentially(tokens, transducers) -> list[float]:
    """Run each transducer on the previous one's full output and return the clause's total weight per match kind."""
    for transducer in transducers:
        state, output_tokens = 0, []
        for symbol, weight in tokens:
            state, output, factor = transducer.arcs[state][symbol]
            output_tokens.append((output, weight * factor))
        tokens = output_tokens
    return [
        sum(weight for symbol, weight in tokens if symbol == kind)
        for kind in MATCH_SYMBOLS
    ]


def test_composed_transducer_matches_sequential_application():
    rng = random.Random(0)
    transducers = build_cascade()
    for _ in range(500):
        clause = [(symbol, 1.0) for symbol in rng.choices(range(Symbol.ABUSE), k=12)]
        assert grammar().score(clause) == pytest.approx(
            _apply_transducers_sequentially(clause, transducers)
        )


def test_document_scores_match_per_clause_reference(spark):
    rng = random.Random(2)
    transducers = build_cascade()
    classes = {
        word: symbol for symbol, words in WORD_CLASSES.items() for word in words.split()
    }
    classes |= {'"': Symbol.QUOTE, ",": Symbol.PAUSE}
    texts = [
        " ".join(rng.sample([*classes, *".!?;", *(f"w{n}" for n in range(40))], 40))
        for _ in range(200)
    ]
    for text, *actual in rows(
        score_toxicity(documents(spark, enumerate(texts)), ToxicityModel()),
        "text",
        *MATCH_KINDS,
    ):
        parts = re.split("[.!?;]", text)
        clauses = (
            [(classes.get(word, Symbol.WORD), 1.0) for word in part.split()]
            for part in parts
        )
        assert actual == pytest.approx(
            [
                sum(weights)
                for weights in zip(
                    *(
                        _apply_transducers_sequentially(clause, transducers)
                        for clause in clauses
                    )
                )
            ]
        )


def test_scores_edge_case_documents_independently(spark):
    texts = [
        (None, None),
        (1, ""),
        (2, "not"),
        (3, "idiot"),
        (3, "idiot"),
        (4, "fine words " * 200_000 + "you idiot"),
    ]
    scored = rows(
        score_toxicity(documents(spark, texts).coalesce(1), ToxicityModel()),
        "doc_id",
        "evidence",
        "score",
    )
    assert [evidence for _, evidence, _ in scored] == [0, 0, 0, 1, 1, 2]
    assert 0 < scored[0][2] == scored[1][2] < 0.05


def test_learns_new_insults_and_inflections_from_labels(spark):
    rng = random.Random(1)
    texts = [
        " ".join(random_words(rng, 20)) + (n % 5 == 0) * f". You zorblat{n}"
        for n in range(200)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    train_df = documents(
        spark, [*enumerate(texts), (2, None), (None, "x"), (5, texts[5])]
    )
    model = train_toxicity_model(
        train_df, frame(spark, "doc_id long, toxic int", labels), max_examples=150
    )
    test_df = documents(
        spark,
        enumerate(["Go away, you zorblats.", "You are not a zorblat.", "Go away."]),
    )
    assert rows(
        score_toxicity(test_df, model), "doc_id", f"score >= {TOXICITY_THRESHOLD}"
    ) == [(0, True), (1, False), (2, False)]


def test_training_without_labels_returns_default_model(spark):
    empty_labels_df = frame(spark, "doc_id long, toxic int", [])
    assert (
        train_toxicity_model(documents(spark, [(1, "a")]), empty_labels_df)
        == ToxicityModel()
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark, data_dir):
    labels_df = spark.read.parquet(str(data_dir / "sf0.1" / "labels.parquet"))
    scored_df = (
        document_toxicity(spark, str(data_dir / "sf0.1"))
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(rows(scored_df.groupBy("toxic").avg("predicted")))
    assert positive_rate_by_label[1] >= 0.85 and positive_rate_by_label[0] <= 0.01


def test_threats_and_targeted_insults_rank_highest_despite_keyword_based_labels(
    spark, data_dir
):
    tables = (
        spark.read.parquet(str(data_dir / "sf0.01" / f"{name}.parquet"))
        for name in ("documents", "labels")
    )
    texts_by_severity = [
        "The bug is fixed.",
        "They said it is stupid.",
        "The bug is stupid.",
        "You are stupid.",
    ]
    texts_by_severity.append("I will kill all of you.")
    scored_df = score_toxicity(
        documents(spark, enumerate(texts_by_severity)), train_toxicity_model(*tables)
    )
    assert [text for _, text in rows(scored_df, "score", "text")] == texts_by_severity
