"""Tests for detecting verbatim and edited benchmark items in synthetic text, and for local alignment."""

import random

import numpy as np

from martwright.llm import contamination
from martwright.llm.alignment import GAP, MATCH, MISMATCH, local_align
from martwright.llm.benchmark_items import ContaminationConfig
from martwright.llm.contamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    documents,
    random_words,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import frame, rows


def _make_benchmark_df(spark, items):
    return with_conflicting_columns(frame(spark, "item_id long, text string", items))


def _best_alignment_score(item, passage) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, column in np.ndindex(len(item), len(passage)):
        diagonal = scores[row, column] + (
            MATCH if item[row] == passage[column] else MISMATCH
        )
        scores[row + 1, column + 1] = max(
            0, diagonal, scores[row, column + 1] + GAP, scores[row + 1, column] + GAP
        )
    return scores.max()


def test_alignment_score_and_span_match_full_dp_matrix():
    rng = np.random.default_rng(0)
    for _ in range(200):
        item, passage = (rng.integers(5, size=rng.integers(size)) for size in (12, 30))
        score, start, end = local_align(item, passage)
        assert (
            score
            == _best_alignment_score(item, passage)
            == _best_alignment_score(item, passage[start:end])
        )


def test_detects_verbatim_edited_and_partial_copies_but_not_incidental_overlap(spark):
    rng = random.Random(1)
    item, long_item, short_item = (random_words(rng, count) for count in (30, 400, 4))
    prefix = " ".join(random_words(rng, 200)) + " é😀. "
    suffix = ". " + " ".join(random_words(rng, 200))
    cases = [
        (item, 0),
        ([f"{word.upper()}!!" for word in item], 0),
        (replace_random_words(rng, item, 7), 0),
        (item[:8] + ["as", "it", "were"] + item[8:15] + item[19:], 0),
        (item[15:] + item[:15], 0),
        (long_item[100:120], 1),
        (short_item, 2),
        (item + short_item, 0),
        (item[:6], None),
        (short_item[:3], None),
        (rng.sample(item, len(item)), None),
    ]
    docs = documents(
        spark,
        [(n, prefix + " ".join(words) + suffix) for n, (words, _) in enumerate(cases)],
    )
    benchmark = _make_benchmark_df(
        spark, enumerate(map(" ".join, (item, long_item, short_item)))
    )
    actual = rows(
        find_contamination(docs, benchmark, ContaminationConfig(excerpt_words=13))
    )
    assert [(row[1], row[3]) for row in actual] == [
        (item_id is not None, item_id) for _, item_id in cases
    ]
    assert actual[0][4:] == (1, len(prefix), len(prefix + " ".join(item)))
    assert 0.6 < actual[2][4] < 0.8 and actual[7][2] == 2


def _edit_every_nth_word(step: int, replace):
    """Return a function that replaces every `step`-th word with the list of words from `replace(word)`."""
    return lambda words: [
        new
        for i, word in enumerate(words)
        for new in (replace(word) if i % step == 1 else [word])
    ]


def test_detection_matches_brute_force_alignment_for_all_edit_types(spark):
    rng = random.Random(3)
    vocabulary = random_words(rng, 300)

    def sample_words(count: int) -> list[str]:
        return rng.choices(vocabulary, [1 / rank for rank in range(1, 301)], k=count)

    edits = [
        *(_edit_every_nth_word(step, lambda word: sample_words(1)) for step in (3, 4)),
        *(_edit_every_nth_word(step, lambda word: []) for step in (3, 5)),
        *(
            _edit_every_nth_word(step, lambda word: [word, *sample_words(2)])
            for step in (2, 3)
        ),
        *(
            lambda words, rate=rate: replace_random_words(
                rng, words, int(rate * len(words))
            )
            for rate in (0.1, 0.2, 0.33)
        ),
        lambda words: [new for word in words for new in (word, *sample_words(1))],
        lambda words: words[len(words) // 2 :],
    ]
    items = [sample_words(rng.randint(12, 50)) for _ in range(16)]
    texts = [
        sample_words(rng.randrange(90)) + edit(item) + sample_words(20)
        for edit in edits
        for item in items
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        scores = [
            local_align(np.array(item), np.array(text))[0] / (MATCH * len(item))
            for item in items
        ]
        if match_scores := [score for score in scores if score >= 0.5]:
            expected.append((doc_id, len(match_scores), max(match_scores)))
    assert {doc_id // len(items) for doc_id, *_ in expected} == set(range(len(edits)))
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = _make_benchmark_df(spark, enumerate(map(" ".join, items)))
    assert (
        rows(
            find_contamination(docs, benchmark).where("contaminated"),
            "doc_id",
            "n_items",
            "score",
        )
        == expected
    )


def test_ignores_boilerplate_and_detects_short_unspaced_and_long_items(
    spark, monkeypatch
):
    rng = random.Random(4)
    instruction = " ".join(random_words(rng, 30))
    long_item = " ".join(random_words(rng, 50_000))
    questions = [" ".join(random_words(rng, 12)) for _ in range(20)] + ["seven"]
    chinese = "长江是亚洲最长的河流也是世界第三长河"
    items = [
        *(f"{instruction} {question}" for question in questions),
        "quorble flimflam",
        chinese,
        long_item,
    ]
    cases = {
        f"{instruction} and then nothing": None,
        f"Only this: {questions[3]}": 3,
        items[4]: 4,
        "seven": None,
        items[20]: 20,
        "A quorble, flimflam!": 21,
        "quorble and flimflam": None,
        f"据说{chinese}呢": 22,
        chinese.replace("最长", "最大"): 22,
        "长江大桥": None,
        f"See {long_item}": 23,
    }
    passages, original = [], contamination._passages
    monkeypatch.setattr(
        contamination,
        "_passages",
        lambda *args: passages.append(original(*args)) or passages[0],
    )
    result = find_contamination(
        documents(spark, enumerate(cases)), _make_benchmark_df(spark, enumerate(items))
    )
    assert rows(result, "doc_id", "item_id") == list(enumerate(cases.values()))
    assert rows(result, "max(n_items)") == [(1,)]
    assert passages[0].where("key.doc_id = 0").isEmpty()


def test_handles_edge_case_rows_and_skewed_item(spark):
    rng = random.Random(2)
    item = " ".join(random_words(rng, 15))
    texts = [
        (n, " ".join(random_words(rng, 9)) + " " + item * (n % 3 == 0))
        for n in range(3, 90)
    ]
    texts += [
        (None, item),
        (None, None),
        (1, ""),
        (1, item),
        (1, item),
        (2, "pad " * 400_000 + item),
    ]
    docs = documents(spark, texts)
    benchmark = _make_benchmark_df(
        spark, [(7, item), (5, item), (None, None), (1, ""), (3, "?!"), (9, "pad")]
    )
    expected = sorted(
        ((doc_id, 5) for doc_id, text in texts if item in (text or "")),
        key=lambda row: row[0] or 0,
    )
    assert (
        rows(
            find_contamination(docs, benchmark).where("contaminated"),
            "doc_id",
            "item_id",
        )
        == expected
    )
    assert rows(drop_contaminated(docs, benchmark)) == rows(
        docs.where(f"NOT contains(nvl(text, ''), '{item}')")
    )


def test_empty_benchmark_flags_no_documents(spark):
    result = find_contamination(
        documents(spark, [(1, "one two three")]), _make_benchmark_df(spark, [])
    )
    assert rows(result) == [(1, False, 0, None, 0, None, None)]
