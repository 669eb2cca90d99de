"""Tests for license scanning on synthetic files."""

import random
import re

import pytest

from martwright.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES
from martwright.llm.licenses import index_licenses, scan_licenses
from tests.llm.corpus import documents
from tests.support import rows


@pytest.fixture(scope="module")
def index(spark):
    texts = "the public license of a general", "a public license", "license"
    return index_licenses(documents(spark, enumerate(texts)))


def test_uses_rarest_keywords_as_anchors(index):
    assert rows(
        index.postings.where("is_base AND label = 'gpl' AND is_anchor"), "word"
    ) == [("general",), ("public",)]


def test_counts_license_names_only_as_contiguous_phrases(spark, index):
    cases = {
        "MIT-License, apache\nLICENSE; a general_public license. mit license": (
            10,
            4,
            0,
            8,
            "apache,gpl,mit",
        ),
        "general license public, license mit": (5, 0, None, None, ""),
        "émit license, mit\xa0license, mit licenses, MİT license": (
            7,
            0,
            None,
            None,
            "",
        ),
        "mit license " * 50_000: (100_000, 50_000, 0, 99_998, "mit"),
        "": (0, 0, None, None, ""),
        None: (0, 0, None, None, ""),
    }
    actual = rows(
        scan_licenses(
            documents(spark, [(None, "mit license")] * 2 + [*enumerate(cases)]), index
        )
    )
    assert actual[:2] == [(None, 2, 1, 0, 0, "mit", "mit", 1)] * 2
    assert [row[1:6] for row in actual[2:]] == [*cases.values()]


def test_detects_every_notice_embedded_in_a_file(spark, index):
    docs = documents(
        spark,
        [
            (n, f"/* Some code. {notice} */ More.")
            for n, (_, notice) in enumerate(NOTICE_TEMPLATES)
        ],
    )
    actual = rows(scan_licenses(docs, index), "doc_id", "labels", "score")
    assert all(
        NOTICE_TEMPLATES[n][0] in labels.split(",") and score == 1
        for n, labels, score in actual
    )


def test_key_phrases_are_required_and_other_edits_only_lower_score(spark, index):
    texts = [
        "Permission is hereby granted, free of charge, to every robot obtaining a copy",
        "Permission is hereby denied, free of charge, to any person obtaining a copy of this software",
        "Obtaining a copy: permission is hereby granted, free of charge",
    ]
    result = scan_licenses(documents(spark, enumerate(texts)), index)
    edited, denied, reordered = rows(result, "doc_id", "labels", "score")
    assert edited[1] == "mit" and 0.5 < edited[2] < 1
    assert denied[1:] == reordered[1:] == ("", 0)


def test_labels_match_brute_force_regex_search(spark, index):
    rng, patterns, texts = random.Random(0), [], []
    for label, template in (*NAME_TEMPLATES, *NOTICE_TEMPLATES):
        segments = [
            re.findall("[a-z0-9]+", segment)
            for segment in re.split("[{}]", template.lower())
        ]
        pattern_parts = [
            word if n % 2 else r"\S+"
            for n, words in enumerate(segments[:-1])
            if n
            for word in words
        ]
        patterns.append((label, f" {' '.join(pattern_parts)} "))
        for _ in range(4):
            edits = (
                rng.choices([[word], [], ["odd"], [word, word]], [20, 1, 1, 1])
                for word in sum(segments, [])
            )
            texts.append(" ".join(word for (edit,) in edits for word in edit))
    texts += [" ".join(rng.sample(texts, 3)) for _ in range(40)]
    expected = [
        sorted(
            {label for label, pattern in patterns if re.search(pattern, f" {text} ")}
        )
        for text in texts
    ]
    actual = rows(
        scan_licenses(documents(spark, enumerate(texts)), index), "doc_id", "labels"
    )
    assert actual == list(enumerate(map(",".join, expected)))


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        index_licenses(documents(spark, []), notices=[("vague", "do as you like")])
