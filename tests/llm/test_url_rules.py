"""Tests for indexed URL rule matching against a brute-force reference. All URLs are synthetic."""

import random
import re

from martwright.llm.queries import SITE_RULES
from martwright.llm.url_rules import index_rules, classify_urls, create_rule_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import frame, rows


def _make_pages_df(spark, urls):
    return with_conflicting_columns(
        frame(spark, "page_id long, url string", enumerate(urls))
    )


def _apply_url_rules(pages_df, rules_df, *columns):
    return [
        row[1:]
        for row in rows(
            classify_urls(pages_df, index_rules(rules_df, pages_df)),
            "page_id",
            *columns,
        )
    ]


def test_selects_longest_site_rule_and_parses_edge_case_urls(spark):
    expected = {
        "https://WWW.Example.ORG/en/12?x#y": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/EN/12": ("example.org", "/EN/12", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org?/es/": ("example.org", "", None, "allow"),
        "https://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://É.net/a.com/de/http://b.com/de/": (
            "É.net",
            "/a.com/de/http://b.com/de/",
            None,
            "allow",
        ),
        "x://a\n.com/de/"
        + "a/" * 50_000: ("a\n.com", "/de/" + "a/" * 50_000, "com/de/", "block"),
        "http://casino.example.com/fr/": (
            "casino.example.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        "http://example.net/?to=CASINO": ("example.net", "/", None, "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules_df = create_rule_table(spark, SITE_RULES, {"casino": "block"})
    assert (
        _apply_url_rules(
            _make_pages_df(spark, [*expected] * 2),
            rules_df,
            "host",
            "path",
            "rule",
            "verdict",
        )
        == [*expected.values()] * 2
    )


def _matches_pattern(pattern: str, url: str) -> bool:
    body = "".join(
        {"*": ".*", "^": "([^a-z0-9]|$)"}.get(char, re.escape(char)) for char in pattern
    )
    return bool(
        re.search(
            r"\b" * pattern[0].isalnum() + body + r"\b" * pattern[-1].isalnum(), url
        )
    )


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(0)
    urls = [
        "".join(rng.choices(["ad", "s", "bet", "x1", ".", "/", "-", "?"], k=8))
        for _ in range(300)
    ]
    patterns = {
        "".join(rng.choices(["ad", "s", "bet", ".", "/", "^", "*", "?"], k=4))
        for _ in range(120)
    }
    expected = [
        (
            max(
                (rule for rule in patterns if _matches_pattern(rule, url)),
                key=lambda rule: (len(rule), rule),
                default=None,
            ),
        )
        for url in urls
    ]
    assert len(set(expected)) > 20
    pages_df = _make_pages_df(spark, [f"http://{url}" for url in urls])
    assert (
        _apply_url_rules(
            pages_df,
            create_rule_table(spark, {}, dict.fromkeys(patterns, "block")),
            "pattern",
        )
        == expected
    )


def test_indexes_rules_by_rarest_complete_token(spark):
    pages_df = _make_pages_df(
        spark,
        [
            "http://a.shop.org/es/1",
            "http://shop.org/",
            "http://b.org/es/",
            "http://c.org/es/",
        ],
    )
    rules_df = create_rule_table(
        spark, {"shop.org/es/7": "block"}, {"*shop*": "block", "org^new^it*": "block"}
    )
    assert dict(rows(index_rules(rules_df, pages_df), "rule", "token")) == {
        "shop.org/es/7": "shop",
        "*shop*": "",
        "org^new^it*": "new",
    }


def test_ignores_invalid_rules_and_prefers_block_on_ties(spark):
    rule_rows = [
        ("site", "a.org", verdict) for verdict in ("allow", "block", "block", None)
    ]
    rule_rows += [("site", None, "block"), (None, "", None)]
    rules_df = frame(spark, "kind string, rule string, verdict string", rule_rows)
    assert _apply_url_rules(
        _make_pages_df(spark, ["http://a.org", "http://a.organic/"]),
        rules_df,
        "verdict",
    ) == [("block",), ("allow",)]
