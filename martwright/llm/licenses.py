"""Detect licence statements using a positional index of their rarest words, in pure Spark SQL.

The index lists every word of every template with its position and its IDF in the corpus. Files are first joined only
on each template's highest-IDF words, the anchors. Each anchor match implies a start position for the template; where
all of a template's anchors agree, the rest of it is verified at that offset. Anchors are taken from the mandatory key
phrases, so there are no false negatives. Files that contain no template's rarest word are pruned before matching.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    split,
    when,
)

from martwright.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES
from martwright.session import configure
from martwright.sources.scratch import materialize

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANCHORS_PER_TEMPLATE = 2

# Default limit on the total number of template words, because the index is broadcast.
MAX_POSTINGS = 500_000

type Templates = Iterable[tuple[str, str]]


@dataclass(frozen=True)
class LicenseIndex:
    """The materialized `postings` of all templates, and each template's `rarest` required word for prefiltering."""

    postings: DataFrame
    rarest: list[str]


def _words(text_col: str) -> Column:
    """Tokenise a text column into lower-case words for comparison with ASCII words.

    `lower` is many times faster than translating A-Z. The only other letter that it turns into ASCII is the Kelvin
    sign, which is therefore replaced first.
    """
    sanitised = replace(
        coalesce(text_col, lit("")),
        lit("\N{KELVIN SIGN}"),
        lit("\N{REPLACEMENT CHARACTER}"),
    )
    return regexp_extract_all(lower(sanitised), lit(WORD), 0)


def _build_postings(names: Templates, notices: Templates) -> Iterator[dict]:
    templates = [(*template, True) for template in names] + [
        (*template, False) for template in notices
    ]
    for template_id, (label, text, is_base) in enumerate(templates):
        segments = enumerate(re.split("[{}]", text.lower()))
        words = [
            (word, i % 2 == 1)
            for i, segment in segments
            for word in re.findall(WORD, segment)
        ]
        if not text.isascii() or not any(is_key for _, is_key in words):
            raise ValueError(
                f"A template must be in ASCII and have a key phrase in braces: {text}"
            )
        template = {"template": template_id, "label": label, "is_base": is_base}
        for offset, (word, is_key) in enumerate(words):
            yield template | {"offset": offset, "word": word, "is_key": is_key}


def index_licenses(
    docs: DataFrame,
    names: Templates = NAME_TEMPLATES,
    notices: Templates = NOTICE_TEMPLATES,
    max_postings: int = MAX_POSTINGS,
) -> LicenseIndex:
    """Index templates, given as (label, text), by the IDF of their words over all documents.

    The index finds the same matches in any other corpus; only its speed and the scores depend on this one. It is
    broadcast, at about 100 bytes per word, so more than `max_postings` template words in total raises ValueError.
    """
    postings_table = pa.Table.from_pylist(list(_build_postings(names, notices)))
    if not 0 < len(postings_table) <= max_postings:
        raise ValueError(f"The templates must have from 1 to {max_postings} words.")
    postings = configure(docs.sparkSession).createDataFrame(postings_table)
    vocabulary = split(lit(" ".join(postings_table["word"].unique().to_pylist())), " ")
    doc_words = docs.select(
        explode(array_intersect(_words("text"), vocabulary)).alias("word")
    )
    doc_frequencies = doc_words.groupBy("word").count()
    weighted = postings.join(broadcast(doc_frequencies), "word", "left").selectExpr(
        "* EXCEPT (count)", f"ln(1 + {docs.count() + 1} / (nvl(count, 0) + 1)) AS idf"
    )
    rank_expr = "row_number() OVER (PARTITION BY template ORDER BY is_key DESC, idf DESC, offset)"
    ranked = weighted.selectExpr("*", f"{rank_expr} AS rarity")
    index = materialize(
        ranked.selectExpr(
            "*", f"is_key AND rarity <= {ANCHORS_PER_TEMPLATE} AS is_anchor"
        ),
        "index",
    )
    return LicenseIndex(
        index,
        sorted(
            {word for (word,) in index.where("rarity = 1").select("word").collect()}
        ),
    )


def _match_templates(files: DataFrame, index: LicenseIndex) -> DataFrame:
    """Return each `file`, `template` and `start` where all key phrases match, scored by the fraction of IDF matched."""
    tokens = files.selectExpr("file", "posexplode(words) AS (place, word)")
    anchors = index.postings.where("is_anchor").selectExpr(
        "*", "count(*) OVER (PARTITION BY template) AS n_anchors"
    )
    anchor_matches = tokens.join(broadcast(anchors), "word").groupBy(
        "file", "template", "n_anchors", expr("place - offset AS start")
    )
    candidates = (
        anchor_matches.count()
        .where("count = n_anchors")
        .select("file", "template", "start")
    )
    expected = candidates.join(broadcast(index.postings), "template").withColumn(
        "place", expr("int(start + offset)")
    )
    actual = tokens.join(broadcast(index.postings), "word", "left_semi").withColumn(
        "found", lit(True)
    )
    aligned = expected.join(actual, ["file", "place", "word"], "left")
    scored = aligned.groupBy("file", "template", "label", "is_base", "start").agg(
        expr("bool_and(found IS NOT NULL OR NOT is_key) AS has_key_phrases"),
        expr("round(sum(idf) FILTER (WHERE found) / sum(idf), 6) AS score"),
    )
    return scored.where("has_key_phrases")


def scan_licenses(docs: DataFrame, index: LicenseIndex) -> DataFrame:
    """Return one row per document: `doc_id`, `n_words`, and the licences detected in its full text.

    `n_base` counts the matches of name templates, `first_word` and `last_word` are the zero-based word positions of the
    first and last of them (null if none), and `base_labels` are their labels. `labels` also includes notice matches;
    both are distinct, sorted and comma-separated. `score` is the highest matched fraction of a template's IDF, or 0
    without a match. Null text is treated as empty. Rows with null or duplicate ids are scanned independently.
    Empty input returns no rows.
    """
    configure(docs.sparkSession)
    rarest_words = split(lit(" ".join(index.rarest)), " ")
    files = docs.select("doc_id", _words("text").alias("words")).select(
        monotonically_increasing_id().alias("file"),
        "doc_id",
        size("words").cast("long").alias("n_words"),
        when(arrays_overlap("words", rarest_words), col("words")).alias("words"),
    )
    files = materialize(files, "scanned_files")
    match_summary = (
        _match_templates(files, index)
        .groupBy("file")
        .agg(
            expr("count_if(is_base) AS n_base"),
            expr("min(start) FILTER (WHERE is_base) AS first_word"),
            expr("max(start) FILTER (WHERE is_base) AS last_word"),
            expr(
                "array_join(sort_array(collect_set(label) FILTER (WHERE is_base)), ',') AS base_labels"
            ),
            expr("array_join(sort_array(collect_set(label)), ',') AS labels"),
            F.max("score").alias("score"),
        )
    )
    report = files.drop("words").join(match_summary, "file", "left").drop("file")
    return report.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
