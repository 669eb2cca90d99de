"""Tests for the query entry points and corpus pipeline on shared datasets, synthetic rows and empty tables."""

import random
import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from martwright.llm import queries, queries_sql
from martwright.session import run_concurrently
from martwright.sources.scratch import materialize
from tests.llm.corpus import random_words, with_conflicting_columns
from tests.support import assert_same_table, open_duckdb, frame, rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.page_verdicts, queries_sql.PAGE_VERDICTS_SQL),
        (queries.exact_copy_groups, queries_sql.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.document_licenses, queries_sql.NAMED_LICENSES_SQL),
        (queries.hard_negative_triples, queries_sql.HARD_NEGATIVE_TRIPLES_SQL),
    ],
    ids=["urls", "copies", "licenses", "negatives"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    expected = open_duckdb(data_dir / "sf0.01").sql(statement).to_arrow_table()
    assert_same_table(
        query(spark, str(data_dir / "sf0.01")).select(*expected.column_names).toArrow(),
        expected,
    )


def test_token_digests_match_tokenizers_library(spark, data_dir):
    dataset_dir = data_dir / "sf0.001"
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    texts = dict(
        open_duckdb(dataset_dir)
        .sql("SELECT doc_id, text FROM documents ORDER BY doc_id")
        .fetchall()
    )
    encoded = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    assert rows(queries.token_round_trips(spark, str(dataset_dir))) == [
        (
            doc_id,
            len(ids),
            *(
                sha256(text.encode()).hexdigest()
                for text in (",".join(map(str, ids)), texts[doc_id])
            ),
        )
        for doc_id, ids in encoded.items()
    ]
    offsets = accumulate((len(ids) + 1 for ids in encoded.values()), initial=0)
    assert rows(queries.stored_token_checksums(spark, str(dataset_dir))) == [
        (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        for (doc_id, ids), offset in zip(encoded.items(), offsets)
    ]


def test_each_stage_drops_only_its_target_rows_and_preserves_columns(spark, tmp_path):
    # Two synthetic languages with disjoint alphabets.
    rng = random.Random(0)
    alphabets = {"aa": "abcdefgh", "zz": "stuvwxyz"}
    clean = [
        (n, " ".join(random_words(rng, 80, alphabets[lang])), lang)
        for n, lang in enumerate([*alphabets] * 8)
    ]
    item = " ".join(random_words(rng, 20, alphabets["aa"]))
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), tmp_path / "benchmark.parquet"
    )
    bad_rows_by_stage = [
        [(20, None, "aa"), (21, "12 34", None), (None, "", None)],
        [(-1, clean[0][1].upper(), None), clean[1]],
        [(22, clean[2][1] + " abc", "aa")],
        [(23, f"{item} abc", "aa")],
    ]

    def make_docs_df(bad_rows):
        return with_conflicting_columns(
            frame(spark, "doc_id long, text string, lang string", sum(bad_rows, clean))
        )

    docs = make_docs_df(bad_rows_by_stage)
    for stage_number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1], start=1):
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        assert (docs.columns, rows(docs)) == (
            make_docs_df([]).columns,
            rows(make_docs_df(bad_rows_by_stage[stage_number:])),
        )
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert rows(tokens, "doc_id", "round_trips") == [
        (n, True) for n in range(len(clean))
    ]


def test_queries_return_no_rows_for_empty_tables(spark, data_dir, tmp_path):
    for name in (
        "documents",
        "pages",
        "labels",
        "benchmark",
        "conversations",
        "embeddings",
    ):
        schema = pq.read_schema(data_dir / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")

    all_queries = (
        *(
            queries.document_languages,
            queries.page_verdicts,
            queries.formatted_conversations,
            queries.benchmark_leaks,
        ),
        *(
            queries.token_round_trips,
            queries.stored_token_checksums,
            queries.document_toxicity,
        ),
        *(
            queries.near_copy_classes,
            queries.exact_copy_groups,
            queries.document_licenses,
            corpus_pipeline.run,
        ),
        *(
            queries.whitened_embeddings,
            queries.document_token_counts,
            queries.hard_negative_triples,
        ),
    )
    results = run_concurrently(
        spark,
        (
            lambda query=query: rows(query(spark, str(tmp_path)))
            for query in all_queries
        ),
    )
    assert results == [[]] * len(all_queries)
