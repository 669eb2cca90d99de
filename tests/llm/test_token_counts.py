"""Tests for token counts against each tokenizer's library. All test texts, including garbled ones, are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from martwright.llm import queries
from martwright.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import documents, random_words
from tests.support import open_duckdb, rows

FRAGMENTS = [
    *" \n\t\r\0.,'\"()▁é中😀 ́\U0010ffff",
    "  ",
    "the",
    "ing",
    "'s",
    "2024",
    "<s>",
    "<0x0A>",
    "<|endoftext|>",
]


def load_reference_counter(path: str):
    if path.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))
    model = SentencePieceProcessor(model_file=path)
    return lambda text: len(model.encode(text or ""))


@pytest.fixture(scope="module", params=[queries.COUNTING_TOKENIZER, queries.TOKENIZER])
def tokenizer(request):
    path = queries.tokenizer_file(name=request.param)
    return TokenCounter.from_file(path), load_reference_counter(path)


def count_text_tokens(counter, texts):
    return next(counter.count([pa.array(texts, pa.string())])).tolist()


@settings(max_examples=10, deadline=None)
@given(texts=st.lists(st.text(), min_size=20), seed=st.integers())
def test_counts_match_library_for_arbitrary_text(tokenizer, texts, seed):
    (counter, reference), rng = tokenizer, random.Random(seed)
    fragments = FRAGMENTS * 20 + rng.sample(counter.whole_tokens.to_pylist(), 1000)
    texts = texts + [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(500)
    ]
    assert count_text_tokens(counter, texts) == list(map(reference, texts))


def test_merge_skips_whole_tokens_and_deduplicates_pre_tokens(tokenizer, monkeypatch):
    (counter, reference), merged = tokenizer, []
    merge = counter.kind.merge
    monkeypatch.setattr(
        counter.kind,
        "merge",
        lambda self, batch: merge(self, merged.extend(batch) or batch),
    )
    text = "The cat, the dog and the zorblax met the zorblax."
    assert count_text_tokens(counter, [text]) == [reference(text)]
    assert [pre_token[1:] for pre_token in merged] == ["zorblax"]


def test_whole_tokens_exclude_unreachable_vocabulary_entries(tmp_path):
    # In "abc", the ("b", "c") merge applies first, which prevents the ("ab", "c") merge from producing "abc".
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer, tokenizer.decoder = (
        pre_tokenizers.ByteLevel(add_prefix_space=False),
        decoders.ByteLevel(),
    )
    tokenizer.enable_truncation(1)
    tokenizer.save(str(tmp_path / "tiny.json"))
    counter = TokenCounter.from_file(str(tmp_path / "tiny.json"))
    assert counter.whole_tokens.to_pylist() == ["a", "ab", "b", "bc", "c"]
    assert count_text_tokens(counter, ["abc", "ab"]) == [2, 1]


def test_edge_case_rows_are_counted_and_preserved(spark, tokenizer):
    counter, reference = tokenizer
    long = " ".join(random_words(random.Random(0), 1000) * 400)
    texts = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, long),
        (5, "a" * 50_000),
        (6, "twice"),
        (6, "twice"),
        (None, "no id"),
    ]
    docs = documents(spark, texts).selectExpr("*", "'own' AS n_tokens")
    result = count_tokens(docs, counter)
    assert result.columns == docs.columns
    assert rows(result, "nvl(doc_id, 7)", "n_tokens") == [
        (doc_id or 7, reference(text)) for doc_id, text in texts
    ]
    assert rows(count_tokens(documents(spark, texts[:2]), counter), "n_tokens") == [
        (0,),
        (0,),
    ]


def test_query_counts_tokens_for_every_document(spark, data_dir):
    reference = load_reference_counter(
        queries.tokenizer_file(name=queries.COUNTING_TOKENIZER)
    )
    texts = (
        open_duckdb(data_dir / "sf0.01")
        .sql("SELECT doc_id, text FROM documents ORDER BY doc_id")
        .fetchall()
    )
    assert rows(queries.document_token_counts(spark, str(data_dir / "sf0.01"))) == [
        (doc_id, len(text.encode()), count := reference(text), count > 4096)
        for doc_id, text in texts
    ]
