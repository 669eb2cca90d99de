"""Entry points that run each corpus operator on a folder of tables with its production parameters."""

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    expr,
    lit,
    posexplode_outer,
    size,
)

from martwright.llm.arrays import lengths_to_offsets
from martwright.llm.bpe import BytePairCodec, encode_and_decode
from martwright.llm.contamination import find_contamination
from martwright.llm.exact_copies import find_exact_duplicates
from martwright.llm.hard_negatives import mine_hard_negatives
from martwright.llm.language import identify_languages, train_language_model
from martwright.llm.licenses import index_licenses, scan_licenses
from martwright.llm.near_copies import find_near_duplicates
from martwright.llm.token_counts import TokenCounter, count_tokens
from martwright.llm.token_files import read_token_files, write_token_files
from martwright.llm.tool_calls import Tools, link_tool_calls, serialise_conversations
from martwright.llm.toxicity import score_toxicity, train_toxicity_model
from martwright.llm.url_rules import index_rules, classify_urls, create_rule_table
from martwright.llm.vectors import quantise
from martwright.llm.whitening import (
    fit_whitening,
    identity_error,
    whiten,
    scaled_squared_distance,
)
from martwright.sources.scratch import materialize, scratch_location

TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
END_OF_DOCUMENT = 2
TOXICITY_THRESHOLD = 0.7

# Crawl-specific allow and block rules, keyed by host and path prefix.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Patterns for adult content, gambling, pharma spam, link farms and trackers. They apply when no site rule matches.
BLOCKED_PATTERNS = (
    "adult^x",
    "porn",
    "xxx",
    "casino",
    "free^bet*",
    "cheap^pill*",
    "viagra",
    "link^farm",
    "spam^farm",
    "ads^track*",
    "/ads/*.js",
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(folder: str | None = None, name: str = TOKENIZER) -> str:
    """Return the path to a tokenizer file. Defaults to the byte-level tokenizer in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(num_folds: int, fold: int) -> Column:
    """Flag documents in the fold held out from training. Documents with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = table(spark, folder, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.where(~held_out(4, 2)))
    )
    return predictions.select(
        "doc_id", held_out(4, 2), "lang_pred", "score", "margin", "ambiguous"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the matching site rule or pattern."""
    pages = table(spark, folder, "pages")
    rules = create_rule_table(
        spark, SITE_RULES, dict.fromkeys(BLOCKED_PATTERNS, "block")
    )
    return classify_urls(pages, index_rules(rules, pages)).select(
        "page_id", "host", "path", "rule", "verdict", "pattern"
    )


def formatted_conversations(
    spark: SparkSession, folder: str, tools: Tools | None = None
) -> DataFrame:
    """Serialize each conversation as canonical JSON, with calls to the given tools linked, ordered and validated."""
    return serialise_conversations(
        link_tool_calls(table(spark, folder, "conversations"), tools or {})
    )


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its BPE token ids and decoded text."""
    codec = BytePairCodec(tokenizer_file())
    return encode_and_decode(table(spark, folder, "documents"), codec).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS long) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def stored_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back each one's start offset, token count and token checksum."""
    location = scratch_location(spark, "token_files")
    write_token_files(
        table(spark, folder, "documents"), location, tokenizer_file(), END_OF_DOCUMENT
    )

    @arrow_udf("long")
    def checksum(token_ids: pa.Array) -> pa.Array:
        flat_ids = token_ids.flatten().to_numpy().astype("<u4")
        offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy())
        return pa.array(
            [zlib.crc32(flat_ids[start:end]) for start, end in pairwise(offsets)],
            pa.int64(),
        )

    return read_token_files(spark, location).select(
        "doc_id",
        "start",
        size("token_ids").cast("long").alias("n_tokens"),
        checksum("token_ids").alias("ids_crc32"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of two thirds of the documents."""
    docs = table(spark, folder, "documents")
    model = train_toxicity_model(
        docs, table(spark, folder, "labels").where(~held_out(3, 1))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out(3, 1), "score", predicted, "n_clauses"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for benchmark contamination, and report the matching item and its position."""
    return find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard threshold 0.8, five-word shingles)."""
    return find_near_duplicates(table(spark, folder, "documents"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    docs = table(spark, folder, "documents")
    return scan_licenses(docs, index_licenses(docs))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project each embedding onto the top 32 principal components, scaled to unit variance, and report the fit error.

    Values are first quantized to integers near one million, where a numerically unstable covariance would lose their
    variance. `deviation` is the squared distance from the mean, multiplied by n squared to keep it an integer. It is
    null if it overflows a long.
    """
    embeddings = table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 64, 1_000_000).alias("embedding")
    )
    vectors = materialize(vectors, "whole_embeddings")
    model = fit_whitening(vectors, n_components=32)
    whitened = whiten(vectors, model).select(
        "vec_id", scaled_squared_distance(model).alias("deviation"), "whitened"
    )
    # With an inner explode, Spark adds a filter on the array size and would whiten every vector twice.
    coordinates = whitened.select(
        "vec_id", "deviation", posexplode_outer("whitened")
    ).where("pos IS NOT NULL")
    return coordinates.select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.n).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(model.explained.tolist())
        .cast("array<double>")[col("pos")]
        .alias("explained"),
        lit(identity_error(vectors, model)).alias("identity_error"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, and flag those exceeding a 4,096-token context window."""
    counter = TokenCounter.from_file(tokenizer_file(name=COUNTING_TOKENIZER))
    token_counts = count_tokens(table(spark, folder, "documents"), counter)
    n_bytes = "bigint(nvl(octet_length(text), 0)) AS n_bytes"
    return token_counts.selectExpr(
        "doc_id", n_bytes, "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def hard_negative_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Use every 50th embedding as an anchor and mine the three hardest negatives for each of its top five positives.

    A negative must score 50-95% of the positive's score. Every seventh label is shifted by one to add label noise.
    """
    vectors = table(spark, folder, "embeddings").select(
        "vec_id",
        expr("if(vec_id % 7 = 0, (label + 1L) % 10, label) AS label"),
        quantise(col("embedding"), 256).alias("vector"),
    )
    return mine_hard_negatives(vectors, col("vec_id") % 50 == 0)
