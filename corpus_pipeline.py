"""Turn raw documents into training tokens: language filtering, exact and fuzzy deduplication, decontamination and BPE.

Each stage takes the session, the previous stage's output and the input table directory. All stages except the last
preserve the document schema. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from martwright.llm.bpe import BytePairCodec, encode_and_decode
from martwright.llm.contamination import drop_contaminated
from martwright.llm.exact_copies import drop_exact_duplicates
from martwright.llm.language import drop_unidentified, train_language_model
from martwright.llm.near_copies import drop_near_duplicates
from martwright.llm.queries import held_out, table, tokenizer_file
from martwright.sources.scratch import scratch_location, scratch_scope


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has an ambiguous language."""
    return drop_unidentified(docs, train_language_model(docs.where(~held_out(4, 2))))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates at a Jaccard threshold of 0.8, keeping the smallest id in each connected component."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `doc_id`, `token_ids` and `n_tokens`, and whether the ids decode to the original text."""
    codec = BytePairCodec(tokenizer_file())
    return encode_and_decode(docs, codec).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so losing an executor
    only recomputes part of one stage. A stage's scratch tables are deleted as soon as it finishes.
    """
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint_path = scratch_location(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(checkpoint_path)
        docs = spark.read.parquet(checkpoint_path)
    return docs
