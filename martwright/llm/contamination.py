"""Detect verbatim or edited benchmark items in training documents using seed matching and local alignment.

1. Boilerplate shared by many items is masked, so it produces no seeds and does not contribute to the score.
2. An item's seeds are its word bigrams. Every copy has a guaranteed number of seed hits (see `benchmark_items`), so
   the most frequent seeds can be pruned and the threshold lowered accordingly without losing recall. Frequency is
   estimated from corpus word counts rather than bigram counts, so a heavily leaked item keeps its seeds.
3. A bitmap filter, whose size is independent of the benchmark, finds candidate seed positions in the corpus. These
   are joined to the items, and a document window with enough hits for one item becomes a candidate passage.
4. Only documents with a candidate passage are shuffled. Each passage is aligned with its item using Smith-Waterman,
   which tolerates word substitutions, insertions and deletions.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    count_distinct,
    expr,
    monotonically_increasing_id,
    shiftrightunsigned,
)
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.llm.arrays import to_list_array, distinct, offsets_to_row_indices
from martwright.llm.benchmark_items import (
    BenchmarkItem,
    ContaminationConfig,
    Tokens,
    pair_seeds,
)
from martwright.llm.runtime import prepare, slice_batches
from martwright.llm.tables import semi_join_by_row_key, row_key, anti_join_by_row_key
from martwright.operators.joins import lookup, union_all
from martwright.sources.scratch import materialize

# Word counts use 2**22 hash buckets and the seed bitmap uses 2**27 bits, so each broadcast is 16 MB.
WORD_BITS, SEED_BITS = 22, 27

# Lower bound on an item's `reach`, in words. Hits are counted in windows of `2 * reach` words.
LEAST_REACH = 32

DEFAULT_SENSITIVITY = ContaminationConfig()


def _hash_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> (64 - bits)).view(np.int64)


def _broadcast_bitmap(slots: DataFrame, bits: int) -> Broadcast:
    """Broadcast a `2**bits`-bit bitmap of occupied slots, collected as 64-bit words to bound driver memory."""
    words = slots.groupBy(expr("slot DIV 64 AS place")).agg(
        expr("bit_or(shiftleft(1L, int(slot % 64))) AS word")
    )
    collected = words.toArrow()
    bitmap = np.zeros(1 << (bits - 6), "<i8")
    bitmap[collected["place"].to_numpy()] = collected["word"].to_numpy()
    return slots.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _bitmap_contains(bitmap: Broadcast, slots: np.ndarray) -> np.ndarray:
    return bitmap.value.take(slots >> 3) >> (slots & 7).astype(np.uint8) & 1 == 1


def _word_log_probs(docs: DataFrame, items: DataFrame) -> Broadcast:
    """Broadcast the corpus log probability of each hash bucket that contains a benchmark word."""

    def extract_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {
                    "slot": distinct(
                        _hash_slots(Tokens(batch["text"].to_pylist()).hashes, WORD_BITS)
                    )
                }
            )

    vocab_bitmap = _broadcast_bitmap(
        items.mapInArrow(extract_slots, "slot long"), WORD_BITS
    )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << WORD_BITS, np.int64)
        for batch in slice_batches(batches):
            np.add.at(
                counts,
                _hash_slots(Tokens(batch["text"].to_pylist()).hashes, WORD_BITS),
                1,
            )
        slots = np.flatnonzero(counts)
        slots = slots[_bitmap_contains(vocab_bitmap, slots)]
        yield pa.record_batch(
            {
                "slot": np.append(slots, len(counts)),
                "n": np.append(counts[slots], counts.sum()),
            }
        )

    slot_totals = (
        docs.select("text")
        .mapInArrow(count_words, "slot long, n long")
        .groupBy("slot")
        .sum("n")
        .toArrow()
    )
    counts = np.ones((1 << WORD_BITS) + 1, np.float32)
    counts[slot_totals[0].to_numpy()] += slot_totals[1].to_numpy()
    return docs.sparkSession.sparkContext.broadcast(np.log(counts[:-1] / counts[-1]))


def _prepare_items(benchmark: DataFrame, sensitivity: ContaminationConfig) -> DataFrame:
    """Deduplicate benchmark items by `text`, keeping the smallest `item_id`.

    Adds a surrogate key, `item`, and the start positions of boilerplate n-grams, `shared_runs`.
    """
    items = (
        benchmark.where("text IS NOT NULL")
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
    )
    items = materialize(
        items.withColumn("item", monotonically_increasing_id()), "items"
    )

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = Tokens(batch["text"].to_pylist())
            hashes, starts, offsets = tokens.ngrams(sensitivity.shared_words)
            row_indices = offsets_to_row_indices(offsets)
            positions = starts - tokens.bounds[row_indices]
            yield pa.record_batch(
                {
                    "item": batch["item"].take(row_indices),
                    "run": hashes.view(np.int64),
                    "place": positions,
                }
            )

    ngrams = items.mapInArrow(extract_ngrams, "item long, run long, place long")
    item_counts = ngrams.groupBy("run").agg(count_distinct("item").alias("holders"))
    shared_ngrams = lookup(
        ngrams, item_counts.where(f"holders >= {sensitivity.shared_from}"), "run"
    )
    shared_positions = shared_ngrams.groupBy("item").agg(
        collect_list("place").alias("shared_runs")
    )
    return materialize(items.join(shared_positions, "item", "left"), "marked_items")


def _select_seeds(
    docs: DataFrame, items: DataFrame, sensitivity: ContaminationConfig
) -> DataFrame:
    """Select the rare seeds of each `item`, with its `reach` and the minimum hits any copy has on them (`least_hits`).

    The most expensive seeds, those made of common words or shared by many items, are pruned at a cost of up to two
    thirds of the guaranteed hits.
    """
    log_probs = _word_log_probs(docs, items)

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = Tokens(batch["text"].to_pylist())
            seed_batches = []
            for row, hashes in zip(
                batch.to_pylist(),
                np.split(tokens.hashes, tokens.bounds[1:-1]),
                strict=True,
            ):
                item = BenchmarkItem(hashes, row["shared_runs"] or (), sensitivity)
                (seeds, positions), token_log_probs = item.seeds(), np.append(
                    log_probs.value[_hash_slots(hashes, WORD_BITS)], 0.0
                )
                item_fields = {
                    "item": row["item"],
                    "reach": max(item.reach, LEAST_REACH),
                    "sure": item.sure_seeds,
                }
                columns = {
                    "seed": seeds.view(np.int64),
                    "chance": token_log_probs[positions]
                    + token_log_probs[positions + 1],
                }
                seed_batches.append(
                    pa.record_batch(
                        {
                            name: np.full(len(seeds), item_fields[name])
                            for name in item_fields
                        }
                        | columns
                    )
                )
            yield pa.concat_batches(seed_batches)

    seeds = items.mapInArrow(
        extract_seeds, "item long, reach long, sure long, seed long, chance double"
    )
    seeds = seeds.groupBy(*seeds.columns).agg(count("*").alias("repeats"))
    cumulative_hits_expr = (
        "sum(repeats) OVER (PARTITION BY item ORDER BY chance + ln(count) DESC, seed)"
    )
    seeds_with_counts = lookup(seeds, seeds.groupBy("seed").count(), "seed")
    ranked = seeds_with_counts.selectExpr(
        "*", f"3 * {cumulative_hits_expr} <= 2 * sure AS traded"
    )
    min_hits_expr = (
        "sure - sum(if(traded, repeats, 0)) OVER (PARTITION BY item) AS least_hits"
    )
    return materialize(
        ranked.selectExpr("seed", "item", "reach", min_hits_expr, "traded").where(
            "NOT traded"
        ),
        "seeds",
    )


def _find_seed_hits(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each document's `key` and candidate seed `hits`, each with its starting word position (`at`)."""
    seed_bitmap = _broadcast_bitmap(
        seeds.select(shiftrightunsigned("seed", 64 - SEED_BITS).alias("slot")),
        SEED_BITS,
    )

    @arrow_udf("array<struct<seed: long, at: long>>")
    def find_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            tokens, hit_arrays = Tokens(texts.to_pylist()), []
            for distance, candidates in enumerate(
                [tokens.hashes, pair_seeds(tokens.hashes), pair_seeds(tokens.hashes, 2)]
            ):
                positions = np.flatnonzero(
                    _bitmap_contains(seed_bitmap, _hash_slots(candidates, SEED_BITS))
                )
                positions = positions[
                    positions + distance
                    < tokens.bounds[
                        np.searchsorted(tokens.bounds, positions, side="right")
                    ]
                ]
                hit_arrays.append(
                    np.stack([positions, candidates[positions].view(np.int64)])
                )
            hits = np.hstack(hit_arrays)
            positions, seed_hashes = hits[:, np.argsort(hits[0])]
            offsets = np.searchsorted(positions, tokens.bounds)
            columns = [
                seed_hashes,
                positions - tokens.bounds[offsets_to_row_indices(offsets)],
            ]
            yield to_list_array(
                pa.StructArray.from_arrays(columns, ["seed", "at"]), offsets
            )

    return materialize(
        docs.select(row_key().alias("key"), find_hits("text").alias("hits")),
        "screened_texts",
    )


def _passages(screened: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the word windows (`first` to `end`) with enough hits for each `key` and `item`. Windows overlap by 50%."""
    hits = lookup(screened.selectExpr("key", "inline(hits)"), seeds, "seed")
    windowed_hits = hits.selectExpr(
        "*", "explode(array(at DIV reach - 1, at DIV reach)) AS stretch"
    ).where("stretch >= 0")
    candidates = (
        windowed_hits.groupBy("key", "item", "reach", "least_hits", "stretch")
        .count()
        .where("count >= least_hits")
    )
    spans = candidates.selectExpr(
        "key", "item", "stretch * reach AS first", "(stretch + 2) * reach AS end"
    )
    return materialize(spans, "passages")


def _align_passages(
    batches: Iterator[pa.RecordBatch],
    sensitivity: ContaminationConfig,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Align each candidate passage with its benchmark item and yield the matches.

    Each document row must precede its passage rows, which carry the item text. The document stays in memory while
    its passages are streamed.
    """
    for batch in slice_batches(batches):
        tokens = Tokens(batch["text"].to_pylist())
        matches = []
        for i, row in enumerate(batch.drop_columns("text").to_pylist()):
            row_slice = slice(*tokens.bounds[i : i + 2])
            text_offset = tokens.text_starts[i]
            if row["item"] is None:
                hashes = tokens.hashes[row_slice]
                starts = tokens.starts[row_slice] - text_offset
                ends = tokens.ends[row_slice] - text_offset
                continue
            passage = slice(row["first"], row["end"])
            if alignment := BenchmarkItem(
                tokens.hashes[row_slice], row["shared_runs"] or (), sensitivity
            ).copy_in(hashes[passage]):
                score, start, end = alignment
                matches.append(
                    row
                    | {
                        "score": score,
                        "start": starts[passage][start],
                        "end": ends[passage][end - 1],
                    }
                )
        yield pa.RecordBatch.from_pylist(matches, schema)


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, sensitivity: ContaminationConfig
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: every document's `key`, and the `best` match and `n_items` for each contaminated key."""
    spark = prepare(docs.sparkSession)
    items = _prepare_items(benchmark, sensitivity)
    seeds = _select_seeds(docs, items, sensitivity)
    screened = _find_seed_hits(docs, seeds)
    passages = _passages(screened, seeds)

    texts = (
        semi_join_by_row_key(docs, passages)
        .select(row_key().alias("key"), "text")
        .dropDuplicates(["key"])
    )
    # Alignment is expensive relative to the data size, so set the partition count explicitly to prevent AQE coalescing.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned = union_all([texts, lookup(passages, items, "item")]).repartition(
        num_partitions, "key"
    )
    schema = partitioned.selectExpr(
        "key", "item", "item_id", "0D AS score", "0L AS start", "0L AS end"
    ).schema
    align = partial(
        _align_passages, sensitivity=sensitivity, schema=to_arrow_schema(schema)
    )
    matches = partitioned.sortWithinPartitions("key", "item").mapInArrow(align, schema)
    match_expr = (
        "struct(-score AS rank, item_id, score, start AS span_start, end AS span_end)"
    )
    best_per_item = matches.groupBy("key", "item").agg(
        expr(f"min({match_expr}) AS best")
    )
    best_per_doc = best_per_item.groupBy("key").agg(
        F.min("best").alias("best"), count("*").alias("n_items")
    )
    return screened.select("key"), materialize(best_per_doc, "leaks")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    sensitivity: ContaminationConfig = DEFAULT_SENSITIVITY,
) -> DataFrame:
    """Return one row per document with `doc_id`, `contaminated` and `n_items`, the count of distinct item texts found.

    The best match is reported as `item_id`, `score` (1 for a verbatim copy, 0 for a clean document) and the aligned
    character range `span_start` to `span_end`. Ties are broken by smallest id, then earliest position.
    `benchmark` must have `item_id` and `text` columns. Case and punctuation are ignored, and scripts without spaces
    are tokenized by character. Null texts and texts without words never match, in either input. Duplicate rows are
    each reported, empty `docs` yields no rows, and an empty benchmark marks all documents clean. Texts and items are
    never truncated; aligning an edited copy takes time quadratic in the item's length.
    """
    return lookup(
        *_match_benchmark(docs, benchmark, sensitivity), "key", "left"
    ).selectExpr(
        "key.doc_id",
        "best IS NOT NULL AS contaminated",
        "nvl(n_items, 0L) AS n_items",
        "best.item_id",
        "nvl(best.score, 0) AS score",
        "best.span_start",
        "best.span_end",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    sensitivity: ContaminationConfig = DEFAULT_SENSITIVITY,
) -> DataFrame:
    """Drop the documents that `find_contamination` flags as contaminated, preserving all columns."""
    _, contaminated = _match_benchmark(docs, benchmark, sensitivity)
    return anti_join_by_row_key(docs, contaminated)
