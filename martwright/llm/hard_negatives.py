"""Mine hard negatives for contrastive training: rows with a different label that score nearly as high as a positive.

Every partition indexes its own vectors in cover trees of bounded size, so candidates are not shuffled and frequent
labels or vectors cause no skew. The anchors are written to shared storage, and each search task streams them in
blocks; they are neither broadcast nor collected. Each tree returns its top-k rows per anchor, and Spark ranks those.

Trees are searched in waves of growing size. Each wave's results raise the lower score bounds for the next, which keeps
the rows returned per anchor logarithmic in the number of trees. The result is identical to a brute-force search.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from martwright.llm.cover_tree import CoverTree, QueryBatch
from martwright.llm.runtime import resolve_filesystem, prepare
from martwright.llm.vectors import (
    to_matrix,
    rebatch,
    is_valid_vector,
    extract_valid_vectors,
    most_common_length,
)
from martwright.sources.scratch import materialize, scratch_location

# Vector elements (rows times dimensions) per tree, and queries per search block.
TREE_ENTRIES, BLOCK_PROBES = 1 << 20, 2048
FIRST_WAVE, WAVE_GROWTH = 256, 16

# Upper bound on squared norms, and therefore on all scores, so that they fit safely in a long.
SCORE_LIMIT = 2**62


@dataclass(frozen=True)
class CoverTreeIndex:
    """Materialized cover trees over `length`-dimensional vectors. The first wave searches about `first_wave` trees."""

    trees: DataFrame
    n_trees: int
    length: int
    first_wave: int

    def search(self, queries: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return the top `count` matches per query, excluding itself, as `probe`, `id`, `score` and `rank`.

        Matches have the query's label if `same_label` is true, and a different label otherwise. `queries` has a unique
        `probe` id, a `vec_id`, `label` and `vector`, and the score bounds `lowest` and `highest`.
        """
        top_k = None
        wave_start = 0
        wave_end = self.first_wave
        while top_k is None or wave_start < self.n_trees:
            location = scratch_location(queries.sparkSession, "probes")
            (
                queries
                if top_k is None
                else _tighten_score_bounds(queries, top_k, count)
            ).write.parquet(location)
            wave = self.trees.where(
                pmod(xxhash64("number"), lit(self.n_trees or 1)).between(
                    wave_start, wave_end - 1
                )
            )
            search = partial(_search_trees, location, self.length, count, same_label)
            matches = wave.select("tree").mapInArrow(
                search, "probe long, id long, score long"
            )
            matches = matches if top_k is None else matches.union(top_k.drop("rank"))
            ranked = matches.selectExpr(
                "*",
                "row_number() OVER (PARTITION BY probe ORDER BY score DESC, id) AS rank",
            )
            top_k = materialize(ranked.where(f"rank <= {count}"), "best_rows")
            wave_start = wave_end
            wave_end = wave_end * WAVE_GROWTH
        return top_k


def _tighten_score_bounds(
    queries: DataFrame, top_k: DataFrame, count: int
) -> DataFrame:
    """Raise each query's lower score bound to the score of its match at rank `count`, if it has one."""
    lower_bounds = top_k.where(f"rank = {count}").select("probe", "score")
    return (
        queries.join(lower_bounds, "probe", "left")
        .withColumn("lowest", greatest("lowest", "score"))
        .drop("score")
    )


def _read_query_blocks(location: str) -> Iterator[pa.RecordBatch]:
    fs, directory = resolve_filesystem(location)
    paths = (
        file.path
        for file in fs.get_file_info(FileSelector(directory))
        if file.extension == "parquet"
    )
    readers = (
        pq.ParquetFile(path, filesystem=fs, buffer_size=1 << 20) for path in paths
    )
    batches = chain.from_iterable(
        reader.iter_batches(BLOCK_PROBES, use_threads=False) for reader in readers
    )
    return rebatch(batches, BLOCK_PROBES)


def _search_trees(
    location: str,
    length: int,
    count: int,
    same_label: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [
            CoverTree.from_bytes(serialised) for serialised in batch["tree"].to_pylist()
        ]
        for block in _read_query_blocks(location):
            query_ids, vec_ids, labels, min_scores, max_scores = (
                block[name].to_numpy()
                for name in ("probe", "vec_id", "label", "lowest", "highest")
            )
            queries = QueryBatch(
                vec_ids,
                labels,
                to_matrix(block["vector"], length),
                min_scores,
                max_scores,
            )
            for tree in trees:
                top_k = tree.search(queries, count, same_label)
                hits = np.nonzero(top_k.scores >= min_scores[:, None])
                yield pa.record_batch(
                    {
                        "probe": query_ids[hits[0]],
                        "id": top_k.ids[hits],
                        "score": top_k.scores[hits],
                    }
                )


def _filter_scorable(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Keep rows with a valid vector within the score limit. A SQL filter would recompute the vector per predicate."""
    valid_mask, matrix = extract_valid_vectors(batch["vector"], length)
    return batch.take(
        np.flatnonzero(valid_mask)[
            np.square(matrix, dtype=float).sum(axis=1) < SCORE_LIMIT
        ]
    )


def build_cover_tree_index(
    candidates: DataFrame,
    length: int,
    tree_entries: int = TREE_ENTRIES,
    first_wave: int = FIRST_WAVE,
) -> CoverTreeIndex:
    """Index all scorable rows without a shuffle. Every row needs a `vector`, and a `vec_id` and `label` as longs."""
    prepare(candidates.sparkSession)

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorable = (_filter_scorable(batch, length) for batch in batches)
        for block in rebatch(scorable, max(tree_entries // max(length, 1), 1)):
            ids = block["vec_id"].to_numpy()
            labels = block["label"].to_numpy()
            tree = CoverTree.build(ids, labels, to_matrix(block["vector"], length))
            yield pa.record_batch({"tree": [tree.to_bytes()]})

    trees = candidates.select("vec_id", "label", "vector").mapInArrow(
        build_trees, "tree binary"
    )
    trees = materialize(
        trees.withColumn("number", monotonically_increasing_id()), "cover_trees"
    )
    return CoverTreeIndex(trees, trees.count(), length, first_wave)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    tree_entries: int = TREE_ENTRIES,
    first_wave: int = FIRST_WAVE,
) -> DataFrame:
    """Return training triplets: `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`, `negative_score`.

    `rows` has a `vec_id`, a `label` and an integer `vector` (see `vectors.quantise`); other columns are ignored. A
    row's score is its inner product with the anchor, with ties broken by the smaller id. An anchor's positives are the
    top-scoring rows with the same label and a different id. For each positive, the negatives are the top-scoring rows
    with a different label whose score is within `percent_range` (inclusive) of the positive's score. A positive that
    scores below 0 therefore has no negatives.

    A row is excluded if its id or label is null, or if its vector is null, is empty, is not of the most common length,
    contains a null, or has a squared norm of 2**62 or more. Rows are not deduplicated. Empty input returns no rows.
    """
    labelled = rows.where("vec_id IS NOT NULL AND label IS NOT NULL").select(
        col("vec_id").cast("long"),
        xxhash64("label").alias("label"),
        col("vector").cast("array<long>"),
        is_anchor.alias("is_anchor"),
    )
    length = most_common_length(labelled, col("vector"))
    index = build_cover_tree_index(labelled, length, tree_entries, first_wave)

    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    anchors = labelled.where(
        col("is_anchor")
        & is_valid_vector(col("vector"), length)
        & (squared_norm < SCORE_LIMIT)
    )
    anchors = materialize(
        anchors.drop("is_anchor").withColumn("probe", monotonically_increasing_id()),
        "anchors",
    )
    unbounded = anchors.withColumns(
        {"lowest": lit(-SCORE_LIMIT), "highest": lit(SCORE_LIMIT)}
    )
    lower_expr, upper_expr = (
        f"CAST(score AS decimal(20,0)) * {percent} / 100" for percent in percent_range
    )
    pairs = anchors.join(
        index.search(unbounded, n_positives, same_label=True), "probe"
    ).selectExpr(
        *("vec_id", "label", "vector", "id AS positive_id", "score AS positive_score"),
        f"bigint(ceil({lower_expr})) AS lowest",
        f"bigint(floor({upper_expr})) AS highest",
        "monotonically_increasing_id() AS probe",
    )
    pairs = materialize(pairs.where("lowest <= highest"), "anchor_positive_pairs")
    return pairs.join(
        index.search(pairs, n_negatives, same_label=False), "probe"
    ).selectExpr(
        "vec_id AS anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
