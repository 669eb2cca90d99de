"""Near-duplicate detection: a Jaccard similarity self-join on word shingles, using a MinHash LSH forest.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no further cost.
2. In each tree, a node is bucketed by a prefix of its label: the longest that meets the target recall, or a shorter
   one if few nodes share it. Most nodes share no prefix with another node and need no comparisons.
3. The rest are partitioned into bounded blocks, co-located with their likely matches, and probe each earlier block
   that holds one of their prefixes. Every candidate pair is compared exactly once and never materialized as a row.
4. Each block looks up its own entries and its probes in its sorted tries and computes exact Jaccard similarities.
   A block with many probes is replicated, and the probes are spread over the replicas by a salt (`shift`).
5. The per-block results are aggregated and merged into clusters (connected components).

On its own, this takes `n * n / 2` comparisons for `n` distinct but mutually similar texts. Nodes under a hot prefix
are therefore first compared with its most representative node (`hub`). Those that match form a dense cluster (`clan`)
whose members skip pairwise comparison. If only clusters are needed, any link qualifies a node, and a dense group has
linear cost. If links are counted, members must be within half the maximum distance of the hub, which guarantees that
all pairs are linked. The rest of the group is still compared in full, salted so any number of tasks can share the work.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)
from xxhash import xxh3_128_digest

from martwright.llm.arrays import to_list_array, lengths_to_offsets
from martwright.llm.components import connected_components
from martwright.llm.lsh_forest import LSHBlock, LSHForestConfig, LSHEntry
from martwright.llm.runtime import prepare, slice_batches
from martwright.llm.tables import (
    first_row_per_group,
    semi_join_by_row_key,
    row_key,
    anti_join_by_row_key,
)
from martwright.operators.joins import (
    lookup,
    union_all,
    semi_join,
    find_duplicate_key_rows,
)
from martwright.operators.versions import get_earliest_version
from martwright.sources.scratch import materialize

# Target number of shingles per block or salted group of probes. Each node counts as at least `LEAST_LOAD` shingles.
BLOCK_LOAD, LEAST_LOAD = 1 << 18, 1 << 10

# A prefix is hot if it exceeds `DENSE_BLOCKS` blocks. When links are not counted, a node tries `HUBS_TRIED` hubs.
DENSE_BLOCKS, HUBS_TRIED = 4, 3

DEFAULT_FOREST = LSHForestConfig()

# ((block, salt), is_probe, entry)
type Arrival = tuple[tuple[int, int], bool, LSHEntry]


def _compute_signatures(docs: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return each document's `key`, a unique `node` id, and the `digest`, `size` and `labels` of its shingle set."""
    keyed = docs.select(row_key().alias("key"), "text")

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = forest.shingle_sets(batch["text"].to_pylist())
            sizes = np.fromiter(map(len, sets), np.int64, len(sets))
            labels = forest.labels([shingles for shingles in sets if len(shingles)])
            digests = pa.array(map(xxh3_128_digest, sets), pa.binary())
            labels = to_list_array(
                labels.ravel(), lengths_to_offsets((sizes > 0) * forest.trees)
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "digest": digests,
                    "size": sizes,
                    "labels": labels,
                }
            )

    schema = f"key {keyed.schema['key'].dataType.simpleString()}, digest binary, size long, labels array<long>"
    return materialize(
        keyed.mapInArrow(compute_batch_signatures, schema).withColumn(
            "node", monotonically_increasing_id()
        ),
        "signatures",
    )


def _find_shared_prefixes(nodes: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return each `prefix` a node shares with others, with the bucket's node count (`crowd`) and shingle `load`."""
    entries = nodes.selectExpr(
        "node", f"greatest(size, {LEAST_LOAD}) AS size", "explode(labels) AS label"
    )
    resolved = []
    for depth in forest.depths:
        bits = forest.unmatched_bits(depth)
        prefixed = entries.selectExpr(
            "node",
            "size",
            "label",
            f"{bits} AS unmatched",
            f"label & {-1 << bits} AS prefix",
        )
        bucket_stats = prefixed.groupBy("prefix").agg(
            count("*").alias("crowd"), F.sum("size").alias("load")
        )
        level = materialize(
            lookup(prefixed, bucket_stats.where("crowd > 1"), "prefix"), "trie_level"
        )
        is_final_depth = (col("crowd") <= forest.roomy) | lit(
            depth == forest.depths[-1]
        )
        resolved.append(level.where(is_final_depth))
        entries = level.where(~is_final_depth)
    return union_all(resolved)


def _get_texts_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    return (
        semi_join_by_row_key(docs, keys)
        .select(row_key().alias("key"), "text")
        .dropDuplicates(["key"])
    )


def _match_to_hubs(
    docs: DataFrame,
    hot_prefixes: DataFrame,
    sets: DataFrame,
    forest: LSHForestConfig,
    max_hubs: int,
    threshold: float,
) -> DataFrame:
    """Return the (`node`, `hub`) pairs that meet `threshold`. A hub is the most representative node of a hot prefix."""
    hub_scores = hot_prefixes.groupBy("node").agg(
        expr("struct(sum(crowd) AS company, node) AS hub")
    )
    hubs = (
        hot_prefixes.join(hub_scores, "node")
        .groupBy("prefix")
        .agg(F.max("hub").alias("hub"))
    )
    node_hubs = (
        lookup(hot_prefixes, hubs, "prefix")
        .groupBy("node")
        .agg(expr("sort_array(collect_set(hub), false) AS hubs"))
    )
    node_hubs = node_hubs.join(sets, "node").selectExpr(
        "node", "key", f"slice(hubs.node, 1, {max_hubs}) AS hubs"
    )
    node_hubs = materialize(node_hubs, "chosen_hubs")
    texts = materialize(
        node_hubs.join(_get_texts_by_key(docs, node_hubs), "key"), "dense_texts"
    )
    hub_ids = node_hubs.selectExpr("explode(hubs) AS hub")
    hub_texts = semi_join(
        texts.selectExpr("node AS hub", "text AS other"), hub_ids, "hub"
    )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            encoded_hubs = batch["other"].dictionary_encode()
            hub_sets = forest.shingle_sets(encoded_hubs.dictionary.to_pylist())
            is_match = []
            node_sets = forest.shingle_sets(batch["text"].to_pylist())
            for shingles, hub_idx in zip(
                node_sets, encoded_hubs.indices.to_pylist(), strict=True
            ):
                overlap = len(
                    np.intersect1d(shingles, hub_sets[hub_idx], assume_unique=True)
                )
                is_match.append(
                    overlap / (len(shingles) + len(hub_sets[hub_idx]) - overlap)
                    >= threshold
                )
            yield batch.select(["node", "hub"]).filter(is_match)

    pairs = lookup(
        texts.selectExpr("node", "text", "explode(hubs) AS hub"),
        materialize(hub_texts, "hub_texts"),
        "hub",
    )
    return materialize(
        pairs.mapInArrow(verify_pairs, "node long, hub long"), "hub_links"
    )


def _find_dense_clusters(
    docs: DataFrame,
    prefixes: DataFrame,
    sets: DataFrame,
    forest: LSHForestConfig,
    block_load: int,
    require_clique: bool,
) -> DataFrame | None:
    """Find the nodes in clusters larger than a block that are known to be connected (pairwise, if `require_clique`).

    Each row has the cluster id (`clan`, a member's node id), the cluster's `load`, and the node's number of `links`
    to the other members' documents. Return None if there are no hot prefixes.
    """
    hot_prefixes = prefixes.where(f"load > {DENSE_BLOCKS * block_load}")
    if hot_prefixes.isEmpty():
        return None
    if require_clique:
        members = _match_to_hubs(
            docs, hot_prefixes, sets, forest, 1, (1 + forest.threshold) / 2
        ).withColumnRenamed("hub", "root")
    else:
        members = connected_components(
            _match_to_hubs(
                docs, hot_prefixes, sets, forest, HUBS_TRIED, forest.threshold
            ).toDF("a", "b")
        )
        members = members.union(members.selectExpr("root", "root").distinct())
    members = members.join(sets, "node")
    agg_exprs = (
        "min(node) AS clan",
        f"sum(greatest(size, {LEAST_LOAD})) AS load",
        "sum(copies) AS documents",
    )
    clusters = (
        members.groupBy("root").agg(*map(expr, agg_exprs)).where(f"load > {block_load}")
    )
    membership = lookup(members, clusters, "root").selectExpr(
        "node", "clan", "load", "documents - copies AS links"
    )
    return materialize(membership, "clans")


def _assign_blocks(
    prefixes: DataFrame, dense_clusters: DataFrame | None, block_load: int
) -> DataFrame:
    """Return each node's matched `paths`, its `home` block, and all `blocks` it is compared in, including `home`.

    Each node belongs to one partition (`quarter`): its dense cluster, which spans several blocks, or else a
    single-block shard of its largest prefix bucket. It probes earlier partitions that share one of its prefixes.
    Larger groups sort first, so the small side probes the large side. Dense cluster blocks have odd ids.
    """
    shard_expr = f"pmod(xxhash64(node), ceil(load / {block_load}))"
    assignments = prefixes.groupBy("node").agg(
        expr(
            f"min(struct(-1L AS minus_blocks, -crowd AS place, prefix, {shard_expr} AS part)) AS quarter"
        ),
        expr("collect_list(struct(prefix, label, unmatched)) AS paths"),
        F.max("size").alias("size"),
    )
    if dense_clusters is not None:
        cluster_partition = f"struct(-ceil(load / {block_load}) AS minus_blocks, 0L AS place, clan AS prefix, 0L AS part)"
        assignments = assignments.join(dense_clusters, "node", "left").withColumn(
            "quarter", expr(f"if(clan IS NULL, quarter, {cluster_partition})")
        )
    assignments = materialize(
        assignments.select("node", "quarter", "paths", "size"), "homes"
    )
    node_prefixes = assignments.selectExpr(
        "node", "quarter", "explode(paths.prefix) AS prefix"
    )
    # Collect partitions rather than nodes per prefix, which keeps the lists hundreds of times shorter.
    prefix_partitions = (
        node_prefixes.groupBy("prefix")
        .agg(collect_set("quarter").alias("quarters"))
        .where("size(quarters) > 1")
    )

    def block_id_expr(partition: str, index: str) -> str:
        return (
            f"xxhash64({partition}, {index}) & -2L | int({partition}.minus_blocks < -1)"
        )

    partition_blocks = f"transform(sequence(0L, -1 - other.minus_blocks), number -> {block_id_expr('other', 'number')})"
    earlier_blocks = lookup(node_prefixes, prefix_partitions, "prefix").selectExpr(
        "node",
        f"flatten(transform(filter(quarters, other -> other < quarter), other -> {partition_blocks})) AS blocks",
    )
    probed_blocks = earlier_blocks.groupBy("node").agg(
        expr("array_distinct(flatten(collect_set(blocks))) AS visited")
    )
    home_expr = f"{block_id_expr('quarter', 'pmod(xxhash64(node), -quarter.minus_blocks)')} AS home"
    blocks_expr = "array_append(nvl(visited, array()), home) AS blocks"
    return assignments.join(probed_blocks, "node", "left").selectExpr(
        "node", "size", "paths", home_expr, blocks_expr
    )


def _arrivals(docs: DataFrame, travellers: DataFrame, block_load: int) -> DataFrame:
    """Replicate each node's text to every `block` and salt (`shift`) it is compared in. `visits` flags probe rows."""
    node_blocks = travellers.selectExpr("*", "explode(blocks) AS block").withColumn(
        "visits", expr("block != home")
    )
    salt_counts = (
        node_blocks.where("visits")
        .groupBy("block")
        .agg(expr(f"ceil(sum(size) / {block_load}) AS shifts"))
    )
    salt_expr = "explode(if(visits, array(pmod(xxhash64(node, block), shifts)), sequence(0, shifts - 1))) AS shift"
    salt_counts = salt_counts.where("shifts > 1 OR block & 1 = 1")
    to_compare = lookup(node_blocks, salt_counts, "block", "left").where(
        "block & 1 = 0 OR shifts IS NOT NULL"
    )
    with_text = to_compare.fillna({"shifts": 1}).join(
        _get_texts_by_key(docs, travellers), "key"
    )
    return with_text.selectExpr(
        "block", salt_expr, "visits", "node", "copies", "paths", "text"
    )


def _iter_block_entries(
    batches: Iterator[pa.RecordBatch], forest: LSHForestConfig
) -> Iterator[Arrival]:
    for batch in slice_batches(batches):
        paths = batch["paths"].flatten()
        split_points = lengths_to_offsets(batch["paths"].value_lengths().to_numpy())[
            1:-1
        ]
        labels = np.split(paths.field("label").to_numpy(), split_points)
        unmatched = np.split(
            paths.field("unmatched").to_numpy().astype(int), split_points
        )
        sets = forest.shingle_sets(batch["text"].to_pylist())
        entries = map(
            LSHEntry,
            batch["node"].to_pylist(),
            batch["copies"].to_pylist(),
            sets,
            labels,
            unmatched,
        )
        salted_keys = zip(
            batch["block"].to_pylist(), batch["shift"].to_pylist(), strict=True
        )
        yield from zip(salted_keys, batch["visits"].to_pylist(), entries, strict=True)


def _probe_block(
    records: Iterator[Arrival], block: int, salt: int, threshold: float
) -> Iterator[tuple[int, int, int]]:
    """Index the block's own entries, which must come first in `records`, then stream the probes against the index."""
    build_entries, probes = [], iter(())
    for _, is_probe, entry in records:
        if is_probe:
            probes = chain([entry], map(itemgetter(2), records))
            break
        build_entries.append(entry)
    return filter(
        itemgetter(1),
        LSHBlock(build_entries, threshold).meet(
            probes, each_other=not salt and not block & 1
        ),
    )


def _compare_blocks(
    batches: Iterator[pa.RecordBatch], forest: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    groups = groupby(_iter_block_entries(batches, forest), itemgetter(0))
    results = chain.from_iterable(
        _probe_block(records, *key, forest.threshold) for key, records in groups
    )
    for rows in batched(results, 10_000):
        yield pa.record_batch(
            list(np.array(rows, np.int64).T.copy()), ["node", "links", "connected"]
        )


def _cluster_documents(
    docs: DataFrame, forest: LSHForestConfig, block_load: int, count_links: bool
) -> DataFrame:
    """Return each document's `key`, its cluster's smallest key (`first`) and `class_size`, and `n_links`.

    `n_links` is only accurate if `count_links` is set.
    """
    spark = prepare(docs.sparkSession)
    signatures = _compute_signatures(docs, forest)
    non_empty = signatures.where("size > 0")
    sets = non_empty.groupBy("digest").agg(
        expr("min(struct(key, node, size)) AS first"), count("*").alias("copies")
    )
    sets = materialize(sets.select("digest", "first.*", "copies"), "shingle_sets")
    prefixes = _find_shared_prefixes(
        get_earliest_version(non_empty, "digest", ["key", "node"]), forest
    )
    dense_clusters = _find_dense_clusters(
        docs, prefixes, sets, forest, block_load, count_links
    )
    assignments = _assign_blocks(prefixes, dense_clusters, block_load).join(
        sets.drop("digest", "size"), "node"
    )
    assignments = materialize(assignments, "itineraries")

    # Comparison costs far more than the data size suggests, so fix the partition count to stop Spark from coalescing.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned = _arrivals(docs, assignments, block_load).repartition(
        num_partitions, "block", "shift"
    )
    compared = partitioned.sortWithinPartitions("block", "shift", "visits").mapInArrow(
        partial(_compare_blocks, forest=forest), "node long, links long, connected long"
    )
    matches = materialize(compared, "links")
    if dense_clusters is not None:
        matches = matches.union(dense_clusters.select("node", "links", "clan"))

    roots = connected_components(matches.selectExpr("node AS a", "connected AS b"))
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    linked_sets = (
        sets.join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .selectExpr(
            "digest",
            "key",
            "copies",
            "nvl(root, node) AS root",
            "copies - 1 + nvl(links, 0) AS n_links",
        )
    )
    linked_sets = materialize(linked_sets.where("n_links > 0"), "linked_sets")
    clusters = linked_sets.groupBy("root").agg(
        F.min("key").alias("first"), F.sum("copies").alias("class_size")
    )
    clustered = lookup(linked_sets.drop("key"), clusters, "root")
    return lookup(
        signatures.select("key", "digest"), clustered, "digest", "left"
    ).selectExpr(
        "key",
        "nvl(first, key) AS first",
        "nvl(class_size, 1) AS class_size",
        "nvl(n_links, 0) AS n_links",
    )


def find_near_duplicates(
    docs: DataFrame,
    forest: LSHForestConfig = DEFAULT_FOREST,
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Cluster near-duplicates and return one row per document: `doc_id`, `class_id`, `class_size` and `n_links`.

    Two documents are linked if the Jaccard similarity of their shingle sets meets the threshold. A cluster is a
    connected component of links, and its `class_id` is its smallest id, with nulls first. Words are lowercased runs
    of letters and digits. A text shorter than one shingle links only to texts with the same words, and a null text
    or one without words has no links. Duplicate rows are linked like any other duplicates. Texts are never
    truncated, and empty input returns no rows.
    """
    clustered = _cluster_documents(docs, forest, block_load, count_links=True)
    return clustered.selectExpr(
        "key.doc_id", "first.doc_id AS class_id", "class_size", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LSHForestConfig = DEFAULT_FOREST,
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Keep one full row per cluster: the one with the smallest id, breaking ties by the smallest text hash."""
    clustered = materialize(
        _cluster_documents(docs, forest, block_load, count_links=False).where(
            "class_size > 1"
        ),
        "classed",
    )
    non_canonical = clustered.where("key != first")
    duplicate_keys = find_duplicate_key_rows(clustered.where("key = first"), "key")
    if duplicate_keys.isEmpty():
        return anti_join_by_row_key(docs, non_canonical)
    deduplicated = first_row_per_group(
        semi_join_by_row_key(docs, duplicate_keys), row_key(), col("doc_id")
    )
    return anti_join_by_row_key(docs, non_canonical.unionByName(duplicate_keys)).union(
        deduplicated
    )
