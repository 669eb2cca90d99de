"""Exact deduplication that shuffles a few bytes per document, and full texts only for duplicate candidates.

Implements the fingerprint exchange of Sanders, Schlag and Müller (2013):

1. Each partition hashes its texts to short fingerprints and sends them, sorted and Golomb-coded, to the owners of
   their hash ranges.
2. Each owner responds to every message with a bitmap of the fingerprints that it received more than once. With very
   many owners, a partition would have only a few fingerprints for each. It then writes to a bounded number of relays,
   which merge the messages of many partitions, query the owners, and forward the responses.
3. Each partition reads its responses from shared storage. A text whose fingerprint was received once is unique and
   is not shuffled. The others are duplicate candidates, which are shuffled and compared byte for byte.

Texts are equal if they are identical after lower-casing A-Z, and null is treated as empty. A row is marked unique
only by a fingerprint that its own partition sent, so the result is exact even if the rows are partitioned differently
on the second pass: more of them are then compared. Each row's candidate status is computed once and materialized.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc_nulls_last,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from xxhash import xxh3_64_intdigest

from martwright.llm.arrays import lengths_to_offsets
from martwright.llm.golomb import decode_sorted, encode_sorted
from martwright.llm.runtime import resolve_filesystem, prepare
from martwright.llm.tables import first_row_per_group, lower_ascii, temp_column_name
from martwright.operators.joins import lookup
from martwright.sources.scratch import materialize, scratch_location

# Fingerprint bits beyond the bit length of the row count. Gives a false positive rate of about 1 in 1,000.
EXTRA_HASH_BITS = 10
FINGERPRINTS_PER_OWNER = 4_000_000

# Caps both the messages sent per partition and the number of directories that responses are written to.
FAN_OUT = 256

_MESSAGE_SCHEMA = "sender long, owner long, code binary"
_RESPONSE_SCHEMA = f"{_MESSAGE_SCHEMA}, repeated binary"


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    return pc.ascii_lower(texts.fill_null("")).cast(pa.large_binary()).to_pylist()


def _build_messages(
    sender: int, values: np.ndarray, span: int, first_owner: int = 0
) -> pa.RecordBatch:
    """Build one message per owner, each covering a range of `span` values. A value is sent at most twice."""
    distinct, counts = np.unique(values, return_counts=True)
    owners, local_values = np.divmod(np.repeat(distinct, np.minimum(counts, 2)), span)
    recipients, starts = np.unique(owners, return_index=True)
    codes = [encode_sorted(message) for message in np.split(local_values, starts[1:])]
    return pa.record_batch(
        {
            "sender": np.full(len(codes), sender),
            "owner": first_owner + recipients,
            "code": codes,
        }
    )


def _unique_values(
    responses: Iterable[dict], span: int, first_owner: int = 0
) -> Iterator[np.ndarray]:
    """Yield the values in each response that are not flagged as duplicates."""
    for response in responses:
        sent = (response["owner"] - first_owner) * span + decode_sorted(
            response["code"]
        )
        yield sent[
            np.unpackbits(
                np.frombuffer(response["repeated"], np.uint8), count=len(sent)
            )
            == 0
        ]


@dataclass(frozen=True)
class Exchange:
    """An exchange of `bits`-bit fingerprints among `owners` owners, with responses stored at the path `answers`."""

    bits: int
    owners: int
    answers: str

    def fingerprints(self, texts: list[bytes]) -> np.ndarray:
        return (
            np.fromiter(map(xxh3_64_intdigest, texts), np.uint64, len(texts))
            >> (64 - self.bits)
        ).view(np.int64)

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fingerprint a partition's texts and yield its outgoing messages."""
        hashed = [
            (batch["sender"][0], self.fingerprints(_normalise_texts(batch["text"])))
            for batch in batches
            if batch
        ]
        if hashed:
            yield _build_messages(
                hashed[0][0].as_py(),
                np.concatenate([values for _, values in hashed]),
                self.span,
            )

    def cleared(self, sender: int) -> np.ndarray:
        """Return a partition's globally unique fingerprints, sorted and followed by an out-of-range sentinel."""
        return np.sort(
            np.concatenate(
                [*_unique_values(self._answers_to(sender), self.span), [1 << self.bits]]
            )
        )

    def _answers_to(self, sender: int) -> Iterator[dict]:
        """Read the responses for `sender`. Files are sorted by sender, so row groups are pruned by their statistics."""
        fs, path = resolve_filesystem(f"{self.answers}/shelf={sender % self.owners}")
        files = fs.get_file_info(FileSelector(path, allow_not_found=True))
        for reader in (
            pq.ParquetFile(file.path, filesystem=fs)
            for file in files
            if file.extension == "parquet"
        ):
            for row_group in range(reader.num_row_groups):
                sender_stats = reader.metadata.row_group(row_group).column(0).statistics
                if sender_stats.min <= sender <= sender_stats.max:
                    responses = reader.read_row_group(row_group, use_threads=False)
                    yield from responses.filter(
                        pc.equal(responses["sender"], sender)
                    ).to_pylist()

    def screen(
        self, batches: Iterator[tuple[pa.Array, pa.Array]]
    ) -> Iterator[tuple[list[bytes], np.ndarray]]:
        """Yield the normalised texts and a duplicate candidate mask for each (senders, texts) batch of a partition."""
        unique_hashes = None
        for senders, texts in batches:
            if unique_hashes is None:
                unique_hashes = self.cleared(senders[0].as_py())
            normalised = _normalise_texts(texts)
            hashes = self.fingerprints(normalised)
            yield normalised, unique_hashes[
                np.searchsorted(unique_hashes, hashes)
            ] != hashes

    @property
    def span(self) -> int:
        return -(-(1 << self.bits) // self.owners)


def _decode_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode messages into their concatenated values and the offsets that delimit each message."""
    decoded = [decode_sorted(code) for code in messages["code"].to_pylist()]
    return np.concatenate(decoded), lengths_to_offsets(list(map(len, decoded)))


def _attach_duplicate_bitmaps(
    messages: pa.Table, is_duplicate: Callable[[np.ndarray], np.ndarray]
) -> pa.Table:
    """Append a duplicate bitmap to each message. Tasks are stateless, so a response must include its message."""
    values, offsets = _decode_messages(messages)
    duplicate_mask = is_duplicate(values)
    bitmaps = pa.array(
        np.packbits(duplicate_mask[start:end]).tobytes()
        for start, end in pairwise(offsets)
    )
    return messages.select(["sender", "owner", "code"]).append_column(
        "repeated", bitmaps
    )


def _build_responses(messages: pa.Table) -> pa.Table:
    def is_duplicate(values: np.ndarray) -> np.ndarray:
        _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
        return counts[inverse] > 1

    return _attach_duplicate_bitmaps(messages, is_duplicate)


def _exchange_direct(messages: DataFrame, n_owners: int) -> DataFrame:
    return (
        messages.repartition(n_owners, "owner")
        .groupBy("owner")
        .applyInArrow(_build_responses, _RESPONSE_SCHEMA)
    )


def _exchange_via_relays(
    messages: DataFrame, exchange: Exchange, n_splits: int
) -> DataFrame:
    """Compute responses via relays, using `n_splits` owners and `n_splits` relays per hash range."""
    span = -(-exchange.span // n_splits)

    def merge_messages(group: pa.Table) -> pa.Table:
        relay = group["relay"][0].as_py()
        owner = group["owner"][0].as_py()
        return pa.Table.from_batches(
            [_build_messages(relay, _decode_messages(group)[0], span, owner * n_splits)]
        )

    def forward_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
        unique = np.concatenate(
            [
                *_unique_values(
                    responses.to_pylist(), span, group["owner"][0].as_py() * n_splits
                )
            ]
        )
        return _attach_duplicate_bitmaps(
            group, partial(np.isin, test_elements=unique, invert=True)
        )

    routed = materialize(
        messages.selectExpr("*", f"owner * {n_splits} + sender % {n_splits} AS relay"),
        "relayed_messages",
    )
    responses = _exchange_direct(
        routed.groupBy("relay").applyInArrow(merge_messages, _MESSAGE_SCHEMA),
        exchange.owners * n_splits,
    )
    return (
        routed.groupBy("relay")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(forward_responses, _RESPONSE_SCHEMA)
    )


def exchange_fingerprints(
    docs: DataFrame, extra_bits: int = EXTRA_HASH_BITS, fan_out: int = FAN_OUT
) -> Exchange:
    """Send every partition's fingerprints to their owners and write the responses, bucketed by sender."""
    spark = prepare(docs.sparkSession)
    n_rows = docs.count()
    n_owners = max(
        spark.sparkContext.defaultParallelism, -(-n_rows // FINGERPRINTS_PER_OWNER)
    )
    bits = max(n_rows.bit_length() + extra_bits, 1)
    n_ranges = min(n_owners, fan_out)
    exchange = Exchange(bits, n_ranges, scratch_location(spark, "copy_answers"))
    messages = docs.select(spark_partition_id().alias("sender"), "text").mapInArrow(
        exchange.send, _MESSAGE_SCHEMA
    )
    n_splits = -(-n_owners // fan_out)
    responses = (
        _exchange_direct(messages, n_owners)
        if n_splits == 1
        else _exchange_via_relays(messages, exchange, n_splits)
    )
    bucketed = responses.withColumn("shelf", col("sender") % n_ranges).repartition(
        "shelf"
    )
    writer = bucketed.sortWithinPartitions("shelf", "sender").write.option(
        "parquet.block.size", 1 << 20
    )
    writer.partitionBy("shelf").parquet(exchange.answers)
    return exchange


def find_exact_duplicates(
    docs: DataFrame, extra_bits: int = EXTRA_HASH_BITS
) -> DataFrame:
    """Return one row per document: `doc_id`, `keep_id`, `group_size`, `kept`, and `text_sha256` of the normalised text.

    Among duplicates, the row with the largest id is kept; a null id ranks lowest. Every group has exactly one kept row,
    even if that row is repeated. Texts are compared in full regardless of length. Empty input returns no rows.
    """
    exchange = exchange_fingerprints(docs, extra_bits)

    @arrow_udf("text_sha256 string, suspect binary")
    def hash_and_screen(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, candidate_mask in exchange.screen(batches):
            digests = pa.array(
                [sha256(text).hexdigest() for text in texts], pa.string()
            )
            candidate_texts = pa.array(texts, pa.binary(), mask=~candidate_mask)
            yield pa.StructArray.from_arrays(
                [digests, candidate_texts], ["text_sha256", "suspect"]
            )

    with_sender = docs.select("doc_id", spark_partition_id().alias("sender"), "text")
    screened = with_sender.select(
        "doc_id", hash_and_screen("sender", "text").alias("found")
    ).select("doc_id", "found.*")
    screened = materialize(
        screened.withColumn("row", monotonically_increasing_id()), "examined_texts"
    )
    candidates = screened.where("suspect IS NOT NULL")
    dedup_keys = ["text_sha256", "suspect"]
    groups = candidates.groupBy(*dedup_keys).agg(
        expr("max(struct(doc_id, row)) AS last"), expr("count(*) AS size")
    )
    compared = lookup(candidates, groups, dedup_keys).selectExpr(
        "doc_id",
        "last.doc_id AS keep_id",
        "size AS group_size",
        "row = last.row AS kept",
        "text_sha256",
    )
    unique = screened.where("suspect IS NULL").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "text_sha256"
    )
    return unique.unionByName(compared)


def drop_exact_duplicates(
    docs: DataFrame, extra_bits: int = EXTRA_HASH_BITS
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all their columns. Only candidates are shuffled."""
    exchange = exchange_fingerprints(docs, extra_bits)

    @arrow_udf("boolean")
    def is_candidate(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return (
            pa.array(candidate_mask) for _, candidate_mask in exchange.screen(batches)
        )

    flag_col = f"suspected{temp_column_name()}"
    location = scratch_location(docs.sparkSession, "screened_documents")
    flagged = docs.withColumn(flag_col, spark_partition_id())
    flagged = flagged.withColumn(flag_col, is_candidate(flag_col, "text"))
    flagged.write.partitionBy(flag_col).parquet(location)
    staged = docs.sparkSession.read.schema(flagged.schema).parquet(location)
    normalised_text = lower_ascii(coalesce("text", lit("")))
    deduplicated = first_row_per_group(
        staged.where(flag_col), normalised_text, desc_nulls_last("doc_id")
    )
    return staged.where(f"NOT {flag_col}").union(deduplicated).drop(flag_col)
