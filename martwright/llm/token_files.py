"""Store a corpus as a single stream of token ids in binary files, with random access to any token.

Each task writes one file matching `LOCATION/tokens/*.dac`. A file is a sequence of segments holding whole documents:

    b"TOKENDAC", int64 number of documents n
    int64 doc_id[n], int64 is_null[n], int64 end[n]: document ids, their null flags and token end offsets
    token ids as directly addressable codes (see `direct_codes`)

`LOCATION/segments` is a Parquet manifest of each segment's file location and start position in the stream. It is
written last and lists only successful task attempts, so orphaned files from a lost executor are never read.
"""

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import accumulate, chain, groupby
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from martwright.llm.arrays import to_list_array, lengths_to_offsets
from martwright.llm.direct_codes import DirectAccessCodes, encode_codes
from martwright.llm.pieces import LibraryTokenizer, PieceEncoder, require_splittable
from martwright.llm.runtime import (
    resolve_filesystem,
    prepare,
    slice_batches,
    split_by_size,
)
from martwright.operators.joins import lookup
from martwright.sources.files import Folder
from martwright.sources.scratch import materialize

MAGIC = b"TOKENDAC"
SEGMENT_TOKENS = 1 << 20
TOKENS_PER_READ = 1 << 16

_MANIFEST_SCHEMA = "part long, file string, offset long, size long, n_documents long, n_tokens long, tokens_before long"


@lru_cache(maxsize=1)
def _get_cached_encoder(description: str) -> PieceEncoder:
    """Return the library tokenizer wrapped in a piece cache. Each worker reuses both across tasks."""
    return PieceEncoder(LibraryTokenizer(description).encode_pieces)


def _iter_segments(
    batches: Iterable[pa.RecordBatch], encoder: PieceEncoder, segment_tokens: int
) -> Iterator[pa.Table]:
    """Encode and buffer documents, yielding one table per segment."""
    buffer, n_tokens = [], 0
    for batch in slice_batches(batches, segment_tokens):
        buffer.append(
            pa.record_batch({"doc_id": batch["doc_id"], "ids": encoder(batch["text"])})
        )
        n_tokens += len(buffer[-1]["ids"].values) + len(batch)
        if n_tokens >= segment_tokens:
            yield pa.Table.from_batches(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialise_segment(documents: pa.Table, end_id: int) -> tuple[bytes, int]:
    """Serialise a segment and return its bytes and token count."""
    doc_ids = documents["doc_id"]
    token_lists = documents["ids"].combine_chunks()
    lengths = token_lists.value_lengths().to_numpy()
    token_ids = np.insert(
        token_lists.flatten().to_numpy(), lengths_to_offsets(lengths)[1:], end_id
    )
    header = [
        [len(token_lists)],
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(),
        lengths_to_offsets(lengths + 1)[1:],
    ]
    return MAGIC + np.concatenate(header, dtype="<i8").tobytes() + encode_codes(
        token_ids
    ), len(token_ids)


def _write_part(
    batches: Iterator[pa.RecordBatch],
    location: str,
    description: Broadcast,
    end_id: int,
    segment_tokens: int,
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = _get_cached_encoder(description.value)
    partition_id = TaskContext.get().partitionId()
    tokens_before = 0
    (fs, root), relative_path = (
        resolve_filesystem(location),
        f"tokens/{partition_id:06}-{uuid4().hex}.dac",
    )
    fs.create_dir(f"{root}/tokens")
    with fs.open_output_stream(f"{root}/{relative_path}") as output:
        for documents in _iter_segments(
            chain([first_batch], batches), encoder, segment_tokens
        ):
            content, n_tokens = _serialise_segment(documents, end_id)
            segment_location = {
                "part": partition_id,
                "file": relative_path,
                "offset": output.tell(),
                "size": len(content),
            }
            counts = {
                "n_documents": len(documents),
                "n_tokens": n_tokens,
                "tokens_before": tokens_before,
            }
            output.write(content)
            tokens_before += n_tokens
            yield pa.RecordBatch.from_pylist([segment_location | counts])


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int,
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Encode full texts with the `tokenizers` library, append `end_id` to each, and write them in `doc_id` order.

    Null texts are treated as empty. Null ids sort first, ties are broken by text hash, and duplicate rows are all
    written. Empty input produces a corpus with no segments. The location must be new and accessible from every
    executor. Texts are shuffled once, and only one token count per partition is collected to the driver.
    """
    spark = prepare(docs.sparkSession)
    folder = Folder(spark, location)
    if folder.exists("segments"):
        raise FileExistsError(f"{location} already holds token files.")
    config = json.loads(Path(tokenizer_file).read_bytes()) | {
        "truncation": None,
        "padding": None,
    }
    require_splittable(config)
    broadcast_config = spark.sparkContext.broadcast(json.dumps(config))
    write_partition = partial(
        _write_part,
        location=folder.location,
        description=broadcast_config,
        end_id=end_id,
        segment_tokens=segment_tokens,
    )
    hashed_docs = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("tie"), "text"
    )
    sorted_docs = hashed_docs.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    segments = materialize(
        sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA), "token_segments"
    )

    token_counts = dict(segments.groupBy("part").sum("n_tokens").collect())
    starts = accumulate(
        (
            token_counts.get(partition_id, 0)
            for partition_id in range(max(token_counts, default=0))
        ),
        initial=0,
    )
    partition_offsets = spark.createDataFrame(
        pa.Table.from_pylist(
            [{"part": i, "start": start} for i, start in enumerate(starts)]
        )
    )
    manifest = segments.join(broadcast(partition_offsets), "part").withColumn(
        "start", expr("start + tokens_before")
    )
    manifest.drop("part", "tokens_before").write.parquet(folder / "segments")


class Segment:
    """One segment of a token file. Mounted files are memory-mapped; remote stores are read by byte range."""

    def __init__(self, location: str, file: str, offset: int, size: int):
        fs, root = resolve_filesystem(location)
        with fs.open_input_file(f"{root}/{file}") as source:
            source.seek(offset)
            content = np.frombuffer(source.read_buffer(size), np.uint8)
        if len(content) != size or content[:8].tobytes() != MAGIC:
            raise ValueError(f"{file} has no whole segment at byte {offset}.")
        n_documents = int(content[8:16].view("<i8")[0])
        doc_ids, is_null, end_offsets = np.frombuffer(
            content, "<i8", 3 * n_documents, 16
        ).reshape(3, n_documents)
        self.doc_ids = pa.array(doc_ids, mask=is_null > 0)
        self.bounds = np.concatenate([[0], end_offsets])
        self.tokens = DirectAccessCodes(content[16 + 24 * n_documents :])


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each document's `doc_id`, `start` position in the stream, and `token_ids`, including the end token."""
    location = Folder(prepare(spark), location).location

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            segment = Segment(location, entry["file"], entry["offset"], entry["size"])
            for doc_slice in split_by_size(np.diff(segment.bounds), TOKENS_PER_READ):
                offsets = segment.bounds[doc_slice.start : doc_slice.stop + 1]
                token_ids = to_list_array(
                    segment.tokens.between(offsets[0], offsets[-1]).view(np.int32),
                    offsets - offsets[0],
                )
                starts = entry["start"] + offsets[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": segment.doc_ids[doc_slice],
                        "start": starts,
                        "token_ids": token_ids,
                    }
                )

    # Manifest rows are tiny but expensive to process, so set the partition count explicitly instead of by data size.
    manifest = spark.read.parquet(f"{location}/segments")
    repartitioned = manifest.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "start"
    )
    return repartitioned.mapInArrow(
        read_segments, "doc_id long, start long, token_ids array<int>"
    )


def tokens_at(positions: DataFrame, location: str) -> DataFrame:
    """Look up the `token_id` at each stream `position` by random access. Null or out-of-range positions are dropped."""
    spark = prepare(positions.sparkSession)
    location = Folder(spark, location).location

    def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for start, rows in groupby(batch["start"].to_pylist()):
                segment_rows = batch.slice(row_offset, sum(1 for _ in rows))
                segment = Segment(
                    location,
                    *(
                        segment_rows[name][0].as_py()
                        for name in ("file", "offset", "size")
                    ),
                )
                token_ids = segment.tokens.at(
                    segment_rows["position"].to_numpy() - start
                ).view(np.int32)
                yield pa.record_batch(
                    {"position": segment_rows["position"], "token_id": token_ids}
                )
                row_offset += len(segment_rows)

    blocks_expr = f"explode(sequence(start DIV {SEGMENT_TOKENS}, (start + n_tokens - 1) DIV {SEGMENT_TOKENS})) AS block"
    manifest = spark.read.parquet(f"{location}/segments").selectExpr("*", blocks_expr)
    requested = positions.selectExpr(
        "CAST(position AS long)", f"position DIV {SEGMENT_TOKENS} AS block"
    )
    joined = lookup(
        requested,
        manifest,
        "block",
        where="position >= start AND position < start + n_tokens",
    )
    return joined.sortWithinPartitions("position").mapInArrow(
        read_tokens, "position long, token_id int"
    )
