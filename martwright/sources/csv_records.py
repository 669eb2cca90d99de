"""Split large CSV files into records in parallel, with support for multiline quoted fields.

A task starting mid-file cannot tell whether its first line starts a record or continues a quoted field. Since quotes
are paired, this depends only on the parity of the preceding quote count. Each task reads its block as text lines and
counts locally, then a prefix sum over the block totals gives each block's initial quote state. A line that starts and
ends outside quotes is a complete record and stays in its partition. Only lines of multiline records are shuffled.

This fails if a quote appears in an unquoted field or is never closed. Every line is therefore validated against the
CSV grammar, and malformed files are reported as unsplittable so that a single task can read them sequentially.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.functions.text import matches_pattern, string_literal
from martwright.operators.joins import lookup, union_all, without_keys
from martwright.operators.rollup import aggregate
from martwright.sources.scratch import materialize

# RFC 4180 record grammar: a field is either quoted, with embedded quotes doubled, or contains no quotes.
FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
RECORD_PATTERN = f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"


@dataclass(frozen=True)
class Records:
    """The result of splitting CSV files into records.

    `rows` holds the records of well-formed files: the `text` and the `file`, `block` and `line` where each starts.
    `line` numbers records consecutively within a block, and `is_header` marks a file's first record. Empty lines
    are skipped. `unsplittable` lists the remaining files.
    """

    rows: DataFrame
    unsplittable: DataFrame


def _add_quote_counts(lines: DataFrame) -> DataFrame:
    """Add partition-local counters that do not depend on the initial quote state.

    `flips` counts the partition's preceding lines that have an odd number of quotes. Records start at either even or
    odd `flips`, depending on the initial state, so `line` numbers non-empty lines separately for each parity.
    """

    def add_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_flips = 0
        counts_by_parity = np.zeros((2, 1), np.int64)
        for batch in batches:
            is_odd, is_nonempty = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("is_odd", "is_filled")
            )
            flips = total_flips + np.cumsum(is_odd) - is_odd
            counts_by_parity = counts_by_parity[:, -1:] + np.cumsum(
                is_nonempty & (flips % 2 == [[0], [1]]), axis=1
            )
            total_flips += is_odd.sum()
            line_numbers = np.choose(flips % 2, counts_by_parity)
            yield batch.append_column("flips", pa.array(flips)).append_column(
                "line", pa.array(line_numbers)
            )

    flagged = lines.selectExpr(
        "*",
        """(octet_length(text) - octet_length(replace(text, '"'))) % 2 = 1 AS is_odd""",
        "text <> '' AS is_filled",
        "monotonically_increasing_id() AS place",
    )
    return flagged.mapInArrow(
        add_counters, flagged.selectExpr("*", "0L AS flips", "0L AS line").schema
    )


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute the per-block offset that converts partition-local `flips` to a file-level count."""
    measures = {"own": "count_if(is_odd)", "first": "min(flips)", "top": "min(place)"}
    blocks = aggregate(lines, ["file", "block"], measures)
    prefix_sum = "sum(own) OVER (PARTITION BY file ORDER BY block) - own"
    return blocks.selectExpr("file", "block", "top", f"{prefix_sum} - first AS offset")


def split_records(lines: DataFrame, line_sep: str) -> Records:
    """Assemble CSV records from `text` lines that are still in read order, each with its `file` and `block` offset."""
    lines = materialize(_add_quote_counts(lines), "delivered_lines")
    lines = lookup(
        lines,
        materialize(_compute_block_offsets(lines), "block_offsets"),
        ["file", "block"],
    ).selectExpr(
        *("file", "block", "place", "line", "text", "is_filled"),
        "block = 0 AND place = top AS is_header",
        "(flips + offset) DIV 2 AS spanning",
        "(flips + offset) % 2 = 1 AS begins_inside",
        "begins_inside <> is_odd AS ends_inside",
    )
    balanced_text = (
        """concat(if(begins_inside, '"', ''), text, if(ends_inside, '"', ''))"""
    )
    # Spark's single-record CSV parser treats U+FFFF as the end of the record.
    is_valid_line = rf"""(NOT contains(text, '"') OR {matches_pattern(balanced_text, RECORD_PATTERN)}) AND NOT contains(text, '\uFFFF')"""
    has_balanced_quotes = "count_if(begins_inside) = count_if(ends_inside)"
    is_splittable = f"bool_and({is_valid_line} AND (is_filled OR NOT is_header)) AND {has_balanced_quotes}"
    file_checks = aggregate(lines, "file", {"is_sound": is_splittable})
    unsplittable = materialize(
        file_checks.where("NOT is_sound").select("file"), "unsplittable_files"
    )

    lines = without_keys(lines, unsplittable, "file")
    start_columns = ["block", "line", "is_header"]
    single_line = lines.where(
        "is_filled AND NOT begins_inside AND NOT ends_inside"
    ).select("file", *start_columns, "text")
    record_aggs = {
        "begins": f"min(struct({', '.join(start_columns)})) FILTER (WHERE NOT begins_inside)",
        "text": f"array_join(sort_array(collect_list(struct(block, place, text))).text, {string_literal(line_sep)})",
    }
    multiline = aggregate(
        lines.where("begins_inside OR ends_inside"), ["file", "spanning"], record_aggs
    )
    return Records(
        union_all([single_line, multiline.select("file", "begins.*", "text")]),
        unsplittable,
    )
