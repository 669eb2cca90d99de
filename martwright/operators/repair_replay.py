"""Replay a history segment's requests in queue order. This is the only sequential step of late-arrival repair.

Spark groups and sorts the rows and limits the segment size (see `repair`). This module is pickled by value for
the executors, so it must not import anything from the package.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
import pyarrow.compute as pc

NO_SCD2_CHANGE = "NO_SCD2_CHANGE"
BOUNDARY_CONFLICT = "BOUNDARY_CONFLICT"
MERGE_WITH_NEXT = "MERGE_WITH_NEXT"
SPLIT_INSERT = "SPLIT_INSERT"

READ_COLUMNS = ("_stretch", "_request", "_state", "_start", "_end", "_source")
WRITTEN_COLUMNS = ("_start", "_end", "_source", "_changed", "_decision")


@dataclass(slots=True)
class TimelineEntry:
    """An existing period, or a repair request (with its id in `request`) that becomes a period on a split."""

    stretch: object
    request: int | None
    state: str
    start: int
    end: int | None
    source: int
    changed: bool = False
    decision: str | None = None


def apply_request(periods: list[TimelineEntry], request: TimelineEntry) -> str:
    """Apply a request to `periods` in place and return the decision.

    `periods` must be sorted by start time and cover the request's timestamp.
    """
    next_index = bisect_right(periods, request.start, key=attrgetter("start"))
    containing = periods[next_index - 1]
    if request.state == containing.state:
        return NO_SCD2_CHANGE
    if request.start == containing.start:
        return BOUNDARY_CONFLICT
    old_end, containing.end, containing.changed = containing.end, request.start, True
    successor = periods[next_index] if next_index < len(periods) else None
    if successor and successor.start == old_end and successor.state == request.state:
        successor.start, successor.source, successor.changed = (
            request.start,
            request.source,
            True,
        )
        return MERGE_WITH_NEXT
    request.end, request.changed = old_end, True
    periods.insert(next_index, request)
    return SPLIT_INSERT


def replay_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay a partition sorted by segment. Each segment must list its periods, then its requests in queue order."""
    buffered = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if buffered is not None:
            table = pa.concat_tables([buffered, table])
        last_segment_start = pc.index(table["_stretch"], table["_stretch"][-1]).as_py()
        yield from _replay_requests(table.slice(0, last_segment_start))
        buffered = table.slice(last_segment_start)
    if buffered is not None:
        yield from _replay_requests(buffered)


def _replay_requests(table: pa.Table) -> list[pa.RecordBatch]:
    entries = list(
        map(TimelineEntry, *(table[name].to_pylist() for name in READ_COLUMNS))
    )
    for _, segment in groupby(entries, key=attrgetter("stretch")):
        periods = []
        for entry in segment:
            if entry.request is None:
                periods.append(entry)
            else:
                entry.decision = apply_request(periods, entry)
    for name in WRITTEN_COLUMNS:
        values = pa.array(
            [getattr(entry, name[1:]) for entry in entries], table[name].type
        )
        table = table.set_column(table.schema.get_field_index(name), name, values)
    return table.to_batches()
