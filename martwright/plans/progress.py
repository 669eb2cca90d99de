"""Watermark tracking for the input tables of each load step."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from martwright.sources.warehouse import Draft, Tables


@dataclass(frozen=True)
class Changes:
    """A step's unprocessed input: the new or updated `rows` of each changed table. Falsy if there are none.

    If `start_over` is set, `rows` holds the full tables, because the step is new or too far behind to read incrementally.
    """

    rows: dict[str, DataFrame]
    start_over: bool = False

    def __bool__(self) -> bool:
        return bool(self.rows)


def mark_as_read(draft: Draft, step: str, table_names: Iterable[str]) -> dict[str, int]:
    """Advance a step's watermarks to each table's latest load, and return the previous watermarks."""
    key = f"read_by/{step}"
    previous, draft.marks[key] = draft.marks.get(key, {}), {
        name: draft.table(name).last_load for name in table_names
    }
    return {name: previous.get(name, 0) for name in draft.marks[key]}


def has_read(tables: Tables, step: str, table_names: Iterable[str]) -> bool:
    """Return whether a step has processed the latest load of every given table."""
    watermarks = tables.marks.get(f"read_by/{step}", {})
    return all(
        name in tables and watermarks.get(name) == tables.table(name).last_load
        for name in table_names
    )


def consume_changes(draft: Draft, step: str, table_names: Iterable[str]) -> Changes:
    """Return the tables' changes since a step last published. The new watermarks are committed with this draft."""
    watermarks = mark_as_read(draft, step, table_names)
    if any(
        load_id < draft.table(name).settled_load for name, load_id in watermarks.items()
    ):
        return Changes({name: draft[name] for name in watermarks}, start_over=True)
    return Changes(
        {
            name: draft.since(name, load_id)
            for name, load_id in watermarks.items()
            if load_id < draft.table(name).last_load
        }
    )
