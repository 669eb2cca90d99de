"""Upserts with change detection: determine which rows a load must insert or update in a keyed table."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from martwright.functions.times import timestamp_literal


@dataclass(frozen=True)
class AuditColumns:
    """The names of the columns that record when a row was inserted and last updated."""

    inserted: str
    changed: str

    def action_since(self, start: datetime) -> str:
        """Build a SQL expression classifying a row as INSERTED, UPDATED or UNCHANGED by loads at or after `start`."""
        return (
            f"CASE WHEN {self.inserted} >= {timestamp_literal(start)} THEN 'INSERTED' "
            f"WHEN {self.changed} >= {timestamp_literal(start)} THEN 'UPDATED' ELSE 'UNCHANGED' END"
        )


@dataclass(frozen=True)
class MergeSpec:
    """Upsert configuration for a table with one row per `key`.

    A row is updated only if one of the `compared` columns differs. Its `surrogate` key is the `version` that first
    created it, so it needs no sequence generator and is stable across retries. For each column in `remembered`,
    `previous_<column>` holds its value before the last update.
    """

    key: str
    surrogate: str
    version: str
    compared: tuple[str, ...]
    stamps: AuditColumns
    remembered: tuple[str, ...] = ()


def changed_rows(
    source: DataFrame, target: DataFrame | None, spec: MergeSpec, now: datetime
) -> DataFrame:
    """Return the new and changed source rows in the target table's schema.

    An updated row takes all its new values, including nulls, but keeps its surrogate key and insert timestamp.
    Target rows missing from the source are left unchanged. `target` is None on the initial load.
    """
    inserted_column = spec.stamps.inserted
    changed_column = spec.stamps.changed
    if target is None:
        return source.selectExpr(
            f"{spec.version} AS {spec.surrogate}",
            "*",
            *(
                f"if(false, {column}, NULL) AS previous_{column}"
                for column in spec.remembered
            ),
            f"{timestamp_literal(now)} AS {inserted_column}",
            f"{timestamp_literal(now)} AS {changed_column}",
        )
    values = f"struct({', '.join(spec.compared)})"
    preserved = (
        f"struct({', '.join([spec.surrogate, inserted_column, *spec.remembered])})"
    )
    joined = source.join(
        target.selectExpr(spec.key, f"{values} AS _values", f"{preserved} AS _kept"),
        spec.key,
        "left",
    )
    return joined.where(f"NOT {values} <=> _values").selectExpr(
        f"coalesce(_kept.{spec.surrogate}, {spec.version}) AS {spec.surrogate}",
        "* EXCEPT (_values, _kept)",
        *(f"_kept.{column} AS previous_{column}" for column in spec.remembered),
        f"coalesce(_kept.{inserted_column}, {timestamp_literal(now)}) AS {inserted_column}",
        f"{timestamp_literal(now)} AS {changed_column}",
    )
