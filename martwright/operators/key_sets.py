"""Key membership tests and lookups that avoid shuffling wide rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from martwright.operators.joins import (
    Key,
    flag_matching_keys,
    key_columns,
    lookup,
    semi_join,
    without_keys,
)
from martwright.operators.versions import latest_version
from martwright.sources.id_ranges import IdSet, count_rows_by_id

# Broadcast threshold for a packed lookup table, estimated at 8 bytes per value plus about 100 per block of 64 ids.
PACKED_BYTES = 40 << 20


def is_long_key(rows: DataFrame, key: Key) -> bool:
    """Return whether the key is a single bigint column."""
    return [dtype for _, dtype in rows.select(*key_columns(key)).dtypes] == ["bigint"]


def repeated_ids(rows: DataFrame, column: str) -> IdSet:
    """Return the ids, including null, that occur more than once. Only per-id counts are shuffled."""
    return IdSet.stored(count_rows_by_id(rows, column).where("count > 1"), column)


def deduplicate_latest(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Keep the `latest_version` of each key, shuffling only rows with duplicate ids.

    The input is scanned more than once, so it should be cheap to read.
    """
    duplicate_ids = repeated_ids(rows, key)
    return duplicate_ids.outside(rows).unionByName(
        latest_version(duplicate_ids.among(rows), key, order)
    )


def lookup_value(
    rows: DataFrame, lookup_df: DataFrame, key: str, value: str, how: str = "inner"
) -> DataFrame:
    """Look up a single numeric or temporal column by id, using an inner or left join.

    Dense ids are packed into bitmaps with arrays of their values, which takes a fraction of the space of a hash
    table. The packed table is broadcast to avoid shuffling `rows`. Falls back to a regular `lookup` if the table is
    too large or contains duplicate ids.
    """
    lookup_df = lookup_df.select(key, value).where(f"{key} IS NOT NULL")
    block_id = f"shiftright(bigint({key}), 6)"
    bit_mask = f"shiftleft(1L, int({key} & 63))"
    blocks = lookup_df.groupBy(expr(f"{block_id} AS _block"))
    bitmap = expr(f"bit_or({bit_mask}) AS _bits")
    sizes = blocks.agg(bitmap, expr("count(*) AS n"))
    (can_broadcast,) = sizes.selectExpr(
        f"sum(8 * n + 100) <= {PACKED_BYTES} AND every(n = bit_count(_bits))"
    ).first()
    if not can_broadcast:
        return lookup(rows, lookup_df, key, how)
    packed = blocks.agg(
        bitmap,
        expr(f"sort_array(collect_list(struct({key}, {value}))).{value} AS _values"),
    )
    joined = rows.join(
        broadcast(packed),
        expr(f"{block_id} = _block AND (_bits & {bit_mask}) <> 0"),
        how,
    )
    value_index = f"bit_count(_bits & ~shiftleft(-1L, int({key} & 63)))"
    return joined.selectExpr(
        "* EXCEPT (_block, _bits, _values)", f"_values[{value_index}] AS {value}"
    )


class KeySet:
    """A reusable set of a DataFrame's keys for membership tests. Keys containing a null never match.

    Results are the same as those of `semi_join`, `without_keys` and `flag_matching_keys`, which shuffle all rows. Here,
    if the first key column is a bigint id, rows are prefiltered with that column's `IdSet`, computed on first use. A
    single-column key then needs no further join, and a composite key joins only the rows with a matching id.
    """

    def __init__(self, rows: DataFrame, key: Key):
        self._rows = rows
        self._key = key
        self._is_id = is_long_key(rows, key)
        first_col = key_columns(key)[0]
        self._ids = (
            IdSet(rows.where(f"{first_col} IS NOT NULL"), first_col)
            if is_long_key(rows, first_col)
            else None
        )

    def among(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        rows = self._ids.among(rows) if self._ids else rows
        return rows if self._is_id else semi_join(rows, self._rows, self._key)

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        if not self._ids:
            return without_keys(rows, self._rows, self._key)
        unmatched = self._ids.outside(rows)
        return (
            unmatched
            if self._is_id
            else unmatched.unionByName(
                without_keys(self._ids.among(rows), self._rows, self._key)
            )
        )

    def flag(self, rows: DataFrame, flag: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key is in the set."""
        return (
            self._ids.flag(rows, flag)
            if self._is_id
            else flag_matching_keys(rows, self._rows, self._key, flag)
        )
