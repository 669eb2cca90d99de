"""Compare running totals of written numbers with a limit exactly, however many decimals the numbers have.

Decimals hold eighteen places safely, and that settles almost every row. Only a total that lies so close under its limit
that the cut-off digits could lift it over is settled by long addition of those digits, nine at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martwright.functions.parsing import truncate_decimals, extract_excess_decimals
from martwright.operators.joins import lookup, union_all, semi_join
from martwright.operators.rollup import aggregate
from martwright.operators.sequences import Sequences, running_sum
from martwright.session import run_concurrently
from martwright.sources.scratch import materialize

_BASE = 10**9


def over_limit(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    text: str,
    limit: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """The rows at which their key's running total of the positive number in `text` is above their `limit`.

    Rows over the limit stay in the total: against a limit of 3, the values 2, 2 and 1 lose the last two. `order` must
    be total within a key. `sized_by` is a cheaper frame that holds at least the rows' keys and texts.
    """
    long_numbers = (rows if sized_by is None else sized_by).where(
        f"length({text}) > 19"
    )
    sequences, all_short = run_concurrently(
        rows.sparkSession,
        [lambda: Sequences.of(rows, key, order, sized_by), long_numbers.isEmpty],
    )
    totals = {"_total": running_sum(truncate_decimals(text))}
    if all_short:
        return sequences.scan(**totals).where(f"_total > {limit}").rows().drop("_total")
    scanned = sequences.scan(
        **totals, _cut=running_sum(f"int({extract_excess_decimals(text)} <> '')")
    ).rows()
    room = f"CAST(try_cast({limit} - _total AS decimal(18,18)) * {10**18}BD AS bigint) AS _room"
    scanned = materialize(scanned.selectExpr("*", room), "running_totals")
    close = scanned.where(f"_total <= {limit} AND _room < _cut")
    lifted = close.join(
        _sum_truncated_digits(scanned, close, key, order, text), [key, *order]
    ).where("_sum.carry > _room OR (_sum.carry = _room AND _sum.has_rest)")
    return union_all([scanned.where(f"_total > {limit}"), lifted]).select(*rows.columns)


def _sum_truncated_digits(
    rows: DataFrame, asked: DataFrame, key: str, order: Sequence[str], text: str
) -> DataFrame:
    """For each asked row, what the cut-off digits up to it `carry` into the 18th place, and whether a rest is left."""
    groups = f"posexplode(regexp_extract_all({extract_excess_decimals(text)}, '.{{1,9}}', 0)) AS (place, digits)"
    addends = semi_join(rows, asked, key).selectExpr(key, *order, groups)
    questions = lookup(
        asked.selectExpr(key, *order, "true AS asked"),
        addends.select(key, "place").distinct(),
        key,
    )
    columns = union_all([addends, questions]).selectExpr(
        "*", f"struct({key}, place) AS _column"
    )
    summed = Sequences.of(columns, "_column", [*order, "asked"]).scan(
        total=running_sum("bigint(rpad(nvl(digits, ''), 9, '0'))")
    )
    addition = f"""aggregate(
        sort_array(collect_list(struct(place, total)), false).total,
        struct(0L AS carry, false AS has_rest),
        (sum, total) -> struct(
            (sum.carry + total) DIV {_BASE} AS carry, sum.has_rest OR (sum.carry + total) % {_BASE} > 0 AS has_rest))"""
    return aggregate(summed.where("asked").rows(), [key, *order], {"_sum": addition})
