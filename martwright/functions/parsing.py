"""Parse strings into typed values, returning null for blank or malformed input instead of failing.

Spark's casts are too permissive (they accept `2026` as a timestamp, `2026-09-01 junk` as a date, and digits followed
by a tab as a number), so each parser first validates the format of the trimmed text.
"""

from martwright.functions.text import matches_pattern

MONEY_TYPE = "decimal(18,2)"
QUANTITY_TYPE = "decimal(18,4)"

# Accepted formats: ASCII digits with no exponent or thousands separators, and ISO dates and times.
ID_PATTERN = r"[+-]?[0-9]++"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
UTC_OFFSET_PATTERN = r"Z|[+-](?:0[0-9]|1[0-5]):[0-5][0-9]"
TIMESTAMP_PATTERN = (
    f"{DATE_PATTERN}(?:[ T]{TIME_OF_DAY_PATTERN}(?:{UTC_OFFSET_PATTERN})?)?"
)


def _cast_if_matches(text: str, pattern: str, sql_type: str) -> str:
    return f"if({matches_pattern(f'trim({text})', pattern)}, try_cast({text} AS {sql_type}), NULL)"


def as_id(text: str) -> str:
    """Parse a 64-bit integer id. `007`, `+7` and `7` are equivalent, and `7.0` yields null."""
    return _cast_if_matches(text, ID_PATTERN, "bigint")


def as_money(text: str) -> str:
    """Parse an amount to two decimal places, rounding half away from zero. Overflow yields null."""
    return _cast_if_matches(text, NUMBER_PATTERN, MONEY_TYPE)


def as_quantity(text: str) -> str:
    """Parse a quantity to four decimal places, rounding half away from zero. Overflow yields null."""
    return _cast_if_matches(text, NUMBER_PATTERN, QUANTITY_TYPE)


def as_date(text: str) -> str:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return _cast_if_matches(text, DATE_PATTERN, "date")


def as_time(text: str) -> str:
    """Parse a timestamp. Values without an offset are treated as UTC, regardless of the session time zone."""
    value = f"trim({text})"
    utc_suffix = (
        f"CASE WHEN octet_length({value}) = 10 THEN 'T00:00:00Z' "
        f"WHEN endswith({value}, 'Z') OR substr({value}, -6, 1) IN ('+', '-') THEN '' ELSE 'Z' END"
    )
    return f"if({matches_pattern(value, TIMESTAMP_PATTERN)}, try_cast(concat({value}, {utc_suffix}) AS timestamp), NULL)"


def truncate_decimals(text: str) -> str:
    """Parse a valid numeric string, truncating it to 18 decimal places."""
    return rf"try_cast(regexp_replace({text}, r'(?<=\.[0-9]{{18}})[0-9]++', '') AS decimal(38,20))"


def extract_excess_decimals(text: str) -> str:
    """Extract the digits that `truncate_decimals` drops, without trailing zeros. The result is usually empty."""
    return rf"regexp_extract({text}, r'\.[0-9]{{18}}([0-9]*[1-9])', 1)"


def parse_unrounded(text: str) -> str:
    """Parse a valid numeric string without rounding, for sign and range checks.

    The first 18 decimal places are kept. Any further non-zero digits become a 1 in the 19th place, so comparisons
    with a stored amount give the same result as at full precision. Do not use the result in sums.
    """
    return rf"try_cast(regexp_replace({text}, r'(?<=\.[0-9]{{18}})0*+[1-9][0-9]*+', '1') AS decimal(38,20))"
