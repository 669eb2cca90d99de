"""Date and timestamp helpers that use UTC regardless of the session time zone."""

from datetime import UTC, datetime


def utc_now() -> datetime:
    """Return the current UTC time. Jobs call this once and use the same timestamp for all their rows."""
    return datetime.now(UTC)


def timestamp_literal(dt: datetime) -> str:
    """Format a datetime as a SQL literal, treating naive datetimes as UTC."""
    return f"TIMESTAMP '{dt.replace(tzinfo=dt.tzinfo or UTC).isoformat()}'"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def next_midnight(timestamp: str) -> str:
    """Return the first UTC midnight after a timestamp."""
    return f"timestamp_seconds((floor(unix_seconds({timestamp}) / 86400) + 1) * 86400)"


def utc_month(timestamp: str) -> str:
    """Return the first day of a timestamp's UTC month."""
    return f"trunc({utc_day(timestamp)}, 'month')"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed time in fractional seconds, negative if `end` precedes `start`."""
    return f"((unix_micros({end}) - unix_micros({start})) / 1000000D)"
