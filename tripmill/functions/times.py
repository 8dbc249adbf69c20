"""SQL expressions for wall-clock (`TIMESTAMP_NTZ`) timestamps.

Trip timestamps have no time zone. `date_trunc`, `date_format`, `unix_timestamp` and `timestampdiff`
are avoided because they use the session time zone and shift timestamps that fall in a DST gap.
"""

from __future__ import annotations

SECONDS_PER_DAY = 86_400

# The only accepted timestamp format: yyyy-MM-dd HH:mm:ss.
TIMESTAMP_PATTERN = r"^\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_timestamp(text: str) -> str:
    """Parse `text` as a timestamp, returning null if it is invalid or in any other format."""
    # The cast validates the date, but also accepts other formats and year zero.
    well_formed = f"{text} RLIKE r'{TIMESTAMP_PATTERN}' AND {text} >= '0001'"
    return f"IF({well_formed}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def is_unreadable_time(text: str) -> str:
    """Return true if `parse_timestamp` rejects `text`. Null counts as missing, not malformed."""
    return f"({text} IS NOT NULL AND {parse_timestamp(text)} IS NULL)"


def format_timestamp(timestamp: str) -> str:
    """Format a timestamp as a string that `parse_timestamp` accepts."""
    return f"CAST({timestamp} AS STRING)"


def seconds_between(start: str, end: str) -> str:
    """Return the wall-clock duration from `start` to `end` in whole seconds."""
    return f"CAST({end} - {start} AS BIGINT)"


def to_epoch_seconds(timestamp: str) -> str:
    """Convert a timestamp to wall-clock seconds since 1970, for arithmetic and bucketing."""
    return seconds_between(_EPOCH, timestamp)


def from_epoch_seconds(seconds: str) -> str:
    """Convert epoch seconds to a timestamp. The inverse of `to_epoch_seconds`."""
    return f"({_EPOCH} + CAST({seconds} AS INTERVAL SECOND))"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"(CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ) + CAST(hour({timestamp}) AS INTERVAL HOUR))"


TRIP_DURATION_SECONDS = seconds_between("pickup_time", "dropoff_time")
