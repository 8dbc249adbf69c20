"""SQL expressions for seasons, periods of the day and weekday names."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime, time
from typing import NamedTuple

from tripmill.functions.text import literal
from tripmill.months import Month


class TimeRange(NamedTuple):
    """A labelled wall-clock time range with inclusive bounds."""

    label: str
    start: datetime
    end: datetime

    @classmethod
    def of_months(cls, label: str, first_month: Month, last_month: Month) -> TimeRange:
        start = datetime.combine(first_month.first_day, time(0, 0, 0))
        return cls(
            label, start, datetime.combine(last_month.last_day, time(23, 59, 59))
        )

    def holds(self, *timestamps: str) -> str:
        """Return a predicate that is true if all `timestamps` fall within the range."""
        return _all_between(
            timestamps, f"TIMESTAMP_NTZ '{self.start}'", f"TIMESTAMP_NTZ '{self.end}'"
        )


# Default seasons for loads, and the label for trips that match no season.
DEFAULT_SEASONS = (
    TimeRange.of_months("winter", Month(2018, 12), Month(2019, 2)),
    TimeRange.of_months("spring", Month(2019, 3), Month(2019, 5)),
    TimeRange.of_months("summer", Month(2019, 6), Month(2019, 8)),
    TimeRange.of_months("autumn", Month(2019, 9), Month(2019, 11)),
    TimeRange.of_months("winter", Month(2019, 12), Month(2019, 12)),
)
SEASON_NAMES = ("winter", "spring", "summer", "autumn")
UNKNOWN_SEASON = "0"

# Inclusive hour range of each period of the day, and the label for all other hours.
DAY_PERIODS = {"Morning": (6, 11), "Afternoon": (12, 15), "Evening": (16, 21)}
DEFAULT_DAY_PERIOD = "Late night"

# Weekday names indexed from 0, and the label for an out-of-range index.
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
INVALID_DAY = "Invalid Day"

# Up to this many ranges use a plain CASE expression instead of the year index.
_RANGE_INDEX_THRESHOLD = 12


def build_seasons(first_year: int, last_year: int) -> tuple[TimeRange, ...]:
    """Build the four seasons of each year. Winter starts in December of the previous year."""
    seasons = []
    for year in range(first_year, last_year + 1):
        for index, name in enumerate(SEASON_NAMES):
            first_month = Month(year - 1, 12).plus(3 * index)
            seasons.append(TimeRange.of_months(name, first_month, first_month.plus(2)))
    return tuple(seasons)


def first_matching_range(timestamps: Sequence[str], ranges: Sequence[TimeRange]) -> str:
    """Return the first range containing all `timestamps` as a struct, or null if none matches.

    Ranges may overlap. They are indexed by year in a constant array, so each row is checked only
    against the ranges that overlap its year, without a join.
    """
    first_year = min((span.start.year for span in ranges), default=0)
    last_year = max((span.end.year for span in ranges), default=0)
    ranges_by_year = [
        [span._asdict() for span in ranges if span.start.year <= year <= span.end.year]
        for year in range(first_year, last_year + 1)
    ]
    index_schema = (
        "array<array<struct<label: string, start: timestamp_ntz, end: timestamp_ntz>>>"
    )
    index_json = literal(json.dumps(ranges_by_year, default=datetime.isoformat))
    candidates = f"get(from_json({index_json}, '{index_schema}'), year({timestamps[0]}) - {first_year})"
    return f"get(filter({candidates}, span -> {_all_between(timestamps, 'span.start', 'span.end')}), 0)"


def range_label(
    timestamps: Sequence[str], ranges: Sequence[TimeRange], fallback: str
) -> str:
    """Return the label of the first range containing all `timestamps`, or `fallback`."""
    if not 0 < len(ranges) <= _RANGE_INDEX_THRESHOLD:
        return f"coalesce({first_matching_range(timestamps, ranges)}.label, {literal(fallback)})"
    cases = " ".join(
        f"WHEN {span.holds(*timestamps)} THEN {literal(span.label)}" for span in ranges
    )
    return f"CASE {cases} ELSE {literal(fallback)} END"


def day_period(hour: str) -> str:
    """Map an hour to its period of the day. Null maps to `DEFAULT_DAY_PERIOD`."""
    periods = [DEFAULT_DAY_PERIOD] * 24
    for name, (first_hour, last_hour) in DAY_PERIODS.items():
        periods[first_hour : last_hour + 1] = [name] * (last_hour - first_hour + 1)
    return _label_at(hour, periods, DEFAULT_DAY_PERIOD)


def day_name(weekday: str) -> str:
    """Map a weekday (Monday is 0) to its name, or to `INVALID_DAY` if null or out of range."""
    return _label_at(weekday, DAY_NAMES, INVALID_DAY)


def _label_at(index: str, labels: Sequence[str], fallback: str) -> str:
    return (
        f"coalesce(get(split('{','.join(labels)}', ','), int({index})), '{fallback}')"
    )


def _all_between(values: Sequence[str], low: str, high: str) -> str:
    return f"({' AND '.join(f'{value} >= {low} AND {value} <= {high}' for value in values)})"
