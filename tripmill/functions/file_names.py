"""Parse and build monthly file names: `{service}_tripdata_{yyyy}-{MM}` plus a suffix."""

from __future__ import annotations

import re

from tripmill.months import Month
from tripmill.services import SERVICES, Service, get_services_by_name

FEED_SUFFIX = ".csv.gz"
PARQUET_SUFFIX = ".parquet"


def _name_pattern(suffix: str) -> str:
    service_pattern = "|".join(service.name for service in SERVICES)
    return (
        f"({service_pattern})_tripdata_([0-9]{{4}})-(0[1-9]|1[0-2]){re.escape(suffix)}"
    )


def parse_file_name(name: str, suffix: str) -> tuple[Service, Month] | None:
    """Parse the service and month from a file name. Return None unless the whole name matches."""
    match = re.fullmatch(_name_pattern(suffix), name)
    if match is None:
        return None
    return get_services_by_name([match[1]])[0], Month(int(match[2]), int(match[3]))


def feed_name_parts(name: str) -> list[str]:
    """Extract `service`, `file_year` and `file_month` from a feed file name; null if no match."""
    service, year, month = (
        rf"nullif(regexp_extract({name}, r'^{_name_pattern(FEED_SUFFIX)}\z', {group}), '')"
        for group in (1, 2, 3)
    )
    return [
        f"{service} AS service",
        f"int({year}) AS file_year",
        f"int({month}) AS file_month",
    ]


def extract_feed_name(path: str) -> str:
    """Extract the path segment that is a feed file name, or an empty string if there is none."""
    return f"regexp_extract({path}, r'/({_name_pattern(FEED_SUFFIX)})(/|$)')"


def format_month(month: str) -> str:
    """Zero-pad a month number to two digits."""
    return f"lpad(string({month}), 2, '0')"


def feed_file_name(service: str, year: str, month: str) -> str:
    """Build the published name of a monthly CSV file."""
    return f"format_string('%s_tripdata_%04d-%02d{FEED_SUFFIX}', {service}, {year}, {month})"


def monthly_parquet_path(service: str, year: str, feed_name: str) -> str:
    """Build a feed file's relative path in a lake with one Parquet file per month."""
    parquet_name = f"replace({feed_name}, '{FEED_SUFFIX}', '{PARQUET_SUFFIX}')"
    return f"concat_ws('/', {service}, string({year}), {parquet_name})"
