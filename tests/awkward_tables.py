"""Generate a synthetic dataset made up mostly of edge cases.

Values are drawn from small pools, so ties, duplicates and boundary values are common, and nearly
every row contains a null, a NaN or a deliberately corrupt value.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import NAN
from tripmill.functions.text import MISSING_TOKENS
from tripmill.services import FHV, GREEN, SERVICES, YELLOW, Service
from tripmill.sources.csv_files import ZONE_TYPES
from tripmill.sources.feed import plain_name

_ARROW_TYPES = {
    "string": "string",
    "double": "double",
    "bigint": "int64",
    "int": "int32",
}

_ZONES = [
    (1, "North", "Quay", "Inner"),
    (2, "North", "Quay", None),
    (3, None, "quay ", "Outer"),
    (4, "north", None, "Outer"),
    (-5, None, None, None),
    (2**40, "ALL", ' "É", \\ ', "Outer"),
    (7, "South", "Unvisited", "Outer"),
]

_TIMESTAMPS = [
    datetime(2018, 12, 1),
    datetime(2019, 3, 1),
    datetime(2019, 3, 3, 2, 30),
    datetime(2019, 3, 10, 2, 30),
    datetime(2019, 4, 7, 12),
    datetime(2019, 11, 3, 1, 30),
    datetime(2020, 1, 1),
    datetime(1970, 1, 1),
    datetime(2099, 12, 1),
]
_DURATIONS_SECONDS = [
    0,
    0,
    1,
    -1,
    300,
    301,
    -300,
    1800,
    1801,
    3600,
    86_400,
    7 * 86_400,
    400 * 86_400,
]
_MALFORMED_TIMESTAMPS = [
    "",
    "2019-02-29 10:00:00",
    "2019-03-01T10:00:00",
    "2019-3-1 10:00:00",
]

_LOCATIONS = [1, 1, 1, 2, 2, 3, 4, -5, 2**40, 99, None]
_BASES = [
    "K1",
    "K1",
    " k1 ",
    "K2",
    "None",
    "",
    " ",
    "ß1",
    "K١",
    "K1\n",
    '"a", \\b',
    None,
]
_CODES = [1.0] * 12 + [2.0] * 8 + [0.0, None, NAN, 1.5]
_CHARGES = [0.0, -0.0, 0.3, 0.5, 2.75, -1.0] * 2 + [None, NAN]
_SIZES = [0.25, 2.0, 2.0, 2.5, 3.0, 3.0, 4.5, 300.0] * 3 + [0.0, -2.0, None, NAN]

_VALUE_POOLS = {
    **dict.fromkeys(["pulocationid", "dolocationid"], _LOCATIONS),
    **dict.fromkeys(["dispatching_base_num", "affiliated_base_number"], _BASES),
    **dict.fromkeys(
        ["vendorid", "passenger_count", "ratecodeid", "payment_type"], _CODES
    ),
    **dict.fromkeys(["trip_distance", "fare_amount", "total_amount"], _SIZES),
    "store_and_fwd_flag": ["N", "n", "N ", "", None],
    "sr_flag": [1.0, 2.5, None, NAN],
}

# The monthly files of each table, with column overrides applied to every row in the file.
_FILES = {
    ("fhv_raw", FHV): {
        (2018, 12): {},
        (2019, 7): {},
        (2019, 8): {"dropoff_datetime": "later"},
    },
    ("green_raw", GREEN): {
        (2019, 1): {"ehail_fee": None, "vendorid": 2.0},
        (2019, 3): {"ratecodeid": NAN},
        (2021, 9): {},
    },
    ("yellow_raw", YELLOW): {
        (2019, 2): {},
        (2019, 3): {"fare_amount": 0.0},
        (2019, 12): {},
    },
    ("yellow_reissues", YELLOW): {
        (2019, 2): {"trip_distance": None},
        (2019, 3): {},
        (2018, 5): {},
    },
}
_EXTRA_REISSUES = {
    ("fhv_reissues", FHV): {(2019, 7): {"pickup_datetime": "soon"}, (2019, 8): {}},
    ("green_reissues", GREEN): {(2019, 3): {}, (2022, 1): {}},
}
_ADDED_COLUMNS = ["app.version", "Vehicle Class", "file_year"]


def write_tables(output_dir: Path, rows_per_file: int, seed: int = 0) -> str:
    """Write all source tables to `output_dir`. With zero rows, the zone lookup is also empty."""
    rng = random.Random(seed)
    for (table, service), files in _FILES.items():
        _write_table(
            output_dir,
            table,
            _source_schema(service),
            _random_raw_rows(rng, service, files, rows_per_file),
        )
    _write_table(output_dir, "zone_lookup", ZONE_TYPES, _ZONES if rows_per_file else [])

    headers, lines = [], []
    for service in SERVICES if rows_per_file else ():
        for year_month in ("2019-01", "2019-12", "2019-13", "2033-07"):
            name = f"{service.name}_tripdata_{year_month}.csv.gz"
            columns = rng.sample(
                service.feed_columns, len(service.fields) - rng.randint(0, 1)
            )
            headers.append((name, ",".join(column.title() for column in columns)))
            lines += [
                (name, _random_csv_line(rng, service, columns))
                for _ in range(rows_per_file // 3)
            ]
    line_ids = rng.sample(range(-10_000, 10_000), len(lines))
    line_types = {"line_id": "bigint", "file_name": "string", "line_text": "string"}
    header_types = {"file_name": "string", "header_line": "string"}
    _write_table(output_dir, "feed_files", header_types, headers)
    line_rows = [
        (line_id, *line) for line_id, line in zip(line_ids, lines, strict=True)
    ]
    _write_table(output_dir, "feed_lines", line_types, line_rows)

    for (table, service), files in _EXTRA_REISSUES.items():
        _write_table(
            output_dir,
            table,
            _source_schema(service),
            _random_raw_rows(rng, service, files, rows_per_file),
        )
    reissues = (
        _generate_redelivery(rng, dict(headers), sorted(line_rows))
        if rows_per_file
        else {}
    )
    reissue_headers = [(name, file_lines[0]) for name, file_lines in reissues.items()]
    reissue_lines = [
        (name, line) for name, file_lines in reissues.items() for line in file_lines[1:]
    ]
    _write_table(output_dir, "feed_reissue_files", header_types, reissue_headers)
    line_rows = [(line_id, *line) for line_id, line in enumerate(reissue_lines)]
    _write_table(output_dir, "feed_reissue_lines", line_types, line_rows)
    return str(output_dir)


def _generate_redelivery(
    rng: random.Random, headers: dict, line_rows: list
) -> dict[str, list[str]]:
    """Build one file per case: unchanged, reordered, header-only, extra columns, new, misnamed."""

    def get_file_lines(stem: str) -> list[str]:
        name = f"{stem}.csv.gz"
        return [
            headers[name],
            *(text for _, file_name, text in line_rows if file_name == name),
        ]

    header, *body = get_file_lines("green_tripdata_2019-01")
    extra_values = ["007", "NA", '"a,""b"""', "", " é "]
    extended_lines = [
        f"{','.join(rng.choices(extra_values, k=3))},{line}" for line in body
    ]
    files = {
        "fhv_tripdata_2019-01": get_file_lines("fhv_tripdata_2019-01"),
        "green_tripdata_2019-01": [header, *reversed(body)],
        "yellow_tripdata_2019-12": get_file_lines("yellow_tripdata_2019-12")[:1],
        "green_tripdata_2033-07": [
            ",".join([*_ADDED_COLUMNS, header]),
            *extended_lines,
            "short",
        ],
        "fhv_tripdata_2020-02": get_file_lines("fhv_tripdata_2019-12"),
        "fhv_tripdata_2020-02 (100% copy)": get_file_lines("fhv_tripdata_2019-12"),
    }
    return {f"{stem}.csv.gz": file_lines for stem, file_lines in files.items()}


def _source_schema(service: Service) -> dict[str, str]:
    """Return a raw table's column types in the order of the publisher's header."""
    return dict.fromkeys(service.header_columns) | service.lake_types


def _random_trip(rng: random.Random, service: Service) -> dict:
    names = map(plain_name, service.feed_columns)
    trip = {name: rng.choice(_VALUE_POOLS.get(name, _CHARGES)) for name in names}
    timestamp = rng.choice(_TIMESTAMPS)
    for name in ("pickup_datetime", "dropoff_datetime"):
        timestamp += timedelta(seconds=rng.choice(_DURATIONS_SECONDS))
        trip[name] = rng.choice(
            [str(timestamp)] * 20 + [None, rng.choice(_MALFORMED_TIMESTAMPS)]
        )
    return trip


def _random_raw_rows(
    rng: random.Random, service: Service, files: dict, rows_per_file: int
) -> list:
    trips = []
    for (year, month), overrides in files.items():
        for _ in range(rows_per_file):
            trip = (
                rng.choice(trips)
                if trips and rng.random() < 0.3
                else _random_trip(rng, service)
            )
            if service.metered and rng.random() < 0.15:
                refund = {
                    name: -(trip[name] or 1.0)
                    for name in ("fare_amount", "total_amount")
                }
                trip = trip | refund
            trips.append(trip | overrides | {"file_year": year, "file_month": month})
    rng.shuffle(trips)
    return [
        [trip[plain_name(name)] for name in _source_schema(service)] for trip in trips
    ]


def _random_csv_line(rng: random.Random, service: Service, columns: list[str]) -> str:
    trip = _random_trip(rng, service)
    fields = [str(trip[plain_name(column)]).strip("\n") for column in columns]
    fields[rng.randrange(len(fields))] = rng.choice(
        [
            *MISSING_TOKENS,
            "na",
            " 1",
            "+4",
            "4.",
            ".5",
            "4e0",
            "41.0",
            "1e30",
            "inf",
            "1,5",
            "é",
        ]
    )
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer.writerow(rng.choice([fields] * 12 + [fields[:3], [*fields, ""], [], ["  "]]))
    return (
        buffer.getvalue()
        .removesuffix("\r\n")
        .encode("latin-1", "replace")
        .decode("latin-1")
    )


def _write_table(
    output_dir: Path, table: str, column_types: dict[str, str], rows: list
) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    )
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{table}.parquet"
    )
