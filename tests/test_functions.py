import csv
import io
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripmill.frames import create_literal_df
from tripmill.functions import calendar, numbers, text, times
from tripmill.functions.calendar import TimeRange
from tripmill.functions.file_names import FEED_SUFFIX, feed_name_parts, parse_file_name
from tripmill.months import Month
from tripmill.services import GREEN


@pytest.fixture(scope="module")
def check(spark):
    """Assert that a SQL expression over column `x` maps each key of `cases` to its value."""

    def assert_expression(expression: str, data_type: str, cases: dict) -> None:
        df = create_literal_df(spark, [[value] for value in cases], {"x": data_type})
        assert [row[0] for row in df.selectExpr(expression).collect()] == list(
            cases.values()
        )

    return assert_expression


def test_parse_timestamp_requires_valid_value_and_exact_format(check):
    valid = ["2019-03-10 02:30:00", "2020-02-29 23:59:59", "0001-01-01 00:00:00"]
    # Synthetic malformed timestamps, most of which a plain cast would accept.
    invalid = [
        *("2019-02-29 08:00:00", "2019-01-01 24:00:00", "2019-01-01 10:00:60"),
        *(
            "2019-1-1 1:00:00",
            "2019-01-01T10:00:00",
            "2019-01-01 10:00:00.0",
            "2019-01-01",
        ),
        *(
            " 2019-01-01 10:00:00",
            "2019-01-01 10:00:00\n",
            "0000-01-01 10:00:00",
            "now",
            "",
        ),
    ]
    cases = {value: value for value in valid} | dict.fromkeys(invalid)
    check(times.format_timestamp(times.parse_timestamp("x")), "string", cases)
    check(
        times.is_unreadable_time("x"),
        "string",
        {None: False, "": True, valid[0]: False},
    )


def test_timestamp_arithmetic_ignores_dst(check):
    dst_gap = datetime(2019, 3, 10, 2, 30)
    pre_epoch = datetime(1901, 1, 1, 0, 0, 1)
    midnight = "TIMESTAMP_NTZ '2019-03-10 00:00:00'"
    check(
        times.seconds_between(midnight, "x"),
        "timestamp_ntz",
        {datetime(2019, 3, 10, 4): 14400},
    )
    check(
        times.truncate_to_hour("x"),
        "timestamp_ntz",
        {dst_gap: datetime(2019, 3, 10, 2), None: None},
    )
    round_trip = times.from_epoch_seconds(times.to_epoch_seconds("x"))
    check(round_trip, "timestamp_ntz", {dst_gap: dst_gap, pre_epoch: pre_epoch})


def test_to_cents_rounds_half_away_from_zero(check):
    check(
        numbers.to_cents("x"),
        "double",
        {0.125: 13, -0.125: -13, 1.005: 101, 0.29: 29, None: None},
    )


def test_is_not_integer_flags_fractions_and_int64_overflow(check):
    cases = {
        1.0: False,
        1.5: True,
        2.0**63: True,
        -(2.0**63): False,
        1e300: True,
        None: None,
    }
    check(numbers.is_not_integer("x"), "double", cases)


def test_format_number_avoids_scientific_notation(check):
    cases = {
        1.0: "1",
        0.0: "0",
        100.0: "100",
        -1.5: "-1.5",
        1e8: "100000000",
        1e-4: "0.0001",
    }
    check(numbers.format_number("x"), "double", cases)
    check(
        numbers.format_number("x", ".0"),
        "double",
        {1.0: "1.0", 1.25: "1.25", None: None},
    )


def test_periods_and_day_names_have_fallbacks(check):
    boundaries = {
        5: "Late night",
        6: "Morning",
        11: "Morning",
        12: "Afternoon",
        15: "Afternoon",
    }
    boundaries |= {16: "Evening", 21: "Evening", 22: "Late night", None: "Late night"}
    check(calendar.day_period("x"), "int", boundaries)
    invalid = dict.fromkeys([-1, 7, None], "Invalid Day")
    check(calendar.day_name("x"), "int", {0: "Monday", 6: "Sunday"} | invalid)


@pytest.mark.parametrize("later_ranges", [(), calendar.build_seasons(2030, 2040)])
def test_range_label_uses_first_match_when_ranges_overlap(check, later_ranges):
    ranges = [
        TimeRange(
            "it's {on} ${sale} \\", datetime(2019, 12, 30, 12), datetime(2020, 1, 2)
        ),
        TimeRange("long", datetime(2017, 1, 1), datetime(2021, 1, 1)),
        *later_ranges,
    ]
    cases = {
        datetime(2019, 12, 30, 11, 59, 59): "long",
        datetime(2020, 1, 2): ranges[0].label,
        datetime(2021, 1, 1, 0, 0, 1): "none",
        datetime(1999, 1, 1): "none",
        None: "none",
    }
    check(calendar.range_label(["x"], ranges, "none"), "timestamp_ntz", cases)


def test_range_label_returns_fallback_without_ranges(check):
    check(
        calendar.range_label(["x"], [], "none"),
        "timestamp_ntz",
        {datetime(2019, 1, 1): "none"},
    )


def test_winter_ends_on_leap_day():
    winter = calendar.build_seasons(2020, 2020)[0]
    assert winter == (
        "winter",
        datetime(2019, 12, 1),
        datetime(2020, 2, 29, 23, 59, 59),
    )


def test_normalize_base_number_only_trims_spaces_and_uppercases_ascii(check):
    cases = {" k01 ": "K01", "größe": "GRößE", "\tk1": "\tK1", "  ": None, None: None}
    check(text.normalize_base_number("x"), "string", cases)


def test_numeric_parsing_accepts_only_decimal_literals(check):
    accepted = dict.fromkeys(["-3", "+7.0", ".5", "5.", "1e-3"], True)
    rejected = dict.fromkeys(
        [" 1", "1 ", "1d", "inf", "0x1p3", ".", "1e", "1,000"], False
    )
    check(text.is_number("x"), "string", accepted | rejected)
    max_int64 = 2**63 - 1
    integers = {
        "41.0": 41,
        "4.1e1": 41,
        "+7": 7,
        f"{max_int64}": max_int64,
        f"{max_int64}.0": max_int64,
    }
    integers |= {
        "0e50": 0,
        "-0.0": 0,
        "4100E-2": 41,
        "-.5e1": -5,
        "1e18": 10**18,
        "70.": 70,
    }
    invalid = dict.fromkeys(
        ["41.5", "1e40", f"{max_int64 + 1}", "1e-30", "41.0000000000000000001"]
    )
    invalid |= dict.fromkeys(["1e19", "1e" + "9" * 400, "1e-" + "9" * 400])
    check(text.parse_integer("x"), "string", integers | invalid)


_FIELDS = st.lists(
    st.text(alphabet='a ,"\\é\t\x85', max_size=5), min_size=1, max_size=5
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(_FIELDS, min_size=20, max_size=40),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_csv_line_round_trips_csv_writer_output(check, records, quoting):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    check(
        text.split_csv_line("x"),
        "string",
        {to_csv_line(fields): fields for fields in records},
    )


def test_split_csv_line_preserves_very_long_quoted_field(check):
    check(
        text.split_csv_line("x"),
        "string",
        {'"' + 'a"",' * 50_000 + '",b': ['a",' * 50_000, "b"]},
    )


def test_file_name_parsing_requires_exact_match(check):
    valid_name = "green_tripdata_2019-08.csv.gz"
    invalid_names = [
        "green_old_tripdata_2019-08.csv.gz",
        "green_tripdata_2019-13.csv.gz",
    ]
    invalid_names += [
        valid_name.title(),
        f"{valid_name} ",
        f"{valid_name}\n",
        valid_name.replace(".", "_"),
    ]
    assert parse_file_name(valid_name, FEED_SUFFIX) == (GREEN, Month(2019, 8))
    assert not any(parse_file_name(name, FEED_SUFFIX) for name in invalid_names)
    check(
        feed_name_parts("x")[2],
        "string",
        {valid_name: 8} | dict.fromkeys(invalid_names),
    )
