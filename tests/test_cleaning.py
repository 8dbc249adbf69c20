from collections import Counter

import pytest

from tests.builders import NAN, row_counts, make_raw_df
from tripmill.audits.raw_files import cleaning_row_counts
from tripmill.frames import SchemaMismatchError
from tripmill.functions.calendar import build_seasons
from tripmill.plans.cleaning import (
    TRIP_TYPES,
    CleaningOptions,
    union_trips,
    clean_all_trips,
    clean_trips,
    get_rejected_rows,
)
from tripmill.services import CALENDAR_COLUMNS, FHV, GREEN, SERVICES, YELLOW


def test_deduplicates_within_each_file_only(spark):
    rows = [{"extra": NAN}, {"extra": None}, {"extra": None, "file_month": 2}]
    trips_df = clean_trips(make_raw_df(spark, YELLOW, *rows), YELLOW)
    assert row_counts(trips_df, "file_month", "extra") == Counter(
        [(1, None), (2, None)]
    )


def test_keeps_rows_that_become_identical_after_deduplication(spark):
    raw_df = make_raw_df(spark, GREEN, {}, {"trip_type": 2.0}, {"ratecodeid": None})
    assert list(row_counts(clean_trips(raw_df, GREEN)).values()) == [3]


def test_imputes_missing_codes_with_per_file_mode(spark):
    def make_file_rows(month, *rows):
        return [
            {"file_month": month, **row}
            for row in (*rows, {"ratecodeid": NAN, "extra": 9.0})
        ]

    unbillable = [
        {"ratecodeid": 5.0, name: 0.0} for name in ("trip_distance", "fare_amount")
    ]
    raw_df = make_raw_df(
        spark,
        YELLOW,
        *make_file_rows(1, {"ratecodeid": 3.0}, {"ratecodeid": 2.0}),
        *make_file_rows(2, *[{"ratecodeid": 6.0}] * 5, {"ratecodeid": 4.0}),
        *make_file_rows(3, *unbillable, {"ratecodeid": 1.0}),
        *make_file_rows(4),
    )
    imputed_df = (
        clean_trips(raw_df, YELLOW)
        .filter("extra = 9")
        .select("file_month", "rate_code_id")
    )
    assert dict(imputed_df.collect()) == {1: 2, 2: 4, 3: 5, 4: None}


def test_rejects_row_when_imputed_code_is_invalid(spark):
    invalid_row = {"ratecodeid": 1.5}
    null_row = {"ratecodeid": None}
    second_file = [
        {"file_month": 2, **row} for row in (invalid_row, null_row, {}, {"extra": 1.0})
    ]
    raw_df = make_raw_df(spark, YELLOW, invalid_row, null_row, *second_file)
    assert row_counts(clean_trips(raw_df, YELLOW), "file_month") == {2: 3}
    assert row_counts(
        get_rejected_rows(raw_df, YELLOW), "file_month", "ratecodeid"
    ) == Counter([(1, 1.5), (1, None), (2, 1.5)])
    counts_df = cleaning_row_counts(raw_df, YELLOW)
    assert row_counts(counts_df, "file_month", "rows_loaded") == Counter(
        [(1, 0), (2, 3)]
    )


def test_only_distance_and_fare_must_be_positive(spark):
    columns = ("trip_distance", "fare_amount")
    invalid_rows = [{name: value} for name in columns for value in (0, -1, None, NAN)]
    raw_df = make_raw_df(
        spark, YELLOW, *invalid_rows, {"total_amount": 0.0, "passenger_count": None}
    )
    assert row_counts(clean_trips(raw_df, YELLOW), "total_amount", "passengers") == {
        (0.0, None): 1
    }


def test_rejected_rows_report_first_invalid_column(spark):
    raw_df = make_raw_df(
        spark,
        GREEN,
        *[{"dropoff_datetime": "soon", "vendorid": 0.5}] * 2,
        {"ratecodeid": 2.5, "passenger_count": 1.5},
        {"payment_type": 1e30},
        {"pickup_datetime": "soon", "fare_amount": 0.0},
    )
    assert row_counts(get_rejected_rows(raw_df, GREEN), "bad_column", "reason") == {
        ("dropoff_time", "unreadable_time"): 1,
        ("passengers", "not_an_integer"): 1,
        ("payment_type", "not_an_integer"): 1,
    }
    trips_df = clean_trips(raw_df, GREEN)
    assert trips_df.filter("payment_type = 1 AND dropoff_time > pickup_time").isEmpty()


def test_calendar_labels_at_boundaries(spark):
    expected = {
        (
            "2019-01-07 05:59:59",
            "2019-01-07 06:00:00",
        ): "winter,5,6,0,Late night,Morning,Monday",
        (
            "2019-02-28 09:50:00",
            "2019-02-28 23:59:59",
        ): "winter,9,23,3,Morning,Late night,Thursday",
        (
            "2019-02-28 21:50:00",
            "2019-03-01 00:00:00",
        ): "0,21,0,3,Evening,Late night,Thursday",
        (
            "2019-03-10 02:30:00",
            "2019-03-10 03:10:00",
        ): "spring,2,3,6,Late night,Late night,Sunday",
        (
            "2019-07-02 13:00:00",
            "2019-07-02 11:00:00",
        ): "summer,13,11,1,Afternoon,Morning,Tuesday",
        (
            "2019-01-15 12:00:00",
            "2019-12-15 12:00:00",
        ): "0,12,12,1,Afternoon,Afternoon,Tuesday",
        (
            "2019-12-31 16:00:00",
            "2020-01-01 00:05:00",
        ): "0,16,0,1,Evening,Late night,Tuesday",
        (None, "2019-07-02 11:00:00"): "0,-,11,-,Late night,Morning,Invalid Day",
    }
    rows = [
        {"pickup_datetime": start, "dropoff_datetime": end} for start, end in expected
    ]
    labels = f"array_join(array({', '.join(CALENDAR_COLUMNS)}), ',', '-')"
    trips_df = clean_trips(make_raw_df(spark, FHV, *rows), FHV)
    actual = row_counts(trips_df, "string(pickup_time)", "string(dropoff_time)", labels)
    assert {(start, end): labels for start, end, labels in actual} == expected


def test_applies_custom_seasons(spark):
    future_trip = {
        "pickup_datetime": "2031-04-01 10:00:00",
        "dropoff_datetime": "2031-04-01 11:00:00",
    }
    raw_df = make_raw_df(spark, FHV, future_trip, {"pickup_datetime": None})
    options = CleaningOptions(build_seasons(2000, 2099), season_fallback="{none}")
    assert row_counts(clean_trips(raw_df, FHV, options), "season") == {
        "spring": 1,
        "{none}": 1,
    }


def test_legacy_values_are_applied_after_deduplication(spark):
    rows = [
        {"dispatching_base_num": None},
        {"dispatching_base_num": "None"},
        {"sr_flag": 1.0},
    ]
    raw_df = make_raw_df(spark, FHV, *rows)
    columns = ("dispatching_base_num", "sr_flag", "dropoff_timeofday")
    legacy_df = clean_trips(raw_df, FHV, CleaningOptions(legacy_values=True))
    assert row_counts(legacy_df, *columns) == {
        ("None", "nan", "8"): 2,
        ("K1", "1.0", "8"): 1,
    }
    assert row_counts(clean_trips(raw_df, FHV), *columns) == Counter(
        [(None, None, "Morning"), ("None", None, "Morning"), ("K1", "1", "Morning")]
    )


def test_completeness_is_checked_after_column_drops_and_imputation(spark):
    complete_rows = [
        {"trip_type": None},
        {"ratecodeid": None},
        {"store_and_fwd_flag": ""},
    ]
    incomplete_rows = [
        {"extra": NAN},
        {"pickup_datetime": None},
        {"ratecodeid": None, "file_month": 2},
    ]
    raw_df = make_raw_df(spark, GREEN, *complete_rows, *incomplete_rows)
    assert clean_trips(
        raw_df, GREEN, CleaningOptions(complete_rows_only=True)
    ).count() == len(complete_rows)


def test_clean_all_trips_matches_union_of_per_service_results(spark):
    raw_dfs = {
        service: make_raw_df(spark, service, {}, {"pulocationid": None})
        for service in SERVICES
    }
    expected_df = union_trips(
        {service: clean_trips(df, service) for service, df in raw_dfs.items()}
    )
    actual_df = clean_all_trips(raw_dfs)
    assert expected_df.dtypes == actual_df.dtypes == list(TRIP_TYPES.items())
    assert row_counts(expected_df) == row_counts(actual_df)


def test_wrong_service_raises_schema_mismatch(spark):
    with pytest.raises(SchemaMismatchError, match="trip_type is missing"):
        clean_trips(make_raw_df(spark, YELLOW, {}), GREEN)
