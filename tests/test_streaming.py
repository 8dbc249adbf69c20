"""Test streaming with restarts, replays, late data and files split across micro-batches."""

import os
from datetime import datetime, timedelta

import pytest

from tests.builders import (
    FHV_HEADER,
    NAN,
    row_counts,
    parquet_file_mtimes,
    publish,
    make_raw_df,
)
from tripmill.functions.calendar import build_seasons
from tripmill.months import Month
from tripmill.plans.cleaning import CleaningOptions, clean_trips
from tripmill.plans.loading import TripLoader
from tripmill.services import FHV, YELLOW
from tripmill.streaming import ingest, summaries
from tripmill.streaming.hourly import HourlyPickups
from tripmill.streaming.sessions import BaseSessions


@pytest.fixture
def checkpoint(tmp_path):
    return tmp_path / "progress"


def delete_last_commit(checkpoint):
    """Simulate a failure between a batch's writes and its commit, forcing a replay."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


def test_published_files_are_ingested_exactly_once(lake, checkpoint, tmp_path):
    feed_dir = tmp_path / "feed"

    def run_stream():
        ingest.land_arrivals(str(feed_dir), lake, str(checkpoint)).awaitTermination()

    publish(
        feed_dir, "fhv_tripdata_2031-05.csv.gz", [FHV_HEADER, "K1,,,1,2", "K1,,,x,2"]
    )
    publish(feed_dir, "fhv_old_tripdata_2019-01.csv.gz", [FHV_HEADER, "K9,,,9,9"])
    run_stream()
    initial_mtimes = parquet_file_mtimes(tmp_path / "lake/fhv/file_year=2031")
    publish(
        feed_dir, "fhv_tripdata_2019-01.csv.gz", ["DOlocationID,PUlocationID", "4,3"]
    )
    old_mtime = datetime(2019, 2, 1).timestamp()
    os.utime(feed_dir / "fhv_tripdata_2019-01.csv.gz", (old_mtime, old_mtime))
    run_stream()
    delete_last_commit(checkpoint)
    run_stream()
    assert row_counts(lake.read(FHV), "file_year", "pulocationid", "dolocationid") == {
        (2031, 1, 2): 1,
        (2019, 3, 4): 1,
    }
    assert parquet_file_mtimes(tmp_path / "lake/fhv/file_year=2031") == initial_mtimes


def test_file_split_across_micro_batches_matches_batch_cleaning(
    spark, lake, warehouse, checkpoint
):
    rows = [
        {"ratecodeid": 2.0},
        {"ratecodeid": 3.0},
        {"ratecodeid": 3.0},
        {"ratecodeid": None},
    ]
    raw = make_raw_df(spark, YELLOW, *rows)
    lake.replace_months(YELLOW, raw.coalesce(2))
    stream = ingest.load_arrivals(
        lake, warehouse, [YELLOW], str(checkpoint), max_files=1
    )
    stream.awaitTermination()
    assert len(stream.recentProgress) == 2
    assert row_counts(warehouse.read(YELLOW.table)) == row_counts(
        clean_trips(raw, YELLOW)
    )

    delete_last_commit(checkpoint)
    replay = ingest.load_arrivals(
        lake, warehouse, [YELLOW], str(checkpoint), max_files=1
    )
    replay.awaitTermination()
    assert replay.recentProgress[0].numInputRows > 0
    assert row_counts(warehouse.read(YELLOW.table)) == row_counts(
        clean_trips(raw, YELLOW)
    )


def test_counts_are_idempotent_on_replay_and_update_on_republish(
    spark, lake, warehouse, checkpoint
):
    summary = summaries.pickup_counts()

    def refresh_monday_counts():
        summary.follow(lake, warehouse, str(checkpoint)).awaitTermination()
        return row_counts(
            warehouse.read(summary.name).filter("label = 'Monday'"), "trips"
        )

    assert refresh_monday_counts() == {}
    lake.replace_months(
        FHV, make_raw_df(spark, FHV, {}, {}, {"sr_flag": 1.0}, {"file_month": 2})
    )
    assert refresh_monday_counts() == {3: 1}
    delete_last_commit(checkpoint)
    assert refresh_monday_counts() == {3: 1}
    lake.replace_months(FHV, make_raw_df(spark, FHV, {"pickup_datetime": "soon"}))
    assert refresh_monday_counts() == {1: 1}


def test_late_row_merges_two_sessions(spark, lake, warehouse, checkpoint):
    sessions = BaseSessions(warehouse)

    def process_month(month, *pickup_times):
        rows = [
            {"file_month": month, "pickup_datetime": f"2019-03-10 {time}"}
            for time in pickup_times
        ]
        lake.replace_months(FHV, make_raw_df(spark, FHV, *rows))
        sessions.follow(lake, str(checkpoint)).awaitTermination()
        bound_exprs = [
            f"right(string({col}), 8)" for col in ("first_pickup", "last_pickup")
        ]
        return sorted(row_counts(sessions.read(), *bound_exprs, "trips").elements())

    merged_sessions = [("01:40:00", "02:40:00", 3), ("03:10:01", "03:10:01", 1)]
    assert len(process_month(3, "01:40:00", "02:40:00", "03:10:01")) == 3
    assert process_month(9, "02:10:00") == merged_sessions
    delete_last_commit(checkpoint)
    assert process_month(9) == merged_sessions


def test_sessions_span_periods_without_rewriting_unaffected_partitions(
    spark, warehouse, tmp_path
):
    sessions = BaseSessions(warehouse, max_gap_seconds=2 * 86_400)
    days = [datetime(2019, 1, 1) + timedelta(days=2 * i) for i in range(60)]

    def process_month(month, pickup_times):
        rows = [
            {"file_month": month, "pickup_datetime": str(time)} for time in pickup_times
        ]
        sessions.apply(
            clean_trips(make_raw_df(spark, FHV, *rows), FHV), [Month(2019, month)]
        )
        return sorted(
            row_counts(
                sessions.read(), "first_pickup", "last_pickup", "trips"
            ).elements()
        )

    split_sessions = [(days[0], days[29], 30), (days[31], days[59], 29)]
    assert process_month(1, days[:30] + days[31:]) == split_sessions
    mtimes_before = parquet_file_mtimes(
        tmp_path / "warehouse" / sessions.by_period.name
    )
    assert process_month(2, [days[30]]) == [(days[0], days[59], 60)]
    mtimes_after = parquet_file_mtimes(tmp_path / "warehouse" / sessions.by_period.name)
    assert (
        len({file.parent for file in mtimes_before.keys() - mtimes_after.keys()}) == 1
    )
    assert process_month(2, []) == split_sessions


def test_hourly_counts_ignore_duplicates_and_include_late_rows(
    spark, lake, warehouse, checkpoint
):
    pickups = HourlyPickups(warehouse, YELLOW)

    def run_stream():
        pickups.follow(lake.read_stream(YELLOW), str(checkpoint)).awaitTermination()

    original_row = {"extra": 0.0, "tip_amount": None}
    future_row = {"pickup_datetime": "2084-01-01 00:30:00"}
    lake.replace_months(YELLOW, make_raw_df(spark, YELLOW, original_row, future_row))
    run_stream()
    duplicate_row = {"file_month": 2, "extra": -0.0, "tip_amount": NAN}
    lake.replace_months(
        YELLOW,
        make_raw_df(spark, YELLOW, duplicate_row, {"file_month": 2, "extra": 1.0}),
    )
    run_stream()
    delete_last_commit(checkpoint)
    run_stream()
    assert row_counts(pickups.read()) == {
        (datetime(2019, 1, 7, 8), 1, 2): 1,
        (datetime(2084, 1, 1, 0), 1, 1): 1,
    }
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_batch_rewrites_only_affected_months_and_recovers_from_failed_overwrite(
    spark, lake, warehouse, checkpoint, tmp_path
):
    pickups = HourlyPickups(warehouse, YELLOW)
    table_path = tmp_path / "warehouse" / pickups.counts.name

    def process_month(month, *days):
        rows = [
            {"file_month": month, "pickup_datetime": f"2019-{day} 08:00:00"}
            for day in days
        ]
        lake.replace_months(YELLOW, make_raw_df(spark, YELLOW, *rows))
        rows = lake.read_stream(YELLOW)
        pickups.follow(rows, str(checkpoint), state_partitions=2).awaitTermination()

    process_month(1, "01-01", "01-02", "02-01")
    january_mtimes = parquet_file_mtimes(table_path / "pickup_month=201901")
    process_month(2, "02-02")
    assert parquet_file_mtimes(table_path / "pickup_month=201901") == january_mtimes
    assert spark.read.parquet(f"{table_path}_revision").count() == 2
    assert len(list((checkpoint / "state/0").glob("[0-9]*"))) == 2

    for file in parquet_file_mtimes(table_path / "pickup_month=201902"):
        file.unlink()
    delete_last_commit(checkpoint)
    process_month(3)
    assert row_counts(pickups.read(), "month(hour_start)", "trips") == {
        (1, 1): 2,
        (2, 1): 2,
    }


def test_streaming_counts_use_table_season_config(spark, lake, warehouse, checkpoint):
    times = dict.fromkeys(
        ["pickup_datetime", "dropoff_datetime"], "2020-07-01 08:00:00"
    )
    lake.replace_months(FHV, make_raw_df(spark, FHV, times))
    options = CleaningOptions(seasons=build_seasons(2020, 2020))
    TripLoader(warehouse, FHV, options).load(lake.read(FHV))
    summaries.pickup_counts().follow(
        lake, warehouse, str(checkpoint)
    ).awaitTermination()
    season_counts_df = warehouse.read("pickup_counts").filter("dimension = 'season'")
    assert row_counts(season_counts_df, "label", "trips") == {("summer", 1): 1}
