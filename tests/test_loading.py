from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, udf

from tests.builders import row_counts, parquet_file_mtimes, make_raw_df
from tripmill.frames import SchemaMismatchError, create_literal_df
from tripmill.functions.calendar import build_seasons
from tripmill.months import Month, collect_file_months
from tripmill.plans import tables
from tripmill.plans.cleaning import CleaningOptions, clean_trips
from tripmill.plans.daily_revenue import DailyRevenue
from tripmill.plans.loading import FileCounts, TripLoader
from tripmill.plans.options import OptionsMismatchError
from tripmill.plans.star import ReferentialIntegrityError, StarSchema
from tripmill.runtime import unique_name
from tripmill.services import FHV, YELLOW
from tripmill.sources.csv_files import ZONE_TYPES
from tripmill.sources.warehouse import Table, Warehouse

JANUARY = Month(2019, 1)
FEBRUARY = Month(2019, 2)
MARCH = Month(2019, 3)

PRICES = Table("prices", {"day": "int", "low": "double", "high": "double"}, ["day"])


def test_append_resolves_columns_by_name_and_rejects_schema_mismatch(spark, warehouse):
    df = create_literal_df(
        spark, [(9.0, 1, 2.0)], {"high": "double", "day": "int", "low": "double"}
    )
    warehouse.append(PRICES, df)
    warehouse.append(PRICES, df)
    invalid_batches = {
        "low is missing": df.drop("low"),
        "mean is not expected": df.selectExpr("*", "1D AS mean"),
        "low is repeated": df.selectExpr("*", "low"),
        "day is bigint, not int": df.selectExpr("bigint(day) AS day", "low", "high"),
    }
    for expected_error, batch_df in invalid_batches.items():
        with pytest.raises(SchemaMismatchError, match=expected_error):
            warehouse.append(PRICES, batch_df)
    assert row_counts(warehouse.read("prices"), "day", "low", "high") == {
        (1, 2.0, 9.0): 2
    }


def test_declare_rejects_existing_table_with_different_schema(warehouse):
    warehouse.declare(PRICES)
    with pytest.raises(SchemaMismatchError, match="stored table prices"):
        warehouse.declare(Table("prices", {"day": "int", "price": "double"}))


def test_zone_table_is_overwritten_by_valid_file_but_not_corrupt_file(lake, warehouse):
    file = Path(lake.zone_file)
    file.parent.mkdir(parents=True)

    def load_zones(line):
        file.write_text(f"LocationID,Zone\n{line}\n")
        tables.load_services(["taxi"], lake, warehouse)

    load_zones("1,Quay")
    load_zones("2,Hill")
    with pytest.raises(Exception, match="zone_lookup.csv"):
        load_zones("made-up corrupt id,Field")
    assert row_counts(warehouse.read("zone")) == {(2, "Hill"): 1}


def test_load_reports_counts_and_is_idempotent(spark, warehouse):
    raw_df = make_raw_df(
        spark, YELLOW, {}, {}, {"fare_amount": 0.0}, {"passenger_count": 1.5}
    )
    loader = TripLoader(warehouse, YELLOW)
    assert loader.load(raw_df) == loader.load(raw_df) == {JANUARY: FileCounts(4, 1, 1)}
    assert warehouse.read(YELLOW.table).dtypes == list(YELLOW.table_types.items())
    assert row_counts(warehouse.read("yellow_quarantine"), "passenger_count") == {
        1.5: 1
    }
    assert loader.load_new(raw_df) == {}


def test_restart_skips_committed_files_and_reloads_uncommitted_file(
    spark, warehouse, tmp_path, monkeypatch
):
    raw_df = make_raw_df(spark, FHV, *[{"file_month": month} for month in (1, 2, 3)])
    loader = TripLoader(warehouse, FHV)
    original_record = loader.record

    def fail_on_february(df, months):
        if months == [FEBRUARY]:
            raise ConnectionError("made-up failure")
        return original_record(df, months)

    monkeypatch.setattr(loader, "record", fail_on_february)
    with pytest.raises(ConnectionError):
        loader.load_new(raw_df, files_per_commit=1)
    assert row_counts(warehouse.read(FHV.table), "file_month") == {1: 1, 2: 1}
    january_path = tmp_path / "warehouse/fhv_tripdata/file_year=2019/file_month=1"
    mtimes_before = parquet_file_mtimes(january_path)

    # A second database at the same location simulates a new session with an empty catalog.
    reopened = Warehouse(spark, unique_name(), warehouse.location)
    assert list(TripLoader(reopened, FHV).load_new(raw_df)) == [FEBRUARY, MARCH]
    assert row_counts(reopened.read(FHV.table), "file_month") == {1: 1, 2: 1, 3: 1}
    assert row_counts(tables.read_load_history(reopened, [FHV]), "table_rows") == {
        1: 1,
        2: 1,
        3: 1,
    }
    assert parquet_file_mtimes(january_path) == mtimes_before


def test_republished_file_overwrites_partition_even_without_valid_rows(
    spark, lake, warehouse, tmp_path
):
    initial_rows = [
        {"file_month": 1},
        {"file_month": 2},
        {"file_month": 2, "vendorid": 0.5},
    ]
    tables.apply_delivery(
        make_raw_df(spark, YELLOW, *initial_rows), YELLOW, lake, warehouse
    )
    january_path = tmp_path / "warehouse/yellow_tripdata/file_year=2019/file_month=1"
    mtimes_before = parquet_file_mtimes(january_path)

    update_df = make_raw_df(
        spark, YELLOW, {"file_month": 2, "fare_amount": 0.0}, {"file_month": 3}
    )
    assert tables.apply_delivery(update_df, YELLOW, lake, warehouse) == [
        FEBRUARY,
        MARCH,
    ]
    assert row_counts(warehouse.read(YELLOW.table), "file_month") == {1: 1, 3: 1}
    assert row_counts(lake.read(YELLOW), "file_month") == {1: 1, 2: 1, 3: 1}
    assert warehouse.read("yellow_quarantine").isEmpty()
    assert parquet_file_mtimes(january_path) == mtimes_before


def test_strict_load_is_all_or_nothing_per_file(spark, warehouse):
    rows_by_month = {
        1: [{}, {"pickup_datetime": "soon", "fare_amount": 0.0}],
        2: [{"ratecodeid": None, "pickup_datetime": "soon"}],
        3: [{}, {"vendorid": 0.5}, {"dropoff_datetime": "soon"}],
        4: [{}, {"vendorid": 0.5}],
    }
    rows = [
        {"file_month": month, **row}
        for month, month_rows in rows_by_month.items()
        for row in month_rows
    ]
    statuses = TripLoader(warehouse, YELLOW).load_strictly(
        make_raw_df(spark, YELLOW, *rows)
    )
    expected = ["loaded", "no_rate_code", "unreadable_time", "not_an_integer"]
    assert list(statuses.values()) == expected
    assert row_counts(warehouse.read(YELLOW.table), "file_month") == {1: 1}


def test_unknown_service_is_rejected_before_any_write(spark, lake, warehouse):
    with pytest.raises(ValueError, match="blue"):
        tables.load_services(["fhv", "blue"], lake, warehouse)
    assert not spark.catalog.databaseExists(warehouse.database)


def test_daily_revenue_applies_changes_from_republished_file(spark, warehouse):
    revenue = DailyRevenue(warehouse, YELLOW)

    def apply_batch(*rows):
        raw_df = make_raw_df(spark, YELLOW, *rows)
        return row_counts(
            revenue.apply(clean_trips(raw_df, YELLOW), collect_file_months(raw_df))
        )

    day = date(2019, 1, 7)
    outlier_day = date(2001, 1, 1)
    null_row = {
        "file_month": 2,
        "pickup_datetime": None,
        "dolocationid": None,
        "total_amount": None,
    }
    outlier_row = {"file_month": 2, "pickup_datetime": "2001-01-01 00:00:00"}
    apply_batch({}, {"file_month": 2}, null_row, outlier_row)

    republished_rows = [{"file_month": 2, "dolocationid": 3}, null_row]
    assert apply_batch(*republished_rows) == Counter(
        [(day, 2, "updated"), (day, 3, "inserted"), (outlier_day, 2, "deleted")]
    )
    expected = Counter([(day, 2, 1, 1280), (day, 3, 1, 1280), (None, None, 1, 0)])
    assert row_counts(revenue.read()) == expected
    assert apply_batch(*republished_rows) == {}
    assert row_counts(revenue.read()) == expected


IN_JULY_2020 = dict.fromkeys(
    ["pickup_datetime", "dropoff_datetime"], "2020-07-01 08:00:00"
)


def test_subsequent_loads_reuse_stored_cleaning_options(spark, lake, warehouse):
    raw_df = make_raw_df(spark, FHV, IN_JULY_2020)
    options = CleaningOptions(list(build_seasons(2020, 2020)), legacy_values=True)
    TripLoader(warehouse, FHV, options).load(raw_df)
    expected = {("summer", "8", "nan"): 1}

    reopened = Warehouse(spark, unique_name(), warehouse.location)
    tables.apply_delivery(raw_df, FHV, lake, reopened)
    tables.load_services(["fhv"], lake, reopened, options)
    with pytest.raises(OptionsMismatchError, match="seasons and legacy_values"):
        tables.load_services(
            ["fhv"], lake, reopened, CleaningOptions(), reload=[JANUARY]
        )
    assert (
        row_counts(reopened.read(FHV.table), "season", "dropoff_timeofday", "sr_flag")
        == expected
    )


def test_switch_seasons_rewrites_only_changed_partitions(spark, warehouse, tmp_path):
    loader = TripLoader(warehouse, FHV)
    loader.load(make_raw_df(spark, FHV, {}, IN_JULY_2020 | {"file_month": 2}))
    january_path = tmp_path / "warehouse/fhv_tripdata/file_year=2019/file_month=1"
    mtimes_before = parquet_file_mtimes(january_path)
    assert loader.switch_seasons(build_seasons(2019, 2020)) == [FEBRUARY]
    assert loader.switch_seasons(build_seasons(2019, 2020)) == []
    TripLoader(warehouse, FHV).load(
        make_raw_df(spark, FHV, IN_JULY_2020 | {"file_month": 3})
    )
    assert row_counts(warehouse.read(FHV.table), "season") == {"winter": 1, "summer": 2}
    assert parquet_file_mtimes(january_path) == mtimes_before


def test_reload_rejection_is_returned_and_persists_until_successful_load(
    spark, lake, warehouse
):
    def reload(row):
        lake.replace_months(FHV, make_raw_df(spark, FHV, row))
        return tables.load_services(
            ["fhv"], lake, warehouse, reload=[JANUARY], strict=True
        )

    assert reload({}) == {}
    assert reload({"pickup_datetime": "soon"}) == {("fhv", JANUARY): "unreadable_time"}
    assert TripLoader(warehouse, FHV).refused() == {JANUARY: "unreadable_time"}
    assert warehouse.read(FHV.table).count() == 1
    assert reload({}) == TripLoader(warehouse, FHV).refused() == {}


def test_full_load_scans_lake_at_most_three_times(spark, lake, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row(_zone):
        rows_read.add(1)
        return True

    rows = [{}, {"ratecodeid": None}, {"vendorid": 0.5}, {"file_month": 2}]
    lake.replace_months(YELLOW, make_raw_df(spark, YELLOW, *rows))
    TripLoader(warehouse, YELLOW).load(
        lake.read(YELLOW).filter(count_row("pulocationid"))
    )
    assert len(rows) < rows_read.value <= 3 * len(rows)


def test_star_schema_is_fully_overwritten_and_checks_referential_integrity(
    spark, lake, warehouse
):
    zones_df = create_literal_df(spark, [(1, "North", "Quay", "Inner")], ZONE_TYPES)
    tables.register_tables(warehouse)
    star = StarSchema(warehouse)
    for february_row in ({}, {"pickup_datetime": "soon"}):
        TripLoader(warehouse, FHV).load(
            make_raw_df(spark, FHV, {}, february_row | {"file_month": 2})
        )
        star.publish(zones_df)
    assert row_counts(
        star.read(), "file_month", "pickup_zone", "dropoff_location_id", "base"
    ) == {(1, "Quay", 2, "K1"): 1}
    duplicate_key_df = warehouse.read("dim_base").withColumn("base", lit("K2"))
    warehouse.append(Table.like("dim_base", duplicate_key_df), duplicate_key_df)
    with pytest.raises(ReferentialIntegrityError, match="2 members in dim_base"):
        star.check()
