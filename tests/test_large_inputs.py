"""Test that multi-task inputs give the same results with bounded partitions and few shuffles.

All trips are synthetic. The per-task row limit is lowered so that small inputs act as large ones.
"""

import re
import time
from itertools import takewhile

import pytest

from tests.builders import NAN, row_counts, make_raw_df
from tripmill.audits import raw_files
from tripmill.frames import create_literal_df
from tripmill.models import rate_code, tip
from tripmill.months import Month
from tripmill.operators import spread
from tripmill.plans import tables
from tripmill.plans.cleaning import clean_trips
from tripmill.plans.loading import TripLoader
from tripmill.queries.catalog import QUERIES
from tripmill.queries.dataset import Dataset
from tripmill.runtime import default_settings
from tripmill.services import METERED, SERVICES, YELLOW
from tripmill.sources.csv_files import ZONE_TYPES
from tripmill.sources.warehouse import Table, Warehouse

TASK_ROWS = 10

TRIPS = [
    {"file_month": month, "extra": float(n)} for month in (1, 2) for n in range(1, 49)
]
EQUAL_PAIRS = [{"extra": value} for value in (0.0, -0.0, NAN, None)]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(spread, "TASK_ROWS", TASK_ROWS)


@pytest.fixture
def raw(spark, lake):
    lake.replace_months(YELLOW, make_raw_df(spark, YELLOW, *TRIPS, *EQUAL_PAIRS))
    return lake.read(YELLOW)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write input tables with `len(TRIPS)` distinct trips per service and return their folder."""
    path = tmp_path_factory.mktemp("delivered")
    trips = [
        trip | {"pulocationid": n, "tip_amount": n % 4.0}
        for n, trip in enumerate(TRIPS)
    ]
    for service in SERVICES:
        make_raw_df(spark, service, *trips).write.parquet(
            f"{path}/{service.name}_raw.parquet"
        )
    zones_df = create_literal_df(spark, [(2, "North", "Quay", "Inner")], ZONE_TYPES)
    zones_df.write.parquet(f"{path}/zone_lookup.parquet")
    return str(path)


@pytest.fixture
def trip_shuffles(capsys):
    """Execute a DataFrame and return (origin, task count) for each shuffle of full trip rows."""

    def collect_shuffles(rows) -> list[tuple[str, int]]:
        rows.collect()
        rows.explain()
        plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
        shuffles = re.findall(r"- Exchange (.*), (\d+)\), ([A-Z_]+)", plan)
        return [
            (origin, int(num_tasks))
            for keys, num_tasks, origin in shuffles
            if origin != "ENSURE_REQUIREMENTS" or "total_amount" in keys
        ]

    return collect_shuffles


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame passed to `replace_partitions` for each table name."""
    dfs_by_table = {}
    original_replace = Warehouse.replace_partitions

    def capture_write(warehouse, table, rows, partitions):
        dfs_by_table[table.name] = rows
        original_replace(warehouse, table, rows, partitions)

    monkeypatch.setattr(Warehouse, "replace_partitions", capture_write)
    return dfs_by_table


@pytest.fixture
def task_rows(spark, monkeypatch):
    """Record rows per task for each planned shuffle; one `TRIPS` file fills an unsorted shuffle."""
    rows_per_task = []
    original_task_count = spread._task_count

    def record_task_size(rows, row_count):
        rows_per_task.append(row_count / original_task_count(rows, row_count))
        return original_task_count(rows, row_count)

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr(spread, "_UNSORTED_TASKS", 6)
    monkeypatch.setattr(spread, "_task_count", record_task_size)
    return rows_per_task


@pytest.fixture
def write_plans(spark):
    """Return a function that lists the physical plans of the test's writes so far."""
    start_ms = time.time() * 1000

    def get_write_plans() -> list[str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        latest_first = (executions.apply(n) for n in reversed(range(executions.size())))
        since_start = takewhile(
            lambda execution: execution.submissionTime() >= start_ms, latest_first
        )
        plans = (execution.physicalPlanDescription() for execution in since_start)
        return [plan for plan in plans if "WriteFiles" in plan]

    return get_write_plans


def assert_no_sort(plans):
    assert plans
    assert not any("- Sort" in plan or "* Sort" in plan for plan in plans)


def assert_bounded_partition_size(shuffles, rows=len(TRIPS)):
    assert shuffles
    for origin, num_tasks in shuffles:
        assert origin == "REPARTITION_BY_NUM"
        assert num_tasks * TASK_ROWS >= rows


def test_cross_file_deduplication_uses_bounded_partitions(raw, trip_shuffles):
    deduplicated_df = raw_files.deduplicate_across_files(raw, YELLOW)
    assert_bounded_partition_size(trip_shuffles(deduplicated_df))
    assert row_counts(deduplicated_df, "file_month", "copies", "file_count") == {
        (1, 2, 2): 48,
        (1, 2, 1): 2,
    }


def test_load_shuffles_once_and_writes_few_part_files(
    raw, warehouse, written, trip_shuffles
):
    TripLoader(warehouse, YELLOW).load(raw)
    [(_, num_tasks)] = shuffles = trip_shuffles(written[YELLOW.table])
    assert_bounded_partition_size(shuffles)
    stored_df = warehouse.read(YELLOW.table)
    assert row_counts(stored_df, "file_month") == {1: 50, 2: 48}
    assert len(stored_df.inputFiles()) <= num_tasks + 1


def test_reconciliation_shuffles_each_side_once(spark, raw, warehouse, trip_shuffles):
    changed_rows = [TRIPS[0] | {"ratecodeid": 2.0}, {"file_month": 3}]
    TripLoader(warehouse, YELLOW).load(
        make_raw_df(spark, YELLOW, *changed_rows, *TRIPS[2:], *EQUAL_PAIRS)
    )
    report_df = raw_files.reconcile_table_months(
        raw, warehouse.read(YELLOW.table), YELLOW
    )
    shuffles = trip_shuffles(report_df)
    assert len(shuffles) == 2
    assert_bounded_partition_size(shuffles, rows=2 * len(TRIPS))
    assert sorted(report_df.collect()) == [
        (2019, 1, 49, 2, 1),
        (2019, 2, 48, 0, 0),
        (2019, 3, 1, 0, 1),
    ]


def test_very_large_table_is_reconciled_in_batches(
    raw, warehouse, trip_shuffles, monkeypatch
):
    monkeypatch.setattr(spread, "_UNSORTED_TASKS", 12)
    TripLoader(warehouse, YELLOW).load(raw.filter("file_month = 1"))
    report_df = raw_files.reconcile_table_months(
        raw, warehouse.read(YELLOW.table), YELLOW
    )
    assert len(trip_shuffles(report_df)) > 2
    assert sorted(report_df.collect()) == [(2019, 1, 50, 0, 0), (2019, 2, 0, 48, 0)]


def test_busiest_season_shuffles_once_per_service(
    spark, folder, written, trip_shuffles
):
    assert QUERIES["busiest_season"](spark, folder).collect() == [
        ("winter", 3 * len(TRIPS))
    ]
    assert [len(trip_shuffles(written[service.table])) for service in SERVICES] == [
        1,
        1,
        1,
    ]


def test_top_revenue_zone_shuffles_once_per_service(
    spark, folder, written, trip_shuffles
):
    assert QUERIES["top_revenue_zone"](spark, folder).collect() == [("Quay", 2457.6)]
    assert [len(trip_shuffles(written[service.table])) for service in METERED] == [1, 1]


def test_lake_and_table_are_written_without_sorting(spark, folder, write_plans):
    assert row_counts(QUERIES["etl_yellow"](spark, folder), "file_month") == {
        1: 48,
        2: 48,
    }
    assert_no_sort(write_plans())


def test_rate_code_examples_are_cleaned_in_bounded_partitions(raw, trip_shuffles):
    examples_df = rate_code.trips_with_reported_code(raw, YELLOW)
    shuffles = trip_shuffles(examples_df)
    assert len(shuffles) == 1
    assert_bounded_partition_size(shuffles)
    assert row_counts(examples_df, "file_month", "reported_code") == {
        (1, 1): 50,
        (2, 1): 48,
    }


def test_tip_examples_are_cleaned_in_bounded_partitions(spark, folder, trip_shuffles):
    examples_df = tip.label_card_trips(Dataset(spark, folder).trips(METERED))
    assert_bounded_partition_size(trip_shuffles(examples_df))
    assert row_counts(examples_df, "generous") == {True: len(TRIPS), False: len(TRIPS)}


def test_audits_count_distinct_rows_in_bounded_partitions(raw, trip_shuffles):
    counts_df = raw_files.cleaning_row_counts(raw, YELLOW)
    assert_bounded_partition_size(trip_shuffles(counts_df))
    assert sorted(counts_df.collect()) == [
        (2019, 1, 52, 50, 50, 0, 50),
        (2019, 2, 48, 48, 48, 0, 48),
    ]
    support_df = raw_files.rate_code_support(raw, YELLOW)
    assert_bounded_partition_size(trip_shuffles(support_df))
    assert sorted(support_df.collect()) == [
        (2019, 1, 1, 50, 50, 0),
        (2019, 2, 1, 48, 48, 0),
    ]


def test_republished_month_is_loaded_in_bounded_partitions(
    spark, raw, lake, warehouse, written, trip_shuffles, write_plans
):
    TripLoader(warehouse, YELLOW).load(raw)
    tables.apply_delivery(
        make_raw_df(spark, YELLOW, *TRIPS[:30] * 4), YELLOW, lake, warehouse
    )
    assert_bounded_partition_size(trip_shuffles(written[YELLOW.table]), rows=120)
    assert_no_sort(write_plans())
    assert row_counts(warehouse.read(YELLOW.table), "file_month") == {1: 30, 2: 48}


def test_fact_table_is_written_without_sorting(spark, folder, write_plans):
    facts_df = QUERIES["trip_star_schema"](spark, folder)
    assert row_counts(facts_df, "dropoff_zone") == {"Quay": 3 * len(TRIPS)}
    assert_no_sort([plan for plan in write_plans() if "fact_trips" in plan])


def test_concurrent_service_loads_write_without_sorting(spark, folder, write_plans):
    assert row_counts(QUERIES["etl_all_services"](spark, folder), "row_count") == {
        len(TRIPS): 3,
        1: 1,
    }
    assert_no_sort(write_plans())
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_streaming_counts_clean_trips_in_bounded_partitions(
    spark, folder, written, trip_shuffles
):
    assert row_counts(QUERIES["stream_pickup_counts"](spark, folder), "trips") == {
        3 * len(TRIPS): 3
    }
    _totals_shuffle, *service_shuffles = trip_shuffles(written["pickup_counts_by_file"])
    assert len(service_shuffles) == len(SERVICES)
    assert_bounded_partition_size(service_shuffles)


def test_resumed_load_shuffles_once(spark, folder, written, trip_shuffles):
    log_df = QUERIES["resume_interrupted_load"](spark, folder)
    assert row_counts(log_df, "file_month", "table_rows") == {(1, 48): 3, (2, 96): 3}
    shuffles = trip_shuffles(written[YELLOW.table])
    assert len(shuffles) == 1
    assert_bounded_partition_size(shuffles, rows=48)


def test_load_parses_timestamps_before_shuffle(spark, lake, warehouse, written, capsys):
    # Deliberately unparseable timestamps. The rows are distinct, so their rate code is the mode.
    invalid_timestamps = ["soon", "2019-02-30 08:00:00", "2019-01-07T08:00:00", None]
    rows = [{"pickup_datetime": text, "ratecodeid": 5.0} for text in invalid_timestamps]
    rows += [{"extra": 1.0}, {"extra": 2.0}, {}, {}, {"ratecodeid": None}]
    lake.replace_months(YELLOW, make_raw_df(spark, YELLOW, *rows))
    TripLoader(warehouse, YELLOW).load(lake.read(YELLOW))
    stored_df = warehouse.read(YELLOW.table)
    assert row_counts(stored_df, "rate_code_id") == {1: 3, 5: 2}
    assert row_counts(stored_df) == row_counts(clean_trips(lake.read(YELLOW), YELLOW))
    written[YELLOW.table].explain("formatted")
    grouping_keys = re.findall(
        r"Keys \[\d+\]: .*total_amount.*", capsys.readouterr().out
    )
    assert grouping_keys
    assert all(
        "pickup_time#" in keys and "dropoff_time#" in keys for keys in grouping_keys
    )


def test_task_size_is_bounded_for_very_large_delivery(
    spark, lake, warehouse, task_rows
):
    tables.apply_delivery(
        make_raw_df(spark, YELLOW, {}, {"file_month": 3}), YELLOW, lake, warehouse
    )
    tables.apply_delivery(
        make_raw_df(spark, YELLOW, *TRIPS, *EQUAL_PAIRS), YELLOW, lake, warehouse
    )
    assert max(task_rows) <= TASK_ROWS
    assert row_counts(warehouse.read(YELLOW.table), "file_month") == {
        1: 50,
        2: 48,
        3: 1,
    }
    months = [Month(2019, month) for month in (1, 2, 3)]
    TripLoader(warehouse, YELLOW).load(make_raw_df(spark, YELLOW, *TRIPS), months)
    assert row_counts(warehouse.read(YELLOW.table), "file_month") == {1: 48, 2: 48}


def test_star_schema_uses_zstd_and_joins_base_dimension_first(spark, folder, capsys):
    facts_df = QUERIES["trip_star_schema"](spark, folder)
    assert {file.split(".")[-2] for file in facts_df.inputFiles()} == {"zstd"}
    facts_df.explain()
    assert re.findall(r"Join \[(\w+)#", capsys.readouterr().out)[-1] == "base_key"


def test_tables_respect_session_compression_codec(spark, warehouse):
    with default_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        warehouse.overwrite(Table.like("numbers", spark.range(3)), spark.range(3))
    assert {file.split(".")[-2] for file in warehouse.read("numbers").inputFiles()} == {
        "snappy"
    }


def test_task_size_is_bounded_for_stream_backlog(spark, folder, task_rows):
    assert row_counts(QUERIES["stream_pickup_counts"](spark, folder), "trips") == {
        3 * len(TRIPS): 3
    }
    assert max(task_rows) <= TASK_ROWS


def test_task_size_is_bounded_for_initial_load_of_all_services(
    spark, folder, task_rows
):
    assert row_counts(QUERIES["etl_all_services"](spark, folder), "row_count") == {
        len(TRIPS): 3,
        1: 1,
    }
    assert max(task_rows) <= TASK_ROWS


def test_restart_completes_load_interrupted_between_batches(
    raw, warehouse, task_rows, monkeypatch
):
    original_replace = warehouse.replace_partitions

    def fail_on_february(table, rows, months):
        if months == [Month(2019, 2)]:
            raise ConnectionError("made-up failure")
        original_replace(table, rows, months)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse, "replace_partitions", fail_on_february)
        TripLoader(warehouse, YELLOW).load_new(raw)
    assert row_counts(warehouse.read(YELLOW.table), "file_month") == {1: 50}
    TripLoader(warehouse, YELLOW).load_new(raw)
    assert row_counts(warehouse.read(YELLOW.table), "file_month") == {1: 50, 2: 48}
    assert row_counts(tables.read_load_history(warehouse, [YELLOW]), "table_rows") == {
        50: 1,
        98: 1,
    }
