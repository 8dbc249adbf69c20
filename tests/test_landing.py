"""Test file ingestion and export. All input lines, including the corrupt ones, are synthetic."""

import gzip
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    FHV_HEADER,
    NAN,
    row_counts,
    parquet_file_mtimes,
    publish,
    make_raw_df,
)
from tripmill.audits.feed_text import inspect_files
from tripmill.frames import SchemaMismatchError, create_literal_df
from tripmill.plans.cleaning import clean_trips
from tripmill.plans.export import export_trips
from tripmill.plans.landing import import_monthly_files, land_feed
from tripmill.plans.refresh import refresh
from tripmill.runtime import Scratch, default_settings
from tripmill.services import FHV, GREEN
from tripmill.sources import feed
from tripmill.sources.csv_files import read_zones
from tripmill.sources.feed_archive import restore_feed_files
from tripmill.sources.feed_folder import fingerprint_folder, decompress_folder
from tripmill.sources.monthly_parquet import read_with_schema_drift

JANUARY, FEBRUARY, MARCH = (f"fhv_tripdata_2019-0{month}.csv.gz" for month in (1, 2, 3))


@pytest.fixture
def feed_folder(tmp_path):
    return tmp_path / "published files"


def quarantine(lake):
    return lake.spark.read.parquet(lake.quarantine_folder(FHV))


def test_columns_are_mapped_by_per_file_header(lake, feed_folder, caplog):
    quoted_line = '" K1 ","soon",,"41.0","NA",1,"Café ""q"", b\\"'
    publish(
        feed_folder,
        JANUARY,
        [FHV_HEADER, quoted_line, quoted_line, "", "   ", "short", "\t"],
    )
    publish(
        feed_folder, FEBRUARY, ["DOLOCATIONID,colour,pulocationid", "7,red,8"], "\r\n"
    )
    land_feed(str(feed_folder), lake, [FHV], [2019])
    assert row_counts(lake.read(FHV)) == {
        (" K1 ", "soon", None, 41, None, 1.0, 'Café "q", b\\', 2019, 1): 2,
        ("short", *[None] * 6, 2019, 1): 1,
        ("\t", *[None] * 6, 2019, 1): 1,
        (None, None, None, 8, 7, None, None, 2019, 2): 1,
    }
    assert f"{FEBRUARY} lacks or adds affiliated_base_number, colour" in caplog.text


def test_malformed_lines_are_quarantined_with_leftmost_error(lake, feed_folder):
    errors_by_line = {
        "K1,,,x,2,,K1,": ("too_many_fields", None),
        "K1,,,1.5,x,,K1": ("not_an_integer", "PUlocationID"),
        "K1,,,1,2, 1,K1": ("not_a_number", "SR_Flag"),
        FHV_HEADER: ("not_a_number", "PUlocationID"),
    }
    publish(feed_folder, JANUARY, [FHV_HEADER, *errors_by_line, 'K1,,,1,2,,"a,b,c"'])
    land_feed(str(feed_folder), lake, [FHV], [2019])
    assert row_counts(
        quarantine(lake), "file_name", "line_text", "reason", "bad_column"
    ) == Counter((JANUARY, line, *error) for line, error in errors_by_line.items())
    assert row_counts(lake.read(FHV), "affiliated_base_number") == {"a,b,c": 1}


def test_rerun_overwrites_only_landed_partitions(lake, feed_folder, tmp_path):
    other_files = ["fhv_tripdata_2020-01.csv.gz", "fhv_old_tripdata_2019-03.csv.gz"]
    for name in (JANUARY, FEBRUARY, *other_files):
        publish(feed_folder, name, [FHV_HEADER, "first", "bad,,,x"])
    land_feed(str(feed_folder), lake, [FHV], [2019, 2020])
    mtimes_2020 = parquet_file_mtimes(tmp_path / "lake/fhv/file_year=2020")

    publish(feed_folder, JANUARY, [FHV_HEADER, "second"])
    publish(feed_folder, FEBRUARY, [FHV_HEADER])
    land_feed(str(feed_folder), lake, [FHV], [2019])
    assert row_counts(
        lake.read(FHV), "file_year", "file_month", "dispatching_base_num"
    ) == {
        (2019, 1, "second"): 1,
        (2020, 1, "first"): 1,
    }
    assert row_counts(quarantine(lake), "file_year") == {2020: 1}
    assert parquet_file_mtimes(tmp_path / "lake/fhv/file_year=2020") == mtimes_2020


def test_part_files_allow_any_name_but_require_matching_headers(lake, feed_folder):
    publish(feed_folder, JANUARY, [])
    publish(
        feed_folder, f"{FEBRUARY}/fhv_tripdata_2019-02-a.csv.gz", [FHV_HEADER, "K1"]
    )
    land_feed(str(feed_folder), lake, [FHV], [2019])
    publish(feed_folder, f"{FEBRUARY}/other.csv.gz", ["SR_Flag,PUlocationID", "1,2"])
    with pytest.raises(Exception, match="other.csv.gz"):
        land_feed(str(feed_folder), lake, [FHV], [2019])
    assert row_counts(lake.read(FHV), "file_month", "dispatching_base_num") == {
        (2, "K1"): 1
    }


def test_large_gzip_file_is_parsed_by_multiple_tasks(spark, feed_folder, monkeypatch):
    publish(feed_folder, JANUARY, [FHV_HEADER, *[f"K{i}" for i in range(100)]])
    monkeypatch.setattr(feed, "_GZIP_BYTES_PER_TASK", 100)
    files = feed.find_feed_files(spark, str(feed_folder), lambda service, month: True)
    partition_sizes = row_counts(feed.read_feed(spark, files), "spark_partition_id()")
    assert len(partition_sizes) > 1
    assert partition_sizes.total() == 100


def test_lake_file_count_scales_with_monthly_input_size(
    lake, feed_folder, tmp_path, monkeypatch
):
    publish(feed_folder, JANUARY, [FHV_HEADER, *[f"K{i**3}" for i in range(500)]])
    publish(feed_folder, FEBRUARY, [FHV_HEADER, *["K1"] * 50])
    bytes_per_task = (feed_folder / JANUARY).stat().st_size // 3 + 1
    monkeypatch.setattr(feed, "_GZIP_BYTES_PER_TASK", bytes_per_task)
    with default_settings(lake.spark, {"spark.sql.files.openCostInBytes": "1g"}):
        land_feed(str(feed_folder), lake, [FHV])
    file_counts = Counter(
        file.parent.name for file in parquet_file_mtimes(tmp_path / "lake/fhv")
    )
    assert file_counts == {"file_month=1": 3, "file_month=2": 1}


def test_file_with_malformed_line_is_read_once(lake, feed_folder, monkeypatch):
    original_hold = Scratch.hold

    def materialize_and_delete_source(scratch, df):
        materialized_df = original_hold(scratch, df)
        (feed_folder / JANUARY).unlink()
        return materialized_df

    monkeypatch.setattr(Scratch, "hold", materialize_and_delete_source)
    publish(feed_folder, JANUARY, [FHV_HEADER, "good,,,0e50", "bad,,,1e-30"])
    land_feed(str(feed_folder), lake, [FHV])
    assert row_counts(lake.read(FHV), "pulocationid") == {0: 1}
    assert row_counts(quarantine(lake), "line_text") == {"bad,,,1e-30": 1}


@pytest.mark.parametrize(
    "damage",
    [
        lambda compressed: b"Not Found",
        lambda compressed: compressed[:-5000],
        lambda compressed: compressed[:-8] + bytes(4) + compressed[-4:],
    ],
    ids=["error page", "cut short", "wrong checksum"],
)
def test_corrupt_file_is_recorded_as_rejected_and_valid_files_land(
    lake, feed_folder, damage
):
    lake.replace_months(FHV, make_raw_df(lake.spark, FHV, {}))
    publish(feed_folder, JANUARY, [FHV_HEADER, *[f"K{i**3}" for i in range(200_000)]])
    (feed_folder / JANUARY).write_bytes(damage((feed_folder / JANUARY).read_bytes()))
    publish(feed_folder, FEBRUARY, [FHV_HEADER, "K2"])
    files = land_feed(str(feed_folder), lake, [FHV])
    assert [file.readable for file in files] == [False, True]
    assert row_counts(lake.spark.read.parquet(lake.refusal_folder), "file_name") == {
        JANUARY: 1
    }
    assert row_counts(lake.read(FHV), "file_month", "dispatching_base_num") == {
        (1, "K1"): 1,
        (2, "K2"): 1,
    }

    report_df = inspect_files(
        *decompress_folder(lake.spark, str(feed_folder)), [FHV], [2019]
    )
    expected = {("unreadable", None): 1, ("present", 1): 1, ("missing", None): 10}
    assert row_counts(report_df, "status", "data_lines") == expected


def test_schema_evolution_keeps_new_columns_and_existing_partitions(
    lake, feed_folder, tmp_path
):
    lake.replace_months(FHV, make_raw_df(lake.spark, FHV, {}))
    january_mtimes = parquet_file_mtimes(tmp_path / "lake/fhv")
    header = "App.Version,PUlocationID,fare_amount"
    publish(feed_folder, FEBRUARY, [header, '007,8,"a,""b"""', "NA"])
    land_feed(str(feed_folder), lake, [FHV])
    assert row_counts(
        lake.read_widened(FHV), "pulocationid", "`app.version`", "fare_amount"
    ) == Counter([(1, None, None), (8, "007", 'a,"b"'), (None, None, None)])
    assert january_mtimes.items() <= parquet_file_mtimes(tmp_path / "lake/fhv").items()


def test_fingerprints_depend_on_lines_not_file_layout(spark, feed_folder):
    publish(feed_folder, "whole", ["h", "a", "", "b", "b", "a"])
    publish(feed_folder, "parts/1.gz", ["h", "a", ""], "\r\n")
    publish(feed_folder, "parts/2.gz", ["h\nb\nb\na"], "")
    publish(feed_folder, "reordered", ["h", "b", "", "a", "a", "b"])
    publish(feed_folder, "no blank", ["h", "a", "b", "b", "a"])
    (feed_folder / "damaged").write_text("Not Found")
    fingerprints = fingerprint_folder(spark, str(feed_folder))
    assert fingerprints.pop("parts") == fingerprints["whole"]
    assert len(set(fingerprints.values())) == len(fingerprints) == 3


def test_refresh_processes_only_new_or_changed_files(
    lake, warehouse, feed_folder, tmp_path
):
    def run_refresh():
        return list(refresh(str(feed_folder), lake, warehouse).values())

    for name in (JANUARY, FEBRUARY, MARCH):
        publish(feed_folder, name, [FHV_HEADER, "first"])
    assert run_refresh() == ["new"] * 3
    january_files = {
        file
        for file in parquet_file_mtimes(tmp_path)
        if file.parent.name == "file_month=1"
    }
    publish(feed_folder, JANUARY, [FHV_HEADER, "first"], "\r\n")
    publish(feed_folder, FEBRUARY, [FHV_HEADER, "second", "third"])
    lake.replace_months(FHV, make_raw_df(lake.spark, FHV, {"file_month": 3}))
    assert run_refresh() == ["unchanged", "replaced", "replaced"]
    assert january_files <= parquet_file_mtimes(tmp_path).keys()
    assert row_counts(
        warehouse.read("answers").filter("question = 'busiest_period'"), "total"
    ) == {4: 1}


def test_archive_is_restored_and_large_file_lands_from_part_files(
    spark, lake, feed_folder
):
    names = [JANUARY, FEBRUARY, "../outside"]
    headers_df = create_literal_df(
        spark,
        [(name, FHV_HEADER) for name in names],
        {"file_name": "string", "header_line": "string"},
    )
    large_file_rows = [(100 + i, FEBRUARY, f"K{i}") for i in range(50)]
    lines_df = create_literal_df(
        spark,
        [(9, JANUARY, "é"), (-4, JANUARY, "a"), (5, JANUARY, ""), *large_file_rows],
        {"line_id": "bigint", "file_name": "string", "line_text": "string"},
    )
    restore_feed_files(headers_df, lines_df, str(feed_folder), lines_per_part=20)
    restored = gzip.decompress((feed_folder / JANUARY).read_bytes())
    assert restored == f"{FHV_HEADER}\na\n\n".encode() + b"\xe9\n"
    assert len(list((feed_folder / FEBRUARY).rglob("*.gz"))) == 3
    assert not (feed_folder.parent / "outside").exists()

    land_feed(str(feed_folder), lake, [FHV], [2019])
    expected = ["a", "é", *(text for *_, text in large_file_rows)]
    assert row_counts(lake.read(FHV), "dispatching_base_num") == Counter(expected)


def write_month(root, folder, month, **columns):
    path = root / folder / month[:4] / f"green_tripdata_{month}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_files_with_schema_drift_are_read_as_one_table(spark, lake, tmp_path):
    write_month(
        tmp_path, "green", "2019-12", VendorID=[1], PULocationID=[7], RatecodeID=[2]
    )
    write_month(
        tmp_path, "green", "2020-01", PULocationID=[8.0, NAN], VendorID=[1.5, None]
    )
    write_month(tmp_path, "green_old", "2019-11", VendorID=[9])
    df = read_with_schema_drift(spark, str(tmp_path), GREEN)
    assert row_counts(
        df, "file_year", "vendorid", "pulocationid", "ratecodeid", "integer_columns"
    ) == {
        (2019, 1.0, 7, 2.0, "ratecodeid,vendorid"): 1,
        (2020, 1.5, 8, None, ""): 1,
        (2020, None, None, None, ""): 1,
    }
    import_monthly_files(str(tmp_path), lake, [GREEN])
    assert row_counts(lake.read(GREEN)) == row_counts(df, *GREEN.lake_types)


def test_fractional_location_id_raises_instead_of_truncating(spark, tmp_path):
    write_month(tmp_path, "green", "2019-01", PULocationID=[7.5])
    with pytest.raises(Exception, match="pulocationid is not an integer"):
        read_with_schema_drift(spark, str(tmp_path), GREEN).collect()


def test_csv_export_round_trips_text(spark, tmp_path):
    texts = [" a ", '"', '""', "a,b", "\\", '\\"', "#x", "NULL", "é😀", "x" * 10_000]
    texts += [
        "line\nbreak",
        "\n",
        "carriage\rreturn",
        "both\r\nends",
        "\ufeffmark",
        "\t",
        " ",
    ]
    rows = [
        {"dispatching_base_num": text, "affiliated_base_number": text} for text in texts
    ]
    dst_gap_row = {"pickup_datetime": "2019-03-10 02:30:00", "dispatching_base_num": ""}
    trips_df = clean_trips(make_raw_df(spark, FHV, *rows, dst_gap_row), FHV)
    exported_df = export_trips(trips_df, str(tmp_path / "export"))
    assert row_counts(
        exported_df, "dispatching_base_num", "affiliated_base_num", "pickup_time"
    ) == Counter(
        [(text, text, "2019-01-07 08:00:00") for text in texts]
        + [(None, "K1", "2019-03-10 02:30:00")]
    )
    assert list(tmp_path.glob("export/file_year=2019/file_month=1/*.csv.gz"))


def test_read_zones_maps_columns_by_header_name(spark, tmp_path):
    file = tmp_path / "zones.csv"
    file.write_text(
        '"Zone",note,LocationID\r\n" Old ""Side"", East ",x,2\r\n"",y,3\r\nNA,z,4\r\n'
    )
    assert row_counts(
        read_zones(spark, str(file)), "locationid", "zone_name", "borough"
    ) == Counter([(2, ' Old "Side", East ', None), (3, None, None), (4, "NA", None)])
    file.write_text("id,Zone\n1,Somewhere\n")
    with pytest.raises(SchemaMismatchError, match="locationid"):
        read_zones(spark, str(file))
