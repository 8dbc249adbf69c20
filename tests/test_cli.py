import pytest

from tests.builders import FHV_HEADER, row_counts, publish
from tripmill.cli import main
from tripmill.queries.catalog import QUERIES
from tripmill.reports.catalog import REPORTS
from tripmill.runtime import unique_name

TRIP = "K1,2020-04-03 17:00:00,2020-04-03 17:20:00,1,2,,K1"


def test_end_to_end_from_feed_to_answers_reports_and_exports(spark, tmp_path, capsys):
    publish(tmp_path / "feed", "fhv_tripdata_2020-04.csv.gz", [FHV_HEADER, TRIP, TRIP])
    (tmp_path / "lake/taxi").mkdir(parents=True)
    (tmp_path / "lake/taxi/zone_lookup.csv").write_text(
        "LocationID,Borough,Zone\n1,North,Quay\n"
    )
    feed_args = ["--feed", f"{tmp_path}/feed"]
    lake_args = ["--lake", f"{tmp_path}/lake"]
    warehouse_args = [
        "--database",
        unique_name(),
        "--location",
        f"{tmp_path}/warehouse",
    ]
    season_args = ["--season-years", "2020", "2020"]

    main(["land", *feed_args, *lake_args, "--years", "2020"])
    main(
        [
            "load",
            *lake_args,
            *warehouse_args,
            *season_args,
            "--strict",
            "--services",
            "fhv",
            "taxi",
            "fhv",
        ]
    )
    assert capsys.readouterr().out.count("fhv_tripdata") == 1

    publish(tmp_path / "feed", "fhv_tripdata_2020-05.csv.gz", [FHV_HEADER, TRIP])
    main(
        [
            "follow",
            *feed_args,
            *lake_args,
            *warehouse_args,
            *season_args,
            "--checkpoint",
            f"{tmp_path}/progress",
        ]
    )
    main(["answers", *warehouse_args, "--output", f"{tmp_path}/answers"])
    assert row_counts(spark.read.parquet(f"{tmp_path}/answers"), "answer", "total") == {
        ("spring", 2): 1,
        ("Evening", 2): 1,
        ("Friday", 2): 1,
    }

    main(
        [
            "load",
            *lake_args,
            *warehouse_args,
            "--services",
            "fhv",
            "--reload",
            "2020-05",
        ]
    )
    with pytest.raises(SystemExit, match="other seasons and legacy_values"):
        main(
            [
                "load",
                *lake_args,
                *warehouse_args,
                "--reload",
                "2020-05",
                "--legacy-values",
            ]
        )
    stored_df = spark.read.parquet(f"{tmp_path}/warehouse/fhv_tripdata")
    assert row_counts(stored_df, "file_month", "season") == {
        (4, "spring"): 1,
        (5, "spring"): 1,
    }

    main(["relabel", *warehouse_args, "2021", "2022"])
    main(["star", *lake_args, *warehouse_args])
    assert row_counts(
        spark.read.parquet(f"{tmp_path}/warehouse/fhv_tripdata"), "season"
    ) == {"0": 2}
    assert spark.read.parquet(f"{tmp_path}/warehouse/fact_trips").count() == 2

    main(["report", "monthly_service_share", *lake_args, *warehouse_args])
    assert "North" in capsys.readouterr().out
    main(["export", "fhv", f"{tmp_path}/export", *warehouse_args])
    assert len(list(tmp_path.glob("export/*/*/*.csv.gz"))) == 2


@pytest.mark.parametrize(
    ("view", "shown"),
    [
        ("files", "unreadable"),
        ("manifest", "fhv/2020/fhv_tripdata_2020-04.parquet"),
        ("preview", "2020-04-03 17:20:00"),
        ("types", "bigint"),
        ("drift", "added"),
    ],
)
def test_inspect_prints_requested_feed_view(spark, tmp_path, capsys, view, shown):
    publish(
        tmp_path, "fhv_tripdata_2020-04.csv.gz", [f"{FHV_HEADER},colour", f"{TRIP},red"]
    )
    (tmp_path / "fhv_tripdata_2020-05.csv.gz").write_text("a made-up error page")
    main(["inspect", "--feed", str(tmp_path), "--years", "2020", "--show", view])
    assert shown in capsys.readouterr().out


def test_unknown_service_is_usage_error():
    with pytest.raises(SystemExit):
        main(["load", "--lake", "unused", "--database", "unused", "--services", "blue"])


def test_answers_fails_on_nonexistent_database(spark):
    with pytest.raises(SystemExit, match="nothing has been loaded"):
        main(["answers", "--database", "mistyped"])
    assert not spark.catalog.databaseExists("mistyped")


def test_every_report_has_a_documented_query_of_the_same_name():
    assert REPORTS.keys() <= QUERIES.keys()
    assert all(query.__doc__ for query in QUERIES.values())
