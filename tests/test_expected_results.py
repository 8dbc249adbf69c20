"""Check that every query with reference SQL returns exactly the same result as that SQL."""

from functools import partial

import pytest

from tests.awkward_tables import write_tables
from tests.compare import assert_same_rows, open_tables
from tripmill.queries.catalog import QUERIES
from tripmill.queries.expected import (
    build_expected_sql,
    list_queries_with_expected_sql,
    prepend_view_ctes,
)
from tripmill.runtime import run_concurrently


@pytest.mark.parametrize("name", list_queries_with_expected_sql())
def test_query_matches_expected_sql(spark, small_data, awkward_data, name):
    def assert_matches_sql(data_dir):
        result = QUERIES[name](spark, data_dir).toArrow()
        assert_same_rows(open_tables(data_dir), result, build_expected_sql(name))

    run_concurrently(
        spark,
        [
            partial(assert_matches_sql, small_data),
            partial(assert_matches_sql, awkward_data),
        ],
    )


def test_star_schema_contains_each_trip_exactly_once(spark, awkward_data):
    star = QUERIES["trip_star_schema"](spark, awkward_data).toArrow()
    without_keys = star.drop_columns(["trip_key", "base_key"])
    expected_sql = prepend_view_ctes("SELECT * FROM described_trips")
    assert_same_rows(open_tables(awkward_data), without_keys, expected_sql)
    assert len(star["trip_key"].drop_null().unique()) == star.num_rows
    bases = star.group_by(["base_key", "base"]).aggregate([])
    assert (
        len(bases)
        == len(star["base"].unique())
        == len(star["base_key"].drop_null().unique())
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("csv_to_answers", 0),
        ("refresh_from_csv_delivery", 0),
        ("trip_star_schema", 0),
        ("etl_all_services", 4),
        ("borough_revenue_rollup", 1),
        ("weekday_hour_demand", 168),
        ("approx_pickup_shares", 17),
        ("approx_heavy_routes", 0),
        ("zone_pagerank", 0),
        ("zone_demand_forecast", 0),
        ("zone_profile_clusters", 0),
    ],
)
def test_empty_input_returns_only_fixed_rows(spark, tmp_path, name, rows):
    assert (
        len(QUERIES[name](spark, write_tables(tmp_path, rows_per_file=0)).collect())
        == rows
    )
