"""Check the physical plan properties needed to scale to large inputs."""

import re

import pytest

from tripmill.plans.cleaning import clean_trips
from tripmill.plans.loading import TripLoader
from tripmill.plans.tables import read_stored_trips
from tripmill.queries import landing
from tripmill.queries.dataset import Dataset
from tripmill.reports import questions
from tripmill.services import YELLOW

WHOLE_ROW_SHUFFLE = r"Exchange hashpartitioning\(vendorid"


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def raw(spark, small_data):
    return Dataset(spark, small_data).raw(YELLOW)


def test_cleaning_shuffles_whole_rows_once_and_stays_in_the_jvm(final_plan, raw):
    plan = final_plan(
        clean_trips(raw.filter("file_year = 2019 AND file_month IN (1, 2)"), YELLOW)
    )
    assert len(re.findall(WHOLE_ROW_SHUFFLE, re.sub("ReusedExchange.*", "", plan))) == 1
    assert "ReusedExchange" in plan
    assert not re.search("Python|Window|SortMergeJoin|NestedLoop", plan)


def test_rate_code_imputation_is_pruned_when_unused(final_plan, raw):
    plan = final_plan(questions.busiest_season(clean_trips(raw, YELLOW)))
    assert "Join" not in plan
    assert plan.count("FileScan") == 1


def test_report_prunes_columns_and_aggregates_before_join(
    final_plan, spark, small_data, raw, warehouse
):
    TripLoader(warehouse, YELLOW).load(raw.filter("file_month = 2"))
    zones = Dataset(spark, small_data).zones()
    plan = final_plan(
        questions.top_revenue_zone(read_stored_trips(warehouse, [YELLOW]), zones)
    )
    assert "ReadSchema: struct<dropoff_location_id:bigint,total_amount:double>" in plan
    assert "TakeOrderedAndProject" in plan
    assert plan.index("BroadcastHashJoin") < plan.index(
        "HashAggregate(keys=[dropoff_location_id"
    )


def test_preview_applies_limit_before_shuffle(final_plan, spark, small_data):
    plan = final_plan(landing.preview_rows(spark, small_data))
    assert re.search("WindowGroupLimit.*Partial", plan)
