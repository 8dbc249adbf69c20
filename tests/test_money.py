"""Extreme amounts, which cleaning does not filter out, yield exact cents or null, never errors."""

import re
from collections import Counter

import pytest

from tests.builders import row_counts, make_raw_df
from tripmill.audits import fares
from tripmill.frames import aggregate, create_literal_df
from tripmill.functions.numbers import sum_money
from tripmill.models.tip import label_card_trips
from tripmill.months import collect_file_months
from tripmill.plans.cleaning import union_by_service, clean_all_trips
from tripmill.plans.daily_revenue import DailyRevenue
from tripmill.reports.revenue import net_zone_revenue
from tripmill.runtime import materialize
from tripmill.services import YELLOW
from tripmill.sources.csv_files import ZONE_TYPES

# One trip per drop-off zone. In cents, the amounts fit a bigint, overflow it and become null.
AMOUNTS = {1: 2e16, 2: 2e17, 3: 1e300}
HUGE_CENTS = 2 * 10**18


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        {
            "dolocationid": zone,
            "fare_amount": sign * amount,
            "total_amount": sign * amount,
        }
        | {"tip_amount": amount}
        for zone, amount in AMOUNTS.items()
        for sign in (1, -1)
    ]
    return make_raw_df(spark, YELLOW, *rows)


@pytest.fixture(scope="module")
def trips(raw):
    return materialize(clean_all_trips({YELLOW: raw}))


def test_fare_reconciliation_and_tip_labels(trips):
    assert row_counts(
        fares.fare_reconciliation(trips), "gap_cents", "trips"
    ) == Counter([(-HUGE_CENTS - 80, 1), (None, 2)])
    assert row_counts(label_card_trips(trips), "generous") == {True: 3}


def test_refunds_and_net_revenue(spark, raw, trips):
    refunds_df = fares.match_refunds_to_trips(
        trips, union_by_service({YELLOW: fares.refunds(raw, YELLOW)})
    )
    assert row_counts(refunds_df, "loaded_trips", "cancelled_cents") == {
        (1, HUGE_CENTS): 1,
        (1, None): 2,
    }
    zones = create_literal_df(
        spark, [(zone, None, str(zone), None) for zone in AMOUNTS], ZONE_TYPES
    )
    assert row_counts(net_zone_revenue(trips, refunds_df, zones)) == Counter(
        [
            ("1", HUGE_CENTS, HUGE_CENTS, 0),
            ("2", None, None, None),
            ("3", 0, None, None),
        ]
    )


def test_daily_revenue(warehouse, raw, trips):
    revenue = DailyRevenue(warehouse, YELLOW)
    revenue.apply(trips, collect_file_months(raw))
    assert row_counts(revenue.read(), "dropoff_location_id", "total_cents") == Counter(
        [(1, HUGE_CENTS), (2, None), (3, 0)]
    )


def test_sum_money_uses_integer_cents_and_matches_decimal_sum(spark, capsys):
    groups = [
        [0.1, 0.2, -0.07, 9999.99, None],
        [0.29, 1e4, 1.005, 0.00000001, 0.1 + 0.2],
        [n / 100 for n in range(-999_999, 999_999, 997)],
        [None, float("nan"), 1e300],
        [1.7e308, 12.8],
        [5e29, 12.8],
        [9e29, 9e29, 12.8],
        [-0.0],
    ]
    rows = [(key, amount) for key, amounts in enumerate(groups) for amount in amounts]
    amounts_df = create_literal_df(spark, rows, {"key": "int", "x": "double"})
    result_df = aggregate(amounts_df, ["key"], total=sum_money("x"))
    expected_df = aggregate(
        amounts_df, ["key"], total="try_sum(try_cast(x AS DECIMAL(38, 8)))"
    )
    assert result_df.dtypes == expected_df.dtypes
    assert row_counts(result_df) == row_counts(expected_df)
    result_df.explain()
    assert re.search(
        r"partial_sum\(if .*? as bigint\) else null\)", capsys.readouterr().out
    )
