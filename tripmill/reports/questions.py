"""The four core business questions: busiest season, period and weekday, and top zone by revenue."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame

from tripmill.frames import aggregate, union_all
from tripmill.functions.numbers import sum_money
from tripmill.operators.ranking import top_n
from tripmill.plans.tables import read_stored_trips, read_stored_zones
from tripmill.reports.zone_join import join_zone_lookup
from tripmill.services import METERED
from tripmill.sources.warehouse import Warehouse


def busiest_season(trips: DataFrame) -> DataFrame:
    """Return the season (`a`) with the most non-null pickup times, and that count (`tot`)."""
    season_counts = aggregate(trips, ["season AS a"], tot="count(pickup_time)")
    return top_n(season_counts, "tot", "a", 1)


def busiest_period(trips: DataFrame) -> DataFrame:
    """Return the time of day (`period`) with the most trips, and its trip count (`total`)."""
    period_counts = aggregate(trips, ["pickup_timeofday AS period"], total="count(*)")
    return top_n(period_counts, "total", "period", 1)


def busiest_weekday(trips: DataFrame) -> DataFrame:
    """Return the weekday (`day`) with the most trips, and its trip count (`total`)."""
    weekday_counts = aggregate(trips, ["day_of_week AS day"], total="count(*)")
    return top_n(weekday_counts, "total", "day", 1)


def top_revenue_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the top drop-off zone name (`zo`) by revenue (`total`), merging ids that share a name."""
    location_totals = aggregate(
        trips, ["dropoff_location_id"], amount=sum_money("total_amount")
    )
    zone_totals = aggregate(
        join_zone_lookup(location_totals, zones, "dropoff_location_id"),
        ["zone_name AS zo"],
        total="double(sum(amount))",
    )
    return top_n(zone_totals, "round(total, 2)", "zo", 1)


def compute_answers(warehouse: Warehouse) -> DataFrame:
    """Compute the `answer` and `total` for each `question` from the warehouse tables."""
    trips = read_stored_trips(warehouse)
    metered_trips = read_stored_trips(warehouse, METERED)
    answers = {
        "busiest_season": busiest_season(trips),
        "busiest_period": busiest_period(trips),
        "busiest_weekday": busiest_weekday(trips),
        "top_revenue_zone": top_revenue_zone(
            metered_trips, read_stored_zones(warehouse)
        ),
    }
    return union_all(
        answer_df.toDF("answer", "total").selectExpr(
            f"'{question}' AS question", "answer", "double(total) AS total"
        )
        for question, answer_df in answers.items()
    )


def rankings(warehouse: Warehouse) -> DataFrame:
    """Run `question_rankings.sql` to get the rank (`place`) of every label for each question."""
    script = files(__package__).joinpath("question_rankings.sql").read_text()
    return warehouse.spark.sql(script, args={"database": warehouse.database})
