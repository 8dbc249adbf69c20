"""Reference implementations of the queries in plain DuckDB SQL.

Each `sql/{query}.sql` reads the input tables and the views in `sql/views`, and is written for
clarity rather than scale. The tests compare each query's result against it.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

# In dependency order: each view references only earlier ones.
_VIEWS = (
    "declared_columns",
    "delivered_lines",
    "feed_cells",
    "checked_lines",
    "landed_rows",
    "raw_tables",
    "raw_rows",
    "screened_rows",
    "loaded_rows",
    "trips",
    "metered_trips",
    "fhv_trips",
    "green_trips",
    "yellow_rows",
    "yellow_feed_rows",
    "tidied_trips",
    "described_trips",
    "replaced_trips",
    "refund_matches",
    "question_rankings",
)

# Per-query overrides that map a view to an alternative definition file.
_VIEW_OVERRIDES = {
    "csv_to_answers": {"raw_rows": "landed_raw_rows"},
    "backfill_table_seasons": {"raw_tables": "redelivered_tables"},
    "land_added_columns": {"delivered_lines": "redelivered_lines"},
    "refresh_from_csv_delivery": {
        "delivered_lines": "redelivered_lines",
        "raw_rows": "landed_raw_rows_of_all_years",
    },
}


def list_queries_with_expected_sql() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def build_expected_sql(query_name: str) -> str:
    """Build a self-contained SQL statement that returns a query's expected result.

    The SQL may read `first_trips`: the first CSV delivery's trips, regardless of view overrides.
    """
    statement = prepend_view_ctes(
        (_SQL_DIR / f"{query_name}.sql").read_text(),
        **_VIEW_OVERRIDES.get(query_name, {}),
    )
    first_trips_sql = prepend_view_ctes(
        "SELECT * FROM trips", raw_rows="landed_raw_rows_of_all_years"
    )
    return statement.replace("FROM first_trips", f"FROM ({first_trips_sql})")


def prepend_view_ctes(statement: str, **view_overrides: str) -> str:
    """Prepend a CTE for each view that `statement` depends on."""
    ctes: list[str] = []
    for view in reversed(_VIEWS):
        if re.search(rf"\b(FROM|JOIN) {view}\b", "\n".join([statement, *ctes])):
            view_sql = (
                _SQL_DIR / "views" / f"{view_overrides.get(view, view)}.sql"
            ).read_text()
            ctes.insert(0, f"{view} AS (\n{view_sql})")
    if not ctes:
        return statement
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement}\n)"
