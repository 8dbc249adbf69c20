"""Reference implementations of some of the queries in plain DuckDB SQL, without any hashing."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

BENCHMARK_OVERLAP_SQL = (_SQL_DIR / "benchmark_overlap.sql").read_text()
REPEATED_LINES_SQL = (_SQL_DIR / "repeated_lines.sql").read_text()
URL_VERDICTS_SQL = (_SQL_DIR / "url_verdicts.sql").read_text()
