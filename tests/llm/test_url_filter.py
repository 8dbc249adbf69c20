import itertools
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows, open_tables
from tests.llm.corpus import uses_python_udf
from tripmill.frames import create_literal_df
from tripmill.llm import expected, queries
from tripmill.llm.url_filter import filter_urls

PAGE_TYPES = {"page_id": "bigint", "url": "string"}
RULE_TYPES = dict.fromkeys(["host", "path", "verdict"], "string")


def run_url_filter(spark, pages, rules, **kwargs):
    conflicting_columns = dict.fromkeys(
        ["host", "path", "rule", "verdict", "prefix"], lit("extra")
    )
    pages = create_literal_df(spark, pages, PAGE_TYPES).withColumns(conflicting_columns)
    return filter_urls(
        pages, create_literal_df(spark, rules, RULE_TYPES), **kwargs
    ).collect()


def test_edge_case_urls(spark):
    long_url_parts = "a." * 3000 + "example.net", "/en" + "/x" * 3000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "HTTP://WWW.Example.NET/en/a?b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://É\u212a.internet/": ("É\u212a.internet", "/", None, "allow"),
        "http://net/\n": ("net", "/\n", "net/", "block"),
        "a://x.com?to=b://example.com/de/": ("x.com", "", None, "allow"),
        "http://x.net": ("x.net", "", None, "block"),
        "http://me@x.net.:80/a": ("me@x.net.:80", "/a", None, "block"),
        f"http://{''.join(long_url_parts)}": (
            *long_url_parts,
            "example.net/en/",
            "allow",
        ),
    }
    pages = [*enumerate(cases), (3, list(cases)[3]), (None, "http://x.net"), (4, None)]
    actual = run_url_filter(
        spark, pages, [*queries.URL_RULES, (None, "/", "block"), ("com", "/", None)]
    )
    assert Counter(map(tuple, actual)) == Counter(
        (*page, *cases[page[1]]) for page in pages
    )


@pytest.mark.parametrize("max_broadcast_rules", [0, 1000])
def test_prefix_collisions_and_ties_match_brute_force(spark, max_broadcast_rules):
    def generate_strings(parts, separator, max_parts):
        sizes = range(1, max_parts + 1)
        return [
            separator.join(combo)
            for n in sizes
            for combo in itertools.product(parts, repeat=n)
        ]

    hosts = generate_strings("ab", ".", 4)
    paths = ["/", *(f"/{suffix}" for suffix in generate_strings("x/", "", 4))]
    host_path_pairs = list(itertools.product(hosts, paths))
    rules = [
        (*pair, ("allow", "block")[n % 2])
        for n, pair in enumerate(host_path_pairs[3::7])
    ]
    rules += [(*rules[0][:2], "block")]
    pages = [
        (n, f"https://{host}{path}") for n, (host, path) in enumerate(host_path_pairs)
    ]
    actual = run_url_filter(
        spark, pages, rules, prefix_bytes=1, max_broadcast_rules=max_broadcast_rules
    )
    assert len(actual) == len(pages)
    for row in actual:
        matching_rules = [
            (len(host + path), len(host), verdict, host + path)
            for host, path, verdict in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.verdict, row.rule) == max(
            matching_rules, default=(0, 0, "allow", None)
        )[2:]


def test_empty_tables_and_malformed_rules(spark):
    assert run_url_filter(spark, [], queries.URL_RULES) == []
    assert [
        row.verdict
        for row in run_url_filter(spark, [(1, "a://b/")], [], default="block")
    ] == ["block"]
    with pytest.raises(ValueError, match="2 rules"):
        run_url_filter(spark, [], [("net", "en/", "block"), ("net", "/", "maybe")])


def test_query_matches_expected_sql_without_python_udfs(spark, medium_data):
    verdicts_df = queries.url_verdicts(spark, medium_data)
    assert_same_rows(
        open_tables(medium_data), verdicts_df.toArrow(), expected.URL_VERDICTS_SQL
    )
    assert not uses_python_udf(verdicts_df)
