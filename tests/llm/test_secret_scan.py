"""All passwords, tokens and keys in this module are fake test data."""

import hashlib
import re
from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tripmill.llm import guessing, queries
from tripmill.llm.secret_scan import most_common_words, find_secrets, scan_secrets

WORD_RANKS = {"password": 1, "summer": 40, "sum": 300, "horse": 900}
FRAGMENTS = ["ToKen", "to\u212aen", "api_key", *'=:" é', "AKIA", "B2" * 3, "c0de" * 4]
LONG_TRAILING_SECRET_ROW = (1, "y" * 200_000 + " token=" + "aB3" * 9000)


def reference_matches(text, whole=False):
    key_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (*match.span(0 if whole else group), kind)
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


@settings(deadline=None)
@given(st.lists(st.sampled_from("sum mer 19 87 0412 qwe r ab X -".split()), max_size=7))
def test_segmentation_minimizes_entropy(parts):
    value = "".join(parts)
    patterns = [
        segment
        for matches in guessing.match_patterns_by_end(value, WORD_RANKS)
        for segment in matches
    ]

    @cache
    def min_bits_from(start):
        ends = range(start + 1, len(value) + 1)
        steps = [
            (end, (end - start) * guessing.brute_force_bits(value)) for end in ends
        ]
        steps += [
            (segment.end, segment.bits)
            for segment in patterns
            if segment.start == start
        ]
        costs = (
            bits + guessing.SEGMENT_BITS + min_bits_from(end) for end, bits in steps
        )
        return min(costs, default=0)

    segments = guessing.min_entropy_segments(value, WORD_RANKS)
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert guessing.total_bits(segments) == pytest.approx(min_bits_from(0))


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("Summer1987", ["word", "date"]),
        ("p4$$w0rd04.12.1999", ["word", "date"]),
        ("qwertyuiop", ["walk"]),
        ("1qazxsw2", ["walk"]),
        ("horsehorsehorse", ["repeat"]),
        ("z" * 5000, ["repeat"]),
        ("k8Vw2mZq!horse", ["brute", "word"]),
    ],
    ids=lambda value: value[:20] if isinstance(value, str) else "",
)
def test_patterns_are_recognised(value, kinds):
    assert [
        segment.kind for segment in guessing.min_entropy_segments(value, WORD_RANKS)
    ] == kinds


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_fixed_patterns_match_reference(parts):
    text = "".join(parts)
    actual = [
        finding[:3]
        for finding in find_secrets(text, WORD_RANKS, 28)
        if finding.kind != "password"
    ]
    assert actual == reference_matches(text)


def test_entropy_check_redacts_high_entropy_values_but_not_placeholders(spark):
    expected = {
        "😀 pwd: k8#Vw2mZq!x": "😀 pwd: [SECRET]",
        "The passphrase is Tq7&xLp0vB.": "The passphrase is [SECRET].",
        "db://admin:Zx9%kQ2vLm@host.example/x": "db://admin:[SECRET]@host.example/x",
        "Authorization: Bearer mF9.B5f-4.1JqM7x": "Authorization: Bearer [SECRET]",
        "password=abcdefgh!Q7#zK2m end": "password=[SECRET] end",
        "password = changeme": "password = [SECRET]",
        "pwd=changeme; pwd: xxxxxxxxxxxx, pwd = 'your_password_here'": None,
        "pwd=${DB_PASS_9X} or pwd = readSecretFromVault(7)": None,
        "the secret is Zuversichtlichkeit": None,
    }
    docs_df = make_documents_df(spark, enumerate(expected))
    scanned = sorted(scan_secrets(docs_df, ["zuversichtlichkeit"]).collect())
    assert [row.redacted for row in scanned] == list(expected.values())
    assert [(finding.kind, finding.pattern) for finding in scanned[5].findings] == [
        ("assign", "word")
    ]


@pytest.mark.parametrize(
    "rows", [[*edge_case_rows(), LONG_TRAILING_SECRET_ROW], []], ids=["odd", "none"]
)
def test_edge_case_rows_and_empty_input(spark, rows):
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    word_counts = Counter(
        word for row in rows for word in split_words(row[1]) if 3 <= len(word) <= 24
    )
    dictionary = most_common_words(docs_df, 50)
    assert dictionary == [
        word.decode()
        for word in sorted(word_counts, key=lambda w: (-word_counts[w], w))[:50]
    ]
    scanned = scan_secrets(docs_df, dictionary).collect()
    actual = Counter((row.doc_id, len(row.findings)) for row in scanned)
    assert actual == Counter((row[0], int(row[0] == 1)) for row in rows)


def test_query_hashes_fixed_pattern_spans(spark, medium_data):
    docs_df = queries.read_table(spark, medium_data, "documents")
    rows = queries.secret_spans(spark, medium_data).join(docs_df, "doc_id").collect()
    assert any(row.n_assign for row in rows)
    for row in rows:
        matches = reference_matches(row.text, whole=True)
        expected_spans = [f"{kind}:{start}:{end}" for start, end, kind in matches]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(","))
        assert row.n_assign + row.n_access + row.n_hex == len(matches)


def test_query_spans_are_full_matches_sorted_by_start_offset(spark, tmp_path):
    expected = {
        "😀 Token = 'abcdefgh'": "assign:2:19",
        "secret=" + "c0de" * 8: "assign:0:39,hex:7:39",
        "AKIA" + "B2" * 6 + "TOKEN=abcdefgh": "access:0:21,assign:16:30",
        "token=short": "",
        None: "",
    }
    make_documents_df(spark, enumerate(expected)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    assert [(row.spans, row.base_sha256) for row in rows] == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in expected.values()
    ]
