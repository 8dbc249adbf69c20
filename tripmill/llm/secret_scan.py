"""Detect credentials in documents, using entropy to distinguish real ones from placeholders.

Three fixed patterns are always reported: a long value assigned to a key such as `password`, an
access key id, and a long hexadecimal string. Any other value in a credential context is reported if
its minimum-entropy segmentation reaches a threshold. The segmentation dictionary comes from the
corpus itself, so that prose after `the password is` scores low in every language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tripmill.frames import aggregate
from tripmill.llm.arrays import merge_spans, split_normalized_words
from tripmill.llm.documents import (
    Columns,
    map_texts,
    map_batches,
    chunk_batches,
    text_bytes,
)
from tripmill.llm.guessing import (
    LONGEST_WORD,
    SHORTEST_WORD,
    min_entropy_segments,
    total_bits,
)
from tripmill.runtime import Scratch

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "password")

# Common weak passwords, and placeholders that examples use instead of a real secret.
COMMON_PASSWORD_WORDS = (
    "password",
    "admin",
    "secret",
    "changeme",
    "example",
    "test",
    "your",
    "here",
    "key",
    "token",
    "api",
    "default",
    "null",
    "none",
    "true",
    "false",
    "root",
    "user",
    "guest",
    "pass",
    "login",
    "welcome",
    "letmein",
    "iloveyou",
    "monkey",
    "dragon",
    "redacted",
    "placeholder",
    "dummy",
    "sample",
    "todo",
    "string",
    "required",
    "incorrect",
    "invalid",
    "hidden",
)

_IGNORE_CASE_FLAGS = re.IGNORECASE | re.ASCII
_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    _IGNORE_CASE_FLAGS,
)
_MIN_ASSIGNED_LENGTH = 8
_KEY_FORMAT_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{12,}"),
    "hex": re.compile("[0-9a-f]{32,}"),
}

_KEY_NAME_PATTERN = "pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private)[_-]?key"
_KEY_OPERATOR_PATTERN = rf"""(?:{_KEY_NAME_PATTERN})(?:[_-]key)?["']?(?:[ \t]*+(?:=>|:=|[:=])| is(?: |:))[ \t]*+"""
_UNQUOTED_VALUE_PATTERN = (
    r"""(?![$<{%])([^\s"'`,;()<>]*[^\s"'`,;()<>.])(?![^\s"'`,;)<>.])"""
)
_CONTEXT_PATTERNS = (
    re.compile(
        rf"""{_KEY_OPERATOR_PATTERN}(?:["'](?![$<{{%])([^\s"']+)["']|{_UNQUOTED_VALUE_PATTERN})""",
        _IGNORE_CASE_FLAGS,
    ),
    re.compile(r"bearer +([A-Za-z0-9._~+/=-]*[A-Za-z0-9=])", _IGNORE_CASE_FLAGS),
    re.compile(r"://[^\s/:@]*+:([^\s/@]++)@"),
)

# Any text with a finding also matches this, which an automaton-based engine checks much faster.
_PREFILTER_PATTERN = f"(?i:{_KEY_NAME_PATTERN}|bearer)|://[^/ ]*@|AKIA|[0-9a-f]{{32}}"

_FINDINGS_SCHEMA = (
    "findings array<struct<start: long, end: long, kind: string, bits: double, pattern: string,"
    " key_length: long>>, redacted string"
)
_WORD_COUNT_CHUNK_BYTES = 1 << 22


class Finding(NamedTuple):
    start: int
    end: int
    kind: str
    bits: float | None = None
    pattern: str | None = None
    key_length: int = 0


def most_common_words(docs: DataFrame, top_n: int = 30_000) -> list[str]:
    """Return the `top_n` most frequent words by descending count, breaking ties by byte order."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunk_batches(batches, "text", _WORD_COUNT_CHUNK_BYTES):
            words = split_normalized_words(chunk["text"].to_pylist())
            lengths = words.ends - words.starts
            valid_idx = np.flatnonzero(
                (lengths >= SHORTEST_WORD) & (lengths <= LONGEST_WORD)
            )
            hashes = words.hashes()[valid_idx]
            order = np.argsort(hashes)
            group_starts = np.flatnonzero(
                np.diff(hashes[order], prepend=hashes[order[:1]] - 1)
            )
            counts = np.diff(group_starts, append=len(order))
            yield {"word": words.take(valid_idx[order[group_starts]]), "uses": counts}

    counts_df = map_batches(
        docs.select(text_bytes()), count_words, "word binary, uses long"
    )
    with Scratch(docs.sparkSession) as scratch:
        totals_df = scratch.hold(aggregate(counts_df, ["word"], uses="sum(uses)"))
        # Without a frequency cutoff, every partition would send its own `top_n` words.
        histogram = totals_df.groupBy("uses").count().orderBy(desc("uses")).take(top_n)
        cumulative = zip(histogram, accumulate(row["count"] for row in histogram))
        min_frequency = next(
            (row.uses for row, n_words in cumulative if n_words >= top_n), 0
        )
        ranked_df = totals_df.filter(col("uses") >= min_frequency).orderBy(
            desc("uses"), "word"
        )
        return [word.decode(errors="replace") for word, _ in ranked_df.take(top_n)]


def scan_secrets(
    docs: DataFrame, dictionary: Sequence[str] = (), min_bits: float = 28
) -> DataFrame:
    """Return each row's `doc_id`, `findings` and `redacted` text (null if there are no findings).

    A finding has the `start` and `end` of the secret value in code points and one of the `KINDS`.
    Findings are sorted by start, then kind. Values in a credential context also have their entropy
    in `bits` and their `pattern`, such as `word+date`. Those not already matched exactly as
    `assign` get the kind `password` if they have at least `min_bits`. `dictionary` is a bounded
    word list in descending frequency, such as `most_common_words` returns. Variable references and
    function calls are skipped. An `assign` match starts `key_length` code points before its value,
    covering the key and operator, which are not redacted. For other kinds `key_length` is 0.

    Null and empty texts have no findings. Duplicate rows get identical results, null ids pass
    through, other columns are ignored, and empty input gives empty output.
    """
    words = dict.fromkeys((*COMMON_PASSWORD_WORDS, *dictionary))
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(
        {word: rank for rank, word in enumerate(words, 1)}
    )

    def scan_batch(texts: list[bytes]) -> Columns:
        findings: list[list[Finding]] = [[] for _ in texts]
        redacted: list[str | None] = [None] * len(texts)
        is_candidate = pc.match_substring_regex(
            pa.array(texts, pa.large_binary()), _PREFILTER_PATTERN
        )
        for index in pc.indices_nonzero(is_candidate).to_pylist():
            text = texts[index].decode(errors="replace")
            if text_findings := find_secrets(text, broadcast_ranks.value, min_bits):
                findings[index], redacted[index] = text_findings, _redact(
                    text, text_findings
                )
        return {"findings": findings, "redacted": redacted}

    return map_texts(docs, scan_batch, _FINDINGS_SCHEMA, "doc_id")


def find_secrets(text: str, ranks: Mapping[str, int], min_bits: float) -> list[Finding]:
    """Return the findings in one text, given the frequency `ranks` of dictionary words."""

    def score_span(span: tuple[int, int], kind: str) -> Finding:
        segments = min_entropy_segments(text[slice(*span)], ranks)
        return Finding(
            *span,
            kind,
            total_bits(segments),
            "+".join(segment.kind for segment in segments),
        )

    matches = (
        match
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH
    )
    key_length_by_span = {
        match.span(1): match.start(1) - match.start() for match in matches
    }
    context_spans = {
        match.span(match.lastindex)
        for pattern in _CONTEXT_PATTERNS
        for match in pattern.finditer(text)
    }
    candidates = (
        score_span(span, "password")
        for span in context_spans - key_length_by_span.keys()
    )
    findings = [
        *(
            score_span(span, "assign")._replace(key_length=length)
            for span, length in key_length_by_span.items()
        ),
        *(
            Finding(*m.span(), kind)
            for kind, pattern in _KEY_FORMAT_PATTERNS.items()
            for m in pattern.finditer(text)
        ),
        *(finding for finding in candidates if finding.bits >= min_bits),
    ]
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def _redact(text: str, findings: list[Finding]) -> str:
    starts, ends = merge_spans(*np.array([finding[:2] for finding in findings]).T)
    return "[SECRET]".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
