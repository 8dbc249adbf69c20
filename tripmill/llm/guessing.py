"""Estimate how hard a value is to guess from its minimum-entropy segmentation (Wheeler, 2016).

Costs are in bits: the base-2 logarithm of the number of guesses that an attacker needs.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping
from math import inf, log2
from typing import NamedTuple

# Per-segment penalty, as an attacker does not know where a segment ends or what kind follows.
SEGMENT_BITS = 2.0
SHORTEST_WORD, LONGEST_WORD = 3, 24

_LONGEST_WALK = _LONGEST_UNIT = 32
_LEET_TRANSLATION = str.maketrans("4@31!05$7", "aaeiiosst")
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_ALPHABETS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
)
_OTHER_ALPHABET_SIZE = 100

# The rows of a US keyboard, plain and shifted, each half a key to the right of the one above.
_KEYBOARD = (
    ("`1234567890-=", "~!@#$%^&*()_+"),
    (" qwertyuiop[]\\", " QWERTYUIOP{}|"),
    (" asdfghjkl;'", ' ASDFGHJKL:"'),
    (" zxcvbnm,./", " ZXCVBNM<>?"),
)
_ALPHABET_ROW = ((string.ascii_lowercase, string.ascii_uppercase),)
_NEIGHBOUR_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_LAYOUTS = tuple(
    {
        key: (row, column, shifted)
        for row, cases in enumerate(rows)
        for shifted, keys in enumerate(cases)
        for column, key in enumerate(keys)
        if key != " "
    }
    for rows in (_KEYBOARD, _ALPHABET_ROW)
)

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9]{2}"
_DATE_ORDERS = ((_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR), (_YEAR, _MONTH, _DAY))
_DATE_PATTERN = re.compile("|".join("[-/._]?".join(order) for order in _DATE_ORDERS))
_YEAR_PATTERN = re.compile("(?:19|20)[0-9]{2}")


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float


def min_entropy_segments(value: str, ranks: Mapping[str, int]) -> list[Segment]:
    """Segment `value` into words, dates, repeats, walks and brute-force spans at minimum cost.

    `ranks` maps lowercase words to their frequency rank, starting at 1. Runs in linear time: a
    brute-force span has a fixed cost per character, so its best start is a running minimum.
    """
    bits_per_char = brute_force_bits(value)
    cost = [0.0]
    last_segment = [Segment("", 0, 0, 0.0)]
    span_start, span_base = 0, inf
    for end, patterns in enumerate(match_patterns_by_end(value, ranks), 1):
        if (base := cost[end - 1] - (end - 1) * bits_per_char) < span_base:
            span_start, span_base = end - 1, base
        brute_force = Segment(
            "brute", span_start, end, (end - span_start) * bits_per_char
        )
        best = min(
            [*patterns, brute_force],
            key=lambda segment: cost[segment.start] + segment.bits,
        )
        cost.append(cost[best.start] + best.bits + SEGMENT_BITS)
        last_segment.append(best)
    segments, end = [], len(value)
    while end:
        segments.append(last_segment[end])
        end = last_segment[end].start
    return segments[::-1]


def total_bits(segments: list[Segment]) -> float:
    return sum(segment.bits + SEGMENT_BITS for segment in segments)


def brute_force_bits(value: str) -> float:
    """Return the brute-force cost per character over the character classes that `value` uses."""
    chars = set(value)
    size = sum(
        len(alphabet) for alphabet in _ALPHABETS if not chars.isdisjoint(alphabet)
    )
    return log2(
        max(size + _OTHER_ALPHABET_SIZE * bool(chars.difference(*_ALPHABETS)), 2)
    )


def match_patterns_by_end(
    value: str, ranks: Mapping[str, int]
) -> Iterator[list[Segment]]:
    """Yield the pattern matches that end at each position from 1 to `len(value)`."""
    lower = value.translate(_LOWER_ASCII)
    spellings = (lower, lower.translate(_LEET_TRANSLATION))
    for end, repeats in enumerate(_match_repeats_by_end(value, ranks), 1):
        words = _match_dictionary_words(value, spellings, end, ranks)
        yield [
            *words,
            *_match_dates(value, end),
            *_match_keyboard_walks(value, end),
            *repeats,
        ]


def _match_dictionary_words(
    value: str, spellings: tuple[str, str], end: int, ranks: Mapping[str, int]
) -> Iterator[Segment]:
    """Match known words, adding 1 bit per capital or leet character, 2 for a trailing separator."""
    word_end = end - (value[end - 1] in "-_.")
    for start in range(max(word_end - LONGEST_WORD, 0), word_end - SHORTEST_WORD + 1):
        for word in {spelling[start:word_end] for spelling in spellings} & ranks.keys():
            token = value[start:word_end]
            variation_bits = (
                1 if token == word.upper() else sum(map(str.__ne__, token, word))
            )
            yield Segment(
                "word",
                start,
                end,
                log2(ranks[word]) + variation_bits + 2 * (end - word_end),
            )


def _match_dates(value: str, end: int) -> Iterator[Segment]:
    if not value[end - 1].isdigit():
        return
    if end >= 4 and _YEAR_PATTERN.fullmatch(value, end - 4, end):
        yield Segment("date", end - 4, end, log2(200))
    for start in range(max(end - 10, 0), end - 5):
        if _DATE_PATTERN.fullmatch(value, start, end):
            has_separator = not value[start:end].isdigit()
            yield Segment(
                "date",
                start,
                end,
                log2(366 * 100 * len(_DATE_ORDERS)) + 2 * has_separator,
            )


def _match_keyboard_walks(value: str, end: int) -> Iterator[Segment]:
    """Match runs of three or more adjacent keys, scored by length, turns and shift changes."""
    for layout in _LAYOUTS:
        bits, direction = log2(len(layout)), None
        for start in range(end - 2, max(end - _LONGEST_WALK, 0) - 1, -1):
            key = layout.get(value[start])
            next_key = layout.get(value[start + 1])
            step = key and next_key and (next_key[0] - key[0], next_key[1] - key[1])
            if step not in _NEIGHBOUR_OFFSETS:
                break
            bits += log2(len(_NEIGHBOUR_OFFSETS)) * (step != direction) + (
                key[2] != next_key[2]
            )
            direction = step
            if end - start >= 3:
                yield Segment("walk", start, end, bits + log2(end - start - 2))


def _match_repeats_by_end(
    value: str, ranks: Mapping[str, int]
) -> Iterator[list[Segment]]:
    """Yield, for each end position, the longest run of whole repetitions of each unit.

    A repeat costs the bits of its unit plus the log of its repetition count.
    """
    run_by_period = dict.fromkeys(range(1, min(_LONGEST_UNIT, len(value) // 2) + 1), 0)
    unit_bits: dict[str, float] = {}
    for pos, character in enumerate(value):
        repeats = []
        for period, run in run_by_period.items():
            run = run_by_period[period] = (
                run + 1 if pos >= period and value[pos - period] == character else 0
            )
            if (
                run < period
                or (unit := value[pos + 1 - period : pos + 1]) in (unit * 2)[1:-1]
            ):
                continue
            if unit not in unit_bits:
                unit_bits[unit] = (
                    total_bits(min_entropy_segments(unit, ranks)) - SEGMENT_BITS
                )
            n_repeats = run // period + 1
            bits = unit_bits[unit] + log2(n_repeats)
            repeats.append(
                Segment("repeat", pos + 1 - n_repeats * period, pos + 1, bits)
            )
        yield repeats
