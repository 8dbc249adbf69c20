"""Text statistics for quality filtering, for any language with space-delimited words.

A word is a maximal run of characters other than ASCII whitespace. A null text has no words.

    n_words          words
    word_chars       code points in words
    n_symbols        characters among # * $ % & | < >
    n_dup_lines      non-blank lines that duplicate an earlier line
    n_repeat_words   words in a trigram repeated within the text, including its first occurrence
    n_lines          non-blank lines
    n_letters        ASCII letters and all non-ASCII code points
    n_capitals       A to Z
    n_digits         0 to 9
    n_stops          full stops and question marks
    n_exclamations   exclamation marks
    n_letter_words   words that begin with a letter
    n_short_words    words of at most three bytes that begin and end with a letter
    n_distinct       distinct words
    n_top_word       occurrences of the most frequent word
"""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column, DataFrame

from tripmill.llm.arrays import (
    NOT_WHITESPACE,
    TextBuffer,
    WordSpans,
    ngram_hashes,
    mix64,
    sizes_to_offsets,
)
from tripmill.llm.documents import Columns, map_texts

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_stops",
    "n_exclamations",
    "n_letter_words",
    "n_short_words",
    "n_distinct",
    "n_top_word",
)

_BYTES = np.arange(256)
_IS_CODE_POINT_START = (_BYTES & 0xC0) != 0x80


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(_BYTES, list(characters.encode()))


_IS_LETTER = _byte_mask(string.ascii_letters) | (_BYTES >= 0x80)
_SIGNAL_BYTE_MASKS = {
    "word_chars": np.frombuffer(NOT_WHITESPACE, bool) & _IS_CODE_POINT_START,
    "n_symbols": _byte_mask("#*$%&|<>"),
    "n_letters": _IS_LETTER & _IS_CODE_POINT_START,
    "n_capitals": _byte_mask(string.ascii_uppercase),
    "n_digits": _byte_mask(string.digits),
    "n_stops": _byte_mask(".?"),
    "n_exclamations": _byte_mask("!"),
}


def compute_text_signals(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return `passthrough_cols` and the `SIGNALS` of the full text for each row of `docs`."""
    return map_texts(
        docs,
        _compute_batch_signals,
        ", ".join(f"{name} long" for name in SIGNALS),
        *passthrough_cols,
    )


def _compute_batch_signals(texts: list[bytes]) -> Columns:
    histograms = np.array(
        [np.bincount(np.frombuffer(text, "u1"), minlength=256) for text in texts]
    )
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        **{
            name: histograms[:, mask].sum(axis=1)
            for name, mask in _SIGNAL_BYTE_MASKS.items()
        },
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        **_compute_word_signals(TextBuffer.of(texts).words(NOT_WHITESPACE)),
    }


def _compute_word_signals(words: WordSpans) -> Columns:
    def count_per_text(mask: np.ndarray) -> np.ndarray:
        prefix_sums = sizes_to_offsets(mask)
        return prefix_sums[words.firsts + words.counts] - prefix_sums[words.firsts]

    text_idx = words.owners()
    # Salt hashes with the text index so a single sort finds the duplicates within each text.
    hashes = words.hashes() ^ mix64(text_idx.view(np.uint64))
    frequency = _frequencies(hashes)
    max_frequency = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_frequency, text_idx, frequency)

    is_repeat_start = (_frequencies(ngram_hashes(hashes, 3)) > 1) & (
        text_idx[:-2] == text_idx[2:]
    )
    in_repeat = np.zeros(len(hashes), bool)
    for offset in range(3):
        in_repeat[offset : offset + len(is_repeat_start)] |= is_repeat_start

    data = np.frombuffer(words.texts.buffer, np.uint8)
    starts_with_letter = _IS_LETTER[data[words.starts]]
    ends_with_letter = _IS_LETTER[data[words.ends - 1]]
    return {
        "n_words": words.counts,
        "n_repeat_words": count_per_text(in_repeat),
        "n_letter_words": count_per_text(starts_with_letter),
        "n_short_words": count_per_text(
            starts_with_letter & ends_with_letter & (words.ends - words.starts <= 3)
        ),
        "n_distinct": np.bincount(text_idx, 1 / frequency, len(max_frequency))
        .round()
        .astype(np.int64),
        "n_top_word": max_frequency,
    }


def _frequencies(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
