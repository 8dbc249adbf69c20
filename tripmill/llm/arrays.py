"""Vectorized NumPy helpers for processing batches of texts within a task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)

# Tables for `bytes.translate` that map word bytes to 1 and all others to 0.
NOT_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of `ngram_size` consecutive hashes."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngrams = hashes[:count].copy()
    for offset in range(1, ngram_size):
        ngrams *= GOLDEN_RATIO
        ngrams += hashes[offset : offset + count]
    return ngrams


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each window's leftmost minimum, comparing only the upper 32 bits."""
    minima = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _LOW_32_MASK).view(np.int64)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gaps = starts[1:] > max_ends[:-1]
    return starts[np.r_[True, gaps]], max_ends[np.r_[gaps, True]]


@dataclass(frozen=True)
class TextBuffer:
    """Texts packed into one `buffer`, with newlines around each and padding for 8-byte reads."""

    buffer: bytes
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> TextBuffer:
        newline_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        return cls(
            b"\n".join([b"", *texts, b"\n" * 8]),
            newline_offsets[:-1] + 1,
            newline_offsets[1:],
        )

    def eights(self) -> np.ndarray:
        """Return a view with the little-endian uint64 starting at each byte offset."""
        return np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=1)

    def words(self, word_byte_table: bytes) -> WordSpans:
        """Tokenize the buffer into maximal runs of bytes that `word_byte_table` maps to 1."""
        is_word_byte = np.frombuffer(self.buffer.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        first_indices = np.searchsorted(starts, self.starts)
        return WordSpans(
            self,
            starts,
            ends,
            first_indices,
            np.diff(first_indices, append=len(starts)),
        )


@dataclass(frozen=True)
class WordSpans:
    """Word offsets in a `TextBuffer`. Text `i` has `counts[i]` words, starting at `firsts[i]`."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte chunks."""
        uint64_view = self.texts.eights()
        sizes = self.ends - self.starts
        hashes = mix64(uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_word_idx = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = uint64_view[self.starts[word_idx] + chunk_offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - chunk_offsets, 8)]
        np.add.at(
            hashes,
            word_idx,
            mix64(chunks + chunk_offsets.view(np.uint64) * GOLDEN_RATIO),
        )
        return mix64(hashes + sizes.view(np.uint64))

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices` as a binary array."""
        offsets = np.r_[0, np.column_stack([self.starts, self.ends]).ravel()]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.texts.buffer)]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return gaps_and_words.take(2 * indices + 1).cast(pa.binary())


def split_normalized_words(texts: Sequence[bytes]) -> WordSpans:
    """Lowercase ASCII letters and tokenize into runs of alphanumeric or non-ASCII bytes."""
    return TextBuffer.of([text.lower() for text in texts]).words(ALPHANUMERIC)
