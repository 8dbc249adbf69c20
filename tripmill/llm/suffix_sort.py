"""Sort a bucket of suffixes and find the duplicate windows within it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tripmill.llm.arrays import sizes_to_offsets, concat_ranges


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return indices that sort the rows of `keys` lexicographically (Bentley and Sedgewick, 1997).

    Each segment is three-way partitioned around a pivot in one column, and only rows equal to the
    pivot advance to the next column. Each step is vectorized across all unsorted segments.
    """
    order = np.arange(len(keys))
    starts, sizes, depths = np.array([[0], [len(keys)], [0]])
    rng = np.random.default_rng(0)
    while len(unsorted := np.flatnonzero((sizes > 1) & (depths < keys.shape[1]))):
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        segment = np.repeat(np.arange(len(sizes)), sizes)
        rows = order[concat_ranges(starts, sizes)]
        column = keys[rows, depths[segment]]
        pivot = column[sizes_to_offsets(sizes)[:-1] + rng.integers(sizes)][segment]
        partitions = []
        for mask, depth_step in (
            (column < pivot, 0),
            (column == pivot, 1),
            (column > pivot, 0),
        ):
            counts = np.bincount(segment[mask], minlength=len(sizes))
            order[concat_ranges(starts, counts)] = rows[mask]
            partitions.append((starts, counts, depths + depth_step))
            starts = starts + counts
        starts, sizes, depths = np.concatenate(partitions, axis=1)
    return order


@dataclass(frozen=True)
class SortedStrings:
    """Each string's sort `rank` and the longest common prefix (LCP) array, `shared`.

    `shared` is indexed by rank and compares each zero-padded string with its predecessor.
    """

    rank: np.ndarray
    shared: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[bytes], max_length: int) -> SortedStrings:
        width = 8 * (max_length // 8 + 1)
        padded = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
        order = multikey_quicksort(padded.view(">u8").astype(np.uint64))
        padded = padded[order]
        mismatches = padded[1:] != padded[:-1]
        mismatches[:, -1] = True
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        return cls(rank, np.r_[0, mismatches.argmax(axis=1)])

    def groups(self, prefix_length: int) -> np.ndarray:
        """Return ascending group ids by rank, grouping on the first `prefix_length` bytes."""
        return np.cumsum(self.shared < prefix_length)


@dataclass(frozen=True)
class Repeats:
    """Duplicate windows in a bucket, each identified by a suffix and a byte offset before it.

    For each suffix, duplicate windows start from `most` to `least` bytes before it; `most` is -1
    if there are none. `edge` holds one (suffix index, offset) pair for each distinct window that
    may also occur in another bucket.
    """

    most: np.ndarray
    least: np.ndarray
    edge: np.ndarray


def find_repeated_windows(
    left_contexts: Sequence[bytes],
    suffixes: Sequence[bytes],
    window: int,
    is_split: np.ndarray,
) -> Repeats:
    """Find duplicate `window`-byte substrings of `context + suffix` at the same suffix offset.

    Sorting the suffixes makes equal right parts adjacent, and sorting the reversed contexts does
    the same for left parts. A window is a duplicate if another suffix is in both of its groups.
    It can occur in another bucket only if its group touches a boundary of this one, or if
    `is_split` marks its suffix as part of a group split across buckets in arbitrary order.
    """
    forward = SortedStrings.of(suffixes, window)
    backward = SortedStrings.of([context[::-1] for context in left_contexts], window)
    max_offsets = np.array([len(context) for context in left_contexts])
    min_offsets = window - np.array([len(suffix) for suffix in suffixes])
    max_dup_offsets = np.full(len(suffixes), -1)
    min_dup_offsets = np.full(len(suffixes), window)
    boundary_windows = []
    for offset in range(min_offsets.min(), max_offsets.max() + 1):
        active = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        group_ids = forward.groups(window - offset)
        right_ids = group_ids[forward.rank[active]]
        left_ids = backward.groups(offset)[backward.rank[active]]
        window_keys = right_ids * (len(suffixes) + 1) + left_ids
        _, window_ids, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        repeated = active[counts[window_ids] > 1]
        max_dup_offsets[repeated], min_dup_offsets[repeated] = offset, np.minimum(
            min_dup_offsets[repeated], offset
        )

        at_boundary = np.flatnonzero(
            (right_ids == group_ids[0])
            | (right_ids == group_ids[-1])
            | is_split[active]
        )
        representatives = active[
            at_boundary[np.unique(window_ids[at_boundary], return_index=True)[1]]
        ]
        boundary_windows.append(
            np.column_stack([representatives, np.full(len(representatives), offset)])
        )
    return Repeats(max_dup_offsets, min_dup_offsets, np.concatenate(boundary_windows))
