"""BagMinHash (Ertl, 2018): signatures that estimate the weighted Jaccard similarity of multisets.

Every element has one Poisson process of rate 1 per weight level, and each point is assigned to a
random slot. A bag includes the levels up to each element's weight, and its signature is the minimum
arrival time in every slot. Two bags match in a slot if and only if the earliest point of their
union is on a level that both include, so the estimate is unbiased.

Levels are not simulated individually. They are grouped into nodes, (0, 1], (1, 2], (2, 4] and so
on, each a single process with the summed rate, whose points are assigned to a random level of the
node. A weight of one million needs 21 processes. Each stops at the bag's time horizon, beyond which
no point can be a slot's minimum, so most elements of a long text sample only one point.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tripmill.llm.arrays import (
    GOLDEN_RATIO,
    ngram_hashes,
    mix64,
    sizes_to_offsets,
    split_normalized_words,
    concat_ranges,
)

# Time is measured in integer ticks, so arrival times never depend on the rest of the batch.
_TICKS_PER_UNIT = float(1 << 44)
EMPTY_SLOT = np.iinfo(np.int64).max
_BAG_BATCH_SIZE = 128


@dataclass(frozen=True)
class Bags:
    """Flattened multisets: bag `i` has the next `sizes[i]` `elements`, with integer `weights`."""

    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_shingles(cls, texts: list[bytes], words_per_shingle: int) -> Bags:
        """Count each text's word shingles. A text shorter than a shingle counts as one shingle."""
        words = split_normalized_words(texts)
        hashes = words.hashes()
        ngrams = ngram_hashes(hashes, words_per_shingle)

        def get_shingles(start: int, n_words: int) -> np.ndarray:
            if n_words >= words_per_shingle:
                return ngrams[start : start + n_words - words_per_shingle + 1]
            return ngram_hashes(hashes[start : start + n_words], max(n_words, 1))

        spans = zip(words.firsts.tolist(), words.counts.tolist())
        elements, weights = zip(
            *(np.unique(get_shingles(*span), return_counts=True) for span in spans)
        )
        sizes = np.array([len(bag_elements) for bag_elements in elements])
        return cls(mix64(np.concatenate(elements)), np.concatenate(weights), sizes)

    def totals(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.diff(sizes_to_offsets(self.weights)[sizes_to_offsets(self.sizes)])

    def units(self) -> np.ndarray:
        """Return one hash per unit of weight, so shared hashes give the multiset intersection."""
        occurrence_idx = concat_ranges(0, self.weights).view(np.uint64)
        return (
            np.repeat(self.elements, self.weights) + occurrence_idx * GOLDEN_RATIO
        ).view(np.int64)


def compute_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Compute each bag's minimum arrival time per slot. Empty bags get only `EMPTY_SLOT`."""
    offsets = sizes_to_offsets(bags.sizes)
    signature_batches = []
    for start in range(0, len(bags.sizes), _BAG_BATCH_SIZE):
        sizes = bags.sizes[start : start + _BAG_BATCH_SIZE]
        batch = slice(offsets[start], offsets[start + len(sizes)])
        signature_batches.append(
            _compute_batch_signatures(
                Bags(bags.elements[batch], bags.weights[batch], sizes), n_slots
            )
        )
    return np.concatenate(signature_batches)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into `n_bands` equal LSH bands and hash each band."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in np.moveaxis(
        signatures.view(np.uint64).reshape(len(signatures), n_bands, -1), 2, 0
    ):
        keys = mix64(keys * GOLDEN_RATIO + row)
    return keys.view(np.int64)


def _compute_batch_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    n_nodes = np.frexp(bags.weights - 1)[1] + 1
    element_idx = np.repeat(np.arange(len(n_nodes)), n_nodes)
    depth = concat_ranges(0, n_nodes)
    bag_idx = np.repeat(np.arange(len(bags.sizes)), bags.sizes)[element_idx]
    levels_below = (1 << depth) >> 1
    rate = np.maximum(levels_below, 1)
    level_limit = bags.weights[element_idx] - levels_below
    rng_state = mix64(bags.elements[element_idx] + depth.view(np.uint64))
    next_arrival = _exponential_wait_times(mix64(rng_state), rate)

    signatures = np.full((len(bags.sizes), n_slots), EMPTY_SLOT)
    # Nearly all bags fill every slot within this horizon. It is doubled for those that do not.
    horizon = (
        _TICKS_PER_UNIT * n_slots * (np.log(n_slots) + 2) / np.maximum(bags.totals(), 1)
    ).astype(np.int64)
    unfilled = bags.sizes > 0
    while unfilled.any():
        active = np.flatnonzero(next_arrival < horizon[bag_idx])
        while len(active):
            counts = (
                (horizon[bag_idx[active]] - next_arrival[active])
                / _TICKS_PER_UNIT
                * rate[active]
            ).astype(np.int64) + 1
            node_idx = np.repeat(active, counts)
            offsets = sizes_to_offsets(counts)
            random_bits = mix64(
                rng_state[node_idx]
                + concat_ranges(1, counts).view(np.uint64) * GOLDEN_RATIO
            )
            elapsed = sizes_to_offsets(
                _exponential_wait_times(random_bits, rate[node_idx])
            )
            arrival_times = elapsed[:-1] + np.repeat(
                next_arrival[active] - elapsed[offsets[:-1]], counts
            )

            point_hashes = (mix64(random_bits) >> 1).view(np.int64)
            slot = (point_hashes >> 32) % n_slots
            level = point_hashes & (rate[node_idx] - 1)
            arrival_times[level >= level_limit[node_idx]] = EMPTY_SLOT
            np.minimum.at(
                signatures.reshape(-1),
                bag_idx[node_idx] * n_slots + slot,
                arrival_times,
            )

            rng_state[active] += counts.view(np.uint64) * GOLDEN_RATIO
            next_arrival[active] += np.diff(elapsed[offsets])
            active = active[next_arrival[active] < horizon[bag_idx[active]]]
        unfilled &= signatures.max(axis=1) >= horizon
        horizon[unfilled] *= 2
    return signatures


def _exponential_wait_times(random_bits: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Convert random bits to exponentially distributed waiting times in ticks."""
    uniform = ((random_bits >> 11).view(np.int64) + 0.5) / (1 << 53)
    return (np.log(uniform) * (-_TICKS_PER_UNIT / rate)).astype(np.int64)
