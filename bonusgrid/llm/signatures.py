"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Signatures are generated per size band. Within a band, the shingle hashes are split into partitions,
and each partition into three parts. Every combination of two parts yields one signature: a hash of
the set's shingles in those parts. Two sets that differ by at most one shingle in a partition
therefore still share a signature.

Prefix filtering limits how many signatures a set emits. They are emitted in descending order of
weight (shingle count), until invalidating all of them would take `min_shared_signatures` more
differences than a similar set can have. The ordering is the same for every set, so two similar sets
emit at least `min_shared_signatures` common signatures. Empty signatures, which would collide
across unrelated sets, sort last and are rarely emitted.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa

from bonusgrid.llm.arrays import (
    mix64,
    counts_to_offsets,
    ragged_indices,
    run_start_mask,
)
from bonusgrid.llm.words import CASELESS, TokenizedTexts

PARTS_PER_PARTITION = 3
SUBSETS = tuple(combinations(range(PARTS_PER_PARTITION), PARTS_PER_PARTITION - 1))
NUM_BANDS = 32
PARITY_WORDS = 8


class ShingleSets:
    """The distinct shingle hashes of each text. Set `r` has `sizes[r]` entries in `shingles`."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        tokens = TokenizedTexts(texts, CASELESS)
        grams = tokens.grams(shingle_words)
        # Treat a text shorter than `shingle_words` as a single shingle.
        short_rows = np.flatnonzero(
            (tokens.counts > 0) & (tokens.counts < shingle_words)
        )
        parent_idx, offset = ragged_indices(tokens.counts[short_rows])
        first = tokens.first[short_rows][parent_idx]
        grams[first] = 0
        np.add.at(
            grams, first, mix64(tokens.hashes[first + offset] + mix64(offset + 1))
        )
        counts = np.maximum(
            tokens.counts - shingle_words + 1, np.minimum(tokens.counts, 1)
        )
        valid = tokens.position < counts[tokens.row]
        shingles = grams[valid]
        row = tokens.row[valid]
        bounds = counts_to_offsets(counts).tolist()
        for start, stop in zip(bounds, bounds[1:], strict=False):
            shingles[start:stop].sort()
        distinct = run_start_mask(shingles, row)
        self.shingles = shingles[distinct]
        self.row = row[distinct]
        self.sizes = np.bincount(self.row, minlength=len(texts))

    def digests(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each set. Different seeds give independent hashes."""
        sums = np.zeros(len(self.sizes), np.uint64)
        np.add.at(sums, self.row, mix64(self.shingles + np.uint64(seed)))
        return sums.view(np.int64)

    def parities(self) -> np.ndarray:
        """Return a bitmap of `PARITY_WORDS` 64-bit words per set, where each shingle flips one bit.

        The Hamming distance of two bitmaps is a lower bound on the number of differing shingles.
        """
        bitmaps = np.zeros((len(self.sizes), PARITY_WORDS), np.uint64)
        word_idx = ((self.shingles >> 6) % PARITY_WORDS).astype(np.int64)
        np.bitwise_xor.at(
            bitmaps, (self.row, word_idx), np.uint64(1) << (self.shingles & 63)
        )
        return bitmaps.view(np.int64)


def min_shared_signatures(band: int) -> int:
    """Return how many signatures two similar sets must share in the smaller set's band."""
    return 1 + 2**band // 8


def generate_signatures(
    sets: ShingleSets, row_mask: np.ndarray, threshold_pct: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield `(band, signatures, set indices)` per band for the sets selected by `row_mask`.

    Band `b` covers pairs whose smaller set has a size in `[2**b, 2**(b + 1))`.
    """
    min_match_size = -(-sets.sizes * threshold_pct // 100)
    for band in range(int(sets.sizes.max(initial=0)).bit_length()):
        in_band = (
            row_mask & (sets.sizes >= 2**band) & (min_match_size < 2 ** (band + 1))
        )
        if in_band.any():
            rows = np.flatnonzero(in_band)
            weights, hashes = _aggregate_subsets(
                sets, in_band, _partition_count(band, threshold_pct)
            )
            min_cost = _max_differences(
                sets.sizes[rows], threshold_pct
            ) + min_shared_signatures(band)
            set_idx, sig_idx = _select_heaviest_signatures(weights, min_cost)
            salt = mix64(sig_idx * NUM_BANDS + band + 1)
            yield band, mix64(
                hashes.reshape(len(rows), -1)[set_idx, sig_idx] + salt
            ), rows[set_idx]


def _max_differences(size: np.ndarray | int, threshold_pct: int) -> np.ndarray | int:
    """Return the maximum symmetric difference between a set of this size and a similar set."""
    return size * (100 - threshold_pct) // threshold_pct


def _partition_count(band: int, threshold_pct: int) -> int:
    """Return a partition count for the band's largest set: two differences each, plus 1/3 slack."""
    max_size = 2 ** (band + 1) * 100 // threshold_pct
    return (
        1
        + (_max_differences(max_size, threshold_pct) + min_shared_signatures(band))
        * 2
        // 3
    )


def _aggregate_subsets(
    sets: ShingleSets, in_band: np.ndarray, num_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle counts and hash sums, indexed by set, partition and subset of parts."""
    mask = in_band[sets.row]
    shingles = sets.shingles[mask]
    set_idx = (np.cumsum(in_band) - 1)[sets.row[mask]]
    num_parts = num_partitions * PARTS_PER_PARTITION
    bucket = set_idx * num_parts + (
        (shingles >> np.uint64(32)).astype(np.int64) * num_parts >> 32
    )
    counts = np.bincount(bucket, minlength=in_band.sum() * num_parts)
    sums = np.zeros(len(counts), np.uint64)
    np.add.at(sums, bucket, shingles)

    def sum_by_subset(values: np.ndarray) -> np.ndarray:
        parts = values.reshape(-1, num_partitions, PARTS_PER_PARTITION)
        return np.stack(
            [sum(parts[..., part] for part in subset) for subset in SUBSETS], axis=-1
        )

    return np.minimum(sum_by_subset(counts), 127).astype(np.int8), sum_by_subset(sums)


def _select_heaviest_signatures(
    weights: np.ndarray, min_cost: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select each set's signatures by descending weight until their total cost reaches `min_cost`.

    The cost is the number of differences needed to invalidate the selected signatures. One
    difference invalidates all but one of a partition's signatures, so the first and the last
    signature selected from a partition each add one to the cost.
    """
    subset_idx = np.arange(len(SUBSETS))
    first = weights.argmax(axis=-1, keepdims=True)
    last = subset_idx[-1] - weights[..., ::-1].argmin(axis=-1, keepdims=True)
    costs = ((subset_idx == first) | (subset_idx == last)).reshape(len(weights), -1)
    order = np.argsort(-weights.reshape(len(weights), -1), axis=1, kind="stable")
    costs = np.take_along_axis(costs, order, axis=1)
    set_idx, rank = np.nonzero(np.cumsum(costs, axis=1) - costs < min_cost[:, None])
    return set_idx, order[set_idx, rank]
