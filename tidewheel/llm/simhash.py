"""SimHash of sliding windows (Charikar, 2002) and multi-index search (Norouzi et al., 2012)."""

import numpy as np

from tidewheel.llm.arrays import counts_to_offsets, concat_ranges

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


class SlidingSimHash:
    """Computes SimHash fingerprints of sliding windows over features with small positive weights.

    Per-bit votes are stored as prefix sums, so a window of any size takes one subtraction. The 64
    counters are packed into 64-bit words. Overflow carries between adjacent counters, but cancels
    out in the subtraction as long as a window's total weight, `max_window_weight`, fits a counter.
    """

    def __init__(
        self, hashes: np.ndarray, weights: np.ndarray, max_window_weight: int
    ) -> None:
        self._counter = np.min_scalar_type(max_window_weight)
        weights = weights.astype(self._counter)
        votes = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64) * weights[:, None]
        self._votes = np.cumulative_sum(
            votes.view(np.uint64), axis=0, include_initial=True
        )
        self._weights = np.cumulative_sum(
            weights, dtype=self._counter, include_initial=True
        )

    def windows(self, size: int) -> np.ndarray:
        """Return the fingerprint of each window of `size` consecutive features."""
        votes = (self._votes[size:] - self._votes[:-size]).view(self._counter)
        half_weight = (self._weights[size:] - self._weights[:-size]) >> 1
        return np.packbits(votes > half_weight[:, None]).view(np.uint64)


class HammingIndex:
    """Finds every indexed fingerprint within Hamming distance `radius` of a query.

    Fingerprints are split into four 16-bit blocks, and block b is indexed under every value within
    (radius - b) // 4 bits of its own. Two fingerprints that exceed that distance in all four blocks
    differ in more than `radius` bits, so looking up a query's blocks gives no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        for block_idx, block in enumerate(
            _split_fingerprints(fingerprints)[: radius + 1]
        ):
            flip_masks = values[
                np.bitwise_count(values) <= (radius - block_idx) // _NUM_BLOCKS
            ]
            keys = (block[:, None] ^ flip_masks).ravel()
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            self._tables.append(
                (counts > 0, counts_to_offsets(counts).astype(np.int32), postings)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, fingerprint indices and distances.

        The same pair may be returned once per block.
        """
        results = []
        for block, (is_occupied, offsets, postings) in zip(
            _split_fingerprints(queries), self._tables
        ):
            hits = np.flatnonzero(is_occupied.take(block))
            keys = block.take(hits).astype(np.intp)
            starts = offsets.take(keys)
            counts = offsets.take(keys + 1) - starts
            query_idx = np.repeat(hits, counts)
            stored_idx = postings.take(concat_ranges(starts, counts))
            distance = np.bitwise_count(
                queries.take(query_idx) ^ self._fingerprints.take(stored_idx)
            )
            in_radius = np.flatnonzero(distance <= self._radius)
            results.append(
                (query_idx[in_radius], stored_idx[in_radius], distance[in_radius])
            )
        return tuple(map(np.concatenate, zip(*results)))


def _split_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T.copy()
