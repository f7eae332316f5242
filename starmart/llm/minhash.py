"""Shingle sets, their MinHash signatures, and the Bayesian test that prunes candidate pairs.

The test follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search", VLDB 2012, using the variant that verifies the remaining pairs exactly.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

from starmart.llm.blocks import sizes_to_offsets, concat_ranges
from starmart.llm.words import GOLDEN_RATIO_64, Words

# Number of one-byte MinHash values per LSH band. All must match for two texts to share a bucket.
BAND_SIZE = 5
_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text, stored as concatenated runs of sorted 64-bit hashes."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Self:
        """Build each text's set of ``width``-word shingles."""
        hashes, counts = Words.of(texts).windows(width)
        offsets = sizes_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_new = np.ones(len(hashes), bool)
        is_new[1:] = hashes[1:] != hashes[:-1]
        is_new[offsets[:-1][counts > 0]] = True
        return cls(hashes[is_new], sizes_to_offsets(is_new)[offsets])

    def __getitem__(self, index: int) -> np.ndarray:
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the exact Jaccard similarity for pairs of non-empty sets."""
        set_indices, inverse = np.unique(np.stack([left, right]), return_inverse=True)
        if len(left) <= 4 * len(set_indices):
            n_common = [
                len(np.intersect1d(self[a], self[b], True)) for a, b in zip(left, right)
            ]
        else:
            n_common = self._overlaps(set_indices)[inverse[0], inverse[1]]
        return n_common / (self.sizes[left] + self.sizes[right] - n_common)

    def _overlaps(self, set_indices: np.ndarray) -> np.ndarray:
        """Compute intersection sizes between different sets by multiplying incidence matrices."""
        sizes = self.sizes[set_indices]
        hashes = self.hashes[concat_ranges(self.offsets[set_indices], sizes)]
        rows = np.repeat(np.arange(len(set_indices)), sizes)[hashes.argsort()]
        doc_freqs = np.unique_counts(np.sort(hashes)).counts
        rows = rows[np.repeat(doc_freqs > 1, doc_freqs)]
        doc_freqs = doc_freqs[doc_freqs > 1]
        offsets = sizes_to_offsets(doc_freqs)
        overlaps = np.zeros((len(set_indices), len(set_indices)))
        for start in range(0, len(doc_freqs), _MATRIX_COLUMNS):
            counts = doc_freqs[start : start + _MATRIX_COLUMNS]
            incidence = np.zeros((len(set_indices), len(counts)), np.float32)
            columns = np.repeat(np.arange(len(counts)), counts)
            incidence[rows[offsets[start] : offsets[start + len(counts)]], columns] = 1
            overlaps += incidence @ incidence.T
        return overlaps


class BayesianMinHash:
    """MinHash signatures and candidate pruning for a given similarity ``threshold``.

    The number of bands is chosen so that a pair at the threshold matches in no band with
    probability at most ``tolerance``. A pair is pruned once the posterior probability that it
    meets the threshold falls below ``tolerance``.
    """

    def __init__(self, threshold: float, tolerance: float):
        if not (0 < threshold < 1 and 0 < tolerance < 1):
            raise ValueError("the threshold and the tolerance must lie between 0 and 1")
        self.n_bands = math.ceil(
            math.log(tolerance) / math.log1p(-(threshold**BAND_SIZE))
        )
        rng = np.random.default_rng(0)
        self._multipliers = (
            rng.integers(2**32, size=self.n_bands * BAND_SIZE, dtype="u4") | 1
        )
        # Minimum cumulative matches a pair needs after each band to avoid being pruned.
        self.least_matches = [
            int(np.sum(posterior(BAND_SIZE * n_seen, threshold) < tolerance))
            for n_seen in range(1, self.n_bands + 1)
        ]

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Return one row of MinHash bytes per set, with zeros for empty sets."""
        keys = (sets.hashes >> 32).astype(np.uint32) | 1
        starts = sets.offsets[:-1][sets.sizes > 0]
        min_hashes = [
            np.minimum.reduceat(keys * multiplier, starts)
            for multiplier in self._multipliers
        ]
        signatures = np.zeros((len(sets.sizes), len(self._multipliers)), np.uint8)
        signatures[sets.sizes > 0] = (np.transpose(min_hashes) * GOLDEN_RATIO_64) >> 56
        return signatures

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Pack each band of the signatures into one integer, indexed by (band, text)."""
        by_band = signatures.reshape(-1, self.n_bands, BAND_SIZE).swapaxes(0, 1)
        padded = np.zeros((*by_band.shape[:2], 8), np.uint8)
        padded[..., :BAND_SIZE] = by_band
        return padded.view(np.uint64)[..., 0]

    def prune(
        self,
        bands: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        source_band: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare candidate pairs band by band and return those that pass the test at every band.

        ``source_band`` is the band whose bucket produced each pair. A pair that also matches in
        an earlier band is handled by that band's bucket, so that it is verified only once.
        """
        matches = np.zeros(len(left), np.int32)
        for band, (values, min_matches) in enumerate(zip(bands, self.least_matches)):
            mismatches = (values[left] ^ values[right]).view(np.uint8) != 0
            n_mismatches = np.bitwise_count(mismatches.view(np.uint64))
            matches += BAND_SIZE - n_mismatches
            keep_indices = np.flatnonzero(
                (matches >= min_matches) & ((n_mismatches > 0) | (source_band <= band))
            )
            if len(keep_indices) < len(left):
                left, right, source_band, matches = (
                    a[keep_indices] for a in (left, right, source_band, matches)
                )
        return left, right


def posterior(n_compared: int, threshold: float, resolution: int = 1000) -> np.ndarray:
    """Return P(similarity >= ``threshold``) for each match count from 0 to ``n_compared``.

    Assumes a uniform prior and accounts for the 1/256 collision probability of one-byte values.
    """
    steps = (np.arange(resolution) + 0.5) / resolution
    similarity = np.r_[threshold * steps, threshold + (1 - threshold) * steps]
    match_prob = similarity + (1 - similarity) / 256
    matches = np.arange(n_compared + 1)[:, None]
    log_likelihood = matches * np.log(match_prob) + (n_compared - matches) * np.log1p(
        -match_prob
    )
    likelihood = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
    mass_below = likelihood[:, :resolution].sum(axis=1) * threshold
    mass_above = likelihood[:, resolution:].sum(axis=1) * (1 - threshold)
    return mass_above / (mass_below + mass_above)
