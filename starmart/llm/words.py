"""Vectorized word splitting and hashing. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from starmart.llm.blocks import get_lengths, sizes_to_offsets, concat_ranges

# 2^64 divided by the golden ratio: an odd multiplier with good bit mixing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` index ``spellings``; ``offsets`` delimit each text."""

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts into words. The input must not contain nulls."""
        parts = pc.ascii_split_whitespace(texts)
        words = parts.flatten().dictionary_encode()
        # Leading or trailing whitespace produces an empty string.
        is_word = get_lengths(parts.flatten()) > 0
        offsets = sizes_to_offsets(is_word)[sizes_to_offsets(get_lengths(parts))]
        return cls(
            words.dictionary, words.indices.to_numpy()[is_word].astype(np.intp), offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each n-gram of ``width`` words, and the n-gram count per text.

        A text with fewer words yields one n-gram of all its words, or none if it has no words.
        """
        padding = width - 1
        starts = self.offsets[:-1] + padding * np.arange(len(self.counts))
        n_starts = len(self.codes) + padding * len(self.counts)
        padded = np.zeros(n_starts + padding, np.uint64)
        padded[concat_ranges(starts, self.counts)] = hash_texts(self.spellings)[
            self.codes
        ]
        hashes = np.zeros(n_starts, np.uint64)
        for shift in range(width):
            hashes += padded[shift : shift + n_starts]
            hashes *= GOLDEN_RATIO_64
        n_ngrams = np.maximum(self.counts - padding, self.counts > 0)
        return hashes[concat_ranges(starts, n_ngrams)], n_ngrams


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text, deterministic across processes."""
    text_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, text_bytes), np.uint64, len(texts))
