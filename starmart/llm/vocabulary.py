"""Vocabulary and pre-tokenization pattern for a byte-level BPE tokenizer."""

import base64
import os
from collections.abc import Mapping
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import regex

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# The published pre-tokenization pattern for the rank files. No token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Hexadecimal code points added after Unicode 16: letters first, then numbers.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191
    191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F

    11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6
"""


def compile_tokenizer_pattern(pattern: str) -> regex.Pattern:
    """Compile a pattern with letter and number classes limited to Unicode 16, matching tiktoken.

    The ``regex`` module supports newer code points and would split text around them differently.
    """
    excluded_chars = regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _AFTER_UNICODE_16
    )
    for char_class in (r"\p{L}", r"\p{N}"):
        pattern = pattern.replace(char_class, f"[{char_class}--[{excluded_chars}]]")
    return regex.compile(pattern, regex.VERSION1)


class Vocabulary:
    """BPE tokens indexed by ID. A token's ID is also its rank: lower ranks are merged first.

    Two adjacent tokens can merge if their concatenated bytes form a token. ``none`` is a sentinel
    ID, one past the highest rank, that represents no token and never merges.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.none = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(self.none + 1)), pa.large_binary()
        )
        id_type = np.min_scalar_type(self.none)
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], id_type)

        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array([*sorted(merges), (self.none,) * 3], id_type).T
        self._pairs = self._pair(left, right)
        self._merged = merged.copy()
        # The lowest rank that each token can merge into.
        self.first_use = np.full(self.none + 1, self.none, id_type)
        np.minimum.at(self.first_use, left, merged)
        np.minimum.at(self.first_use, right, merged)

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a rank file with one base64-encoded token and its rank per line.

        Defaults to ``DEFAULT_RANK_FILE`` under ``$TOKENIZER_DIR``. The file only needs to exist on
        the driver.
        """
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        entries = (
            line.split() for line in file.read_bytes().splitlines() if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def merged(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merged token ID for each pair, or ``none`` if the pair cannot merge."""
        pair_keys = self._pair(left, right)
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], self.none
        )

    def _pair(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        return np.multiply(left, self.none + 1, dtype=np.int64) + right
