"""Random-indexing word vectors (Kanerva et al., 2000) and pooled document features.

A word's hash determines its sparse random index vector. Its context vector is the sum of the index
vectors of its neighbours throughout the corpus. Context vectors are stored in a fixed-size hash
table, both for whole words and for suffixes, which act as a fallback for rare words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.blocks import (
    BLOCK_SIZE,
    split_ranges_by_size,
    to_byte_buffer,
    get_lengths,
    prepare_workers,
    concat_ranges,
    sanitize_text,
)
from starmart.llm.words import GOLDEN_RATIO_64, Words, hash_texts

# The non-zero entries of an index vector.
_SIGNS = (1, -1, 1, -1)
_SUFFIX_BYTES = 2
_WORDS_PER_BATCH = 4096


@dataclass(frozen=True)
class WordVectors:
    """A mean-centred context vector for each hash bucket. Unseen buckets are zero."""

    contexts: np.ndarray

    @property
    def n_features(self) -> int:
        """The number of features returned by ``pool``."""
        return self.contexts.shape[1] + 3

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one feature row per text, all zeros for a text with no words.

        The features are the direction and norm of the mean word vector, the mean cosine
        similarity of adjacent words, and the log word count.
        """
        words = Words.of(texts)
        vectors = self._vectors(words.spellings)
        sums = np.zeros((len(texts), vectors.shape[1]))
        cosine_sums = np.zeros(len(texts))
        for row, (start, stop) in enumerate(pairwise(words.offsets.tolist())):
            for offset in range(start, stop, _WORDS_PER_BATCH):
                batch = vectors.take(
                    words.codes[offset : min(offset + _WORDS_PER_BATCH + 1, stop)], 0
                )
                sums[row] += np.einsum("ij->j", batch[:_WORDS_PER_BATCH])
                cosine_sums[row] += np.vdot(batch[1:], batch[:-1])
        n_words = np.maximum(words.counts, 1)
        norms = np.linalg.norm(sums, axis=1) / n_words
        return np.column_stack(
            [_normalize_rows(sums), norms, cosine_sums / n_words, np.log(n_words)]
        )

    def _vectors(self, words: pa.Array) -> np.ndarray:
        """Return the L2-normalized sum of each word's two context vectors and its index vector."""
        buckets, nonzero_indices = _hash_words(words, *self.contexts.shape)
        vectors = self.contexts.take(buckets[0], 0) + self.contexts.take(buckets[1], 0)
        for sign, columns in zip(_SIGNS, nonzero_indices):
            vectors[np.arange(len(vectors)), columns] += sign / 2
        return _normalize_rows(vectors)


def fit_word_vectors(
    docs: DataFrame,
    text_col: str = "text",
    n_buckets: int = 1 << 15,
    dimensions: int = 32,
) -> WordVectors:
    """Accumulate context vectors over the full text of every document, ignoring null texts.

    Each task builds one ``n_buckets`` by ``dimensions`` table of partial sums, and Spark
    aggregates the tables, so the model size is independent of the corpus size.
    """
    prepare_workers(docs.sparkSession)
    dim_cols = [f"axis_{n}" for n in range(dimensions)]
    sums = (
        docs.select(sanitize_text(text_col))
        .mapInArrow(
            lambda batches: _accumulate_context_vectors(batches, n_buckets, dim_cols),
            ", ".join(f"{name} bigint" for name in ["bucket", *dim_cols]),
        )
        .groupBy("bucket")
        .agg(*(F.sum(name).cast("float").alias(name) for name in dim_cols))
        .toArrow()
        .sort_by("bucket")
    )
    contexts = np.zeros((n_buckets, dimensions), np.float32)
    vectors = _normalize_rows(
        np.column_stack([sums[name].to_numpy() for name in dim_cols])
    )
    # Frequent words co-occur with everything, so subtract the mean to remove their shared component.
    contexts[sums["bucket"].to_numpy()] = vectors - vectors.sum(axis=0) / max(
        len(vectors), 1
    )
    return WordVectors(contexts)


def _accumulate_context_vectors(
    batches: Iterable[pa.RecordBatch], n_buckets: int, dim_cols: list[str]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((n_buckets, len(dim_cols)), np.int64)
    for (texts,) in (batch.columns for batch in batches):
        for start, stop in split_ranges_by_size(get_lengths(texts), BLOCK_SIZE):
            words = Words.of(texts[start:stop])
            buckets, nonzero_indices = _hash_words(words.spellings, *sums.shape)
            bigram_starts = concat_ranges(
                words.offsets[:-1], np.maximum(words.counts - 1, 0)
            )
            left = words.codes[bigram_starts]
            right = words.codes[bigram_starts + 1]
            row_offsets = buckets.take(np.r_[left, right], axis=1) * len(dim_cols)
            for sign, columns in zip(
                _SIGNS, nonzero_indices.take(np.r_[right, left], axis=1)
            ):
                np.add.at(sums.ravel(), (row_offsets + columns).ravel(), sign)
    used_buckets = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch([used_buckets, *sums[used_buckets].T], ["bucket", *dim_cols])


def _hash_words(
    words: pa.Array, n_buckets: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and suffix hash buckets, and the non-zero positions of each index vector."""
    hashes = hash_texts(words)
    data, offsets = to_byte_buffer(words)
    suffixes = np.zeros(len(words), np.uint64)
    for n_bytes in range(1, _SUFFIX_BYTES + 1):
        in_bounds = np.diff(offsets) >= n_bytes
        suffixes[in_bounds] = (
            suffixes[in_bounds] << 8 | data[offsets[1:][in_bounds] - n_bytes]
        )
    buckets = (np.stack([hashes, suffixes]) * GOLDEN_RATIO_64 >> 32) % n_buckets
    nonzero_indices = hashes.view(np.uint16).reshape(-1, len(_SIGNS)).T % dimensions
    return buckets.astype(np.intp), np.ascontiguousarray(nonzero_indices)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors) + 1e-12)[:, None]
