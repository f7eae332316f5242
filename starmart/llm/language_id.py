"""Language identification with a byte-level convolutional network.

Filters of several widths are convolved over a window of lower-cased UTF-8 bytes, max-pooled, and
fed to a softmax layer that predicts the language. The network is trained on a bounded sample. At
inference time, tasks split each full text into windows and average their probabilities.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.blocks import (
    block_udf,
    get_lengths,
    sizes_to_offsets,
    concat_ranges,
    struct_array,
    sanitize_text,
)
from starmart.llm.corpus import is_held_out, read_corpus
from starmart.llm.networks import Adam, softmax
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import top_n_per_group

UNDETERMINED = "und"
WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 4, 6)

# Windows overlap so that every filter is applied at every position of a text.
_OVERLAP = max(FILTER_WIDTHS) - 1
_STRIDE = WINDOW_BYTES - _OVERLAP
# Filters are applied in 16-bit fixed point, which is several times faster than floating point.
_FIXED_POINT_SCALE = 512
_BATCH_WINDOWS = 128


class ByteConvNet:
    """Byte-level CNN classifier. Each filter has one weight per position and byte value."""

    def __init__(self, languages: Sequence[str], n_filters: int):
        rng = np.random.default_rng(0)
        self.languages = list(languages)
        self.filters = [
            rng.normal(0, 0.05, (width, 256, n_filters)) for width in FILTER_WIDTHS
        ]
        self.weights = rng.normal(
            0, 0.1, (len(FILTER_WIDTHS) * n_filters, len(languages))
        )
        self.bias = np.zeros(len(languages))

    def fit(self, windows: np.ndarray, labels: np.ndarray, n_steps: int) -> None:
        """Minimise cross-entropy, randomly truncating windows to generalise to short texts."""
        rng = np.random.default_rng(1)
        optimiser = Adam([*self.filters, self.weights, self.bias], 0.03, n_steps)
        for _ in range(n_steps):
            indices = rng.integers(len(windows), size=_BATCH_WINDOWS)
            lengths = rng.integers(4, 2 * WINDOW_BYTES, size=(_BATCH_WINDOWS, 1))
            batch = np.where(
                np.arange(WINDOW_BYTES) < lengths, windows[indices], ord(" ")
            )
            optimiser.descend(self._gradients(batch, labels[indices]))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each window."""
        filters = self._fixed_point_filters()
        pooled = [
            np.hstack(
                [activations.max(axis=0) for activations in _convolve(filters, batch)]
            )
            for batch in np.split(
                windows, range(_BATCH_WINDOWS, len(windows), _BATCH_WINDOWS)
            )
        ]
        return softmax(
            np.vstack(pooled) @ (self.weights / _FIXED_POINT_SCALE) + self.bias
        )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its byte-weighted mean probability."""
        scores = np.zeros((len(texts), len(self.languages) + 1))
        if self.languages:
            windows, n_bytes, offsets = _split_into_windows(pc.utf8_lower(texts))
            sums = np.add.reduceat(
                self.probabilities(windows) * n_bytes[:, None], offsets[:-1]
            )
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            scores[:, 1:] = has_letter[:, None] * sums / sums.sum(axis=1, keepdims=True)
        languages = pa.array([UNDETERMINED, *self.languages])
        return struct_array(
            lang=languages.take(scores.argmax(axis=1)), score=scores.max(axis=1)
        )

    def _fixed_point_filters(self) -> list[np.ndarray]:
        limit = np.iinfo(np.int16).max // max(FILTER_WIDTHS)
        scaled = (np.rint(bank * _FIXED_POINT_SCALE) for bank in self.filters)
        return [bank.clip(-limit, limit).astype(np.int16) for bank in scaled]

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        feature_maps = _convolve(self._fixed_point_filters(), windows)
        pooled = (
            np.hstack([fmap.max(axis=0) for fmap in feature_maps]) / _FIXED_POINT_SCALE
        )
        logit_grads = softmax(pooled @ self.weights + self.bias)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        filter_grads = [np.zeros_like(bank) for bank in self.filters]
        pooled_grads = np.hsplit(logit_grads @ self.weights.T, len(self.filters))
        # Max pooling backpropagates only to the bytes at each filter's maximum activation.
        for filter_grad, fmap, pooled_grad in zip(
            filter_grads, feature_maps, pooled_grads
        ):
            max_positions = fmap.argmax(axis=0)
            n_filters = pooled_grad.shape[1]
            for shift, position_grad in enumerate(filter_grad):
                byte_values = np.take_along_axis(
                    windows, max_positions + shift, axis=1
                ).astype(np.intp)
                flat_indices = byte_values * n_filters + np.arange(n_filters)
                np.add.at(
                    position_grad.ravel(), flat_indices.ravel(), pooled_grad.ravel()
                )
        return [*filter_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]


def fit_language_model(
    docs: DataFrame,
    documents_per_language: int = 1000,
    max_documents: int = 50_000,
    windows_per_document: int = 16,
    n_filters: int = 16,
    n_steps: int = 600,
) -> ByteConvNet:
    """Train a model on ``text`` and ``lang``, sampling documents by a hash of ``doc_id``.

    The sample is capped at ``documents_per_language`` per language and ``max_documents`` in total,
    with ``windows_per_document`` windows drawn from anywhere in each document. The model has
    ``n_filters`` filters per width. Rows with a null id, a null language or no letters are ignored.
    If the sample has no other rows, the model has no languages. Rows are deduplicated by id and
    language.
    """
    labelled = docs.filter("doc_id IS NOT NULL AND lang IS NOT NULL")
    ranked = _sample_per_language(
        labelled.select("doc_id", "lang"), documents_per_language
    )
    sample = F.broadcast(
        ranked.orderBy("rank", "lang").limit(max_documents).drop("rank")
    )
    starts = F.transform(
        F.sequence(F.lit(1), F.lit(windows_per_document)),
        lambda n: F.pmod(
            F.hash("doc_id", n), F.greatest(F.col("length") - 16, F.lit(1))
        )
        + 1,
    )
    excerpts = (
        labelled.select("doc_id", "lang", "text")
        .join(sample, ["doc_id", "lang"], "left_semi")
        .withColumn("text", F.concat(F.lit(" "), sanitize_text("text")))
        .withColumn("length", F.length("text"))
        .withColumn(
            "text",
            F.transform(starts, lambda pos: F.substring("text", pos, WINDOW_BYTES)),
        )
        .groupBy("doc_id", "lang")
        .agg(F.min("text").alias("text"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    )
    texts = pc.utf8_lower(pc.list_flatten(excerpts["text"]))
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy()
    window_languages = np.repeat(excerpts["lang"].to_numpy(), windows_per_document)[
        has_letter
    ]
    languages, labels = np.unique(window_languages, return_inverse=True)
    model = ByteConvNet(languages.tolist(), n_filters)
    if len(languages):
        contents = texts.filter(has_letter).cast(pa.binary()).to_pylist()
        padded = b"".join(
            content[:WINDOW_BYTES].ljust(WINDOW_BYTES) for content in contents
        )
        model.fit(
            np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES), labels, n_steps
        )
    return model


def with_language(
    docs: DataFrame, model: ByteConvNet, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language of each full text as ``lang_pred``, with probability ``score``.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties are broken alphabetically. All rows, including duplicates, and all other
    columns are preserved; existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    return_type = "struct<lang: string, score: double>"
    prediction = block_udf(docs.sparkSession, model.identify, return_type)(
        sanitize_text(text_col)
    )
    return docs.withColumn("score", prediction).withColumns(
        {"lang_pred": F.col("score")["lang"], "score": F.col("score")["score"]}
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the documents that are not held out, then predict every document's language."""
    docs = read_corpus(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out()
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def _sample_per_language(df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` ids with the lowest hashes for each language, with their ``rank``.

    Rows are prefiltered by a hash cutoff derived from the language's row count, so each ranking
    task receives about ``2 * limit`` rows, however common the language is.
    """
    ids, id_hash = df.distinct(), F.xxhash64("doc_id")
    with_counts = lookup_join(ids, ids.groupBy("lang").count(), ["lang"])
    candidates = with_counts.filter(
        (id_hash / 2.0**64 + 0.5) * F.col("count") <= 2 * limit + 20
    )
    return top_n_per_group(candidates.drop("count"), ["lang"], [id_hash], limit)


def _convolve(filters: Sequence[np.ndarray], windows: np.ndarray) -> list[np.ndarray]:
    """Return one feature map per filter width, indexed by (position, window, filter)."""
    by_position = windows.T.astype(np.intp, order="C")
    feature_maps = []
    for bank in filters:
        n_positions = WINDOW_BYTES - len(bank) + 1
        activations = bank[0].take(by_position[:n_positions], axis=0)
        for shift in range(1, len(bank)):
            activations += bank[shift].take(
                by_position[shift : shift + n_positions], axis=0
            )
        feature_maps.append(activations)
    return feature_maps


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return overlapping windows, the count of new bytes in each, and per-text window offsets."""
    sizes = get_lengths(texts) + _OVERLAP
    n_windows = -(-sizes // _STRIDE)
    padding = b" " * _OVERLAP
    contents = zip(texts.cast(pa.large_binary()).to_pylist(), n_windows.tolist())
    padded = (
        b"".join((padding + content).ljust(n * _STRIDE) for content, n in contents)
        + padding
    )
    windows = sliding_window_view(np.frombuffer(padded, np.uint8), WINDOW_BYTES)[
        ::_STRIDE
    ]
    n_remaining = np.repeat(sizes, n_windows) - _STRIDE * concat_ranges(
        np.zeros_like(sizes), n_windows
    )
    return windows, np.minimum(n_remaining, _STRIDE), sizes_to_offsets(n_windows)
