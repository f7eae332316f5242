"""A learned quality score for documents.

Word vectors are trained unsupervised on the full corpus (``random_indexing``). A two-layer network
is trained on the pooled vectors of a bounded sample of labelled documents. Temperature scaling,
fitted on out-of-fold logits, calibrates the scores as probabilities.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.blocks import (
    block_udf,
    lists_to_matrix,
    matrix_to_lists,
    sanitize_text,
)
from starmart.llm.corpus import is_held_out, read_corpus
from starmart.llm.networks import Adam, sigmoid
from starmart.llm.random_indexing import WordVectors, fit_word_vectors

_HIDDEN_UNITS = 32
_STEPS = 500
_BATCH_ROWS = 256
_WEIGHT_DECAY = 1e-3
# Group lasso penalty on each input's weights, so that small training sets select few features.
_INPUT_PENALTY = 3e-3
_FOLDS = 3


@dataclass
class TwoLayerNetwork:
    """A binary classifier with standardised inputs, one ReLU hidden layer and one output logit."""

    centre: np.ndarray
    scale: np.ndarray
    parameters: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> Self:
        """Minimise cross-entropy. If a class is missing, always predict the smoothed label mean."""
        n_features = features.shape[1]
        n_positive = labels.sum()
        rng = np.random.default_rng(0)
        w_hidden = rng.normal(0, 0.5 / np.sqrt(n_features), (n_features, _HIDDEN_UNITS))
        b_hidden = np.zeros(_HIDDEN_UNITS)
        w_out = np.zeros(_HIDDEN_UNITS)
        b_out = np.log([(n_positive + 1) / (len(labels) - n_positive + 1)])
        parameters = [w_hidden, b_hidden, w_out, b_out]
        if n_positive in (0, len(labels)):
            return cls(np.zeros(n_features), np.ones(n_features), parameters)

        network = cls(features.mean(axis=0), features.std(axis=0) + 1e-3, parameters)
        inputs = (features - network.centre) / network.scale
        optimiser = Adam(parameters, 0.02, _STEPS)
        for _ in range(_STEPS):
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            hidden = np.maximum(inputs[batch_indices] @ w_hidden + b_hidden, 0)
            grad_logits = (
                sigmoid(hidden @ w_out + b_out) - labels[batch_indices]
            ) / _BATCH_ROWS
            grad_hidden = np.outer(grad_logits, w_out) * (hidden > 0)
            shrinkage = _INPUT_PENALTY / (
                np.linalg.norm(w_hidden, axis=1, keepdims=True) + 1e-6
            )
            optimiser.descend(
                [
                    inputs[batch_indices].T @ grad_hidden + shrinkage * w_hidden,
                    grad_hidden.sum(axis=0),
                    hidden.T @ grad_logits + _WEIGHT_DECAY * w_out,
                    grad_logits.sum(keepdims=True),
                ]
            )
        return network

    @classmethod
    def fit_calibrated(cls, features: np.ndarray, labels: np.ndarray) -> Self:
        """Fit on all rows, then calibrate the temperature on out-of-fold logits."""
        network = cls.fit(features, labels)
        if np.bincount(labels, minlength=2).min() >= _FOLDS:
            folds = labels.argsort(kind="stable").argsort() % _FOLDS
            logits = np.zeros(len(labels))
            for val_mask in (folds == fold for fold in range(_FOLDS)):
                fold_network = cls.fit(features[~val_mask], labels[~val_mask])
                logits[val_mask] = fold_network.logits(features[val_mask])
            network.temperature = fit_temperature(logits, labels)
        return network

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log odds of label 1."""
        w_hidden, b_hidden, w_out, b_out = self.parameters
        hidden = np.maximum(
            (features - self.centre) / self.scale @ w_hidden + b_hidden, 0
        )
        return (hidden @ w_out + b_out) / self.temperature


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the cross-entropy of the scaled logits.

    Platt's target smoothing prevents separable labels from driving the temperature to zero.
    """
    n_negative, n_positive = np.bincount(labels, minlength=2)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def loss(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.1, 10, 101), key=loss))


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the classifier trained on their pooled features."""

    words: WordVectors
    network: TwoLayerNetwork

    def score(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return the probability that each full text is good. Null and blank texts score alike."""
        broadcast_model = spark.sparkContext.broadcast(self)

        def score_block(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            # Round off floating-point noise, which varies with a text's position in its block.
            return pa.array(
                sigmoid(model.network.logits(model.words.pool(texts))).round(9)
            )

        return block_udf(spark, score_block, "double")(sanitize_text(text_col))


def fit_quality_model(
    docs: DataFrame, labels_df: DataFrame, max_labels: int = 20_000
) -> QualityModel:
    """Fit word vectors on all ``text`` and a ``quality`` classifier on up to ``max_labels`` labels.

    The tables are joined on ``doc_id`` and sampled by its hash. Labels other than 0 and 1, or with
    no matching document, are ignored, and duplicate labels count once. Rows with the same id form
    one training example. With no labels, every text scores 0.5.
    """
    spark = docs.sparkSession
    word_vectors = fit_word_vectors(docs)
    broadcast_vectors = spark.sparkContext.broadcast(word_vectors)
    pool_udf = block_udf(
        spark,
        lambda texts: matrix_to_lists(broadcast_vectors.value.pool(texts)),
        "array<double>",
    )
    sampled_labels_df = (
        labels_df.select("doc_id", F.col("quality").cast("int"))
        .filter("quality IN (0, 1)")
        .distinct()
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "quality")
        .limit(max_labels)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .select("doc_id", "quality", pool_udf(sanitize_text("text")).alias("features"))
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    )
    features = lists_to_matrix(examples["features"], word_vectors.n_features)
    network = TwoLayerNetwork.fit_calibrated(features, examples["quality"].to_numpy())
    return QualityModel(word_vectors, network)


def with_quality_score(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least 0.5 and 0 otherwise.

    All rows, including duplicates, and all other columns are preserved. Existing columns with
    either name are replaced.
    """
    scored_df = docs.withColumn("score", model.score(docs.sparkSession, text_col))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained on the labels that are not held out."""
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored_df = with_quality_score(docs, model)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
