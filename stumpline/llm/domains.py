"""A text classifier that predicts a posterior over domains, such as languages or sources.

The model is a softmax regression over the hashed byte trigrams of the whole text.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from stumpline.llm import arrays, samples

_FEATURE_BITS = 9
_TRAINING_STEPS = 300
_L2_PENALTY = 1e-5


def _extract_trigram_features(texts: pa.Array) -> np.ndarray:
    """Return sqrt(relative trigram frequency) per text: a unit vector, or zeros if no trigrams."""
    data, offsets = arrays.flatten_bytes(texts)
    frequencies = np.zeros((len(texts), 1 << _FEATURE_BITS), np.float32)
    for row, (start, stop) in zip(frequencies, pairwise(offsets.tolist())):
        trigrams = arrays.rolling_hashes(data[start:stop], 3) >> np.uint64(
            64 - _FEATURE_BITS
        )
        row += np.bincount(trigrams.view(np.int64), minlength=len(row)) / max(
            len(trigrams), 1
        )
    return np.sqrt(frequencies, out=frequencies)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model: alphabetical ``domains``, each with a column of ``weights`` and a bias."""

    domains: tuple[str, ...]
    weights: np.ndarray
    biases: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return each text's domain probabilities, in the order of ``domains``."""
        # Unlike matmul, einsum sums in the same order regardless of batch size.
        logits = np.einsum(
            "tf,fd->td", _extract_trigram_features(texts), self.weights, dtype=float
        )
        return _softmax(logits + self.biases)


def _fit_softmax_regression(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and biases by Nesterov descent on centered features with unit total variance."""
    mean = features.mean(axis=0)
    scale = np.sqrt(features.var(axis=0).sum()) + 1e-6
    inputs = np.column_stack(
        ((features - mean) / scale, np.ones(len(features), np.float32))
    )
    weights = lookahead = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
    for step in range(_TRAINING_STEPS):
        gradient = (
            inputs.T @ (_softmax(inputs @ lookahead) - targets) / len(inputs)
            + _L2_PENALTY * lookahead
        )
        weights, prev_weights = lookahead - 2 * gradient, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    coefficients = weights[:-1] / scale
    return coefficients, weights[-1].astype(float) - mean @ coefficients


def fit_domain_classifier(
    documents: DataFrame, labels: DataFrame, max_rows: int = 8_000
) -> DomainClassifier:
    """Fit a classifier to ``labels`` (doc_id, domain) on at most ``max_rows`` sampled documents.

    Null labels are ignored and duplicate rows count once. With no labels, the model has no domains.
    """

    @arrow_udf("binary")
    def extract_packed_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(np.ndarray.tobytes, _extract_trigram_features(texts)), pa.binary()
        )

    domain_labels = labels.select("doc_id", col("domain").cast("string"))
    sample = samples.labelled_sample(documents, domain_labels, "domain", max_rows)
    sample = sample.select(
        "key", "label", extract_packed_features("text").alias("features")
    )
    table = samples.sort_and_limit(sample, max_rows).toArrow()
    if not len(table):
        return DomainClassifier((), np.zeros((1 << _FEATURE_BITS, 0)), np.zeros(0))
    domains, label_indices = np.unique(table["label"].to_numpy(), return_inverse=True)
    features = arrays.flatten_bytes(arrays.get_contiguous_column(table, "features"))[
        0
    ].view(np.float32)
    targets = np.eye(len(domains), dtype=np.float32)[label_indices]
    params = _fit_softmax_regression(features.reshape(len(table), -1), targets)
    return DomainClassifier(tuple(domains), *params)
