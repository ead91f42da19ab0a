"""Resample a corpus to target domain weights using soft domain assignments.

A document with n tokens, posterior p and sampling rate r adds r * n * p to the expected token
counts per domain. The rates minimise the squared error between those totals and the targets, with
each domain weighted by the inverse of its original total, subject to r >= 0 and optionally
r <= max_rate.

Rates are fitted by projected gradient descent from a uniform rate. Each step subtracts the dot
product of the posterior and the relative residuals from each rate, then clips it. With this
weighting a step size of one is always stable, and peaked posteriors converge in a few steps. Each
step is one distributed pass that returns a vector per task. Tasks recompute the rates by replaying
previous steps, so no rate table has to be rewritten.
"""

import math
import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    col,
    explode,
    floor,
    inline,
    lit,
    regexp_count,
    shiftrightunsigned,
    xxhash64,
)

from stumpline.llm import arrays, columns
from stumpline.llm.domains import DomainClassifier
from stumpline.sources.storage import Scratch


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. ``targets`` and ``expected`` are tokens per classifier domain."""

    classifier: DomainClassifier
    start_rate: float
    max_rate: float
    targets: np.ndarray
    expected: np.ndarray
    gaps: tuple[np.ndarray, ...] = ()

    def descend(self, posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replay the gradient steps and return the rates and their momentum lookahead point."""
        rates = lookahead = np.full(len(posteriors), self.start_rate)
        for step, residual in enumerate(self.gaps):
            rates, prev_rates = (
                np.clip(lookahead - posteriors @ residual, 0, self.max_rate),
                rates,
            )
            lookahead = rates + step / (step + 3) * (rates - prev_rates)
        return rates, lookahead


def _with_domain_posteriors(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Pack the input columns and add n_tokens, ``posterior`` and ``rate``."""

    # Compute both in one UDF, since a second would double the Python workers per executor.
    @arrow_udf("posterior array<double>, rate double")
    def score_texts(texts: pa.Array) -> pa.Array:
        posteriors = mixture.classifier.posteriors(texts)
        offsets = np.arange(len(texts) + 1) * len(mixture.targets)
        fields = (
            arrays.to_list_array(posteriors.ravel(), offsets),
            mixture.descend(posteriors)[0],
        )
        return pa.StructArray.from_arrays(fields, ["posterior", "rate"])

    text = columns.text_or_empty()
    n_tokens = regexp_count(text, lit(r"\S+")).cast("long").alias("n_tokens")
    return columns.pack_input_columns(
        documents, n_tokens, inline(array(score_texts(text)))
    )


def _sum_domain_tokens(memberships: DataFrame, mixture: Mixture) -> np.ndarray:
    """Sum tokens per domain before sampling, at the current rates, and at the lookahead rates."""
    n_domains = len(mixture.targets)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((3, n_domains))
        for batch in batches:
            posteriors = (
                batch["posterior"].flatten().to_numpy().reshape(len(batch), n_domains)
            )
            rates = np.array([np.ones(len(batch)), *mixture.descend(posteriors)])
            totals += rates * batch["n_tokens"].to_numpy() @ posteriors
        yield pa.record_batch(
            {"cell": np.arange(totals.size), "tokens": totals.ravel()}
        )

    cells = (
        memberships.mapInArrow(sum_partition, "cell long, tokens double")
        .groupBy("cell")
        .sum("tokens")
    )
    tokens_by_cell = dict(cells.collect())
    return np.array(
        [tokens_by_cell.get(cell, 0.0) for cell in range(3 * n_domains)]
    ).reshape(3, n_domains)


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    epochs: float = 1.0,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> Mixture:
    """Fit rates that allocate ``epochs`` times the corpus's tokens across domains by ``weights``.

    Tokens are whitespace-delimited words. A domain without a weight has a target of 0. Domains
    unknown to the classifier cannot be sampled, so their weight is redistributed to the others. If
    no weighted domain has any tokens, all rates stay uniform.

    Gradient descent stops when every domain is within ``tolerance`` of its target (as a fraction of
    all target tokens), when progress stalls, or after ``max_steps``. Targets may be infeasible. A
    ``RuntimeWarning`` lists the domains whose ``expected`` tokens miss their target, and the
    weighted domains that have no tokens.
    """
    if not (
        0 < epochs <= max_rate and all(0 <= w < math.inf for w in weights.values())
    ):
        raise ValueError(
            "Weights must be finite and not negative, and 0 < epochs <= max_rate"
        )
    domain_weights = np.array(
        [weights.get(domain, 0.0) for domain in classifier.domains], float
    )
    mixture = Mixture(
        classifier, float(epochs), max_rate, domain_weights * 0, domain_weights * 0
    )

    with Scratch(documents.sparkSession, "mixing") as scratch:
        memberships = scratch.store(
            _with_domain_posteriors(documents, mixture).drop("row", "rate")
        )
        corpus_tokens, expected, lookahead = _sum_domain_tokens(memberships, mixture)
        domain_weights[corpus_tokens == 0] = 0
        active_domains = {
            domain
            for domain, weight in zip(classifier.domains, domain_weights)
            if weight
        }
        if missing_domains := [
            domain
            for domain in weights
            if weights[domain] and domain not in active_domains
        ]:
            warnings.warn(
                f"The mixture has no tokens for {missing_domains}",
                RuntimeWarning,
                stacklevel=2,
            )
        if not domain_weights.any():
            return replace(mixture, targets=expected, expected=expected)
        targets = domain_weights / domain_weights.sum() * expected.sum()
        abs_tolerance = tolerance * targets.sum()
        while (
            abs(expected - targets).max() > abs_tolerance
            and len(mixture.gaps) < max_steps
        ):
            residual = (lookahead - targets) / np.maximum(corpus_tokens, 1)
            mixture, prev_expected = (
                replace(mixture, gaps=(*mixture.gaps, residual)),
                expected,
            )
            _, expected, lookahead = _sum_domain_tokens(memberships, mixture)
            if abs(expected - prev_expected).max() < abs_tolerance / 100:
                break
    missed_targets = "; ".join(
        f"{domain} gets {tokens:.0f} tokens for {target:.0f}"
        for domain, tokens, target in zip(classifier.domains, expected, targets)
        if abs(tokens - target) > abs_tolerance
    )
    if missed_targets:
        warnings.warn(
            f"The mixture misses its targets: {missed_targets}",
            RuntimeWarning,
            stacklevel=2,
        )
    return replace(mixture, targets=targets, expected=expected)


def _with_copy_counts(documents: DataFrame, mixture: Mixture, seed: int) -> DataFrame:
    hash_cols = col("row.doc_id").cast("long"), col("row.text").cast("string")
    doc_hash = xxhash64(lit(seed), *hash_cols)
    copies = floor(col("rate") + shiftrightunsigned(doc_hash, 32) / 2**32).cast("int")
    return _with_domain_posteriors(documents, mixture).withColumn("copies", copies)


def assign_sampling_rates(
    documents: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Add n_tokens, ``posterior``, sampling ``rate`` and number of ``copies`` to each row.

    ``copies`` is the rate stochastically rounded using a hash of the document, so its expected
    value equals the rate. Null or empty text has no tokens and gets its rate from the classifier's
    biases. Duplicate rows all count, and get the same result. Other columns are passed through.
    """
    output_cols = "n_tokens", "posterior", "rate", "copies"
    return columns.unpack_input_columns(
        _with_copy_counts(documents, mixture, seed), *output_cols
    )


def sample_mixture(documents: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Emit each row unchanged ``copies`` times, as computed by ``assign_sampling_rates``."""
    exploded_copies = explode(array_repeat(lit(True), "copies"))
    return columns.unpack_input_columns(
        _with_copy_counts(documents, mixture, seed).select("row", exploded_copies)
    )
