"""Sparse rule ensembles: tree paths as rules, weighted by a lasso logistic regression.

Based on Friedman and Popescu, "Predictive Learning via Rule Ensembles". A model is fitted to a
bounded sample in NumPy, and applied as one Spark column expression.
"""

import math
import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, exp, lit, when

_MAX_SPLIT_CANDIDATES = 64
_MIN_SAMPLES_LEAF = 5
_LEARNING_RATE = 0.2
_COORDINATE_DESCENT_SWEEPS = 40
# In units of 1 / sqrt(n_rows), which is the scale of the noise.
_L1_PENALTIES = (1.6, 0.8, 0.4, 0.2, 0.1, 0.05)


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold predicate on one statistic: ``>`` if ``above`` is set, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def test(self, values: Column | np.ndarray) -> Column | np.ndarray:
        return values > self.threshold if self.above else values <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of label 1 as the intercept plus the weights of the matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        )
        return "\n".join((f"{self.intercept:+.2f}", *lines))

    def probability(self) -> Column:
        """Build an expression for the probability of label 1 from the statistic columns."""
        log_odds = lit(self.intercept)
        for rule, weight in self.weights.items():
            matches = reduce(
                operator.and_, (cond.test(col(cond.statistic)) for cond in rule)
            )
            log_odds += when(matches, weight).otherwise(0.0)
        return 1 / (1 + exp(-log_odds))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _prior_log_odds(labels: np.ndarray) -> float:
    return math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))


def _extend_rule(rule: Rule, condition: Condition) -> Rule:
    """Add a condition to a rule, replacing any looser one with the same statistic and direction."""
    key = condition.statistic, condition.above
    return tuple(
        sorted([condition, *(c for c in rule if (c.statistic, c.above) != key)])
    )


class _BoostedTrees:
    """Grows shallow gradient-boosted trees whose paths serve as candidate rules."""

    def __init__(
        self, statistics: Mapping[str, np.ndarray], labels: np.ndarray, seed: int
    ):
        self._labels = labels
        self._draw = np.random.default_rng(seed)
        self._log_odds = np.full(len(labels), _prior_log_odds(labels))
        self._cuts = {
            name: self._cut_points(values) for name, values in statistics.items()
        }
        self._bins = {
            name: np.searchsorted(self._cuts[name], statistics[name])
            for name in statistics
        }

    @staticmethod
    def _cut_points(values: np.ndarray) -> np.ndarray:
        """Return midpoints of adjacent values at evenly spaced ranks and at the widest gaps."""
        sorted_values = np.sort(values)
        quantile_indices = np.linspace(
            0, len(sorted_values) - 2, _MAX_SPLIT_CANDIDATES
        ).astype(int)
        indices = np.append(
            quantile_indices,
            np.argsort(np.diff(sorted_values), kind="stable")[
                -_MAX_SPLIT_CANDIDATES // 4 :
            ],
        )
        return np.unique(sorted_values[indices] + sorted_values[indices + 1]) / 2

    def _best_split(
        self, rows: np.ndarray, residuals: np.ndarray
    ) -> tuple[float, str, int]:
        """Return the best (gain, statistic, split bin) among a random half of the statistics."""
        best = 0.0, "", 0
        for name in self._draw.permutation(list(self._cuts))[
            : (len(self._cuts) + 1) // 2
        ]:
            bins = self._bins[name][rows]
            n_left = np.cumsum(np.bincount(bins))
            left_sums = np.cumsum(np.bincount(bins, residuals - residuals.mean()))
            is_valid_split = np.minimum(n_left, len(rows) - n_left) >= _MIN_SAMPLES_LEAF
            gains = (
                is_valid_split
                * left_sums**2
                / np.maximum(n_left * (len(rows) - n_left), 1)
            )
            best = max(best, (gains.max(), str(name), gains.argmax()))
        return best

    def grow(self, rows: np.ndarray, depth: int, path: Rule = ()) -> Iterator[Rule]:
        """Fit a tree to the current residuals of ``rows``, and yield the path to each node."""
        probs = _sigmoid(self._log_odds[rows])
        residuals = self._labels[rows] - probs
        gain, name, split_bin = (
            self._best_split(rows, residuals) if depth else (0.0, "", 0)
        )
        if gain < 1e-12:
            hessian = (probs * (1 - probs)).sum() + 1
            self._log_odds[rows] += _LEARNING_RATE * residuals.sum() / hessian
            return
        for above in (False, True):
            rule = _extend_rule(
                path, Condition(name, above, float(self._cuts[name][split_bin]))
            )
            yield rule
            yield from self.grow(
                rows[(self._bins[name][rows] > split_bin) == above], depth - 1, rule
            )


def _log_loss(
    rule_matrix: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    log_odds = weights.astype(np.float32) @ rule_matrix
    return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)


def _fit_lasso(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float, weights: np.ndarray
) -> np.ndarray:
    """Refine ``weights`` with proximal Newton steps, each solved by coordinate descent.

    ``rule_matrix`` has one row per rule. The first row is the intercept and is not penalised.
    """
    penalties = penalty * (np.arange(len(rule_matrix)) > 0)

    def loss(weights: np.ndarray) -> float:
        return _log_loss(rule_matrix, labels, weights) + penalties @ abs(weights)

    for _ in range(25):
        probs = _sigmoid(weights.astype(np.float32) @ rule_matrix)
        gradient = rule_matrix @ (probs - labels).astype(np.float32) / len(labels)
        active = np.flatnonzero((weights != 0) | (abs(gradient) > penalties))
        active_matrix, gradient, proposal = (
            rule_matrix[active],
            gradient[active].astype(float),
            weights.copy(),
        )
        hessian = (
            (active_matrix * np.maximum(probs * (1 - probs), 1e-4))
            @ active_matrix.T
            / len(labels)
        )
        for _ in range(_COORDINATE_DESCENT_SWEEPS):
            for i, j in enumerate(active):
                rho = hessian[i, i] * proposal[j] - gradient[i]
                soft_thresholded = (
                    math.copysign(max(abs(rho) - penalties[j], 0), rho) / hessian[i, i]
                )
                gradient += hessian[i] * (soft_thresholded - proposal[j])
                proposal[j] = soft_thresholded
        next_weights = min(
            (weights + (proposal - weights) / divisor for divisor in (1, 2, 4, 16)),
            key=loss,
        )
        if loss(next_weights) > loss(weights) - 1e-6:
            break
        weights = next_weights
    return weights


def _select_weights_by_bic(rule_matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the lasso path over decreasing penalties and return the weights with the lowest BIC."""
    path = [np.zeros(len(rule_matrix))]
    for penalty in _L1_PENALTIES:
        path.append(
            _fit_lasso(rule_matrix, labels, penalty / math.sqrt(len(labels)), path[-1])
        )
    bic_penalty = math.log(len(labels)) / (2 * len(labels))
    return min(
        path[1:],
        key=lambda w: _log_loss(rule_matrix, labels, w)
        + bic_penalty * np.count_nonzero(w),
    )


def fit_rules(
    statistics: Mapping[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 3,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels.

    With too few rows or a single class, the model has no rules and always predicts the smoothed
    frequency of label 1, which is 0.5 for empty input.
    """
    if len(labels) < 2 * _MIN_SAMPLES_LEAF or labels.min() == labels.max():
        return RuleEnsemble(_prior_log_odds(labels), {})
    booster = _BoostedTrees(statistics, labels, seed)
    all_rows = np.arange(len(labels))
    candidate_rules = {
        rule for _ in range(n_trees) for rule in booster.grow(all_rows, max_depth)
    }

    # The empty rule is the intercept. Among rules that match the same rows, keep the shortest.
    rule_by_mask: dict[bytes, Rule] = {}
    for rule in [(), *sorted(candidate_rules, key=lambda rule: (len(rule), rule))]:
        condition_masks = (cond.test(statistics[cond.statistic]) for cond in rule)
        rule_by_mask.setdefault(
            reduce(operator.and_, condition_masks, all_rows >= 0).tobytes(), rule
        )
    rule_matrix = np.array(
        [np.frombuffer(mask, bool) for mask in rule_by_mask], np.float32
    )
    weights = dict(
        zip(rule_by_mask.values(), _select_weights_by_bic(rule_matrix, labels).tolist())
    )
    return RuleEnsemble(weights.pop(()), {rule: w for rule, w in weights.items() if w})
