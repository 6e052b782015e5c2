"""Sparse rule ensembles (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees generate candidate rules: each path from a root is a conjunction of threshold
conditions. The trees are then discarded, and an L1-regularized (lasso) logistic regression selects
a small subset of the rules. The model is interpretable and runs as one Spark column expression.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flockmap.functions.columns import double_sql, quote_identifier
from flockmap.sources import files

_SHRINKAGE = 0.3
_TOLERANCE = 1e-5
# A small ridge penalty makes the optimum unique when rules are linearly dependent.
_RIDGE = 1e-5


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float


class Rule(NamedTuple):
    """A rule that adds ``weight`` to the log odds of rows that satisfy all ``conditions``."""

    conditions: tuple[Condition, ...]
    weight: float

    def __str__(self) -> str:
        predicates = (
            f"{name} {'>' if above else '<='} {threshold:.4g}"
            for name, above, threshold in self.conditions
        )
        return f"{self.weight:+.3f} if {' and '.join(predicates)}"


@dataclass(frozen=True)
class RuleSettings:
    """Training hyperparameters.

    A rule's L1 penalty is ``penalty`` times its standard deviation, divided by ``sqrt(n_rows)``.
    """

    n_trees: int = 48
    max_conditions: int = 3
    min_rule_rows: int = 4
    penalty: float = 0.4
    seed: int = 42


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    rules: tuple[Rule, ...] = ()

    def probability(self, features_col: str) -> Column:
        """Return the probability of label 1, computed from the struct column ``features_col``."""

        def condition_to_sql(condition: Condition) -> str:
            field = f"{quote_identifier(features_col)}.{quote_identifier(condition.statistic)}"
            return f"{field} {'>' if condition.above else '<='} {double_sql(condition.threshold)}"

        terms = [
            f"IF({' AND '.join(map(condition_to_sql, rule.conditions))}, {double_sql(rule.weight)}, 0D)"
            for rule in self.rules
        ]
        return F.expr(
            f"1 / (1 + exp(-{_balanced_sum([double_sql(self.intercept), *terms])}))"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ensemble as one JSON file."""
        files.write_json(
            spark, path, {"intercept": self.intercept, "rules": self.rules}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RuleEnsemble:
        data = files.read_json(spark, path)
        rules = (
            Rule(tuple(map(Condition._make, conditions)), weight)
            for conditions, weight in data["rules"]
        )
        return cls(data["intercept"], tuple(rules))


def fit_rule_ensemble(
    features: np.ndarray,
    feature_names: Sequence[str],
    labels: np.ndarray,
    settings: RuleSettings = RuleSettings(),
) -> RuleEnsemble:
    """Fit a rule ensemble to ``labels`` in [0, 1].

    With fewer than two distinct labels, return an intercept-only model that predicts the smoothed
    label mean (0.5 for empty input).
    """
    prior_logit = math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior_logit)
    # Deduplicate rules that split the rows identically, keeping the one with the fewest conditions.
    candidates: dict[bytes, tuple[tuple[Condition, ...], np.ndarray]] = {}
    paths = _boosted_paths(features, feature_names, labels, prior_logit, settings)
    for path, mask in sorted(paths, key=lambda node: len(node[0])):
        candidates.setdefault(np.packbits(mask ^ mask[0]).tobytes(), (path, mask))
    design = np.stack(
        [np.ones(len(labels), bool), *(mask for _, mask in candidates.values())]
    )
    support = design.mean(axis=1)
    penalties = settings.penalty * np.sqrt(support * (1 - support) / len(labels))
    intercept, *weights = fit_lasso_logistic(design, labels, penalties).tolist()
    weighted_candidates = zip(candidates.values(), weights)
    rules = [Rule(path, weight) for (path, _), weight in weighted_candidates if weight]
    return RuleEnsemble(
        intercept, tuple(sorted(rules, key=lambda rule: -abs(rule.weight)))
    )


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit one weight per row of ``design``, minimizing mean log loss plus ``penalties @ |w|``.

    Uses proximal Newton steps, each solved by coordinate descent over the active set: weights that
    are nonzero or whose absolute gradient is at least their penalty (Friedman, Hastie and
    Tibshirani, 2010).
    """
    design = design.astype(np.float64)

    def compute_cost(weights: np.ndarray) -> float:
        logits = weights @ design
        loss = np.mean(np.logaddexp(0, logits) - labels * logits)
        return loss + penalties @ np.abs(weights) + _RIDGE / 2 * weights @ weights

    weights = np.zeros(len(design))
    while True:
        probs = _sigmoid(weights @ design)
        old_cost = compute_cost(weights)
        gradient = design @ (probs - labels) / len(labels) + _RIDGE * weights
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) >= penalties))
        scaled_design = design[active] * np.sqrt(probs * (1 - probs) / len(labels))
        hessian = scaled_design @ scaled_design.T + _RIDGE * np.eye(len(active))
        new_weights = weights.copy()
        new_weights[active] = _descend(
            hessian, gradient[active], weights[active], penalties[active]
        )
        while (new_cost := compute_cost(new_weights)) > old_cost + _TOLERANCE**2:
            new_weights = (weights + new_weights) / 2
        if old_cost - new_cost < _TOLERANCE:
            return new_weights
        weights = new_weights


def _descend(
    hessian: np.ndarray,
    gradient: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimize an L1-penalized quadratic using coordinate descent with soft-thresholding."""
    while True:
        improvement = 0.0
        for i in np.flatnonzero((weights != 0) | (np.abs(gradient) >= penalties)):
            curvature = hessian[i, i]
            linear_term = curvature * weights[i] - gradient[i]
            new_weight = (
                math.copysign(max(abs(linear_term) - penalties[i], 0), linear_term)
                / curvature
            )
            step, weights[i] = new_weight - weights[i], new_weight
            gradient += step * hessian[i]
            improvement += curvature * step * step
        if improvement < _TOLERANCE / 100:
            return weights


def _boosted_paths(
    features: np.ndarray,
    feature_names: Sequence[str],
    labels: np.ndarray,
    prior_logit: float,
    settings: RuleSettings,
) -> Iterator[tuple[tuple[Condition, ...], np.ndarray]]:
    """Fit boosted trees and yield the conditions and row mask of each non-root node."""
    rng = np.random.default_rng(settings.seed)
    sorted_idx = np.argsort(features.T, axis=1, kind="stable")
    logits = np.full(len(labels), prior_logit)
    for tree_idx in range(settings.n_trees):
        probs = _sigmoid(logits)
        residual = labels - probs
        sampled_cols = rng.permutation(len(feature_names))[
            : math.ceil(len(feature_names) / 2)
        ]
        nodes = [((), np.ones(len(labels), bool))]
        while nodes:
            path, mask = nodes.pop()
            can_split = len(path) <= tree_idx % settings.max_conditions
            splits = (
                (
                    *_find_best_split(
                        features[rows, col], residual[rows], settings.min_rule_rows
                    ),
                    col,
                )
                for col in (sampled_cols if can_split else ())
                for rows in [sorted_idx[col][mask[sorted_idx[col]]]]
            )
            gain, threshold, split_col = max(splits, default=(0.0, 0.0, 0))
            if gain <= 0:
                hessian_sum = np.sum(probs[mask] * (1 - probs[mask]))
                logits[mask] += _SHRINKAGE * residual[mask].sum() / (hessian_sum + 1)
                continue
            for above in (False, True):
                condition = Condition(feature_names[split_col], above, threshold)
                nodes.append(
                    (
                        (*path, condition),
                        mask & ((features[:, split_col] > threshold) == above),
                    )
                )
                yield nodes[-1]


def _find_best_split(
    values: np.ndarray, residual: np.ndarray, min_rows: int
) -> tuple[float, float]:
    """Return the best split's squared-error reduction and threshold for ascending ``values``."""
    n_left = np.arange(min_rows, len(values) - min_rows + 1)
    n_left = n_left[values[n_left - 1] < values[n_left]]
    if not len(n_left):
        return 0.0, 0.0
    left_sums = np.cumsum(residual - residual.mean())[n_left - 1]
    gains = left_sums**2 * len(values) / (n_left * (len(values) - n_left))
    split_idx = n_left[gains.argmax()]
    return float(gains.max()), float((values[split_idx - 1] + values[split_idx]) / 2)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum with logarithmic nesting depth to limit recursion in the optimizer."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
