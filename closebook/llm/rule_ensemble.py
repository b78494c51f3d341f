"""Sparse rule ensembles (Friedman and Popescu, 2008): fitted on a bounded sample, applied as a column expression."""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_LEARNING_RATE = 0.3
_ROW_SAMPLE_FRACTION = 0.5
_FEATURE_SAMPLE_FRACTION = 0.5
_MIN_LEAF_ROWS = 2
_TOLERANCE = 1e-4


class Condition(NamedTuple):
    """`feature > threshold` if `above`, else `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values):
        """The condition on anything indexed by feature name: a dict of arrays, or a struct column."""
        return (
            values[self.feature] > self.threshold
            if self.above
            else values[self.feature] <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Log-odds as an intercept plus the weights of the rules whose conditions all hold."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """The model as a plain expression over a struct of features."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        rules = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.3f} always", *rules])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 1e-3,
) -> RuleEnsemble:
    """Take every path of some boosted trees as a rule, and let a lasso logistic regression keep a few.

    Without both labels there is nothing to separate, and the model is the smoothed share of ones.
    """
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    by_coverage: dict[bytes, Rule] = {}
    for rule in sorted(_boosted_paths(features, labels, prior, trees, depth), key=len):
        by_coverage.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(by_coverage.values())
    intercept, *weights = _fit_lasso_logistic(
        [_evaluate_rule(rule, features) for rule in rules], labels, prior, penalty
    )
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _evaluate_rule(rule: Rule, values):
    return reduce(operator.and_, (condition.holds(values) for condition in rule))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    half = len(terms) // 2
    return (
        _balanced_sum(terms[:half]) + _balanced_sum(terms[half:]) if half else terms[0]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _boosted_paths(
    features: dict, labels: np.ndarray, prior: float, trees: int, depth: int
) -> Iterator[Rule]:
    random = np.random.default_rng(0)
    log_odds = np.full(len(labels), prior)
    for _ in range(trees):
        chances = _sigmoid(log_odds)
        errors, curvature = labels - chances, chances * (1 - chances)
        names = random.permutation(list(features))[
            : max(2, round(_FEATURE_SAMPLE_FRACTION * len(features)))
        ].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [
            ((), np.flatnonzero(random.random(len(labels)) < _ROW_SAMPLE_FRACTION))
        ]
        while nodes:
            path, rows = nodes.pop()
            candidates = names if len(path) < depth else ()
            splits = [
                (
                    *_best_split(features[name][rows], errors[rows], curvature[rows]),
                    name,
                )
                for name in candidates
            ]
            gain, threshold, name = max(splits, default=(0.0, 0.0, ""))
            if gain > _TOLERANCE:
                for condition in (
                    Condition(name, False, threshold),
                    Condition(name, True, threshold),
                ):
                    yield (*path, condition)
                    nodes.append(
                        ((*path, condition), rows[condition.holds(features)[rows]])
                    )
            elif path:
                log_odds[_evaluate_rule(path, features)] += (
                    _LEARNING_RATE * errors[rows].sum() / (curvature[rows].sum() + 1)
                )


def _best_split(
    values: np.ndarray, errors: np.ndarray, curvature: np.ndarray
) -> tuple[float, float]:
    """The largest gain of a Newton step on both sides of a threshold, and that threshold."""
    order = np.argsort(values)
    values = values[order]
    errors = np.cumsum(errors[order])
    curvature = np.cumsum(curvature[order])
    last = np.flatnonzero(values[1:] > values[:-1])
    last = last[(last + 1 >= _MIN_LEAF_ROWS) & (len(values) - last > _MIN_LEAF_ROWS)]
    if not len(last):
        return 0.0, 0.0
    below = errors[last] ** 2 / (curvature[last] + 1)
    above = (errors[-1] - errors[last]) ** 2 / (curvature[-1] - curvature[last] + 1)
    gains = below + above - errors[-1] ** 2 / (curvature[-1] + 1)
    best = last[gains.argmax()]
    return float(gains.max()), float(values[best] + values[best + 1]) / 2


def _fit_lasso_logistic(
    fired: list[np.ndarray], labels: np.ndarray, prior: float, penalty: float
) -> list[float]:
    """The intercept and the weights, by coordinate descent on successive quadratic approximations."""
    design = np.stack([np.ones(len(labels), bool), *fired], axis=1)
    penalties = np.array([0.0] + [penalty * len(labels)] * len(fired))
    weights = np.array([prior] + [0.0] * len(fired))
    for _ in range(15):
        slope = np.zeros(len(weights))
        hessian = np.zeros((len(weights), len(weights)))
        before = weights.copy()
        for first in range(0, len(labels), 2048):
            rows = design[first : first + 2048].astype(float)
            chances = _sigmoid(rows @ weights)
            slope += rows.T @ (labels[first : first + 2048] - chances)
            hessian += rows.T * np.maximum(chances * (1 - chances), 1e-3) @ rows
        for _ in range(30):
            for index in np.flatnonzero((weights != 0) | (np.abs(slope) > penalties)):
                pull = slope[index] + hessian[index, index] * weights[index]
                shrunk = (
                    np.sign(pull)
                    * max(abs(pull) - penalties[index], 0.0)
                    / hessian[index, index]
                )
                slope -= hessian[index] * (shrunk - weights[index])
                weights[index] = shrunk
        if np.abs(weights - before).max() < _TOLERANCE:
            break
    return weights.tolist()
