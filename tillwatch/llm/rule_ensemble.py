"""A sparse, interpretable rule ensemble (RuleFit; Friedman and Popescu, 2008), fitted in NumPy and scored in Spark.

Shallow boosted trees are used only to generate candidate rules: the path to each node is a conjunction of
conditions. A logistic regression with a lasso penalty then fits the rule weights and shrinks most of them to zero.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, tanh, when

from tillwatch.llm.labels import logistic

Sample = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class RuleSettings:
    """Ensemble hyperparameters. Rules cover at least ``min_rows`` rows; a higher L1 ``penalty`` selects fewer rules."""

    trees: int = 40
    depth: int = 3
    min_rows: int = 3
    feature_share: float = 0.6
    learning_rate: float = 0.3
    penalty: float = 5e-4
    seed: int = 42


class Condition(NamedTuple):
    """A threshold predicate: ``feature > cut`` if ``above``, otherwise ``feature <= cut``."""

    feature: str
    above: bool
    cut: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.cut if self.above else values <= self.cut

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.cut:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds of label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls, sample: Sample, labels: np.ndarray, settings: RuleSettings = RuleSettings()
    ) -> RuleEnsemble:
        """Fit to finite numeric features. If either class is missing, return only a smoothed log-odds intercept."""
        log_odds = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not 0 < labels.sum() < len(labels):
            return cls(log_odds, {})
        # Deduplicate rules with identical or complementary coverage, keeping the shortest.
        rules_by_coverage: dict[bytes, Rule] = {}
        for rule in sorted(
            _generate_candidate_rules(sample, labels, log_odds, settings), key=len
        ):
            covered = _covers(rule, sample)
            rules_by_coverage.setdefault(
                np.packbits(covered ^ covered[0]).tobytes(), rule
            )
        rules = list(rules_by_coverage.values())
        if not rules:
            return cls(log_odds, {})
        design = np.column_stack([_covers(rule, sample) for rule in rules])
        intercept, weights = fit_lasso_logistic(design, labels, settings.penalty)
        return cls(
            intercept,
            {rules[idx]: float(weights[idx]) for idx in np.flatnonzero(weights)},
        )

    def score(self) -> Column:
        """Return the probability of label 1 as a single expression over columns named after the features."""
        terms = [
            when(
                reduce(operator.and_, (cond.holds(col(cond.feature)) for cond in rule)),
                weight,
            ).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 0.5 + 0.5 * tanh(0.5 * _balanced_sum([lit(self.intercept), *terms]))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float, max_iter: int = 500
) -> tuple[float, np.ndarray]:
    """Fit an intercept and weights to a boolean design matrix, minimising mean log loss + ``penalty`` * L1 norm.

    Uses coordinate descent with damped Newton steps. Each step also adjusts the intercept to preserve the mean
    prediction; otherwise rules that cover most rows would converge very slowly.
    """
    _, unique_idx, inverse = np.unique(
        np.packbits(design, axis=1), axis=0, return_index=True, return_inverse=True
    )
    columns = np.ascontiguousarray(design[unique_idx].T)
    row_freqs = np.bincount(inverse) / len(labels)
    positive_freqs = np.bincount(inverse, labels) / len(labels)
    intercept, weights, logits = 0.0, np.zeros(len(columns)), np.zeros(len(row_freqs))

    def compute_derivatives() -> tuple[np.ndarray, np.ndarray]:
        probs = logistic(logits)
        return (
            row_freqs * probs - positive_freqs,
            row_freqs * probs * (1 - probs) + 1e-12,
        )

    for _ in range(max_iter):
        grad, hess = compute_derivatives()
        intercept_step = float(np.clip(-grad.sum() / hess.sum(), -1, 1))
        intercept, logits = intercept + intercept_step, logits + intercept_step
        grad, hess = compute_derivatives()
        coef_grad = np.array([grad @ column for column in columns])
        kkt_errors = np.where(
            weights == 0,
            np.abs(coef_grad) - penalty,
            np.abs(coef_grad + penalty * np.sign(weights)),
        )
        if max(kkt_errors.max(), abs(grad.sum())) < 0.01 * penalty:
            break
        for idx in np.argsort(-kkt_errors, kind="stable")[
            : np.count_nonzero(kkt_errors > 0)
        ]:
            weighted_mean = hess @ columns[idx] / hess.sum()
            centred = columns[idx] - weighted_mean
            coef_hess = hess.sum() * weighted_mean * (1 - weighted_mean) + 1e-12
            raw_coef = weights[idx] - grad @ centred / coef_hess
            if step := float(
                np.clip(
                    np.sign(raw_coef) * max(abs(raw_coef) - penalty / coef_hess, 0)
                    - weights[idx],
                    -1,
                    1,
                )
            ):
                weights[idx] += step
                intercept, logits = (
                    intercept - step * weighted_mean,
                    logits + step * centred,
                )
                grad, hess = compute_derivatives()
    return float(intercept), weights


def _covers(rule: Rule, sample: Sample) -> np.ndarray:
    return reduce(operator.and_, (cond.holds(sample[cond.feature]) for cond in rule))


def _generate_candidate_rules(
    sample: Sample, labels: np.ndarray, log_odds: float, settings: RuleSettings
) -> Iterator[Rule]:
    """Fit gradient-boosted trees, each on a random feature subset, and yield the path to every non-root node."""
    rng = np.random.default_rng(settings.seed)
    orders = {
        feature: values.argsort(kind="stable") for feature, values in sample.items()
    }
    logits = np.full(len(labels), log_odds)
    for _ in range(settings.trees):
        probs = logistic(logits)
        residuals, hess = labels - probs, probs * (1 - probs)
        features = rng.choice(
            list(sample),
            max(round(settings.feature_share * len(sample)), 1),
            replace=False,
        )
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, mask = nodes.pop()
            splits = [
                (
                    *_find_best_split(
                        sample[name],
                        orders[name][mask[orders[name]]],
                        residuals,
                        hess,
                        settings.min_rows,
                    ),
                    name,
                )
                for name in (features.tolist() if len(path) < settings.depth else [])
            ]
            gain, _, threshold, feature = max(splits, default=(0, 0, 0, ""))
            if gain <= 0:
                logits[mask] += (
                    settings.learning_rate
                    * residuals[mask].sum()
                    / (hess[mask].sum() + 1)
                )
                continue
            for condition in (
                Condition(feature, True, threshold),
                Condition(feature, False, threshold),
            ):
                nodes.append(
                    ((*path, condition), mask & condition.holds(sample[feature]))
                )
                yield tuple({cond[:2]: cond for cond in (*path, condition)}.values())


def _find_best_split(
    values: np.ndarray,
    rows: np.ndarray,
    residuals: np.ndarray,
    hess: np.ndarray,
    min_rows: int,
) -> tuple[float, float, float]:
    """Return the best split's gain, range-normalised gap and midpoint threshold. ``rows`` must be sorted by value."""
    sorted_values = values[rows]
    left_sizes = np.flatnonzero(sorted_values[1:] > sorted_values[:-1]) + 1
    left_sizes = left_sizes[
        (left_sizes >= min_rows) & (left_sizes <= len(rows) - min_rows)
    ]
    if not len(left_sizes):
        return 0.0, 0.0, 0.0
    cum_resid = residuals[rows].cumsum()
    cum_hess = hess[rows].cumsum()
    left_resid = cum_resid[left_sizes - 1]
    left_hess = cum_hess[left_sizes - 1]
    gains = left_resid**2 / (left_hess + 1) + (cum_resid[-1] - left_resid) ** 2 / (
        cum_hess[-1] - left_hess + 1
    )
    lower, upper = sorted_values[left_sizes[gains.argmax()] - 1 :][:2]
    gain = round(gains.max() - cum_resid[-1] ** 2 / (cum_hess[-1] + 1), 9)
    return (
        gain,
        (upper - lower) / (sorted_values[-1] - sorted_values[0]),
        float((lower + upper) / 2),
    )


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms as a balanced binary tree to keep the expression tree shallow."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
