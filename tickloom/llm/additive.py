"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

The log-odds are a sum of table lookups: one table per feature and one per selected feature pair.
Boosting cycles through the tables and adds a shallow tree to each, so every term of the fitted
model can be interpreted on its own and scoring requires no tree evaluation.
"""

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_RIDGE = 1.0


class Term(NamedTuple):
    """A lookup table of log-odds over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: Sequence[np.ndarray]) -> "Term":
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        columns = zip(self.edges, samples.T[list(self.features)], strict=True)
        return np.ravel_multi_index(
            [np.searchsorted(*pair) for pair in columns], self.table.shape
        )

    def totals(self, cells: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(cells, values, self.table.size).reshape(self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus a sum of terms."""

    intercept: float
    terms: list[Term]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _sigmoid(log_odds)


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    bins: int = 128,
    pair_bins: int = 32,
    pairs: int = 6,
    num_rounds: int = 60,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit all main effects, then the ``pairs`` interactions that best explain the residuals.

    With no samples the model predicts 0.5. With a single class it predicts close to that label.
    """
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if not len(samples):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(samples), intercept)
    features = range(samples.shape[1])

    def boost(terms: list[Term], fit_tree: Callable) -> list[Term]:
        cells_by_term = [term.cells(samples) for term in terms]
        for _ in range(num_rounds):
            for term, cells in zip(terms, cells_by_term, strict=True):
                _, step = fit_tree(
                    *(
                        term.totals(cells, deriv)
                        for deriv in _gradient_and_hessian(log_odds, labels)
                    )
                )
                term.table[...] += learning_rate * step
                log_odds[...] += learning_rate * step.ravel()[cells]
        return terms

    main_edges = _bin_edges(samples, bins)
    pair_edges = _bin_edges(samples, pair_bins)
    main_effects = boost(
        [Term.blank((feature,), main_edges) for feature in features],
        _fit_three_leaf_tree,
    )
    derivatives = _gradient_and_hessian(log_odds, labels)

    def score_interaction(term: Term) -> float:
        cells = term.cells(samples)
        return _fit_four_leaf_tree(
            *(term.totals(cells, deriv) for deriv in derivatives)
        )[0]

    candidates = [
        Term.blank(pair, pair_edges) for pair in itertools.combinations(features, 2)
    ]
    top_interactions = sorted(candidates, key=score_interaction, reverse=True)[:pairs]
    return AdditiveModel(
        intercept, main_effects + boost(top_interactions, _fit_four_leaf_tree)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _gradient_and_hessian(
    log_odds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-sample gradient and negative Hessian of the log-likelihood."""
    probabilities = _sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _bin_edges(samples: np.ndarray, bins: int) -> list[np.ndarray]:
    """Return bin edges per feature: half quantiles, half evenly spaced to separate outliers."""
    fractions = np.linspace(0, 1, bins // 2 + 1)[1:-1]
    return [
        np.union1d(
            np.quantile(column, fractions), column.min() + fractions * np.ptp(column)
        )
        for column in samples.T
    ]


def _find_best_splits(
    gradient: np.ndarray, hessian: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split's gain and per-bin Newton steps for each histogram row."""
    left = gradient.cumsum(axis=1), hessian.cumsum(axis=1) + _RIDGE
    right = left[0][:, -1:] - left[0], left[1][:, -1:] - left[1] + _RIDGE
    gains = left[0] ** 2 / left[1] + right[0] ** 2 / right[1]
    splits = gains.argmax(axis=1)[:, None]
    steps = (np.take_along_axis(side[0] / side[1], splits, 1) for side in (left, right))
    return gains.max(axis=1), np.where(np.arange(gradient.shape[1]) <= splits, *steps)


def _fit_three_leaf_tree(
    gradient: np.ndarray, hessian: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a tree by choosing the best root split, then the best split of either child."""
    _, (root_steps,) = _find_best_splits(gradient[None], hessian[None])
    child_masks = np.array([root_steps == root_steps[0], root_steps != root_steps[0]])
    unsplit_gains = (child_masks @ gradient) ** 2 / (child_masks @ hessian + _RIDGE)
    gains, steps = _find_best_splits(child_masks * gradient, child_masks * hessian)
    child = (gains - unsplit_gains).argmax()
    return gains[child] + unsplit_gains[1 - child], np.where(
        child_masks[child], steps[child], root_steps
    )


def _fit_four_leaf_tree(
    gradient: np.ndarray, hessian: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits on one feature at the root and on the other in each child."""

    def fit_rows_first(*histograms: np.ndarray) -> tuple[float, np.ndarray]:
        prefix_sums = [histogram.cumsum(axis=0) for histogram in histograms]
        left_gain, left_steps = _find_best_splits(*prefix_sums)
        right_gain, right_steps = _find_best_splits(
            *(sums[-1] - sums for sums in prefix_sums)
        )
        gains = left_gain + right_gain
        split = gains.argmax()
        return gains[split], np.where(
            np.arange(len(gains))[:, None] <= split,
            left_steps[split],
            right_steps[split],
        )

    gain, steps = fit_rows_first(gradient, hessian)
    transposed_gain, transposed_steps = fit_rows_first(gradient.T, hessian.T)
    return (
        (gain, steps)
        if gain >= transposed_gain
        else (transposed_gain, transposed_steps.T)
    )
