"""Gradient-boosted trees over small integer features, compiled to Spark SQL.

Trees use histogram-based splits with second-order gains for the logistic loss (Friedman 2001; Chen
and Guestrin 2016). They are fitted on a bounded sample and then evaluated as a single expression.
"""

from dataclasses import dataclass

import numpy as np

_RIDGE, _MIN_GAIN = 1.0, 0.05


@dataclass(frozen=True)
class Split:
    """A tree node that sends rows whose ``feature`` is at most ``bound`` to ``low``. Leaves are floats."""

    feature: int
    bound: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to log odds."""

    trees: tuple[Split | float, ...]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row."""
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def sql(self, features: str) -> str:
        """Return SQL that computes the log odds from a feature array."""
        return " + ".join(
            ["0D", *(_tree_to_sql(tree, features) for tree in self.trees)]
        )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 30,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees sequentially, each on the residuals of the current ensemble."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(
                features, labels - probs, probs * (1 - probs), max_depth, learning_rate
            )
        )
        margins += _predict_tree(trees[-1], features)
    return BoostedTrees(tuple(trees))


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling on held-out margins and return the slope and intercept (Platt 1999).

    Labels are smoothed so that a perfectly separable sample still gives a finite slope.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - n_positive
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(inputs @ coefs)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        coefs += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(coefs[0]), float(coefs[1])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Split | float:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = residual_sum**2 / (hessian_sum + _RIDGE) + _MIN_GAIN
    best_split = None
    for feature, values in enumerate(
        features.T if max_depth and len(residuals) else ()
    ):
        low_residual = np.bincount(values, residuals).cumsum()
        low_hessian = np.bincount(values, hessians).cumsum()
        gains = low_residual**2 / (low_hessian + _RIDGE)
        gains += (residual_sum - low_residual) ** 2 / (
            hessian_sum - low_hessian + _RIDGE
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(learning_rate * residual_sum / (hessian_sum + _RIDGE))
    is_low = features[:, best_split[0]] <= best_split[1]
    branches = (
        _grow_tree(
            features[mask],
            residuals[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )
        for mask in (is_low, ~is_low)
    )
    return Split(*best_split, *branches)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_low = features[:, tree.feature] <= tree.bound
    return np.where(
        is_low, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_to_sql(tree: Split | float, features: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    low = _tree_to_sql(tree.low, features)
    high = _tree_to_sql(tree.high, features)
    return f"if({features}[{tree.feature}] <= {tree.bound}, {low}, {high})"
