"""Gradient-boosted decision trees, fitted on a small sample and evaluated as SQL."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """An internal tree node. Each child is another split or a numeric leaf value."""

    feature: int
    limit: float
    up_to: Split | float
    above: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier with positive-class log odds of ``scale * sum(trees) + shift``."""

    trees: tuple[Split | float, ...]
    scale: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 40,
        max_depth: int = 4,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit by Newton boosting on the logistic loss (Friedman, Hastie and Tibshirani, 2000)."""
        trees, margins = [], np.zeros(len(labels))
        for _ in range(n_trees):
            probs = _sigmoid(margins)
            trees.append(
                _fit_tree(
                    features,
                    labels - probs,
                    probs * (1 - probs),
                    max_depth,
                    learning_rate,
                )
            )
            margins += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def calibrated(
        self, features: np.ndarray, labels: np.ndarray, n_iter: int = 25
    ) -> BoostedTrees:
        """Return a copy Platt-scaled on held-out data, weakly regularized towards the identity."""
        inputs = np.column_stack([self._margins(features), np.ones(len(features))])
        prior = weights = np.array([1.0, 0.0])
        for _ in range(n_iter):
            probs = _sigmoid(inputs @ weights)
            gradient = inputs.T @ (labels - probs) + prior - weights
            hessian = inputs.T * (probs * (1 - probs)) @ inputs + np.eye(2)
            weights = weights + np.clip(np.linalg.solve(hessian, gradient), -0.25, 0.25)
        return BoostedTrees(self.trees, *weights.tolist())

    def chances(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.scale * self._margins(features) + self.shift)

    def as_sql(self, feature_exprs: Sequence[str]) -> str:
        """Return SQL for the predicted probability (``chances``), given SQL for each feature."""

        def tree_to_sql(tree: Split | float) -> str:
            if not isinstance(tree, Split):
                return f"{tree!r}D"
            condition = f"{feature_exprs[tree.feature]} <= {tree.limit!r}D"
            return (
                f"if({condition}, {tree_to_sql(tree.up_to)}, {tree_to_sql(tree.above)})"
            )

        margin = " + ".join(map(tree_to_sql, self.trees))
        return f"1 / (1 + exp(-({self.scale!r}D * ({margin}) + {self.shift!r}D)))"

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)


def _fit_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    weights: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Split | float:
    """Fit one regression tree. L2 regularization (leaf weight + 1) shrinks the small leaves."""
    total_residual = residuals.sum()
    total_weight = weights.sum()
    best_gain = total_residual**2 / (total_weight + 1) + 0.1
    best_split = None
    for feature_idx, column in enumerate(features.T if max_depth else []):
        values, bin_indices = np.unique(column, return_inverse=True)
        left_residual = np.bincount(bin_indices, residuals).cumsum()[:-1]
        left_weight = np.bincount(bin_indices, weights).cumsum()[:-1]
        right_residual = total_residual - left_residual
        right_weight = total_weight - left_weight
        gains = left_residual**2 / (left_weight + 1) + right_residual**2 / (
            right_weight + 1
        )
        if gains.max(initial=0) > best_gain:
            idx = gains.argmax()
            best_gain = gains[idx]
            best_split = (feature_idx, float(values[idx : idx + 2].mean()))
    if best_split is None:
        return float(learning_rate * total_residual / (total_weight + 1))
    is_left = features[:, best_split[0]] <= best_split[1]
    children = (
        _fit_tree(
            features[mask], residuals[mask], weights[mask], max_depth - 1, learning_rate
        )
        for mask in (is_left, ~is_left)
    )
    return Split(*best_split, *children)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_left = features[:, tree.feature] <= tree.limit
    return np.where(
        is_left,
        _predict_tree(tree.up_to, features),
        _predict_tree(tree.above, features),
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
