"""A tree-structured conditional random field, with exact inference batched over a forest."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from costloom.llm.optimize import minimize


class Forest:
    """Trees defined by each node's parent and depth. Operations are vectorized per level."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray) -> None:
        self.parents = parents
        order = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(
            order, np.flatnonzero(np.diff(depths[order])) + 1
        )

    def below(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` over each node's subtree, including the node itself."""
        result = values.astype(np.float64)
        for nodes in reversed(self.levels):
            combine.at(result, self.parents[nodes], result[nodes])
        return result

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is set in ``mask``."""
        result = mask.copy()
        for nodes in self.levels:
            result[nodes] |= result[self.parents[nodes]]
        return result


class Posterior(NamedTuple):
    """Node marginals, expected counts of parent-child state pairs, and the log normalizer."""

    marginals: np.ndarray
    pair_counts: np.ndarray
    log_normalizer: float


@dataclass(frozen=True)
class TreeModel:
    """A tree CRF with unary (feature-state) and pairwise (parent-child) log potentials."""

    feature_weights: np.ndarray
    pair_weights: np.ndarray

    def infer(self, forest: Forest, features: np.ndarray) -> Posterior:
        """Run upward-downward sum-product. Column i of ``features`` holds node i's feature ids."""
        inside = sum(
            self.feature_weights.take(feature_ids, axis=0) for feature_ids in features
        )
        pair_potentials = np.exp(self.pair_weights)
        conditionals = []
        for nodes in reversed(forest.levels):
            max_score = inside[nodes].max(axis=1, keepdims=True)
            joint = pair_potentials * np.exp(inside[nodes] - max_score)[:, None, :]
            message = joint.sum(axis=2)
            conditionals.append(joint / message[:, :, None])
            for state, log_message in enumerate((np.log(message) + max_score).T):
                np.add.at(inside[:, state], forest.parents[nodes], log_message)

        log_normalizers = np.logaddexp.reduce(
            inside[forest.roots], axis=1, keepdims=True
        )
        marginals = np.empty_like(inside)
        pair_counts = np.zeros_like(pair_potentials)
        marginals[forest.roots] = np.exp(inside[forest.roots] - log_normalizers)
        for nodes, conditional in zip(forest.levels, reversed(conditionals)):
            pair_marginals = marginals[forest.parents[nodes]][:, :, None] * conditional
            marginals[nodes] = pair_marginals.sum(axis=1)
            pair_counts += pair_marginals.sum(axis=0)
        return Posterior(marginals, pair_counts, log_normalizers.sum())

    @classmethod
    def fit(
        cls,
        forest: Forest,
        features: np.ndarray,
        states: np.ndarray,
        shape: tuple[int, int],
        penalty: float = 0.5,
        steps: int = 160,
    ) -> Self:
        """Maximize the L2-regularized likelihood of ``states``; ``shape`` is (features, states)."""
        n_features, n_states = shape

        def build_model(weights: np.ndarray) -> Self:
            return cls(*np.split(weights.reshape(-1, n_states), [n_features]))

        def count_features(
            marginals: np.ndarray, pair_counts: np.ndarray
        ) -> np.ndarray:
            by_state = [
                sum(
                    np.bincount(feature_ids, state_probs, n_features)
                    for feature_ids in features
                )
                for state_probs in np.ascontiguousarray(marginals.T)
            ]
            return np.vstack([np.transpose(by_state), pair_counts]).ravel()

        one_hot = np.eye(n_states)[states]
        children = np.setdiff1d(np.arange(len(states)), forest.roots)
        observed = count_features(
            one_hot, one_hot[forest.parents[children]].T @ one_hot[children]
        )
        # Precondition by feature frequency so that rare features converge as fast as common ones.
        scale = (
            np.repeat(observed.reshape(-1, n_states).sum(axis=1) + 10, n_states)
            ** -0.25
        )

        def objective(scaled_weights: np.ndarray) -> tuple[float, np.ndarray]:
            weights = scaled_weights * scale
            posterior = build_model(weights).infer(forest, features)
            loss = (
                posterior.log_normalizer
                - observed @ weights
                + penalty * weights @ weights / 2
            )
            expected = count_features(posterior.marginals, posterior.pair_counts)
            return loss, (expected - observed + penalty * weights) * scale

        return build_model(minimize(objective, np.zeros(len(observed)), steps) * scale)
