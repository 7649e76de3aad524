"""A conditional random field over trees, with exact inference by sum-product message passing.

Trees are batched into one forest of flat arrays, so that message passing is vectorised per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Each node's parent index (-1 for roots), feature indices and parent edge type.

    ``levels`` groups the nodes by depth, starting with the children of the roots.
    """

    parents: np.ndarray
    levels: list[np.ndarray]
    features: np.ndarray
    edge_kinds: np.ndarray


@dataclass(frozen=True)
class TreeModel:
    """Log potentials indexed by (feature, state) and by (edge type, parent state, child state)."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return the marginal probability of each state for each node."""
        return self._infer(forest)[0]

    def _infer(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Compute the node marginals and the pairwise parent-child marginals."""
        potentials = np.exp(self.edge_weights)
        subtree_scores = self.node_weights[forest.features.T].sum(axis=0)
        pairwise = np.zeros((len(subtree_scores), *potentials.shape[1:]))

        # Upward pass: marginalise out each node's state and send the message to its parent.
        for nodes in reversed(forest.levels):
            joint = (
                potentials[forest.edge_kinds[nodes]]
                * _softmax(subtree_scores[nodes])[:, None, :]
            )
            messages = joint.sum(axis=2)
            pairwise[nodes] = joint / messages[:, :, None]
            np.add.at(subtree_scores, forest.parents[nodes], np.log(messages))

        # Downward pass: each node receives its parent's belief divided by its own upward message.
        beliefs = _softmax(subtree_scores)
        for nodes in forest.levels:
            pairwise[nodes] *= beliefs[forest.parents[nodes]][:, :, None]
            beliefs[nodes] = pairwise[nodes].sum(axis=1)
        return beliefs, pairwise

    def fitted(
        self,
        forest: Forest,
        states: np.ndarray,
        steps: int = 80,
        l2_penalty: float = 0.3,
    ) -> TreeModel:
        """Return a copy fitted to the given node states by Adam on the L2-penalised likelihood."""
        model = TreeModel(self.node_weights.copy(), self.edge_weights.copy())
        weights = (model.node_weights, model.edge_weights)
        first_moments, second_moments = (
            [np.zeros_like(w) for w in weights] for _ in range(2)
        )
        for step in range(1, steps + 1):
            grads = model.slopes(forest, states)
            for weight, grad, m, v in zip(
                weights, grads, first_moments, second_moments
            ):
                grad += l2_penalty * weight
                m += 0.2 * (grad - m)
                v += 0.1 * (grad**2 - v)
                scale = np.sqrt(v / (1 - 0.9**step)) + 1e-8
                weight -= 0.3 * (1 - step / (steps + 1)) * m / (1 - 0.8**step) / scale
        return model

    def slopes(
        self, forest: Forest, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the gradient of the negative log-likelihood: expected minus observed counts."""
        beliefs, pairwise = self._infer(forest)
        children = np.flatnonzero(forest.parents >= 0)
        beliefs[np.arange(len(states)), states] -= 1
        pairwise[children, states[forest.parents[children]], states[children]] -= 1

        feature_ids = forest.features.ravel()
        node_grads = [
            np.bincount(
                feature_ids,
                residuals.repeat(forest.features.shape[1]),
                len(self.node_weights),
            )
            for residuals in beliefs.T
        ]
        edge_grads = [
            pairwise[forest.edge_kinds == k].sum(axis=0)
            for k in range(len(self.edge_weights))
        ]
        return np.transpose(node_grads), np.array(edge_grads)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
