"""Exact sum-product inference and training for a tree-structured conditional random field (CRF).

Each node has a state. A labelling's score is the sum of a unary potential for every node, linear
in the node's features, and a pairwise potential for every parent-child edge. Message passing runs
in log space and is vectorised over each level of a batch of trees.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


class Forest:
    """A batch of trees stored as arrays. Roots have depth zero, and their parent is ignored."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents, self.depths = parents, depths
        order = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(order, np.cumsum(np.bincount(depths))[:-1])
        self.children = order[len(self.roots) :]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and all its descendants."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def inherited(self, values: np.ndarray) -> np.ndarray:
        """Fill each zero value from the node's nearest ancestor with a non-zero value."""
        filled = values.copy()
        for level in self.levels:
            filled[level] = np.where(
                filled[level], filled[level], filled[self.parents[level]]
            )
        return filled


def sum_product(
    forest: Forest, unary: np.ndarray, pairwise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node marginals and the expected edge count for each pair of states.

    ``unary[state, node]`` and ``pairwise[parent_state, child_state]`` are log potentials.
    """
    subtree_beliefs = unary.copy()
    upward_messages = np.zeros_like(unary)
    for level in reversed(forest.levels):
        joint = pairwise[:, :, None] + subtree_beliefs[None, :, level]
        joint_max = joint.max(axis=1)
        upward_messages[:, level] = joint_max + np.log(
            np.exp(joint - joint_max[:, None]).sum(axis=1)
        )
        for state, messages in enumerate(upward_messages[:, level]):
            np.add.at(subtree_beliefs[state], forest.parents[level], messages)

    marginals = np.zeros_like(unary)
    edge_counts = np.zeros_like(pairwise)
    root_beliefs = np.exp(
        subtree_beliefs[:, forest.roots] - subtree_beliefs[:, forest.roots].max(axis=0)
    )
    marginals[:, forest.roots] = root_beliefs / root_beliefs.sum(axis=0)
    for level in forest.levels:
        # The downward message is the parent's belief excluding this child's upward message.
        conditional = np.exp(
            pairwise[:, :, None]
            + subtree_beliefs[None, :, level]
            - upward_messages[:, None, level]
        )
        joint = marginals[:, None, forest.parents[level]] * conditional
        marginals[:, level] = joint.sum(axis=0)
        edge_counts += joint.sum(axis=2)
    return marginals, edge_counts


@dataclass(frozen=True)
class TreeModel:
    """CRF weights with one row per state: a column per feature, then a column per child state."""

    weights: np.ndarray

    def infer(
        self, forest: Forest, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run ``sum_product`` on a forest; ``features[template, node]`` holds feature indices."""
        unary = np.stack(
            [weights[features].sum(axis=0, dtype=float) for weights in self.weights]
        )
        return sum_product(
            forest, unary, self.weights[:, -len(self.weights) :].astype(float)
        )

    def gradient(
        self, forest: Forest, features: np.ndarray, states: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the negative log-likelihood: expected minus observed counts."""
        node_grad, edge_grad = self.infer(forest, features)
        node_grad[states, np.arange(len(states))] -= 1
        children = forest.children
        np.subtract.at(
            edge_grad, (states[forest.parents[children]], states[children]), 1
        )
        feature_indices = features.ravel()
        num_features = self.weights.shape[1] - len(self.weights)
        feature_grad = [
            np.bincount(feature_indices, np.tile(row, len(features)), num_features)
            for row in node_grad
        ]
        return np.hstack([feature_grad, edge_grad])


def fit_tree_model(
    batches: Sequence[tuple[Forest, np.ndarray, np.ndarray]],
    num_states: int,
    num_features: int,
    num_steps: int = 300,
    learning_rate: float = 0.5,
    l2: float = 0.02,
) -> TreeModel:
    """Fit a CRF to (forest, features, states) batches by maximising the likelihood with AdaGrad."""
    model = TreeModel(np.zeros((num_states, num_features + num_states)))
    squared_grad_sum = np.ones_like(model.weights)
    for step in range(num_steps):
        gradient = model.gradient(*batches[step % len(batches)]) + l2 * model.weights
        # Clip so that large early gradients do not permanently shrink frequent features' step size.
        gradient = gradient.clip(-10, 10)
        squared_grad_sum += gradient**2
        model.weights[:] -= learning_rate * gradient / np.sqrt(squared_grad_sum)
    return model
