"""Conditional random field (CRF) on a cyclic graph, with inference by loopy belief propagation."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

FEATURE_BUCKETS = 1 << 17

# Rarer features would overfit a few examples and take weight from the cues that generalise.
_MIN_FEATURE_COUNT = 15
_MAX_ITERATIONS = 60
_CONVERGENCE_TOLERANCE = 0.02


class Graph(NamedTuple):
    """Node features and typed edges of a CRF graph.

    `features` holds hash bucket indices, with one row per template and one column per node.
    `edges` holds the (left, right) endpoint arrays for each edge type. Within a type, a node
    appears at most once on each side, so that type's message updates can be vectorized.
    """

    features: np.ndarray
    edges: list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class RandomField:
    """CRF log-potentials: `unary[label, bucket]` and `pairwise[edge_type, label, label]`."""

    unary: np.ndarray
    pairwise: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        n_labels: int,
        steps: int = 60,
        weight_decay: float = 0.5,
    ) -> Self:
        """Maximise the likelihood with Adam, approximating the marginals with loopy BP beliefs."""
        used_buckets, inverse, counts = np.unique(
            graph.features, return_inverse=True, return_counts=True
        )
        graph = Graph(inverse.reshape(graph.features.shape), graph.edges)
        shapes = (n_labels, len(used_buckets)), (len(graph.edges), n_labels, n_labels)
        weights, first_moments, second_moments = (
            [np.zeros(s, np.float32) for s in shapes] for _ in range(3)
        )
        for step in range(1, steps + 1):
            gradients = cls(*weights)._gradients(graph, labels)
            gradients[0][:, counts < _MIN_FEATURE_COUNT] = 0
            learning_rate = 0.3 * (1 - step / (steps + 1))
            for weight, gradient, m, v in zip(
                weights, gradients, first_moments, second_moments
            ):
                gradient -= weight_decay * weight
                m += 0.2 * (gradient - m)
                v += 0.1 * (gradient**2 - v)
                weight += (
                    learning_rate
                    * m
                    / (1 - 0.8**step)
                    / (np.sqrt(v / (1 - 0.9**step)) + 0.1)
                )
        unary = np.zeros((n_labels, FEATURE_BUCKETS), np.float32)
        unary[:, used_buckets] = weights[0]
        return cls(unary, weights[1])

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label (rows) at each node (columns)."""
        return _softmax(self._propagate(graph, _MAX_ITERATIONS)[0])

    def _propagate(
        self, graph: Graph, max_iterations: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the log-beliefs and the forward and backward log-messages for each edge type.

        After the first iteration, only nodes whose belief has changed send new messages.
        """
        beliefs = sum(self.unary.take(buckets, axis=1) for buckets in graph.features)
        messages = [
            np.zeros((2, len(beliefs), len(left)), np.float32)
            for left, _ in graph.edges
        ]
        changed = np.ones(beliefs.shape[1], bool)
        for _ in range(max_iterations):
            senders, changed = changed, np.zeros_like(changed)
            for endpoints, potential, edge_messages in zip(
                graph.edges, np.exp(self.pairwise), messages
            ):
                for direction, transition in enumerate((potential.T, potential)):
                    active = np.flatnonzero((senders | changed)[endpoints[direction]])
                    source = endpoints[direction][active]
                    target = endpoints[1 - direction][active]
                    cavity = beliefs.take(source, axis=1) - edge_messages[
                        1 - direction
                    ].take(active, axis=1)
                    message = np.log(transition @ _softmax(cavity))
                    delta = message - edge_messages[direction].take(active, axis=1)
                    edge_messages[direction][:, active] = message
                    beliefs[:, target] += delta
                    changed[
                        target[np.abs(delta).max(axis=0) > _CONVERGENCE_TOLERANCE]
                    ] = True
            if not changed.any():
                break
        return beliefs, messages

    def _gradients(
        self, graph: Graph, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `unary` and `pairwise` gradients as observed minus expected counts."""
        beliefs, messages = self._propagate(graph, 6)
        errors = -_softmax(beliefs)
        errors[labels, np.arange(len(labels))] += 1
        buckets = graph.features.ravel()
        n_buckets = self.unary.shape[1]
        unary = [
            np.bincount(buckets, np.tile(row, len(graph.features)), n_buckets)
            for row in errors
        ]
        pairwise = []
        for (left, right), potential, edge_messages in zip(
            graph.edges, np.exp(self.pairwise), messages
        ):
            left_cavity = _softmax(beliefs[:, left] - edge_messages[1])
            right_cavity = _softmax(beliefs[:, right] - edge_messages[0])
            normalizers = (left_cavity * (potential @ right_cavity)).sum(axis=0)
            gradient = -potential * ((left_cavity / normalizers) @ right_cavity.T)
            np.add.at(gradient, (labels[left], labels[right]), 1)
            pairwise.append(gradient)
        return np.array(unary, np.float32), np.array(pairwise, np.float32)


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(np.maximum(scores - scores.max(axis=0), -60))
    return weights / weights.sum(axis=0)
