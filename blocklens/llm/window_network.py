"""A small neural network that predicts a masked token from its left and right context.

Each position in the context window has its own embedding table. The embeddings are summed and
passed through tanh. The output layer is a two-level hierarchical softmax, first over token classes
and then over the tokens in a class (Goodman, 2001). It is exactly normalised and needs only
2 * sqrt(vocabulary size) logits per example.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import prod

import numpy as np


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions.

    `reach` is the number of context tokens on each side and `hidden` is the hidden layer size.
    `classes` is both the number of token classes and the number of tokens per class.
    """

    reach: int = 2
    hidden: int = 16
    classes: int = 64

    @property
    def tokens(self) -> int:
        """The vocabulary size, also used as the padding token ID for positions outside the text."""
        return self.classes**2

    @property
    def arrays(self) -> list[tuple[int, ...]]:
        """The shapes of the embedding, softmax weight and softmax bias arrays.

        There is one softmax head per class, followed by the head that predicts the class.
        """
        return [
            (2 * self.reach * (self.tokens + 1), self.hidden),
            (self.classes + 1, self.classes, self.hidden),
            (self.classes + 1, self.classes, 1),
        ]


class WindowNetwork:
    """A masked-token model backed by a flat parameter vector, which `learn` updates in place."""

    def __init__(self, shape: NetworkShape, parameters: np.ndarray):
        self.shape, self.parameters = shape, parameters
        self._embeddings, self._weights, self._biases = self._views(parameters)
        self._squared_gradients: np.ndarray | float = 1.0

    @classmethod
    def untrained(
        cls, shape: NetworkShape, token_counts: np.ndarray, seed: int
    ) -> WindowNetwork:
        """Initialise a network whose predictions approximate the smoothed unigram frequencies."""
        num_parameters = sum(map(prod, shape.arrays))
        network = cls(
            shape,
            np.random.default_rng(seed)
            .normal(0, 0.1, num_parameters)
            .astype(np.float32),
        )
        smoothed_counts = (token_counts + 0.01).reshape(shape.classes, shape.classes)
        class_totals = smoothed_counts.sum(axis=1)
        network._biases[:-1, :, 0] = np.log(smoothed_counts / class_totals[:, None])
        network._biases[-1, :, 0] = np.log(class_totals / class_totals.sum())
        return network

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target, given its column of `contexts`."""
        hidden = self._hidden(self._embedding_rows(contexts))
        log_probs = np.zeros(len(targets))
        for head, indices, labels in self._softmaxes(targets):
            logits = self._logits(head, hidden[indices])
            target_logits = logits[labels, np.arange(len(labels))]
            log_probs[indices] += target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs

    def learn(
        self, contexts: np.ndarray, targets: np.ndarray, learning_rate: float
    ) -> None:
        """Take one AdaGrad step on a batch of examples."""
        gradient = self.gradient(contexts, targets)
        self._squared_gradients = self._squared_gradients + gradient * gradient
        self.parameters -= learning_rate * gradient / np.sqrt(self._squared_gradients)

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the gradient of the negative log-likelihood, summed over the batch."""
        gradient = np.zeros_like(self.parameters)
        grad_embeddings, grad_weights, grad_biases = self._views(gradient)
        embedding_ids = self._embedding_rows(contexts)
        hidden = self._hidden(embedding_ids)
        grad_hidden = np.zeros_like(hidden)
        for head, indices, labels in self._softmaxes(targets):
            grad_logits = np.exp(self._logits(head, hidden[indices]))
            grad_logits /= grad_logits.sum(axis=0)
            grad_logits[labels, np.arange(len(labels))] -= 1
            grad_weights[head] = grad_logits @ hidden[indices]
            grad_biases[head] = grad_logits.sum(axis=1, keepdims=True)
            grad_hidden[indices] += grad_logits.T @ self._weights[head]
        grad_preactivation = grad_hidden * (1 - hidden * hidden)
        for unit, unit_grad in enumerate(grad_preactivation.T):
            tiled_grad = np.tile(unit_grad, len(embedding_ids))
            grad_embeddings[:, unit] = np.bincount(
                embedding_ids.ravel(), tiled_grad, len(grad_embeddings)
            )
        return gradient

    def _views(self, flat: np.ndarray) -> list[np.ndarray]:
        end_offsets = np.cumsum([prod(dims) for dims in self.shape.arrays])
        return [
            part.reshape(dims)
            for part, dims in zip(np.split(flat, end_offsets), self.shape.arrays)
        ]

    def _embedding_rows(self, contexts: np.ndarray) -> np.ndarray:
        return contexts + (self.shape.tokens + 1) * np.arange(len(contexts))[:, None]

    def _hidden(self, embedding_ids: np.ndarray) -> np.ndarray:
        return np.tanh(self._embeddings.take(embedding_ids, axis=0).sum(axis=0))

    def _logits(self, head: int, hidden: np.ndarray) -> np.ndarray:
        logits = self._weights[head] @ hidden.T
        logits += self._biases[head]
        logits -= logits.max(axis=0)
        return logits

    def _softmaxes(
        self, targets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray | slice, np.ndarray]]:
        """Yield `(head, example indices, labels)` for each softmax head used by the targets."""
        class_ids, within_class_ids = np.divmod(targets, self.shape.classes)
        yield self.shape.classes, slice(None), class_ids
        order = np.argsort(class_ids.astype(np.uint16), kind="stable")
        for head, indices in enumerate(
            np.split(order, np.cumsum(np.bincount(class_ids)))
        ):
            if len(indices):
                yield head, indices, within_class_ids[indices]
