"""A linear-chain conditional random field (Lafferty et al. 2001), vectorized across sequences."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainCrf:
    """CRF weights. Label j scores ``features @ emission[:, j]``, plus ``transition[i, j]`` after i."""

    emission: np.ndarray
    transition: np.ndarray

    @classmethod
    def blank(cls, n_features: int, n_labels: int) -> "ChainCrf":
        """Return a zero-initialized model, which decodes everything as label 0."""
        return cls(np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels)))

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Viterbi-decode the most likely labels for the sequences delimited by ``offsets``.

        Ties go to the lower label.
        """
        scores = features @ self.emission
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        starts = offsets[longest_first]
        n_active = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        for step in range(1, len(n_active)):
            idx = starts[: n_active[step]] + step
            scores[idx] += (scores[idx - 1, :, None] + self.transition).max(axis=1)
        labels = scores.argmax(axis=1)
        for step in range(len(n_active) - 1, 0, -1):
            idx = starts[: n_active[step]] + step
            labels[idx - 1] = (scores[idx - 1] + self.transition.T[labels[idx]]).argmax(
                axis=1
            )
        return labels

    def gradient(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute the log-likelihood gradient for equal-length sequences using forward-backward.

        ``features`` is indexed by step, sequence and feature. The result stacks the ``emission``
        gradient on top of the ``transition`` gradient.
        """
        scores = features @ self.emission
        emissions = np.exp(scores - scores.max(axis=2, keepdims=True))
        transitions = np.exp(self.transition)
        forward = emissions.copy()
        backward = emissions.copy()
        for step in range(1, len(features)):
            forward[step] *= _normalize(forward[step - 1]) @ transitions
            backward[-1 - step] *= _normalize(backward[-step]) @ transitions.T
        beta = backward[1:] @ transitions.T
        alpha = forward[:-1] / (forward[:-1] * beta).sum(axis=2, keepdims=True)
        expected = np.concatenate([alpha * beta, _normalize(forward[-1:])])
        observed = np.eye(len(transitions))[labels]
        transition_grad = _sum_outer_products(observed[:-1], observed[1:])
        transition_grad -= transitions * _sum_outer_products(alpha, backward[1:])
        return np.concatenate(
            [_sum_outer_products(features, observed - expected), transition_grad]
        )


def fit_chain_crf(
    features: np.ndarray,
    labels: np.ndarray,
    n_labels: int,
    n_steps: int = 200,
    learning_rate: float = 0.2,
    l2_penalty: float = 1e-5,
) -> ChainCrf:
    """Fit a CRF by maximizing the L2-regularized mean log-likelihood with full-batch Adam."""
    n_features = features.shape[2]
    weights, grad_avg, grad_sq_avg = np.zeros((3, n_features + n_labels, n_labels))
    for step in range(1, n_steps + 1):
        model = ChainCrf(weights[:n_features], weights[n_features:])
        grad = model.gradient(features, labels) / labels.size - l2_penalty * weights
        grad_avg = 0.9 * grad_avg + 0.1 * grad
        grad_sq_avg = 0.99 * grad_sq_avg + 0.01 * grad**2
        scale = np.sqrt(grad_sq_avg / (1 - 0.99**step)) + 1e-8
        weights = weights + learning_rate * grad_avg / (1 - 0.9**step) / scale
    return ChainCrf(weights[:n_features], weights[n_features:])


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.tensordot(left, right, axes=([0, 1], [0, 1]))
