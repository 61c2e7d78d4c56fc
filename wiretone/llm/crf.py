"""A binary linear-chain conditional random field (CRF), with training on a bounded sample and Viterbi decoding."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF. `features @ weights` is the emission score for label 1, and `transitions[a, b]` scores a -> b."""

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, features: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
        """Return the most likely labels for concatenated sequences starting where `start_mask` is set. Ties go to 1."""
        (t00, t01), (t10, t11) = self.transitions.tolist()
        # With two labels, only the score margin of the best path ending in 1 over the best path ending in 0 is needed.
        margins, margin = [], 0.0
        for emission, is_start in zip(
            (features @ self.weights).tolist(), start_mask.tolist()
        ):
            margin = (
                emission
                if is_start
                else emission + max(t01, margin + t11) - max(t00, margin + t10)
            )
            margins.append(margin)
        labels, label = [], True
        for margin, is_end in zip(
            reversed(margins), np.roll(start_mask, -1)[::-1].tolist()
        ):
            transition_margin = t11 - t01 if label else t10 - t00
            label = margin + (0 if is_end else transition_margin) >= 0
            labels.append(label)
        return np.array(labels[::-1], bool)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1e-4, steps: int = 200
) -> LinearChainCRF:
    """Maximise the L2-penalised likelihood of `labels[sequence, item]` given `features[sequence, item]`, with Adam."""
    params = np.zeros(features.shape[2] + 4)
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    observed_counts = np.bincount(
        (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
    )
    for step in range(1, steps + 1):
        probs, expected_counts = _forward_backward(
            features @ params[:-4], params[-4:].reshape(2, 2)
        )
        data_grad = np.concatenate(
            [
                np.tensordot(labels - probs, features, 2),
                observed_counts - expected_counts.ravel(),
            ]
        )
        grad = data_grad / labels.size - l2_penalty * params
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        params += (
            0.2
            * (moment1 / (1 - 0.9**step))
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9)
        )
    return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal probability of label 1 and the expected count of each transition."""
    pairwise = np.exp(transitions)
    unary = np.exp(np.stack([-scores.T, scores.T], axis=2).clip(max=0))
    alpha, beta = unary.copy(), np.ones_like(unary)
    for t in range(1, len(unary)):
        alpha[t] = _normalise(alpha[t - 1] @ pairwise * unary[t])
        beta[-t - 1] = _normalise(beta[-t] * unary[-t] @ pairwise.T)
    weighted_beta = (unary * beta)[1:]
    scaled_alpha = alpha[:-1] / (alpha[:-1] @ pairwise * weighted_beta).sum(
        axis=2, keepdims=True
    )
    return _normalise(alpha * beta)[:, :, 1].T, pairwise * np.tensordot(
        scaled_alpha, weighted_beta, ([0, 1], [0, 1])
    )


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / (weights[..., :1] + weights[..., 1:])
