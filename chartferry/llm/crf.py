"""A linear-chain conditional random field with binary labels 0 and 1 (Lafferty et al., 2001).

Sequences are processed in batches: ``offsets`` gives their boundaries in the flattened arrays.
"""

from dataclasses import dataclass

import numpy as np

from chartferry.llm.arrays import concat_ranges

MAX_LOG_ODDS = 40.0
MAX_STEPS = 40
TOLERANCE = 1e-4
MIN_STEP_SIZE = 1e-3


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: feature weights for label 1 and a self-transition score (``stickiness``)."""

    weights: np.ndarray
    stickiness: float

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each element's marginal probability of label 1 given its whole sequence."""
        return forward_backward(features @ self.weights, self.stickiness, offsets)[0]


def forward_backward(
    scores: np.ndarray, self_transition_score: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return label 1 marginals, self-transition probabilities and the log partition function."""
    odds = np.exp(np.clip(scores, -MAX_LOG_ODDS, MAX_LOG_ODDS))
    emissions = np.stack([np.ones_like(odds), odds])
    transitions = np.exp(self_transition_score * np.eye(2))
    lengths = np.diff(offsets)
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    reverse_positions = np.repeat(lengths, lengths) - positions - 1
    forward = _forward_messages(emissions, transitions, positions)
    backward = _forward_messages(
        emissions[:, ::-1], transitions, reverse_positions[::-1]
    )[:, ::-1]
    beliefs = forward * backward / emissions

    non_initial = np.flatnonzero(positions)
    incoming = np.ones_like(emissions)
    incoming[:, non_initial] = transitions @ forward[:, non_initial - 1]
    same_label_probs = transitions[0, 0] * (
        forward[:, non_initial - 1] * backward[:, non_initial]
    ).sum(0)
    same_label_probs /= (incoming * backward).sum(0)[non_initial]
    return (
        beliefs[1] / beliefs.sum(0),
        same_label_probs,
        np.log((incoming * emissions).sum(0)).sum(),
    )


def _forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute normalised forward messages with a prefix scan, in log(n) steps for length n."""
    products = np.where(positions > 0, transitions[:, :, None], 1.0) * emissions
    stride = 1
    while len(indices := np.flatnonzero(positions >= stride)):
        left = products.take(indices - stride, axis=2)
        right = products.take(indices, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, indices] = combined / combined.sum((0, 1))
        stride *= 2
    return products[0] / products[0].sum(0)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, penalty: float
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional log-likelihood of ``labels`` with an L2 ``penalty``.

    Uses Newton's method with a Hessian approximation that treats elements as independent. A
    backtracking line search halves each step until it improves the exact objective.
    """
    n_same_label = np.delete(labels[1:] == labels[:-1], offsets[1:-1] - 1).sum()

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.clip(features @ params[:-1], -MAX_LOG_ODDS, MAX_LOG_ODDS)
        marginals, same_label_probs, log_partition = forward_backward(
            scores, params[-1], offsets
        )
        loss = (
            log_partition
            - scores @ labels
            - params[-1] * n_same_label
            + penalty * params @ params / 2
        )
        gradient = (
            np.append(
                (marginals - labels) @ features, same_label_probs.sum() - n_same_label
            )
            + penalty * params
        )
        hessian = penalty * np.eye(len(params))
        hessian[:-1, :-1] += (features.T * (marginals * (1 - marginals))) @ features
        hessian[-1, -1] += same_label_probs @ (1 - same_label_probs)
        return loss, np.linalg.solve(hessian, gradient)

    params = np.zeros(features.shape[1] + 1)
    loss, direction = evaluate(params)
    for _ in range(MAX_STEPS):
        step_size = 1.0
        while (trial := evaluate(params - step_size * direction))[
            0
        ] > loss and step_size > MIN_STEP_SIZE:
            step_size /= 2
        params, improvement = params - step_size * direction, loss - trial[0]
        loss, direction = trial
        if improvement <= TOLERANCE * loss:
            break
    return LinearChainCRF(params[:-1], float(params[-1]))
