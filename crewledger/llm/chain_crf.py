"""A binary linear-chain conditional random field (CRF), batched over many sequences.

A label sequence's score is the sum of the *emission* score of each positive item, a linear function
of its features, and the *coupling* weight for each adjacent pair with the same label. Sequences are
concatenated in flat arrays. Forward and backward messages are prefix products of 2 x 2 matrices,
computed by recursive doubling, so a sequence of a million items needs twenty vectorised steps.
"""

from typing import NamedTuple

import numpy as np

from crewledger.llm import ragged
from crewledger.llm.fitting import minimise

# Clip log-odds so that probabilities never round to 0 or 1 in double precision.
_MAX_LOG_ODDS = 30


class Posterior(NamedTuple):
    """Per-item marginal probabilities of a positive label and of matching the previous label."""

    good: np.ndarray
    agrees: np.ndarray
    log_partition: float


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))


def _forward_pass(
    p_emit: np.ndarray, p_stay: float, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's predicted and filtered probability of a positive label."""
    position = ragged.ranges(0, lengths)
    diag = np.where(position == 0, 0.5, p_stay)
    matrices = np.array([[diag, 1 - diag], [1 - diag, diag]]) * np.array(
        [1 - p_emit, p_emit]
    )
    stride = 1
    while len(indices := np.flatnonzero(position >= stride)):
        left = matrices.take(indices - stride, axis=2)
        right = matrices.take(indices, axis=2)
        product = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        matrices[:, :, indices] = product / product[0].sum(axis=0)
        stride *= 2
    filtered = matrices[0, 1] / matrices[0].sum(axis=0)
    previous = np.roll(filtered, 1)
    return (
        np.where(position == 0, 0.5, previous * p_stay + (1 - previous) * (1 - p_stay)),
        filtered,
    )


def compute_posterior(
    emissions: np.ndarray, coupling: float, lengths: np.ndarray
) -> Posterior:
    """Run the forward-backward algorithm over sequences of the given lengths."""
    p_emit = _sigmoid(emissions)
    p_stay = _sigmoid(coupling)
    alpha_pred, alpha = _forward_pass(p_emit, p_stay, lengths)
    beta_pred, beta = (
        probs[::-1] for probs in _forward_pass(p_emit[::-1], p_stay, lengths[::-1])
    )
    marginals = alpha * beta_pred / (alpha * beta_pred + (1 - alpha) * (1 - beta_pred))

    has_previous = ragged.ranges(0, lengths) > 0
    p_same = np.roll(alpha, 1) * beta + (1 - np.roll(alpha, 1)) * (1 - beta)
    p_agree = (
        has_previous * p_stay * p_same / (p_stay * p_same + (1 - p_stay) * (1 - p_same))
    )

    log_normalisers = np.logaddexp(0, emissions) + np.logaddexp(
        0, coupling * has_previous
    )
    scale_factors = alpha_pred * p_emit + (1 - alpha_pred) * (1 - p_emit)
    return Posterior(
        marginals, p_agree, float(np.sum(np.log(scale_factors) + log_normalisers))
    )


def fit(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and coupling to ``labels`` by L2-regularised maximum likelihood."""
    agreements = np.sum(
        (labels == np.roll(labels, 1)) & (ragged.ranges(0, lengths) > 0)
    )
    observed = np.append(labels.astype(float) @ features, agreements)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        posterior = compute_posterior(features @ params[:-1], params[-1], lengths)
        expected = np.append(posterior.good @ features, posterior.agrees.sum())
        loss = (
            posterior.log_partition
            - observed @ params
            + penalty / 2 * (params @ params)
        )
        return loss, expected - observed + penalty * params

    best_params = minimise(objective, np.zeros(len(observed)))
    return best_params[:-1], float(best_params[-1])
