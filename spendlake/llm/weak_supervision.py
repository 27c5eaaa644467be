"""Weak supervision: estimate labeler accuracies and train a classifier on the consensus labels."""

import re
from collections.abc import Sequence
from zlib import crc32

import numpy as np

from spendlake.llm.span_labelers import KINDS, LABELERS, Candidate

# Prior probability that a candidate span is PII.
PRIOR = 0.3
# Prior accuracy of each labeler, and the weight of that prior as a pseudo-count of votes.
ASSUMED_ACCURACY, _ASSUMED_VOTES = 0.85, 20

_EM_ITERATIONS = 100
_HASHED_FEATURES = 2**15
_VOTE_FEATURES = len(KINDS) * len(LABELERS) * 3
_DESCENT_STEPS, _PULL_TO_CONSENSUS = 200, 2.0
_SHAPES = ((r"[0-9]+", "9"), (r"[A-Z]+", "A"), (r"[^\W0-9A_]+", "a"))
_SHAPE_CHARS = 12


def estimate_accuracies(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy per span kind by expectation-maximization.

    Takes the distinct vote patterns with their kinds and counts, and assumes labelers are
    conditionally independent given the true label (Dawid and Skene, 1979). A vote cast when all
    other labelers abstain cannot be cross-checked, so it is scored at the prior accuracy. Otherwise
    a few conflicts would skew the estimate for a labeler that mostly votes alone.
    """
    vote_counts = (votes != 0) * counts[:, None]
    is_sole_vote = np.count_nonzero(votes, axis=1, keepdims=True) == 1
    total = np.full((len(KINDS), len(LABELERS)), float(_ASSUMED_VOTES))
    np.add.at(total, kinds, vote_counts)
    accuracies = np.full(total.shape, ASSUMED_ACCURACY)
    for _ in range(_EM_ITERATIONS):
        p_pii = compute_soft_labels(accuracies, kinds, votes)[:, None]
        correct = np.full(total.shape, ASSUMED_ACCURACY * _ASSUMED_VOTES)
        p_correct = np.where(votes > 0, p_pii, 1 - p_pii)
        np.add.at(
            correct,
            kinds,
            vote_counts * np.where(is_sole_vote, ASSUMED_ACCURACY, p_correct),
        )
        accuracies = np.clip(correct / total, 0.5, 0.99)
    return accuracies


def compute_soft_labels(
    accuracies: np.ndarray, kinds: np.ndarray, votes: np.ndarray
) -> np.ndarray:
    """Return the posterior probability that each span is PII, given its votes."""
    return _sigmoid(_logit(PRIOR) + (votes * _logit(accuracies)[kinds]).sum(axis=1))


def features(candidate: Candidate) -> list[int]:
    """Return feature indices for a span's votes and its hashed shape, length and context words."""
    kind = KINDS.index(candidate.span.kind)
    shape = candidate.value
    for pattern, symbol in _SHAPES:
        shape = re.sub(pattern, symbol, shape)
    raw_features = (
        f"shape {shape[:_SHAPE_CHARS]}",
        f"length {len(candidate.value).bit_length()}",
        f"before {candidate.before[-1:]}",
        f"after {candidate.after}",
    )
    vote_ids = [
        (kind * len(LABELERS) + i) * 3 + vote + 1
        for i, vote in enumerate(candidate.votes)
    ]
    buckets = [
        crc32(f"{kind} {feature}".encode()) % _HASHED_FEATURES
        for feature in raw_features
    ]
    return vote_ids + [_VOTE_FEATURES + bucket for bucket in buckets]


def fit_span_weights(
    accuracies: np.ndarray, examples: Sequence[Sequence[int]], counts: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on consensus labels, weighting examples by confidence and count.

    Weights are initialized from the label model and L2-regularized towards it, so span kinds absent
    from the examples are still scored by their votes. Examples without votes keep the prior.
    """
    vote_weights = _logit(accuracies)[:, :, None] * [-1, 0, 1]
    initial = np.concatenate([vote_weights.ravel(), np.zeros(_HASHED_FEATURES)])
    if not len(examples):
        return initial
    examples = np.array(examples)
    soft_labels = predict_span_probabilities(initial, examples)
    targets = np.where(np.isclose(soft_labels, PRIOR), PRIOR, soft_labels > 0.5)
    sample_weights = np.abs(2 * soft_labels - 1) * np.sqrt(counts)

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            examples.ravel(), np.repeat(values, examples.shape[1]), len(initial)
        )

    # Upper bound on the curvature along each weight, so that no gradient step overshoots.
    curvature = (
        sum_by_feature(sample_weights) * examples.shape[1] / 4 + _PULL_TO_CONSENSUS
    )
    weights = initial.copy()
    for _ in range(_DESCENT_STEPS):
        errors = sample_weights * (
            predict_span_probabilities(weights, examples) - targets
        )
        weights -= (
            sum_by_feature(errors) + _PULL_TO_CONSENSUS * (weights - initial)
        ) / curvature
    return weights


def predict_span_probabilities(
    weights: np.ndarray, examples: np.ndarray | Sequence[int]
) -> np.ndarray:
    """Predict the probability that each span is PII from its feature indices."""
    return _sigmoid(_logit(PRIOR) + weights[examples].sum(axis=-1))


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
