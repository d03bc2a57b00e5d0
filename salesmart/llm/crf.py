"""A linear-chain conditional random field over two labels, bad (0) and good (1).

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). Sequences are concatenated in one feature
matrix, and ``offsets`` holds the start of each sequence followed by the end of the last. With two labels, each
message is a single log-odds value. Message passing is vectorised across sequences.
"""

from dataclasses import dataclass

import numpy as np

from salesmart.llm.optimise import minimise, sigmoid

# Clip features to this many standard deviations so that outliers don't dominate.
_MAX_Z_SCORE = 6.0


@dataclass(frozen=True)
class LinearChainCrf:
    """A fitted CRF. ``weights`` map the standardised features, after :func:`add_neighbour_features`, to log-odds of good.

    ``transitions[a, b]`` is the transition score from label ``a`` to label ``b``.
    """

    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of the good label, given its whole sequence."""
        emissions = (
            add_neighbour_features(
                _standardise(features, self.means, self.scales), offsets
            )
            @ self.weights
        )
        forward_messages, backward_messages = forward_backward(
            emissions, self.transitions, offsets
        )
        return sigmoid(forward_messages + emissions + backward_messages)


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    l2_penalty: float = 0.5,
) -> LinearChainCrf:
    """Fit a CRF by L2-regularised maximum likelihood. With no training data, every marginal is 0.5."""
    num_items = max(1, len(features))
    means = features.sum(axis=0) / num_items
    scales = np.sqrt(np.square(features - means).sum(axis=0) / num_items) + 0.01
    inputs = add_neighbour_features(_standardise(features, means, scales), offsets)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(parameters, inputs, labels, offsets)
        return (
            loss + l2_penalty * (parameters @ parameters) / 2,
            gradient + l2_penalty * parameters,
        )

    fitted = minimise(objective, np.zeros(inputs.shape[1] + 4), tolerance=1e-5)
    return LinearChainCrf(means, scales, fitted[:-4], fitted[-4:].reshape(2, 2))


def add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next items' features and a bias term. An item substitutes for its own missing neighbours."""
    indices = np.arange(len(features))
    lengths = np.diff(offsets)
    prev_indices = np.maximum(indices - 1, np.repeat(offsets[:-1], lengths))
    next_indices = np.minimum(indices + 1, np.repeat(offsets[1:] - 1, lengths))
    return np.hstack(
        [
            features,
            features[prev_indices],
            features[next_indices],
            np.ones((len(features), 1)),
        ]
    )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Return each item's incoming forward and backward messages, as log-odds of the good label."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
    )
    messages = []
    for start_indices, direction, scores in (
        (offsets[:-1], 1, transitions),
        (offsets[1:] - 1, -1, transitions.T),
    ):
        incoming = np.zeros(len(emissions))
        positions = start_indices[longest_first]
        for num_active in active_counts:
            positions = positions[:num_active]
            belief = incoming[positions] + emissions[positions]
            positions = positions + direction
            incoming[positions] = _incoming_log_weight(
                1, belief, scores
            ) - _incoming_log_weight(0, belief, scores)
        messages.append(incoming)
    return messages


def negative_log_likelihood(
    parameters: np.ndarray, inputs: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient. ``parameters`` holds the weights followed by the four transition scores."""
    emissions = inputs @ parameters[:-4]
    transitions = parameters[-4:].reshape(2, 2)
    forward_messages, backward_messages = forward_backward(
        emissions, transitions, offsets
    )
    forward = forward_messages + emissions
    backward = backward_messages + emissions
    is_last = np.zeros(len(emissions), bool)
    is_last[offsets[1:][np.diff(offsets) > 0] - 1] = True
    pair_starts = np.flatnonzero(~is_last)

    log_partition = (
        _incoming_log_weight(0, forward[pair_starts], transitions).sum()
        + np.logaddexp(0, forward[is_last]).sum()
    )
    observed_counts = np.bincount(
        2 * labels[pair_starts] + labels[pair_starts + 1], minlength=4
    )
    pair_scores = np.outer([0, 0, 1, 1], forward[pair_starts]) + np.outer(
        [0, 1, 0, 1], backward[pair_starts + 1]
    )
    pair_scores += parameters[-4:, None]
    pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
    expected_counts = (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)
    gradient = np.concatenate(
        [
            (sigmoid(forward + backward_messages) - labels) @ inputs,
            expected_counts - observed_counts,
        ]
    )
    return (
        log_partition - emissions @ labels - observed_counts @ parameters[-4:],
        gradient,
    )


def _incoming_log_weight(
    label: int, belief: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the log-sum-exp of all path scores into ``label`` from an item whose log-odds of good are ``belief``."""
    return np.logaddexp(transitions[0, label], belief + transitions[1, label])


def _standardise(
    features: np.ndarray, means: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    return np.clip((features - means) / scales, -_MAX_Z_SCORE, _MAX_Z_SCORE)
