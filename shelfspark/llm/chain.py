"""Forward-backward algorithm for a linear-chain conditional random field with two tags, 0 and 1.

A token's *odds* are the exponential of its score for tag 1, with the score for tag 0 fixed at zero.
Multiple texts are concatenated into one chain. Each is followed by a separator token with odds 0,
which forces tag 0 and keeps the texts independent.
"""

from math import isqrt

import numpy as np


class Posterior:
    """Posterior distribution over the tag sequences of a chain preceded by tag 0."""

    def __init__(self, odds: np.ndarray, transitions: np.ndarray):
        """``transitions[a, b]`` is the transition score from tag ``a`` to tag ``b``."""
        self.odds, self.moves = odds, np.exp(transitions)
        self.forward = _forward_pass(odds, self.moves, self.moves[0]) * odds
        self.backward = _forward_pass(odds[::-1], self.moves.T, np.ones(2))[::-1]

    def marginals(self) -> np.ndarray:
        """Return each token's marginal probability of tag 1."""
        posterior_odds = self.forward * self.backward
        return posterior_odds / (1 + posterior_odds)

    def expected_transitions(self) -> np.ndarray:
        """Return the 2x2 matrix of expected transition counts."""
        alpha = np.append(0, self.forward[:-1])
        beta = self.odds * self.backward
        (t00, t01), (t10, t11) = self.moves
        weight = 1 / (t00 + t01 * beta + alpha * (t10 + t11 * beta))
        sums = [
            [weight.sum(), weight @ beta],
            [weight @ alpha, weight @ (alpha * beta)],
        ]
        return self.moves * sums


def _forward_pass(
    odds: np.ndarray, transition_weights: np.ndarray, initial_weights: np.ndarray
) -> np.ndarray:
    """Compute the odds of tag 1 at each token, given only the preceding tokens.

    The recurrence is sequential, so the chain is split into blocks and vectorized across them. The
    first pass computes each block's transfer matrix. Chaining these gives the exact initial odds of
    every block, from which the second pass runs the recurrence.
    """
    block_size = isqrt(len(odds)) + 1
    steps = (
        np.pad(odds, (0, block_size * block_size - len(odds)))
        .reshape(block_size, block_size)
        .T.copy()
    )
    transfer = np.repeat(np.eye(2)[:, :, None], block_size, axis=2)
    for step in steps:
        transfer[:, 1] *= step
        transfer = transition_weights.T @ transfer
        transfer /= transfer.sum(axis=(0, 1))
    state = np.empty(block_size)
    initial_odds = initial_weights[1] / initial_weights[0]
    for block, ((t00, t01), (t10, t11)) in enumerate(
        transfer.transpose(2, 0, 1).tolist()
    ):
        state[block] = initial_odds
        initial_odds = (t01 + t11 * initial_odds) / (t00 + t10 * initial_odds)
    (t00, t01), (t10, t11) = transition_weights
    for step in steps:
        filtered_odds = state * step
        step[:] = state
        state = (t01 + t11 * filtered_odds) / (t00 + t10 * filtered_odds)
    return steps.T.ravel()[: len(odds)]
