"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over integer feature ids.

Tag 0 is the background tag and the implicit start state of every sequence.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# Weights are fixed-point integers, so a text's tags, including tie-breaks, do not depend on the rest of its batch.
SCORE_SCALE = 1000
IMPOSSIBLE_SCORE = -(2**30)

_BATCH_SIZE = 64
_LEARNING_RATE = 0.2
_PENALTY = 0.02


@dataclass(frozen=True, eq=False)
class LinearChainCRF:
    """CRF parameters: emission scores in ``weights[feature, tag]``, transition scores in ``transitions[tag, next]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return emission scores by token and tag, given one array of per-token feature ids for each feature type."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequence. Ties go to the lower tag, resolved from the last token backwards.

    The sequence is split into about sqrt(n) blocks, and each step is vectorised across them. A first pass computes
    each block's best score for every pair of entry and exit tags. Chaining these gives the scores that sequential
    Viterbi would have at each block boundary, so the results are identical.
    """
    length, tag_count = emissions.shape
    block_size = math.isqrt(length) + 1
    block_count = -(-length // block_size)
    padding = -length % block_size
    start_scores = np.where(np.arange(tag_count) == 0, 0, IMPOSSIBLE_SCORE)
    padded = np.vstack([np.tile(start_scores, (padding, 1)), emissions])
    emissions_by_step = np.ascontiguousarray(
        padded.reshape(block_count, block_size, tag_count).transpose(1, 2, 0)
    )
    transition_scores = transitions[:, :, None].astype(np.int64)

    block_scores = transition_scores + emissions_by_step[0]
    for step_emissions in emissions_by_step[1:]:
        block_scores = (block_scores[:, :, None] + transition_scores).max(
            axis=1
        ) + step_emissions
    best_scores = np.empty((tag_count, block_count), np.int64)
    boundary_scores = start_scores
    for block in range(block_count):
        best_scores[:, block] = boundary_scores
        boundary_scores = (boundary_scores[:, None] + block_scores[:, :, block]).max(
            axis=0
        )

    backpointers = np.empty((block_size, tag_count, block_count), np.int8)
    for step, step_emissions in enumerate(emissions_by_step):
        candidates = best_scores[:, None] + transition_scores
        backpointers[step], best_scores = (
            candidates.argmax(axis=0),
            candidates.max(axis=0) + step_emissions,
        )

    # Backtrack each block from every possible end tag, then select the path for its actual end tag.
    paths = np.empty_like(backpointers)
    tag = np.arange(tag_count)[:, None]
    block_indices = np.arange(block_count)
    for step in reversed(range(block_size)):
        paths[step], tag = tag, backpointers[step][tag, block_indices]
    end_tags = np.empty(block_count, np.int8)
    end_tag = boundary_scores.argmax()
    for block in reversed(range(block_count)):
        end_tags[block], end_tag = end_tag, tag[end_tag, block]
    return paths[:, end_tags, block_indices].T.ravel()[padding:]


def train(
    features: np.ndarray,
    tags: np.ndarray,
    feature_count: int,
    tag_count: int,
    epochs: int,
) -> LinearChainCRF:
    """Maximise the L2-regularised conditional log-likelihood with AdaGrad, using a deterministic batch order.

    ``tags[sequence, token]`` holds the true tags of equal-length sequences, and ``features[sequence, token]`` lists
    each token's feature ids. Unseen features keep a weight of 0.
    """
    # Transitions are trained as extra rows of the weight matrix.
    weights = np.zeros((feature_count + tag_count, tag_count))
    squared_grad_sums = np.ones_like(weights)
    transition_rows = feature_count + np.arange(tag_count)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        order = rng.permutation(len(tags))
        for start in range(0, len(order), _BATCH_SIZE):
            batch_indices = order[start : start + _BATCH_SIZE]
            batch = features[batch_indices]
            emissions = weights.take(batch.transpose(2, 0, 1), axis=0).sum(axis=0)
            emission_grad, transition_grad = likelihood_gradient(
                emissions, weights[transition_rows], tags[batch_indices]
            )
            rows, inverse = np.unique(batch.ravel(), return_inverse=True)
            feature_grads = [
                np.bincount(inverse, np.repeat(emission_grad[..., tag], batch.shape[2]))
                for tag in range(tag_count)
            ]
            rows = np.append(rows, transition_rows)
            gradient = (
                np.vstack([np.column_stack(feature_grads), transition_grad])
                - _PENALTY * weights[rows]
            )
            squared_grad_sums[rows] += gradient**2
            weights[rows] += (
                _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[rows])
            )
    quantised = np.rint(weights * SCORE_SCALE).astype(np.int32)
    return LinearChainCRF(quantised[:feature_count], quantised[feature_count:])


def likelihood_gradient(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the emission and transition gradients of the log-likelihood of ``tags``, using forward-backward."""
    batch_size, length, tag_count = emissions.shape
    exp_emissions = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    exp_transitions = np.exp(transitions)
    alpha = np.zeros((batch_size, length + 1, tag_count))
    beta = np.ones((batch_size, length + 1, tag_count))
    alpha[:, 0, 0] = 1
    for step in range(length):
        predicted = alpha[:, step] @ exp_transitions
        exp_emissions[:, step] /= (predicted * exp_emissions[:, step]).sum(
            axis=1, keepdims=True
        )
        alpha[:, step + 1] = predicted * exp_emissions[:, step]
    for step in reversed(range(length)):
        beta[:, step] = (exp_emissions[:, step] * beta[:, step + 1]) @ exp_transitions.T

    one_hot_tags = np.eye(tag_count)[np.pad(tags, ((0, 0), (1, 0)))]
    observed = np.tensordot(one_hot_tags[:, :-1], one_hot_tags[:, 1:], ((0, 1), (0, 1)))
    expected = exp_transitions * np.tensordot(
        alpha[:, :-1], exp_emissions * beta[:, 1:], ((0, 1), (0, 1))
    )
    return (one_hot_tags - alpha * beta)[:, 1:], observed - expected
