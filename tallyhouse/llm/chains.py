"""Batched forward-backward inference for linear chains."""

from itertools import pairwise

import numpy as np

from tallyhouse.llm.batches import lengths_to_bounds, concat_ranges


def forward_backward(
    scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities at each position and the expected transition counts.

    The label scores of chain ``i`` are ``scores[bounds[i]:bounds[i + 1]]``. Positions are packed in
    time-major order, longest chain first, so that one matrix product advances all active chains.
    """
    lengths = np.diff(bounds)
    batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    chain_ids = np.argsort(-lengths, kind="stable")[
        concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
    ]
    packed_indices = bounds[chain_ids] + np.repeat(
        np.arange(len(batch_sizes)), batch_sizes
    )
    step_bounds = memoryview(lengths_to_bounds(batch_sizes))

    transition_weights = np.exp(transitions - transitions.max()).astype(scores.dtype)
    ones = np.ones_like(transition_weights)
    label_weights = np.exp(scores - scores.max(axis=1, keepdims=True))[packed_indices]
    forward, prev_probs = label_weights.copy(), None
    for start, end in pairwise(step_bounds):
        probs = forward[start:end]
        if prev_probs is not None:
            probs *= prev_probs[: end - start] @ transition_weights
        probs /= probs @ ones
        prev_probs = probs

    # Backward pass: smooth each filtered distribution with the evidence from later tokens.
    expected = np.zeros_like(transition_weights)
    next_probs = None
    for end, start in pairwise(step_bounds[::-1]):
        if next_probs is not None:
            probs = forward[start : start + len(next_probs)]
            posterior_ratio = next_probs / (probs @ transition_weights)
            expected += probs.T @ posterior_ratio
            probs *= posterior_ratio @ transition_weights.T
        next_probs = forward[start:end]
    label_weights[packed_indices] = forward / (forward @ ones)
    return label_weights, expected * transition_weights
