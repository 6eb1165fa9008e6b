"""Numerically stable pairwise Euclidean distances and nearest-neighbor candidate selection."""

import numpy as np

from cellframe.operators.kernels import VALUES_PER_BATCH, power_of_two_scale

# Distances within this factor of the minimum are ties, which resolve to the lowest row index.
TIE_FACTOR = 1.000000001
# A squared distance below this fraction of the squared norms has lost too much precision.
CANCELLATION_LIMIT = 1e-3
# A squared distance below this risks underflow, given coordinates scaled to a maximum of about 1.
UNDERFLOW_LIMIT = 1e-200


def pairwise_distances(
    a: np.ndarray, b: np.ndarray, mask: np.ndarray | bool = True
) -> np.ndarray:
    """Return the distances between the finite rows of ``a`` and ``b``, NaN where ``mask`` is false.

    Uses one matrix product, falling back to direct differences where that would lose precision.
    """
    scale = np.maximum(power_of_two_scale(a, (-2, -1)), power_of_two_scale(b, (-2, -1)))
    origin = b[..., :1, :] / scale
    x, y = a / scale - origin, b / scale - origin
    squared_norms = np.vecdot(x, x)[..., None] + np.vecdot(y, y)[..., None, :]
    squared_distances = squared_norms - 2 * (x @ y.mT)
    distances = np.where(mask, np.sqrt(squared_distances) * scale, np.nan)
    recompute_idx = np.argwhere(
        mask
        & (squared_distances < CANCELLATION_LIMIT * squared_norms + UNDERFLOW_LIMIT)
    )
    chunk_size = VALUES_PER_BATCH // a.shape[-1]
    for start in range(0, len(recompute_idx), chunk_size):
        *stack_idx, a_idx, b_idx = recompute_idx[start : start + chunk_size].T
        distances[*stack_idx, a_idx, b_idx] = np.hypot.reduce(
            a[*stack_idx, a_idx] - b[*stack_idx, b_idx], axis=-1
        )
    return distances


def nearest_candidate_mask(distances: np.ndarray) -> np.ndarray:
    """Flag the distances that tie with the minimum and are strictly below all preceding ones."""
    running_min = np.fmin.accumulate(distances, axis=-1)
    is_candidate = distances <= running_min[..., -1:] * TIE_FACTOR
    is_candidate[..., 1:] &= ~(running_min[..., :-1] <= distances[..., 1:])
    return is_candidate
