"""Dependence measures between series: k-nearest-neighbour mutual information and pairwise-complete correlation."""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Values are quantised to integers on this grid so that distances are exact; jitter is added to break ties.
GRID_PER_DEVIATION = 2.0**44
NOISE_STEPS = 2**15
SCAN_STEP = 32
# Raw moments lose precision to cancellation by the ratio of the raw to the centred sum of squares.
MAX_CANCELLATION = 1e3


def mutual_information(x: np.ndarray, y: np.ndarray, neighbours: int) -> float:
    """Return the KSG mutual information estimate (Kraskov et al., 2004) in nats, or NaN if either input is constant."""
    if not (np.ptp(x) and np.ptp(y)):
        return np.nan
    noise = np.random.default_rng(0).integers(NOISE_STEPS, size=(2, len(x)))
    x, y = (
        np.rint((values - values.mean()) / values.std() * GRID_PER_DEVIATION) + n
        for values, n in zip((x, y), noise)
    )
    order = np.argsort(x)
    x, y = x[order], y[order]
    radius = _neighbour_distances(x, y, neighbours)
    # digamma(k + 1) is the k-th harmonic number minus a constant, which cancels out.
    harmonic = np.append(0, np.cumsum(1 / np.arange(1, len(x))))
    estimate = harmonic[-1] + harmonic[neighbours - 1]
    order = np.argsort(y)
    for values, radii in ((x, radius), (y[order], radius[order])):
        neighbour_counts = (
            np.searchsorted(values, values + radii)
            - np.searchsorted(values, values - radii, "right")
            - 1
        )
        estimate -= harmonic[np.maximum(neighbour_counts, 0)].mean()
    return max(estimate, 0.0)


def _neighbour_distances(x: np.ndarray, y: np.ndarray, k: int) -> np.ndarray:
    """Return each point's Chebyshev distance to its k-th nearest neighbour. Points must be sorted by x.

    Each point is first compared with those within sqrt(n) positions, which resolves most points. For the
    rest, the scan continues in both directions until the x distance alone reaches the k-th smallest distance.
    """
    knn_distances = np.full((k, len(x)), np.inf)
    initial_span = math.isqrt(len(x))
    for offset in range(1, initial_span + 1):
        distance = np.maximum(
            x[offset:] - x[:-offset], np.abs(y[offset:] - y[:-offset])
        )
        for ranked in (knn_distances[:, offset:], knn_distances[:, :-offset]):
            np.minimum(ranked[1:], np.maximum(ranked[:-1], distance), out=ranked[1:])
            np.minimum(ranked[0], distance, out=ranked[0])

    # A scan can overshoot either end by a full step, and the padding must still fit one more step-sized window.
    padding = initial_span + 2 * SCAN_STEP
    xs, ys = (
        sliding_window_view(np.pad(values, padding, constant_values=np.inf), SCAN_STEP)
        for values in (x, y)
    )
    for direction in (1, -1):
        active, offset = np.arange(len(x)), initial_span
        while len(
            active := active[
                np.abs(xs[active + padding + direction * offset, 0] - x[active])
                < knn_distances[-1, active]
            ]
        ):
            window_starts = (
                active
                + padding
                + (offset + 1 if direction > 0 else -offset - SCAN_STEP)
            )
            distance = np.maximum(
                np.abs(xs[window_starts] - x[active, None]),
                np.abs(ys[window_starts] - y[active, None]),
            )
            knn_distances[:, active] = np.sort(
                np.hstack([knn_distances[:, active].T, distance])
            )[:, :k].T
            offset += SCAN_STEP
    return knn_distances[-1]


def pairwise_correlations(
    left: np.ndarray, right: np.ndarray, min_shared: int, min_spread: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of overlapping dates and the Pearson correlation over them for each pair of left and right rows.

    Columns are dates, and NaN marks a missing value. A correlation is NaN if the pair has fewer than
    ``min_shared`` overlapping dates, or if either series varies by no more than ``min_spread`` over them.
    """
    has_x = 1.0 - np.isnan(left)
    has_y = 1.0 - np.isnan(right)
    x, y = _centre_rows(left), _centre_rows(right)
    pair_counts = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(invalid="ignore", divide="ignore"):
        centred_sq_x = sum_sq_x - sum_x**2 / pair_counts
        centred_sq_y = sum_sq_y - sum_y**2 / pair_counts
        correlation = (x @ y.T - sum_x * sum_y / pair_counts) / np.sqrt(
            centred_sq_x * centred_sq_y
        )
        margin = np.minimum(
            centred_sq_x - sum_sq_x / MAX_CANCELLATION,
            centred_sq_y - sum_sq_y / MAX_CANCELLATION,
        )
        needs_recompute = (pair_counts >= min_shared) & (
            margin <= pair_counts * min_spread**2
        )
        for row in np.flatnonzero(needs_recompute.any(axis=1)):
            correlation[row, needs_recompute[row]] = _centred_correlations(
                left[row], right[needs_recompute[row]], min_spread
            )
    return pair_counts.astype(np.int64), np.where(
        pair_counts >= min_shared, correlation.clip(-1, 1), np.nan
    )


def _centred_correlations(
    series: np.ndarray, others: np.ndarray, min_spread: float
) -> np.ndarray:
    pairs = np.where(
        np.isnan(series + others), np.nan, np.broadcast_arrays(series, others)
    )
    has_spread = (np.nanmax(pairs, axis=2) - np.nanmin(pairs, axis=2) > min_spread).all(
        axis=0
    )
    x, y = _centre_rows(pairs)
    return np.where(
        has_spread, np.vecdot(x, y) / np.sqrt(np.vecdot(x, x) * np.vecdot(y, y)), np.nan
    )


def _centre_rows(values: np.ndarray) -> np.ndarray:
    """Subtract each row's mean and fill missing values with zero."""
    is_present = ~np.isnan(values)
    values = np.where(is_present, values, 0)
    return (
        values
        - values.sum(axis=-1, keepdims=True)
        / is_present.sum(axis=-1, keepdims=True).clip(1)
    ) * is_present
