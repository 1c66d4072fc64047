"""NumPy solver for the additive model: compute sufficient statistics per block, then fit on them.

With time t scaled to [0, 1] and values y scaled by their largest magnitude, the model is

    y = offset + slope * t + sum(change[j] * max(t - changepoint[j], 0)) + seasonality + noise.

The posterior depends on the data only through sums of products of the columns
z = (1, t, seasonal terms, y), which can be computed per block and added together. In these sums, y
is detrended by a reference line close to the series, since the residuals of a close fit would
otherwise be lost to floating-point rounding in large sums.
"""

from __future__ import annotations

import numpy as np

MAX_CHANGEPOINTS = 25

# Scales of the zero-centred priors: Laplace for slope changes, normal for the offset and the
# slope, normal for the seasonal weights and half-normal for the noise.
CHANGEPOINT_PRIOR_SCALE = 0.05
TREND_PRIOR_SCALE = 5.0
SEASONALITY_PRIOR_SCALE = 10.0
NOISE_PRIOR_SCALE = 0.5

# A perfect fit would drive the noise variance to zero, which could make the system singular.
_MIN_VARIANCE = 1e-10
_JITTER = 1e-13
_TOLERANCE = 1e-6
_MAX_STEPS = 100_000


def compute_block_sums(
    z: np.ndarray,
    weight: np.ndarray,
    scatter: float,
    rows_before: int,
    series_rows: int,
) -> np.ndarray:
    """Return a block's changepoints and sufficient statistics as a vector to sum across blocks.

    ``z`` has one row per minute, in time order, each representing ``weight`` rows of the series.
    ``scatter`` is the within-minute sum of squared deviations of those rows. Changepoints are spaced
    evenly by row over the first 80% of the series, and each is emitted by the block containing it.
    """
    last_candidate = 4 * series_rows // 5 - 1
    changepoint_count = min(MAX_CHANGEPOINTS, last_candidate)
    changepoint_rows = np.full(MAX_CHANGEPOINTS, series_rows)
    changepoint_rows[:changepoint_count] = np.linspace(
        0, last_candidate, changepoint_count + 1
    ).round()[1:]

    start_indices = np.searchsorted(
        rows_before + np.cumsum(weight), changepoint_rows, side="right"
    )
    changepoints = np.where(
        changepoint_rows >= rows_before, np.append(z[:, 1], 0)[start_indices], 0
    )

    weighted = z * weight[:, None]
    suffix_sums = np.zeros((len(z) + 1, 2, z.shape[1]))
    suffix_sums[:-1] = np.cumsum((z[:, :2, None] * weighted[:, None])[::-1], axis=0)[
        ::-1
    ]
    products = z.T @ weighted
    products[-1, -1] += scatter
    return np.concatenate(
        [changepoints, suffix_sums[start_indices].ravel(), products.ravel()]
    )


def fit(
    sums: np.ndarray, reference_lines: np.ndarray, cycle_terms: int
) -> dict[str, np.ndarray]:
    """Find the posterior mode for a batch of series, given one row of summed statistics for each.

    ``reference_lines`` holds the offset and slope of the line used to detrend each series.
    """
    width = cycle_terms + 3
    changepoints, suffix_sums, products = np.split(
        sums, [MAX_CHANGEPOINTS, -width * width], axis=1
    )
    suffix_sums = suffix_sums.reshape(-1, MAX_CHANGEPOINTS, 2, width)
    products = products.reshape(-1, width, width)

    # A hinge feature is max(t - changepoint, 0), so its products can be derived from those of t
    # and 1 over the points after the changepoint.
    knots = changepoints[:, :, None]
    hinge_by_z = suffix_sums[:, :, 1] - knots * suffix_sums[:, :, 0]
    by_later_hinge = hinge_by_z[:, None, :, 1] - knots * hinge_by_z[:, None, :, 0]
    hinge_by_hinge = np.triu(by_later_hinge) + np.triu(by_later_hinge, 1).mT
    gram = np.block([[hinge_by_hinge, hinge_by_z], [hinge_by_z.mT, products]])

    # Duplicate changepoints and those on the first or last point are redundant.
    is_distinct = (np.diff(changepoints, prepend=0) > 0) & (changepoints < 1)
    row_counts = products[:, 0, 0]
    reference_weights = np.pad(
        reference_lines, [(0, 0), (MAX_CHANGEPOINTS, cycle_terms)]
    )
    weight_deltas = _find_posterior_mode(
        gram, row_counts, is_distinct, reference_weights
    )
    weights = reference_weights + weight_deltas
    slope_changes, trend, cycle_weights = np.split(
        weights, [MAX_CHANGEPOINTS, MAX_CHANGEPOINTS + 2], axis=1
    )
    return {
        "offset": trend[:, 0],
        "slope": trend[:, 1],
        "changepoints": changepoints,
        "slope_changes": slope_changes,
        "cycle_weights": cycle_weights,
        "scaled_mean": (
            products[:, 0, -1] + (products[:, 0, :2] * reference_lines).sum(axis=1)
        )
        / row_counts,
        "scaled_rmse": np.sqrt(_compute_residuals(gram, weight_deltas)[1] / row_counts),
    }


def _compute_residuals(
    gram: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residuals' dot product with each feature, and the residual sum of squares."""
    residual_coefs = np.column_stack([-weights, np.ones(len(weights))])
    dot_products = (gram @ residual_coefs[:, :, None])[:, :, 0]
    return dot_products[:, :-1], np.maximum(
        (dot_products * residual_coefs).sum(axis=1), 0
    )


def _estimate_noise_variance(rss: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the MAP estimate of the noise variance given the residual sum of squares."""
    variance = 2 * rss / (rows + np.sqrt(rows**2 + 4 * rss / NOISE_PRIOR_SCALE**2))
    return np.maximum(variance, _MIN_VARIANCE)


def _find_posterior_mode(
    gram: np.ndarray,
    rows: np.ndarray,
    is_distinct: np.ndarray,
    reference_weights: np.ndarray,
) -> np.ndarray:
    """Run an active-set lasso on the slope changes, alternating with noise variance updates.

    Each iteration solves for the active set with its signs fixed. If a slope change would cross
    zero, the step is truncated there and that change leaves the set. Otherwise, the change that
    most violates the KKT conditions enters. A series has converged when no violations remain and
    the noise variance is stable.

    Returns weights relative to ``reference_weights``. Raises ``ArithmeticError`` if any series
    fails to converge.
    """
    feature_count = gram.shape[1] - 1
    prior_scales = np.full(feature_count, SEASONALITY_PRIOR_SCALE)
    (
        prior_scales[:MAX_CHANGEPOINTS],
        prior_scales[MAX_CHANGEPOINTS : MAX_CHANGEPOINTS + 2],
    ) = (np.inf, TREND_PRIOR_SCALE)
    always_active = np.isfinite(prior_scales)
    diagonal = np.arange(feature_count)

    result = np.zeros((len(gram), feature_count))
    series_indices, weights, signs = np.arange(len(gram)), result.copy(), result.copy()
    totals, rss = _compute_residuals(gram, -reference_weights)
    total_sum_squares = rss - totals[:, MAX_CHANGEPOINTS] ** 2 / rows
    variance = _estimate_noise_variance(np.maximum(total_sum_squares, 0), rows)
    for _ in range(_MAX_STEPS):
        active = always_active | (signs != 0)
        l1_penalty = variance[:, None] / CHANGEPOINT_PRIOR_SCALE
        lhs = gram[:, :-1, :-1] * (active[:, :, None] & active[:, None, :])
        l2_penalty = variance[:, None] / prior_scales**2
        lhs[:, diagonal, diagonal] += l2_penalty + _JITTER * rows[:, None]
        rhs = (
            gram[:, :-1, -1]
            - l1_penalty * signs
            - l2_penalty * reference_weights[series_indices]
        ) * active
        solution = np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]

        crosses_zero = solution * signs < 0
        step_limits = np.divide(
            weights, weights - solution, out=np.ones_like(solution), where=crosses_zero
        )
        step_size = step_limits.min(axis=1, keepdims=True)
        keep_mask = ~(crosses_zero & (step_limits == step_size))
        weights, signs = (
            weights + step_size * (solution - weights)
        ) * keep_mask, signs * keep_mask
        result[series_indices] = weights

        correlations, rss = _compute_residuals(gram, weights)
        kkt_ratios = (np.abs(correlations) / l1_penalty * ~active)[
            :, :MAX_CHANGEPOINTS
        ] * is_distinct
        is_full_step = ~crosses_zero.any(axis=1)
        has_violation = is_full_step & (kkt_ratios.max(axis=1) > 1 + _TOLERANCE)
        entering_indices = (
            np.flatnonzero(has_violation),
            kkt_ratios[has_violation].argmax(axis=1),
        )
        signs[entering_indices] = np.sign(correlations[entering_indices])

        prev_variance, variance = variance, np.where(
            is_full_step, _estimate_noise_variance(rss, rows), variance
        )
        variance_converged = np.isclose(
            variance, prev_variance, rtol=_TOLERANCE, atol=_JITTER
        )
        unconverged = ~is_full_step | has_violation | ~variance_converged
        if not unconverged.any():
            return result
        series_indices, gram, rows, is_distinct, weights, signs, variance = (
            state[unconverged]
            for state in (
                series_indices,
                gram,
                rows,
                is_distinct,
                weights,
                signs,
                variance,
            )
        )
    raise ArithmeticError(
        f"{len(series_indices)} forecast models did not converge in {_MAX_STEPS} steps"
    )
