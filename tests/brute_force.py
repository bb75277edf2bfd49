"""Brute-force reference implementations of the statistical routines, used to verify results in tests."""

import math
from collections.abc import Iterator
from itertools import count as count_from
from itertools import islice

import numpy as np


def trend(values, degree: int = 3) -> np.polynomial.Polynomial:
    return np.polynomial.Polynomial.fit(np.arange(len(values)), values, degree)


def residuals(prices, degree: int = 3) -> np.ndarray:
    log_prices = np.log(prices)
    return log_prices - trend(log_prices, degree)(np.arange(len(log_prices)))


def dickey_fuller(series: np.ndarray) -> tuple[int, float]:
    diffs = np.diff(series)

    def fit_ols(lag: int, start: int) -> tuple[float, float]:
        rows = np.arange(start, len(diffs))
        design = np.column_stack(
            [
                series[rows],
                np.ones(len(rows)),
                *(diffs[rows - k] for k in range(1, lag + 1)),
            ]
        )
        coefs, (rss,), *_ = np.linalg.lstsq(design, diffs[rows])
        variance = rss / (len(rows) - lag - 2) * np.linalg.inv(design.T @ design)[0, 0]
        return len(rows) * math.log(rss / len(rows)) + 2 * lag, coefs[0] / math.sqrt(
            variance
        )

    max_lag = math.ceil(12 * (len(series) / 100) ** 0.25)
    best_lag = min(range(max_lag + 1), key=lambda lag: fit_ols(lag, max_lag)[0])
    return best_lag, fit_ols(best_lag, best_lag)[1]


def arma_variance_and_forecast(
    series, intercept: float, ar, ma, skip: int
) -> tuple[float, float]:
    errors = [0.0] * skip

    def predict(t: int) -> float:
        lag_terms = [*zip(ar, series[t - 1 :: -1]), *zip(ma, reversed(errors))]
        return intercept + sum(coef * value for coef, value in lag_terms)

    for t in range(skip, len(series)):
        errors.append(series[t] - predict(t))
    return np.mean(np.square(errors[skip:])), predict(len(series))


def gaussian_arma(
    series: np.ndarray, mu: float, ar, ma, sigma2: float
) -> tuple[float, float, float]:
    """Return the log-likelihood and the one-step forecast mean and standard deviation, using the full covariance."""
    state_dim = max(len(ar), len(ma) + 1)
    n_obs = len(series)
    transition = np.eye(state_dim, k=1)
    shock = np.zeros(state_dim)
    transition[: len(ar), 0], shock[: len(ma) + 1] = ar, [1, *ma]
    state_cov = np.linalg.solve(
        np.eye(state_dim**2) - np.kron(transition, transition), np.kron(shock, shock)
    ).reshape(state_dim, state_dim)
    autocov = sigma2 * np.array(
        [
            (np.linalg.matrix_power(transition, lag) @ state_cov)[0, 0]
            for lag in range(n_obs + 1)
        ]
    )
    joint_cov = autocov[np.abs(np.subtract.outer(range(n_obs + 1), range(n_obs + 1)))]
    obs_cov = joint_cov[:-1, :-1]
    cross_cov = joint_cov[-1, :-1]
    centred = series - mu
    deviance = (
        n_obs * math.log(2 * math.pi)
        + np.linalg.slogdet(obs_cov)[1]
        + centred @ np.linalg.solve(obs_cov, centred)
    )
    weights = np.linalg.solve(obs_cov, cross_cov)
    return (
        -deviance / 2,
        mu + weights @ centred,
        math.sqrt(autocov[0] - weights @ cross_cov),
    )


def autoregression_variance(series: np.ndarray, order: int, skip: int) -> float:
    rows = np.arange(skip, len(series))
    design = np.column_stack(
        [np.ones(len(rows)), *(series[rows - k] for k in range(1, order + 1))]
    )
    return np.linalg.lstsq(design, series[rows])[1][0] / len(rows)


def mutual_information(x: np.ndarray, y: np.ndarray, k: int = 3) -> float:
    def digamma(n: int) -> float:
        return sum(1 / i for i in range(1, n)) - np.euler_gamma

    distances = [np.abs(values[:, None] - values) / values.std() for values in (x, y)]
    radius = np.sort(np.maximum(*distances))[:, k, None]
    marginal = sum(
        np.mean([digamma(count) for count in (dist < radius).sum(axis=1)])
        for dist in distances
    )
    return max(digamma(len(x)) + digamma(k) - marginal, 0)


def splitmix64_uniforms(seed: int) -> Iterator[float]:
    """Yield uniform random numbers in [0, 1) from the SplitMix64 generator."""
    for counter in count_from(1):
        bits = (seed + counter * 0x9E3779B97F4A7C15) % 2**64
        bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        bits = (bits ^ bits >> 27) * 0x94D049BB133111EB % 2**64
        yield ((bits ^ bits >> 31) >> 11) / 2**53


def boosted_predictions(
    features: np.ndarray, labels: np.ndarray, test_features: np.ndarray, settings
) -> np.ndarray:
    """Fit gradient-boosted trees, trying every split of every sampled feature, and predict ``test_features``."""
    all_features = np.vstack([features, test_features])
    rng = splitmix64_uniforms(settings.seed)
    predictions = np.full(len(all_features), labels.mean())

    def leaf_value(total, count):
        return (
            np.sign(total)
            * np.maximum(abs(total) - settings.l1_penalty, 0)
            / (count + settings.l2_penalty)
        )

    def gain(total, count):
        return leaf_value(total, count) ** 2 * (count + settings.l2_penalty)

    def grow_tree(
        row_indices: np.ndarray, columns: np.ndarray, depth: int
    ) -> np.ndarray:
        errors = labels[row_indices] - predictions[row_indices]
        count = len(row_indices)
        if not depth or count < 2:
            return leaf_value(errors.sum(), count)
        sorted_values = np.sort(columns[:, row_indices])
        left_counts = np.arange(1, count)
        left_sums = errors[np.argsort(columns[:, row_indices])].cumsum(axis=1)[:, :-1]
        gains = (
            gain(left_sums, left_counts)
            + gain(errors.sum() - left_sums, count - left_counts)
        ) * (np.diff(sorted_values) > 0)
        if gains.max() <= gain(errors.sum(), count):
            return leaf_value(errors.sum(), count)
        # Splits that partition the rows identically differ only by rounding error, so break ties by taking the first.
        column, split_index = np.argwhere(gains >= gains.max() * (1 - 1e-13))[0]
        is_left = (
            columns[column]
            <= sorted_values[column, split_index : split_index + 2].mean()
        )
        return np.where(
            is_left,
            *(
                grow_tree(row_indices[mask[row_indices]], columns, depth - 1)
                for mask in (is_left, ~is_left)
            )
        )

    for _ in range(settings.trees):
        row_indices = np.flatnonzero(
            np.fromiter(rng, float, len(labels)) < settings.row_sample
        )
        columns, n_sampled = list(all_features.T), int(
            all_features.shape[1] * settings.column_sample
        )
        for i, draw in enumerate(islice(rng, n_sampled)):
            j = i + int(draw * (len(columns) - i))
            columns[i], columns[j] = columns[j], columns[i]
        predictions += settings.learning_rate * grow_tree(
            row_indices, np.array(columns[:n_sampled]), settings.depth
        )
    return predictions[len(labels) :]
