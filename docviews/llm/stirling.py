"""Generalised Stirling numbers: the total weight of all Chinese restaurant process seatings of n customers at t tables."""

from __future__ import annotations

import math

import numpy as np

# The integration contour is located by bisection, then refined to full precision with the secant method.
HALVINGS, SECANT_STEPS = 10, 5


def log_stirling_table(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate log Stirling numbers by recurrence: each customer opens a table or joins one with its discounted weight."""
    table = np.full((max_customers + 1,) * 2, -np.inf)
    np.fill_diagonal(table, 0)
    for n in range(1, max_customers):
        log_join_weights = table[n, 1 : n + 1] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        table[n + 1, 1 : n + 1] = np.logaddexp(table[n, :n], log_join_weights)
    return table


def log_stirling_ratio(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute ``log(S(n, t) / n!)`` element-wise for large customer counts, in O(log n) time per value.

    For ``n`` customers at ``t`` tables, the ratio is the coefficient of ``z ** n`` in ``w ** t / (t! * discount ** t)``,
    where ``1 - w = (1 - z) ** discount``.
    """
    log_coefficients = tables * math.log(discount)
    use_series = 8 * tables <= customers**discount
    for mask, method in [
        (use_series, _log_ratio_by_series),
        (~use_series & (tables < customers), _log_ratio_by_integral),
    ]:
        if mask.any():
            log_coefficients[mask] = method(
                1.0 * customers[mask, None], 1.0 * tables[mask, None], discount
            )
    return log_coefficients - tables * math.log(discount) - _log_gamma(tables + 1)


def _log_ratio_by_series(n: np.ndarray, t: np.ndarray, discount: float) -> np.ndarray:
    """Sum the binomial expansion of ``w ** t``. For ``8 * t <= n ** discount``, each term is under 1/8 of the last."""
    k = np.arange(1, 17)
    log_magnitudes = _log_gamma(n - k * discount) + _log_gamma(k * discount + 1)
    terms = (
        np.cumprod((k - 1 - t) / k, axis=1)
        * np.sin(np.pi * k * discount)
        * np.exp(log_magnitudes - log_magnitudes[:, :1])
    )
    return (
        np.log(-terms.sum(axis=1) / np.pi)
        + log_magnitudes[:, 0]
        - _log_gamma(n[:, 0] + 1)
    )


def _log_ratio_by_integral(n: np.ndarray, t: np.ndarray, discount: float) -> np.ndarray:
    """Evaluate Cauchy's integral along the contour ``t * arg w = n * arg z``, which avoids cancellation."""
    # Quadrature nodes are spaced uniformly near the real axis and geometrically further out, to resolve any peak width.
    step, min_scale = min(discount, 0.5) / 2, 0.01 / n
    nodes = step * (np.arange(math.ceil(math.log(1000 * n.max()) / step)) + 0.5)
    fraction = np.tanh(np.minimum(min_scale * np.sinh(nodes), 10))
    max_angle = np.pi * t * (1 - discount) / (n - t * discount)
    weights = (
        max_angle
        * (1 - fraction**2)
        * step
        * np.minimum(min_scale * np.cosh(nodes), 10)
    )
    z_angle = max_angle * fraction
    w_angle = max_angle * fraction * n / t

    with np.errstate(divide="ignore", invalid="ignore"):
        angle = _angle_at_one(z_angle, w_angle, discount)
        log_integrand = n * _log_sine_ratio(
            np.tan(angle), z_angle
        ) - t * _log_sine_ratio(np.tan(discount * angle), w_angle)
    return np.logaddexp.reduce(log_integrand + np.log(weights / np.pi), axis=1)


def _angle_at_one(
    z_angle: np.ndarray, w_angle: np.ndarray, discount: float
) -> np.ndarray:
    """Solve for the angle at vertex 1 of the triangle ``(0, 1, z)`` such that ``|1 - w| = |1 - z| ** discount``."""

    def logit_to_angle(logit: np.ndarray) -> np.ndarray:
        return (np.pi - z_angle) / (1 + np.exp(-logit))

    logit = prev_logit = prev_residual = np.full(z_angle.shape, -20.0)
    z_slope = np.tan(z_angle)
    w_slope = np.tan(w_angle)
    for step in range(HALVINGS + SECANT_STEPS):
        angle = logit_to_angle(logit)
        step_size = 28 / 2 ** min(step, HALVINGS - 1)
        residual = _log_sine_ratio(
            w_slope, discount * angle
        ) - discount * _log_sine_ratio(z_slope, angle)
        delta = (
            -np.sign(residual) * step_size
            if step < HALVINGS
            else residual * (prev_logit - logit) / (residual - prev_residual)
        )
        prev_logit, prev_residual, logit = (
            logit,
            residual,
            logit + np.where(np.abs(delta) <= 2 * step_size, delta, 0),
        )
    return logit_to_angle(logit)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    return np.reshape(list(map(math.lgamma, values.ravel().tolist())), values.shape)


def _log_sine_ratio(tangent: np.ndarray, delta: np.ndarray) -> np.ndarray:
    """Compute ``log(sin(angle + delta) / sin(angle))`` from the angle's tangent; numerically stable for small ``delta``."""
    tan_half = np.tan(delta / 2)
    return np.log1p(
        np.maximum(2 * tan_half * (1 / tangent - tan_half) / (1 + tan_half**2), -1)
    )
