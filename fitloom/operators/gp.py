"""Proposal step of a sequential model-based search.

A Gaussian process with a Matern 5/2 kernel is fitted to the scores observed
so far (inputs scaled to the unit cube, scores standardised), and the next
point is the untried point of the integer search space with the largest
expected improvement (Jones, Schonlau and Welch, 1998; Snoek, Larochelle and
Adams, 2012).  It runs on the driver over at most a few dozen observations;
every score it consumes comes from a distributed fit and evaluation.
"""

from __future__ import annotations

import itertools
import math

import numpy as np


def _matern52(a: np.ndarray, b: np.ndarray, length: float) -> np.ndarray:
    d = np.sqrt(((a[:, None, :] - b[None, :, :]) ** 2).sum(-1)) / length
    s5 = math.sqrt(5.0) * d
    return (1.0 + s5 + 5.0 / 3.0 * d * d) * np.exp(-s5)


def _posterior(x: np.ndarray, y: np.ndarray, cand: np.ndarray, length: float, noise: float):
    k = _matern52(x, x, length) + noise * np.eye(len(x))
    chol = np.linalg.cholesky(k)
    alpha = np.linalg.solve(chol.T, np.linalg.solve(chol, y))
    ks = _matern52(cand, x, length)
    mu = ks @ alpha
    v = np.linalg.solve(chol, ks.T)
    var = np.clip(1.0 - (v * v).sum(0), 1e-12, None)
    loglik = -0.5 * y @ alpha - np.log(np.diag(chol)).sum()
    return mu, np.sqrt(var), loglik


def expected_improvement(mu: np.ndarray, sigma: np.ndarray, best: float, xi: float = 0.01) -> np.ndarray:
    """Expected improvement below ``best`` (minimisation)."""
    z = (best - mu - xi) / sigma
    cdf = 0.5 * (1.0 + np.vectorize(math.erf)(z / math.sqrt(2.0)))
    pdf = np.exp(-0.5 * z * z) / math.sqrt(2.0 * math.pi)
    return (best - mu - xi) * cdf + sigma * pdf


class IntegerSpace:
    """All integer points of a box given by inclusive (low, high) bounds."""

    def __init__(self, bounds: list[tuple[int, int]]):
        self.bounds = bounds
        self.points = np.array(list(itertools.product(*[range(lo, hi + 1) for lo, hi in bounds])), dtype=float)
        lows = np.array([lo for lo, _ in bounds], dtype=float)
        spans = np.array([max(hi - lo, 1) for lo, hi in bounds], dtype=float)
        self.unit = (self.points - lows) / spans

    def __len__(self) -> int:
        return len(self.points)


def propose(space: IntegerSpace, tried: list[int], scores: list[float], rng: np.random.Generator,
            n_initial: int = 5) -> int:
    """Index into ``space.points`` of the next point to try; never a tried one."""
    untried = np.setdiff1d(np.arange(len(space)), np.array(tried, dtype=int))
    if len(untried) == 0:
        raise ValueError("every point of the space has been tried")
    if len(tried) < n_initial:
        return int(rng.choice(untried))
    x = space.unit[tried]
    y = np.array(scores, dtype=float)
    mean, std = y.mean(), y.std() or 1.0
    ys = (y - mean) / std
    cand = space.unit[untried]
    best_fit = None
    for length in (0.1, 0.2, 0.4, 0.8):
        mu, sigma, loglik = _posterior(x, ys, cand, length, 1e-4)
        if best_fit is None or loglik > best_fit[0]:
            best_fit = (loglik, mu, sigma)
    _, mu, sigma = best_fit
    ei = expected_improvement(mu, sigma, ys.min())
    return int(untried[int(np.argmax(ei))])
