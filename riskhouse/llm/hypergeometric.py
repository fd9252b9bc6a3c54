"""Hypergeometric draws for counts of any size.

numpy draws them for populations below a billion.  Beyond that, candidates come from a hat over
the distribution, which is log-concave, and are accepted by their exact probability (Devroye,
"Non-Uniform Random Variate Generation", 1986, chapter X).
"""

from __future__ import annotations

import math

import numpy as np

LIBRARY_LIMIT = 10**9


def split_sample(draw: np.random.Generator, room: np.ndarray, count: int) -> np.ndarray:
    """How many of ``count`` rows, taken at random from classes of these sizes, are of each class."""
    rest = int(room.sum())
    if rest < LIBRARY_LIMIT:
        return draw.multivariate_hypergeometric(room, count, method="marginals")
    taken = np.zeros(len(room), np.int64)
    for i, size in enumerate(room.tolist()):
        rest -= size
        taken[i] = hypergeometric(draw, size, rest, count)
        count -= int(taken[i])
    return taken


def hypergeometric(draw: np.random.Generator, good: int, bad: int, count: int, limit: int = LIBRARY_LIMIT) -> int:
    """How many of ``count`` rows taken from ``good + bad`` are good."""
    least, most = max(0, count - bad), min(count, good)
    if least == most:
        return least
    if good + bad < limit:
        return int(draw.hypergeometric(good, bad, count))
    mode = min(max((count + 1) * (good + 1) // (good + bad + 2), least), most)
    highest = _log_probability(mode, good, bad, count)
    peak = math.exp(highest)
    width = 1 + peak / 2
    while True:
        if draw.random() <= width / (1 + width):
            away = draw.random() * width / peak
        else:
            away = (width + draw.exponential()) / peak
        found = mode + (1 if draw.random() < 0.5 else -1) * round(away)
        if least <= found <= most:
            hat = min(0.0, width - peak * away)
            if math.log(1 - draw.random()) + hat <= _log_probability(found, good, bad, count) - highest:
                return found


def _log_probability(found: int, good: int, bad: int, count: int) -> float:
    """By three binomials, whose large parts cancel before they are added (Loader, 2000)."""
    share = count / (good + bad)
    return _log_binomial(found, good, share) + _log_binomial(count - found, bad, share) - _log_binomial(count, good + bad, share)


def _log_binomial(hits: int, trials: int, share: float) -> float:
    if hits == 0:
        return trials * math.log1p(-share)
    if hits == trials:
        return trials * math.log(share)
    misses = trials - hits
    away = _distance(hits, trials * share) + _distance(misses, trials * (1 - share))
    spread = math.log(trials / (2 * math.pi * hits) / misses) / 2
    return _stirling_error(trials) - _stirling_error(hits) - _stirling_error(misses) - away + spread


def _distance(x: float, mean: float) -> float:
    return x * math.log1p((x - mean) / mean) - (x - mean)


def _stirling_error(n: int) -> float:
    """What Stirling's formula lacks of ln(n!)."""
    if n < 16:
        return math.lgamma(n + 1) - (n + 0.5) * math.log(n) + n - math.log(2 * math.pi) / 2
    return 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
