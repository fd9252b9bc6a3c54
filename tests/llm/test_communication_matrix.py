"""The counts of a uniform shuffle, against exact probabilities."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskhouse.llm.hypergeometric import hypergeometric
from riskhouse.llm.shard_shuffle import communication_matrix


@pytest.mark.parametrize("good,bad,count", [(7, 9, 5), (300, 500, 100), (40, 3, 41)])
def test_draws_follow_exact_probabilities(good, bad, count):
    draw, n = np.random.default_rng(1), 20_000
    got = np.bincount([hypergeometric(draw, good, bad, count, limit=0) for _ in range(n)], minlength=good + 1)
    ways = [math.comb(good, k) * math.comb(bad, count - k) if k <= count else 0 for k in range(good + 1)]
    want = np.array([w / math.comb(good + bad, count) for w in ways]) * n
    assert (got[want == 0] == 0).all()
    often = want > 5
    assert ((got - want)[often] ** 2 / want[often]).sum() < often.sum() + 5 * math.sqrt(2 * often.sum())


def test_matrix_sums_and_spread():
    counts = [0, 5, 1000, 1, 333]
    runs = np.array([communication_matrix(counts, 4, seed) for seed in range(400)])
    assert (runs.sum(axis=2) == counts).all()
    assert np.ptp(runs.sum(axis=1), axis=1).max() <= 1
    share, total = 335 / 1339, 1339
    sent = runs[:, 2, 0]
    variance = 1000 * share * (1 - share) * (total - 1000) / (total - 1)
    assert abs(sent.mean() - 1000 * share) < 4 * math.sqrt(variance / 400) and 0.75 < sent.var() / variance < 1.3


def test_matrix_of_billions_of_rows():
    counts = [500_000_000, 500_000_000, 1_100_000_000, 60_000_000_000]
    runs = np.array([communication_matrix(counts, 8, seed) for seed in range(200)])
    assert (runs.sum(axis=2) == counts).all() and np.ptp(runs.sum(axis=1), axis=1).max() <= 1
    total, share = sum(counts), 1 / 8
    for i, n in enumerate(counts):
        variance = n * share * (1 - share) * (total - n) / (total - 1)
        assert 0.7 < runs[:, i].var() / variance < 1.35
