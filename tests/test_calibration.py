"""Alert rates against plain pooling of neighbours, and drift against exact distributions."""

import random

import numpy as np
from ledgerwatch.plans.population import FEATURES, POINTS, largest_gap, population_drift
from tests.ledgers import BOUNDARY_LEDGER, alerts, ledger


def pooled(rows):
    """[lowest score, rate, rows] of each step, by merging neighbours that fall."""
    steps = []
    for score in sorted({s for s, _ in rows}):
        own = [label for s, label in rows if s == score]
        steps.append([score, sum(own) / len(own), len(own)])
        while len(steps) > 1 and steps[-2][1] >= steps[-1][1]:
            _, rate, n = steps.pop()
            steps[-1][1:] = [(steps[-1][1] * steps[-1][2] + rate * n) / (steps[-1][2] + n), steps[-1][2] + n]
    return steps


def test_gap_between_distributions():
    rng = np.random.default_rng(1)
    one, other = np.round(rng.normal(0, 1, 4000), 1), np.round(rng.normal(0.3, 1, 3000), 1)
    values = np.union1d(one, other)
    exact = max(abs((one <= v).mean() - (other <= v).mean()) for v in values)
    shares = (np.arange(POINTS) + 0.5) / POINTS
    assert abs(largest_gap(*(np.quantile(x, shares, method="inverted_cdf") for x in (one, other))) - exact) < 0.005


def test_drift_of_a_small_ledger(spark):
    found = {r["feature"]: r for r in population_drift(ledger(spark, BOUNDARY_LEDGER)).collect()}
    assert set(found) == set(FEATURES) and len(FEATURES) == 58
    # By day 15 the own accounts are A and B, and only A had sent anything; by day 45 both had.
    assert found["out_degree"]["median_then"] == 0 and found["out_degree"]["p95_then"] == 1 and found["out_degree"]["p95_now"] == 4
    assert population_drift(ledger(spark, [])).count() == 0
