"""Top-fraction flags, the exact cutoff and the threshold F1 curve."""

import random

import pytest

from ledgerwatch.functions import threshold_grid
from ledgerwatch.operators.ranking import flag_cutoff, flag_top_fraction, kth_largest, threshold_f1_curve, top_count


def _scores(spark, values):
    return spark.createDataFrame([(f"a{i}", float(v)) for i, v in enumerate(values)], "acct string, score double")


def test_ties_at_the_cutoff_are_all_flagged(spark):
    scored = _scores(spark, [0.9, 0.8, 0.8, 0.1])
    flags = sorted(r["flagged"] for r in flag_top_fraction(scored, pct=0.5).collect())
    assert flags == [0, 1, 1, 1]
    flags = sorted(r["flagged"] for r in flag_top_fraction(scored, pct=0.05).collect())
    assert flags == [0, 0, 0, 1]


def test_k_is_truncated_in_doubles():
    assert top_count(100, 0.29) == 28
    assert top_count(3, 0.05) == 1
    assert top_count(1000, 0.05) == 50


def test_cutoff_row_and_empty_input(spark):
    row = flag_cutoff(spark, _scores(spark, [0.9, 0.8, 0.8, 0.1]), pct=0.5).first()
    assert (row["n"], row["k"], row["cutoff"], row["flagged"]) == (4, 2, 0.8, 3)
    empty = spark.createDataFrame([], "acct string, score double")
    assert flag_cutoff(spark, empty).count() == 0
    assert flag_top_fraction(empty).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_bucketed_search_matches_a_sort(spark, seed):
    rng = random.Random(seed)
    # Heavy ties and a tight cluster force several refinement rounds.
    values = [rng.choice([0.1, 0.5, 0.5, 0.9]) for _ in range(300)]
    values += [0.5 + rng.random() * 1e-9 for _ in range(300)] + [rng.random() for _ in range(400)]
    scored = _scores(spark, values)
    ordered = sorted(values, reverse=True)
    for k in (1, 7, 250, 600, 999, 1000):
        assert kth_largest(scored, k, direct_rows=10, buckets=8) == ordered[k - 1]
    assert kth_largest(scored, 1001, direct_rows=10, buckets=8) is None


def test_f1_curve_counts_strictly_above(spark):
    rows = [("a", 0.9, 1), ("b", 0.5, 1), ("c", 0.6, 0), ("d", 0.1, 0)]
    scored = spark.createDataFrame(rows, "acct string, score double, label long")
    curve = {r["threshold"]: r["f1"] for r in threshold_f1_curve(scored, [0.5, 0.95, 0.05]).collect()}
    assert curve[0.5] == pytest.approx(0.5)
    assert curve[0.95] == 0.0
    assert curve[0.05] == pytest.approx(2 * 2 / (2 * 2 + 2))


def test_default_grid():
    grid = threshold_grid()
    assert len(grid) == 49 and grid[0] == 0.02 and grid[-1] == pytest.approx(0.98)
    assert grid == [0.02 + i * (0.96 / 48) for i in range(49)]
