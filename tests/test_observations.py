"""Observation points: alert copies, negatives and scoring points."""

from pyspark.sql import functions as F

from ledgerwatch.operators.observations import (
    distinct_positives,
    observation_keys,
    positive_observations,
    scoring_observations,
    training_observations,
)
from tests.ledgers import alerts, candidates


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_alert_copies_and_negatives(spark):
    a = alerts(spark, [("A1", 10)])
    c = candidates(spark, [("A2", 0), ("A3", 1)])
    got = _rows(training_observations(a, c, F.lit(20), offsets=(1, 3)))
    assert got == sorted([("A1", 10, 1), ("A1", 9, 1), ("A1", 7, 1), ("A2", 20, 0)])


def test_only_copies_are_filtered_to_positive_days(spark):
    a = alerts(spark, [("X", 3), ("Y", 0)])
    got = _rows(distinct_positives(positive_observations(a)))
    assert got == sorted([("X", 3, 1), ("X", 2, 1), ("Y", 0, 1)])


def test_overlapping_copies_appear_once(spark):
    a = alerts(spark, [("X", 10), ("X", 9), ("X", 10)])
    got = _rows(distinct_positives(positive_observations(a), offsets=(1,)))
    assert got == [("X", 8, 1), ("X", 9, 1), ("X", 10, 1)]


def test_repeated_candidate_trains_twice_and_scores_once(spark):
    a = alerts(spark, [("Q", 5)])
    c = candidates(spark, [("A", 0), ("A", 0), ("B", None), ("C", 1)])
    train = _rows(training_observations(a, c, F.lit(30)))
    assert [r for r in train if r[0] == "A"] == [("A", 30, 0), ("A", 30, 0)]
    assert not [r for r in train if r[0] in ("B", "C")]
    scoring = _rows(scoring_observations(c, F.lit(30)))
    assert scoring == [("A", 30, 0), ("B", 30, 0), ("C", 30, 0)]
    keys = _rows(observation_keys(a, c, F.lit(30)))
    assert len(keys) == len(set(keys))
    assert ("A", 30) in keys and ("Q", 5) in keys and ("Q", 4) in keys
