"""Observation points: ``(acct, event_date, label)``, an account seen at the start of a day.

Positives are alerted accounts on their alert day plus copies moved a few days
earlier, so the model also learns what an account looks like shortly before it
is alerted. Negatives are unlabeled candidates seen on the ledger's last day.
Scoring points are the distinct candidates on that same day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Days by which each alert point is copied back in time.
BACKDATING_OFFSETS: tuple[int, ...] = (1, 3, 7)

POINT_KEY = ("acct", "event_date")
POINT_COLUMNS = ("acct", "event_date", "label")


def positive_observations(alerts: DataFrame) -> DataFrame:
    """One label-1 point per alert row, on the alert day (repeats kept)."""
    return alerts.select(
        F.col("acct"),
        F.col("event_date").cast("long").alias("event_date"),
        F.lit(1).cast("long").alias("label"),
    )


def unlabeled_observations(candidates: DataFrame, horizon: Column) -> DataFrame:
    """Training negatives: every candidate row with label 0, on day ``horizon``.

    Repeated candidate rows stay repeated; candidates labelled 1 or null are
    only scored, never used as negatives.
    """
    return candidates.where(F.col("label") == 0).select(
        F.col("acct"),
        horizon.cast("long").alias("event_date"),
        F.lit(0).cast("long").alias("label"),
    )


def backdated_observations(positives: DataFrame, offsets: Sequence[int] = BACKDATING_OFFSETS) -> DataFrame:
    """Copies of each positive point moved ``offset`` days earlier, kept when the day is > 0."""
    shifted = positives.select(
        "acct",
        F.explode(F.array(*[F.lit(int(o)).cast("long") for o in offsets])).alias("offset"),
        "event_date",
        "label",
    )
    return shifted.select(
        "acct", (F.col("event_date") - F.col("offset")).alias("event_date"), "label"
    ).where(F.col("event_date") > 0)


def distinct_positives(positives: DataFrame, offsets: Sequence[int] = BACKDATING_OFFSETS) -> DataFrame:
    """Original and back-dated positives, once per ``(acct, event_date)``.

    The original day is kept even when it is 0 or negative; only the copies are
    filtered to positive days.
    """
    return backdated_observations(positives, offsets).unionByName(positives).distinct()


def training_observations(
    alerts: DataFrame, candidates: DataFrame, horizon: Column, offsets: Sequence[int] = BACKDATING_OFFSETS
) -> DataFrame:
    """Distinct positives plus every label-0 candidate row (union all, repeats kept)."""
    return distinct_positives(positive_observations(alerts), offsets).unionByName(
        unlabeled_observations(candidates, horizon)
    )


def scoring_observations(candidates: DataFrame, horizon: Column) -> DataFrame:
    """One point per distinct candidate on day ``horizon``, label 0 as a placeholder."""
    return (
        candidates.select("acct")
        .distinct()
        .select("acct", horizon.cast("long").alias("event_date"), F.lit(0).cast("long").alias("label"))
    )


def observation_keys(
    alerts: DataFrame, candidates: DataFrame, horizon: Column, offsets: Sequence[int] = BACKDATING_OFFSETS
) -> DataFrame:
    """Every distinct ``(acct, event_date)`` that needs features, training and scoring together.

    Features are computed once per key and joined back to each matrix, so a key
    listed several times is never joined to the ledger several times.
    """
    positives = distinct_positives(positive_observations(alerts), offsets).select(*POINT_KEY)
    scoring = scoring_observations(candidates, horizon).select(*POINT_KEY)
    return positives.unionByName(scoring).distinct()


def duplicate_observation_keys(training: DataFrame) -> DataFrame:
    """Training keys present more than once, with their row and positive counts."""
    return (
        training.groupBy(*POINT_KEY)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("label")).cast("long").alias("n_positive"))
        .where(F.col("n_rows") > 1)
    )
