"""Look-back joins: observation points paired with ledger rows of the days before them.

``d = event_date - txn_date`` is how many days before the point a row was
posted. The look-back window is ``1 <= d <= 30``: the observation day itself and
later days never count, so the 1-day window means "yesterday".

These joins return one row per (point, ledger row) pair. The feature
operators do not use them directly: they join the same points to compact
per-account-day summaries (see ``summaries``), which gives the same features
with a fan-out bounded by the number of days instead of the number of
transfers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Longest look-back, in days.
LOOKBACK_DAYS = 30

LOOKBACK_OUTPUT = ("acct", "event_date", "to_acct", "from_acct", "txn_amt", "txn_date", "txn_time", "d")


def join_lookback(rows: DataFrame, key: str, points: DataFrame, horizon: int = LOOKBACK_DAYS) -> DataFrame:
    """Each point with the rows of its account that are ``1..horizon`` days older, and ``d``, their age.

    A point is spread over its look-back days and meets the rows by account and
    day. So the rows of an account that holds a large part of the ledger are dealt
    to as many tasks as there are days, and no join has to compare ranges.
    """
    ages = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("d")
    days = points.select("acct", "event_date", ages).withColumn("day", F.col("event_date") - F.col("d"))
    joined = rows.join(days, (rows[key] == days["acct"]) & (rows["txn_date"] == days["day"]))
    return joined.drop("day").withColumn("d", F.col("d").cast("long"))


def outgoing_lookback_join(
    ledger: DataFrame, points: DataFrame, horizon: int = LOOKBACK_DAYS
) -> DataFrame:
    """Each point with the transfers its account sent ``1..horizon`` days before.

    Repeated ledger rows give repeated pairs; points without pairs are absent.
    """
    return join_lookback(ledger, "from_acct", points, horizon).select(*LOOKBACK_OUTPUT)


def incoming_lookback_join(
    ledger: DataFrame, points: DataFrame, horizon: int = LOOKBACK_DAYS
) -> DataFrame:
    """Each point with the transfers its account received ``1..horizon`` days before."""
    return join_lookback(ledger, "to_acct", points, horizon).select(*LOOKBACK_OUTPUT)


def history_join(ledger: DataFrame, points: DataFrame) -> DataFrame:
    """Each point with everything its account sent on any earlier day."""
    earlier = (ledger["from_acct"] == points["acct"]) & (ledger["txn_date"] < points["event_date"])
    return ledger.join(points, earlier).select("acct", "event_date", "to_acct", "txn_amt", "txn_date")
