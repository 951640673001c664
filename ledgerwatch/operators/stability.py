"""Stability of an account's outgoing transfers in the 30 days before a point.

* Timing regularity: the hour gaps between consecutive transfers, ordered by
  the hour index ``txn_date * 24 + hour``. Their mean and coefficient of
  variation.
* Payee concentration: Herfindahl index and top-payee share of the transfer
  counts per payee (amounts are ignored).
* Burstiness: the busiest day's count over the mean count of active days.

The gap statistics need no per-transfer ordering. Gaps telescope, so their sum
is ``last index - first index``; transfers in the same hour add zero gaps; and
the sum of squared gaps only needs the distinct hour indices of the window, at
most 30 * 24 of them per point. That keeps the window function's partitions
bounded even for a hub account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions import EPSILON, guarded_ratio
from ledgerwatch.operators.flows import attach_to_points, payee_aggregates, sent_side
from ledgerwatch.operators.lookback import join_lookback
from ledgerwatch.operators.summaries import LedgerDays, daily_outflow, summarize

KEY = ("acct", "event_date")
STABILITY_COLUMNS = (
    "avg_interval_out_30d", "cv_interval_out_30d", "hhi_out_30d", "max_share_out_30d", "burstiness_out_30d",
)


def transfer_gaps(flagged: DataFrame, points: DataFrame) -> DataFrame:
    """Every (point, sent transfer) pair of the 30-day window with its hour gap.

    ``interval_hours`` is the hour index minus the previous index of the same
    point; null for the first indexed row and for rows without an hour. Of
    several rows in the same hour, one carries the gap from the previous hour and
    the others 0. Equal transfers are counted first and listed again at the end, so
    windows only see the distinct hours of a point, at most 720.
    """
    index = (F.col("txn_date") * 24 + F.col("txn_hour")).cast("long").alias("time_idx")
    rows = join_lookback(flagged, "from_acct", points.select(*KEY)).select(*KEY, "to_acct", "txn_date", "txn_amt", index)
    timed = rows.where("time_idx is not null").groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    own = F.struct("to_acct", "txn_amt")
    hours = timed.groupBy(*KEY, "time_idx").agg(F.min(own).alias("carrier"))
    before = F.lag("time_idx").over(Window.partitionBy(*KEY).orderBy("time_idx"))
    hours = hours.withColumn("gap", F.col("time_idx") - before)
    listed = timed.join(hours, [*KEY, "time_idx"]).select(
        *rows.columns, "gap", own.eqNullSafe(F.col("carrier")).alias("carries"), F.explode(F.sequence(F.lit(1), "n")).alias("k")
    )
    gap = F.when(F.col("carries") & (F.col("k") == 1), F.col("gap")).otherwise(F.lit(0).cast("long"))
    untimed = rows.where("time_idx is null").withColumn("interval_hours", F.lit(None).cast("long"))
    return listed.select(*rows.columns, gap.alias("interval_hours")).union(untimed)


def interval_aggregates(hour_rows: DataFrame) -> DataFrame:
    """Mean and CV of hour gaps from (point, hour index, count) rows.

    With ``m`` gaps, ``S1`` their sum and ``S2`` the sum of their squares, the
    sample variance is ``(m * S2 - S1^2) / (m * (m - 1))``; all three are exact
    integers, so only the final division rounds. The mean needs one gap and
    the deviation two; with fewer the feature is 0.
    """
    ordered = Window.partitionBy(*KEY).orderBy("time_idx")
    with_prev = hour_rows.withColumn("gap", F.col("time_idx") - F.lag("time_idx").over(ordered))
    per_point = with_prev.groupBy(*KEY).agg(
        (F.sum("n") - 1).cast("long").alias("m"),
        (F.max("time_idx") - F.min("time_idx")).cast("long").alias("s1"),
        F.coalesce(F.sum(F.col("gap") * F.col("gap")), F.lit(0)).cast("long").alias("s2"),
    )
    m, s1, s2 = F.col("m"), F.col("s1"), F.col("s2")
    mean = F.when(m >= 1, s1.cast("double") / m.cast("double"))
    variance = (m * s2 - s1 * s1).cast("double") / (m * (m - 1)).cast("double")
    cv = F.when(m >= 2, F.sqrt(F.greatest(variance, F.lit(0.0))) / (mean + F.lit(EPSILON)))
    return per_point.select(
        *KEY,
        F.coalesce(mean, F.lit(0.0)).alias("avg_interval_out_30d"),
        F.coalesce(cv, F.lit(0.0)).alias("cv_interval_out_30d"),
    )


def interval_gaps(flagged: DataFrame | LedgerDays, points: DataFrame) -> DataFrame:
    """Mean and CV of hour gaps, per point with at least one sent transfer that has an hour."""
    return interval_aggregates(attach_to_points(summarize(flagged).hours, points))


def interval_features(flagged: DataFrame | LedgerDays, points: DataFrame) -> DataFrame:
    """Mean and CV of hour gaps between sent transfers, per point with any sent transfer.

    A point whose transfers all lack an hour has no gap and gets 0 for both.
    """
    active = attach_to_points(daily_outflow(summarize(flagged)), points).select(*KEY).distinct()
    return active.join(interval_gaps(flagged, points), list(KEY), "left").select(
        *KEY,
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("avg_interval_out_30d", "cv_interval_out_30d")],
    )


def concentration_features(flagged: DataFrame | LedgerDays, points: DataFrame) -> DataFrame:
    """Payee concentration of sent transfer counts, per point with a sent transfer."""
    return payee_aggregates(summarize(flagged), points).select(*KEY, "hhi_out_30d", "max_share_out_30d")


def burstiness_features(flagged: DataFrame | LedgerDays, points: DataFrame) -> DataFrame:
    """Busiest day's count over the mean count of active days, per point with a sent transfer."""
    daily = attach_to_points(daily_outflow(summarize(flagged)), points)
    per_point = daily.groupBy(*KEY).agg(F.max("n").alias("top"), F.avg("n").alias("mean"))
    return per_point.select(*KEY, guarded_ratio("top", "mean").alias("burstiness_out_30d"))


def stability_from(sent: DataFrame, intervals: DataFrame) -> DataFrame:
    """The five stability features of the points in ``sent`` (see ``flows.sent_side``), zero-filled."""
    joined = sent.select(*KEY, "hhi_out_30d", "max_share_out_30d", "burstiness_out_30d").join(
        intervals, list(KEY), "left"
    )
    return joined.select(*KEY, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in STABILITY_COLUMNS])


def stability_features(flagged: DataFrame | LedgerDays, points: DataFrame) -> DataFrame:
    """The five stability features for every point with a sent transfer, zero-filled."""
    return stability_from(sent_side(flagged, points), interval_gaps(flagged, points))
