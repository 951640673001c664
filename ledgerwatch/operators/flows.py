"""Outflow and inflow features over the 30, 7 and 1 days before each point.

Both directions are computed from the compact summaries: daily rows give the
counts, sums, maxima and flag shares; counterparty-day rows give the distinct
counterparties. A point with no transfer in the direction and window gets no
row here (the matrix assembly fills zeros).

By definition the 7-day distinct counts treat rows older than 7 days (and rows
with a masked counterparty) as one extra, null, counterparty. An account whose
only transfers in the window are 8 to 30 days old therefore has
``unique_to_7d = 1``, and its 7-day diversity ratio is very large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import EPSILON
from ledgerwatch.operators.lookback import LOOKBACK_DAYS, join_lookback
from ledgerwatch.operators.summaries import (
    COUNTERPARTY,
    HOLDER,
    LedgerDays,
    daily_inflow,
    daily_outflow,
    payee_days,
    payer_days,
    summarize,
)

KEY = ("acct", "event_date")

OUTFLOW_COLUMNS = (
    "txn_cnt_out_30d", "sum_out_30d", "mean_out_30d", "max_out_30d", "unique_to_30d",
    "self_ratio_out_30d", "night_ratio_out_30d", "twd_ratio_out_30d", "cross_bank_ratio_30d",
    "txn_cnt_out_7d", "sum_out_7d", "max_out_7d", "unique_to_7d", "self_ratio_out_7d",
    "night_ratio_out_7d", "twd_ratio_out_7d", "cross_bank_ratio_7d", "txn_cnt_out_1d", "sum_out_1d",
)
INFLOW_COLUMNS = (
    "txn_cnt_in_30d", "sum_in_30d", "unique_from_30d", "night_ratio_in_30d", "twd_ratio_in_30d",
    "cross_bank_ratio_in_30d", "txn_cnt_in_7d", "sum_in_7d", "unique_from_7d", "night_ratio_in_7d",
    "twd_ratio_in_7d", "cross_bank_ratio_in_7d", "txn_cnt_in_1d", "sum_in_1d",
)


def attach_to_points(summary: DataFrame, points: DataFrame, horizon: int = LOOKBACK_DAYS) -> DataFrame:
    """Summary rows of each point's account with ``1 <= d <= horizon``, plus ``d``."""
    return join_lookback(summary, HOLDER, points.select(*KEY), horizon).drop(HOLDER)


def _within(days: int) -> Column:
    return F.col("d") <= days


def _sum_within(col: str, days: int) -> Column:
    return F.sum(F.when(_within(days), F.col(col)))


def _count_within(days: int) -> Column:
    return F.coalesce(_sum_within("n", days), F.lit(0)).cast("long")


def _amount_within(days: int) -> Column:
    return F.coalesce(_sum_within("amt_sum", days), F.lit(0.0)).cast("double")


def _share(flag_sum: Column, count: Column) -> Column:
    """Mean of a 0/1 flag: null when the window has no rows."""
    return (flag_sum.cast("double") / count.cast("double")).cast("double")


def _share_within(flag_col: str, days: int) -> Column:
    return _share(_sum_within(flag_col, days), _sum_within("n", days))


def counterparty_aggregates(pair_rows: DataFrame, prefix: str) -> DataFrame:
    """Distinct counterparties (30 and 7 days) and count concentration, from counterparty-day rows.

    First reduce to one row per (point, counterparty), then aggregate per
    point: no ``count(DISTINCT)``, so no expand step and no extra exchanges.
    With ``c`` the transfers per counterparty and ``S`` their sum, the
    Herfindahl index is ``sum(c^2) / (S + eps)^2`` and the top share
    ``max(c) / (S + eps)``; a masked (null) counterparty is one counterparty.
    """
    per_cp = pair_rows.groupBy(*KEY, COUNTERPARTY).agg(
        F.sum("n").alias("c30"),
        F.sum(F.when(_within(7), F.col("n"))).alias("c7"),
        F.max(F.when(F.col("d") > 7, F.lit(1)).otherwise(F.lit(0))).alias("older"),
    )
    cp_null = F.col(COUNTERPARTY).isNull()
    total = F.sum("c30").cast("double") + F.lit(EPSILON)
    return per_cp.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias(f"{prefix}_30d"),
        (
            F.count(F.when(~cp_null & (F.col("c7") > 0), F.lit(1)))
            + F.max(F.when((F.col("older") == 1) | cp_null, F.lit(1)).otherwise(F.lit(0)))
        ).cast("long").alias(f"{prefix}_7d"),
        (F.sum(F.col("c30").cast("double") * F.col("c30").cast("double")) / (total * total)).alias("hhi"),
        (F.max("c30").cast("double") / total).alias("top_share"),
    )


def outflow_aggregates(daily_rows: DataFrame) -> DataFrame:
    """Counts, sums, maxima and flag shares of sent transfers, from daily rows with ``d``."""
    n30 = F.sum("n")
    return daily_rows.groupBy(*KEY).agg(
        n30.cast("long").alias("txn_cnt_out_30d"),
        F.coalesce(F.sum("amt_sum"), F.lit(0.0)).cast("double").alias("sum_out_30d"),
        F.when(F.sum("n_amt") > 0, F.sum("amt_sum") / F.sum("n_amt")).cast("double").alias("mean_out_30d"),
        F.max("amt_max").cast("double").alias("max_out_30d"),
        _share(F.sum("self_n"), n30).alias("self_ratio_out_30d"),
        _share(F.sum("night_n"), n30).alias("night_ratio_out_30d"),
        _share(F.sum("twd_n"), n30).alias("twd_ratio_out_30d"),
        _share(F.sum("xbank_n"), n30).alias("cross_bank_ratio_30d"),
        _count_within(7).alias("txn_cnt_out_7d"),
        _amount_within(7).alias("sum_out_7d"),
        F.max(F.when(_within(7), F.col("amt_max"))).cast("double").alias("max_out_7d"),
        _share_within("self_n", 7).alias("self_ratio_out_7d"),
        _share_within("night_n", 7).alias("night_ratio_out_7d"),
        _share_within("twd_n", 7).alias("twd_ratio_out_7d"),
        _share_within("xbank_n", 7).alias("cross_bank_ratio_7d"),
        _count_within(1).alias("txn_cnt_out_1d"),
        _amount_within(1).alias("sum_out_1d"),
        (F.max("n").cast("double") / (F.avg("n") + F.lit(EPSILON))).alias("burstiness_out_30d"),
    )


def inflow_aggregates(daily_rows: DataFrame) -> DataFrame:
    """Counts, sums and flag shares of received transfers, from daily rows with ``d``."""
    n30 = F.sum("n")
    return daily_rows.groupBy(*KEY).agg(
        n30.cast("long").alias("txn_cnt_in_30d"),
        F.coalesce(F.sum("amt_sum"), F.lit(0.0)).cast("double").alias("sum_in_30d"),
        _share(F.sum("night_n"), n30).alias("night_ratio_in_30d"),
        _share(F.sum("twd_n"), n30).alias("twd_ratio_in_30d"),
        _share(F.sum("xbank_n"), n30).alias("cross_bank_ratio_in_30d"),
        _count_within(7).alias("txn_cnt_in_7d"),
        _amount_within(7).alias("sum_in_7d"),
        _share_within("night_n", 7).alias("night_ratio_in_7d"),
        _share_within("twd_n", 7).alias("twd_ratio_in_7d"),
        _share_within("xbank_n", 7).alias("cross_bank_ratio_in_7d"),
        _count_within(1).alias("txn_cnt_in_1d"),
        _amount_within(1).alias("sum_in_1d"),
    )


def payee_aggregates(days: LedgerDays, points: DataFrame) -> DataFrame:
    """Distinct payees, ``hhi_out_30d`` and ``max_share_out_30d`` of each point that sent anything."""
    found = counterparty_aggregates(attach_to_points(payee_days(days), points), "unique_to")
    return found.withColumnsRenamed({"hhi": "hhi_out_30d", "top_share": "max_share_out_30d"})


def sent_side(flagged: DataFrame | LedgerDays, points: DataFrame) -> DataFrame:
    """Everything about transfers sent 1 to 30 days before each point, from two joins.

    The daily summary gives counts, amounts, flag shares and burstiness; the
    payee-day summary gives distinct payees, ``hhi_out_30d`` and
    ``max_share_out_30d``. One row per point that sent anything.
    """
    days = summarize(flagged)
    amounts = outflow_aggregates(attach_to_points(daily_outflow(days), points))
    payees = payee_aggregates(days, points)
    return amounts.join(payees, list(KEY), "inner")


def received_side(flagged: DataFrame | LedgerDays, points: DataFrame) -> DataFrame:
    """Everything about transfers received 1 to 30 days before each point."""
    days = summarize(flagged)
    amounts = inflow_aggregates(attach_to_points(daily_inflow(days), points))
    payers = counterparty_aggregates(attach_to_points(payer_days(days), points), "unique_from").drop("hhi", "top_share")
    return amounts.join(payers, list(KEY), "inner")


def outflow_features(flagged: DataFrame | LedgerDays, points: DataFrame) -> DataFrame:
    """19 features of transfers sent 1 to 30 days before each point."""
    return sent_side(flagged, points).select(*KEY, *OUTFLOW_COLUMNS)


def inflow_features(flagged: DataFrame | LedgerDays, points: DataFrame) -> DataFrame:
    """14 features of transfers received 1 to 30 days before each point."""
    return received_side(flagged, points).select(*KEY, *INFLOW_COLUMNS)


def flow_amounts(flagged: DataFrame | LedgerDays, points: DataFrame) -> DataFrame:
    """The outflow and inflow features that need no counterparties, for every point; null where nothing moved."""
    days = summarize(flagged)
    sent = outflow_aggregates(attach_to_points(daily_outflow(days), points))
    received = inflow_aggregates(attach_to_points(daily_inflow(days), points))
    return points.select(*KEY).join(sent, list(KEY), "left").join(received, list(KEY), "left")


def sent_amounts_by_window(flagged: DataFrame | LedgerDays, points: DataFrame) -> DataFrame:
    """Counts and sums sent over 30, 7 and 1 days for every point, zeros when nothing was sent."""
    daily = attach_to_points(daily_outflow(summarize(flagged)), points)
    sent = daily.groupBy(*KEY).agg(
        F.sum("n").cast("long").alias("txn_cnt_out_30d"),
        F.coalesce(F.sum("amt_sum"), F.lit(0.0)).cast("double").alias("sum_out_30d"),
        _count_within(7).alias("txn_cnt_out_7d"),
        _amount_within(7).alias("sum_out_7d"),
        _count_within(1).alias("txn_cnt_out_1d"),
        _amount_within(1).alias("sum_out_1d"),
    )
    zero_filled = [
        F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c)
        for c, t in (
            ("txn_cnt_out_30d", "long"), ("sum_out_30d", "double"), ("txn_cnt_out_7d", "long"),
            ("sum_out_7d", "double"), ("txn_cnt_out_1d", "long"), ("sum_out_1d", "double"),
        )
    ]
    return points.select(*KEY).join(sent, list(KEY), "left").select(*KEY, *zero_filled)
