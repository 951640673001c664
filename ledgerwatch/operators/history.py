"""Account history before each point: active days, recency, tenure and first day.

Only outgoing transfers count, at any age before the observation day. The
ledger is first reduced to distinct (payer, day) pairs, so each point meets at
most one row per calendar day of its account, however busy the account is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.summaries import HOLDER, LedgerDays, active_days_out, summarize

KEY = ("acct", "event_date")
HISTORY_COLUMNS = ("history_active_days", "days_since_last_txn_out", "days_from_first_txn", "first_txn_date_out")


def history_features(flagged: DataFrame | LedgerDays, points: DataFrame) -> DataFrame:
    """Per point with any earlier outgoing transfer.

    ``days_since_last_txn_out`` and ``days_from_first_txn`` are the scalar day
    differences as doubles, so the model can use them.
    """
    active = active_days_out(summarize(flagged))
    days = active.join(points.select(*KEY), (F.col(HOLDER) == F.col("acct")) & (F.col("txn_date") < F.col("event_date")))
    return days.groupBy(*KEY).agg(
        F.count(F.lit(1)).cast("long").alias("history_active_days"),
        (F.col("event_date") - F.max("txn_date")).cast("double").alias("days_since_last_txn_out"),
        (F.col("event_date") - F.min("txn_date")).cast("double").alias("days_from_first_txn"),
        F.min("txn_date").cast("long").alias("first_txn_date_out"),
    )
