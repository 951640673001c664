"""Payments split into bursts of smaller transfers that stay below a limit each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import HOME_CURRENCY, hour_of_day
from ledgerwatch.operators.dwell_time import cents, paid_rows


def split_payments(ledger: DataFrame, limit: int = 50_000, hours: int = 6) -> DataFrame:
    """Bursts of at least two transfers below ``limit`` that together reach it: one row for each.

    In a burst, each transfer of a payer to a payee comes at most ``hours`` hours after
    the one before. Only home-currency rows with a time count; others neither
    belong to a burst nor end it. Transfers are summed per hour before bursts are
    formed, so no pair of accounts has more rows than the calendar has hours.
    """
    rows = paid_rows(ledger).filter((F.col("currency_type") == HOME_CURRENCY) & (F.col("txn_amt") < limit))
    rows = rows.filter("to_acct is not null and txn_time is not null")
    hour = (F.col("txn_date") * 24 + hour_of_day("txn_time")).alias("hour")
    hourly = rows.groupBy("from_acct", "to_acct", hour).agg(F.count("*").alias("n"), F.sum(cents()).alias("cents"))
    burst = F.session_window(F.timestamp_seconds(F.col("hour") * 3600), f"{hours * 3600 + 1} seconds")
    found = hourly.groupBy("from_acct", "to_acct", burst).agg(
        F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"), F.sum("n").alias("n_transfers"), F.sum("cents").alias("cents")
    )
    found = found.filter((F.col("n_transfers") >= 2) & (F.col("cents") >= 100 * limit))
    return found.select("from_acct", "to_acct", "start_hour", "end_hour", "n_transfers", (F.col("cents") / 100).alias("total"))
