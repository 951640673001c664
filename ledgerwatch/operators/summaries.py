"""Compact summaries of the flagged ledger, the inputs of every per-point feature.

Every feature depends on the ledger only through its rows per payer, payee and
day, or per payer and hour. ``summarize`` reduces the ledger to these two tables
with map-side combined aggregations, and everything else is derived from them, so
a job that needs many features reads the ledger twice, however many there are.

The derived summaries name the account they describe ``holder`` and the other side
``counterparty``. Null holders (a masked payee) are a group of their own and never
match a point.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDER = "holder"
COUNTERPARTY = "counterparty"

# So many accounts, as hashes, are still sent to every task: about 100 MB.
MOST_ACCOUNTS = 2_000_000

FLAG_SUMS = {
    "self_n": "is_self_flag", "night_n": "is_night", "twd_n": "is_twd",
    "xbank_out_n": "is_cross_bank_out", "xbank_in_n": "is_cross_bank_in",
}


@dataclass
class LedgerDays:
    """``pairs``: one row per payer, payee and day; ``hours``: one per payer and hour index ``txn_date * 24 + txn_hour``."""

    pairs: DataFrame
    hours: DataFrame

    def checkpoint(self) -> "LedgerDays":
        return LedgerDays(self.pairs.checkpoint(), self.hours.checkpoint())


def with_known_ends(rows: DataFrame, accounts: DataFrame, sides: Sequence[str] = ("from_acct", "to_acct"), how: str = "left") -> DataFrame:
    """Ledger rows with ``_from_acct`` and ``_to_acct``, which are null if that side is none of ``accounts`` (acct).

    Accounts are compared by hash, so a few others may count as known: this only narrows
    down what a later join has to read. The hashes are sent to every task.
    """
    for side in sides:
        hashes = accounts.select(F.xxhash64("acct").alias(f"_{side}")).distinct()
        rows = rows.join(F.broadcast(hashes), F.xxhash64(side) == F.col(f"_{side}"), how)
    return rows


def summarize(flagged: DataFrame | LedgerDays, accounts: DataFrame | None = None, most_accounts: int = MOST_ACCOUNTS) -> LedgerDays:
    """Both tables of a flagged ledger; tables that are ready pass through.

    Rows without an hour have no index and are left out of ``hours``; they never
    take part in a gap.

    If only the features of ``accounts`` (acct) are wanted, transfers between others are
    summed up by day without their names: they are still read and checked, but hardly
    shuffled. With over ``most_accounts`` rows there, all names are kept.
    """
    if isinstance(flagged, LedgerDays):
        return flagged
    named = timed = flagged
    if accounts is not None and accounts.count() <= most_accounts:
        named, wanted = with_known_ends(flagged, accounts), F.coalesce("_from_acct", "_to_acct").isNotNull()
        named = named.withColumns({side: F.when(wanted, F.col(side)) for side in ("from_acct", "to_acct")})
        timed = with_known_ends(flagged, accounts, ["from_acct"], "left_semi")
    pairs = named.groupBy("from_acct", "to_acct", "txn_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("txn_amt").alias("n_amt"),
        F.sum("txn_amt").alias("amt_sum"),
        F.max("txn_amt").alias("amt_max"),
        *[F.sum(flag).cast("long").alias(name) for name, flag in FLAG_SUMS.items()],
    )
    index = (F.col("txn_date") * 24 + F.col("txn_hour")).cast("long").alias("time_idx")
    hours = timed.where("txn_hour is not null").groupBy(F.col("from_acct").alias(HOLDER), "txn_date", index)
    return LedgerDays(pairs, hours.agg(F.count(F.lit(1)).alias("n")))


def _sums(*names: str):
    return [F.sum(name).alias(name) for name in names]


def daily_outflow(days: LedgerDays) -> DataFrame:
    """Per payer and day: transfer count, amount count, sum and max, and flag sums."""
    return days.pairs.groupBy(F.col("from_acct").alias(HOLDER), "txn_date").agg(
        *_sums("n", "n_amt", "amt_sum", "self_n", "night_n", "twd_n"),
        F.max("amt_max").alias("amt_max"),
        F.sum("xbank_out_n").alias("xbank_n"),
    )


def daily_inflow(days: LedgerDays) -> DataFrame:
    """Per payee and day: transfer count, amount sum and flag sums."""
    return days.pairs.groupBy(F.col("to_acct").alias(HOLDER), "txn_date").agg(
        *_sums("n", "amt_sum", "night_n", "twd_n"), F.sum("xbank_in_n").alias("xbank_n")
    )


def payee_days(days: LedgerDays) -> DataFrame:
    """Per payer, payee and day: number of transfers (a null payee is one payee)."""
    return days.pairs.select(F.col("from_acct").alias(HOLDER), F.col("to_acct").alias(COUNTERPARTY), "txn_date", "n")


def payer_days(days: LedgerDays) -> DataFrame:
    """Per payee, payer and day: number of transfers."""
    return days.pairs.select(F.col("to_acct").alias(HOLDER), F.col("from_acct").alias(COUNTERPARTY), "txn_date", "n")


def active_days_out(days: LedgerDays) -> DataFrame:
    """Distinct (payer, day) pairs: the days on which an account sent anything."""
    return days.pairs.select(F.col("from_acct").alias(HOLDER), "txn_date").distinct()
