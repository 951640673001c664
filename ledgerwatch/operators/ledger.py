"""Ledger preparation: normalised codes, the hour of day and five 0/1 flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import (
    cross_bank_in_flag,
    cross_bank_out_flag,
    home_currency_flag,
    hour_of_day,
    night_flag,
    self_transfer_flag,
)
from ledgerwatch.sources.tables import TRANSACTION_COLUMNS

LEDGER_COLUMNS = tuple(name for name, _ in TRANSACTION_COLUMNS)
FLAG_COLUMNS = ("is_self_flag", "is_night", "is_twd", "is_cross_bank_out", "is_cross_bank_in")


def normalize_transactions(tx: DataFrame) -> DataFrame:
    """Upper-case ``is_self_txn`` and add ``txn_hour``; no row is dropped.

    Only the self-transfer code is case-folded; currency and bank codes stay
    literal. A malformed hour fails the job (see ``hour_of_day``).
    """
    return tx.select(
        *[F.upper("is_self_txn").alias(c) if c == "is_self_txn" else F.col(c) for c in LEDGER_COLUMNS],
        hour_of_day("txn_time").alias("txn_hour"),
    )


def flag_columns() -> list[Column]:
    """The five 0/1 flags over a normalised ledger row; a null input gives 0."""
    return [
        self_transfer_flag("is_self_txn").alias("is_self_flag"),
        night_flag("txn_hour").alias("is_night"),
        home_currency_flag("currency_type").alias("is_twd"),
        cross_bank_out_flag().alias("is_cross_bank_out"),
        cross_bank_in_flag().alias("is_cross_bank_in"),
    ]


def transaction_flags(normalized: DataFrame) -> DataFrame:
    """Add the five flags to a normalised ledger (output of ``normalize_transactions``)."""
    return normalized.select("*", *flag_columns())


def prepare_ledger(tx: DataFrame) -> DataFrame:
    """``normalize_transactions`` followed by ``transaction_flags``."""
    return transaction_flags(normalize_transactions(tx))


def ledger_horizon(tx: DataFrame) -> DataFrame:
    """One row, ``max_date``: the last day present in the ledger."""
    return tx.agg(F.max("txn_date").cast("long").alias("max_date"))


def horizon_value(tx: DataFrame) -> Column:
    """The ledger's last day as a scalar-subquery column, evaluated once per query."""
    return ledger_horizon(tx).scalar()
