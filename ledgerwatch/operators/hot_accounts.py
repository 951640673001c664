"""Accounts that hold a large share of the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Share of all ledger rows from which an account is listed in the hot-account report.
HOT_REPORT_SHARE = 0.01


def account_row_counts(ledger: DataFrame) -> DataFrame:
    """``(acct, sent_rows, received_rows)``: ledger rows each account pays and receives.

    Each ledger row contributes one payer and one payee entry to a single
    aggregation, which Spark combines map-side, so a hub leaves every task as
    one partial row. A self transfer counts once on each side; a masked
    (null) payee counts for no account.
    """
    sides = ledger.select(
        F.explode(
            F.array(
                F.struct(F.col("from_acct").alias("acct"), F.lit(1).alias("sent"), F.lit(0).alias("received")),
                F.struct(F.col("to_acct").alias("acct"), F.lit(0).alias("sent"), F.lit(1).alias("received")),
            )
        ).alias("side")
    ).select("side.*")
    return (
        sides.where(F.col("acct").isNotNull())
        .groupBy("acct")
        .agg(F.sum("sent").cast("long").alias("sent_rows"), F.sum("received").cast("long").alias("received_rows"))
    )


def hot_account_report(ledger: DataFrame, min_share: float = HOT_REPORT_SHARE) -> DataFrame:
    """Accounts holding at least ``min_share`` of all ledger rows on either side, heaviest first.

    Columns: ``acct``, ``sent_rows``, ``received_rows`` and their shares of the
    ledger's row count. At most ``2 / min_share`` accounts are listed.
    """
    total = ledger.count()
    counts = account_row_counts(ledger)
    return (
        counts.where(F.greatest("sent_rows", "received_rows") >= F.lit(min_share * total))
        .select(
            "acct",
            "sent_rows",
            "received_rows",
            (F.col("sent_rows") / F.lit(float(max(total, 1)))).alias("sent_share"),
            (F.col("received_rows") / F.lit(float(max(total, 1)))).alias("received_share"),
        )
        .orderBy(F.desc(F.greatest("sent_rows", "received_rows")), "acct")
    )
