"""Transfers to or from alerted accounts, reported while the ledger arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.sources.tables import TRANSACTION_COLUMNS


def alert_hits(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Ledger rows whose payer or payee was alerted on their day or earlier, with the first alert day of each.

    ``ledger`` may be a stream: no row waits for another, so order and lateness do
    not matter.
    """
    for side in ("payer", "payee"):
        acct, day = "from_acct" if side == "payer" else "to_acct", f"{side}_alert_day"
        first = alerts.groupBy(F.col("acct").alias(f"{side}_acct")).agg(F.min("event_date").alias(day))
        ledger = ledger.join(first, F.col(acct) == F.col(f"{side}_acct"), "left").drop(f"{side}_acct")
        ledger = ledger.withColumn(day, F.when(F.col(day) <= F.col("txn_date"), F.col(day)))
    names = [name for name, _ in TRANSACTION_COLUMNS]
    return ledger.select(*names, "payer_alert_day", "payee_alert_day").filter("payer_alert_day is not null or payee_alert_day is not null")


def write_alert_hits(ledger_stream: DataFrame, alerts: DataFrame, output_dir: str, progress_dir: str, once: bool = False) -> StreamingQuery:
    """Append hits to Parquet files in ``output_dir`` as they are found; with ``once``, stop after what is there now.

    ``progress_dir`` remembers which ledger files are done. Started again with the
    same folders after a stop or failure, the query goes on where it was, and
    readers of ``output_dir`` see every hit exactly once.
    """
    writer = alert_hits(ledger_stream, alerts).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", output_dir).option("checkpointLocation", progress_dir)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")).start()
