"""Following money from alerted accounts through later transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.account_keys import account_keys, both_ends


def money_trail(ledger: DataFrame, alerts: DataFrame, days_before: int = 30) -> DataFrame:
    """Every account that money from an alerted account could have reached: acct, hops, first_day.

    An alerted account counts as reached ``days_before`` days before its first
    alert. A transfer passes money on if its payer was reached on its day or
    earlier. ``hops`` is the fewest transfers of any chain to the account,
    ``first_day`` the earliest day on which any chain reaches it.

    Each round adds one transfer to the chains, and only from accounts whose
    first day moved in the round before, so the work shrinks as days settle.
    """
    moves = ledger.filter("to_acct is not null and to_acct <> from_acct")
    accounts, key = account_keys(both_ends(ledger).union(alerts.select("acct")))
    moves = moves.select(key("from_acct").alias("payer"), key("to_acct").alias("payee"), "txn_date").distinct().checkpoint()
    first = (F.min("event_date") - days_before).alias("first_day")
    reached = alerts.groupBy(key("acct").alias("key")).agg(first).select("key", F.lit(0).alias("hops"), "first_day", F.lit(True).alias("moved")).checkpoint()
    hops = 0
    while not reached.filter("moved").isEmpty():
        hops += 1
        payers = reached.filter("moved").select(F.col("key").alias("payer"), "first_day")
        arrivals = moves.join(payers, "payer").filter("txn_date >= first_day")
        arrivals = arrivals.groupBy(F.col("payee").alias("key")).agg(F.min("txn_date").alias("day"))
        reached = reached.join(arrivals, "key", "full").select(
            "key",
            F.coalesce("hops", F.lit(hops)).alias("hops"),
            F.least("first_day", "day").alias("first_day"),
            F.coalesce(F.col("day") < F.col("first_day"), F.col("first_day").isNull()).alias("moved"),
        )
        reached = reached.checkpoint()
    return accounts.join(reached, "key").select("acct", "hops", "first_day")
