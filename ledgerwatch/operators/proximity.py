"""How closely transfers tie accounts to alerted ones: a random walk that keeps returning to alerted accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.account_keys import account_keys, both_ends

STEPS = 5  # between two checkpoints


def alert_proximity(ledger: DataFrame, alerts: DataFrame, jump: float = 0.15, error: float = 0.005) -> DataFrame:
    """acct and score, the share of time that the walker spends at the account, for all accounts; no alerts, no rows.

    From each account the walker follows one of its transfers, in either direction,
    or jumps to an alerted account with probability ``jump``; without transfers it
    always jumps. A score is the sum of the visits 0, 1, 2, ... steps after a jump.

    Visits per transfer of an account are an average over its neighbours' last ones,
    times ``1 - jump``, so their maximum bounds all that is still to come. The sum
    ends when that is at most the share ``error`` of every score.
    """
    stay = 1 - jump
    accounts, key = account_keys(both_ends(ledger).union(alerts.select("acct")))
    rows = ledger.filter("to_acct is not null and from_acct <> to_acct").groupBy(key("from_acct").alias("acct"), key("to_acct").alias("partner")).count()
    both = rows.union(rows.select("partner", "acct", "count")).toDF("acct", "partner", "n")
    links = both.groupBy("acct", "partner").agg(F.sum("n").alias("n")).checkpoint()
    degrees = links.groupBy("acct").agg(F.sum("n").alias("degree"))
    starts = alerts.select(key("acct").alias("acct")).distinct().withColumn("start", F.lit(1.0))
    state = accounts.select(F.col("key").alias("acct")).join(degrees, "acct", "left").join(starts, "acct", "left")
    state = state.select("acct", F.coalesce("degree", F.lit(0)).alias("degree"), F.coalesce("start", F.lit(0.0)).alias("visits"))
    state = state.withColumn("total", F.col("visits")).checkpoint()
    reached = 0
    while True:
        for _ in range(STEPS):
            leaving = state.filter("visits > 0 and degree > 0").select("acct", (stay * F.col("visits") / F.col("degree")).alias("each"))
            arriving = links.join(leaving, "acct").groupBy(F.col("partner").alias("acct")).agg(F.sum(F.col("n") * F.col("each")).alias("new"))
            new = F.coalesce("new", F.lit(0.0))
            state = state.join(arriving, "acct", "left").select("acct", "degree", new.alias("visits"), (F.col("total") + new).alias("total"))
        state = state.checkpoint()
        seen, most, least = state.filter("total > 0 and degree > 0").agg(
            F.count("*"), F.max(F.col("visits") / F.col("degree")), F.min(F.col("total") / F.col("degree"))
        ).first()
        if seen == reached and (not seen or most * stay / jump <= error * least):
            break
        reached = seen
    total = state.agg(F.sum("total")).first()[0]
    scores = state.select(F.col("acct").alias("key"), (F.col("total") / (total or 1.0)).alias("score"))
    return accounts.join(scores, "key").select("acct", "score").filter(F.lit(bool(total)))
