"""Loading the ledger into a table partitioned by day, with rows that would break later jobs set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import OTHER_BANK, OWN_BANK
from ledgerwatch.sources.tables import TRANSACTION_COLUMNS

COLUMNS = [name for name, _ in TRANSACTION_COLUMNS]


def with_reasons(ledger: DataFrame) -> DataFrame:
    """Add ``reasons``: what is wrong with each row, an empty list if nothing is. Nulls are fine."""
    banks = [~F.col(c).isin(OWN_BANK, OTHER_BANK) for c in ("from_acct_type", "to_acct_type")]
    amount = F.col("txn_amt")
    wrong = {
        "txn_time": ~F.substring("txn_time", 1, 2).rlike("\\A([01]?[0-9]|2[0-3])\\z"),
        "from_acct_type": banks[0],
        "to_acct_type": banks[1],
        "txn_amt": F.isnan(amount) | amount.isin(float("inf"), float("-inf")),
    }
    reasons = F.array(*[F.when(test, F.lit(name)) for name, test in wrong.items()])
    return ledger.withColumn("reasons", F.filter(reasons, lambda r: r.isNotNull()))


def load_ledger(ledger: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the tables ``loaded`` and ``quarantined`` below ``folder``, both partitioned by txn_date, and read them back.

    Every row goes unchanged into one of them. A load replaces both tables as a whole,
    so it can be repeated, after a failure too, without doubling or leaving old rows.
    """
    spark, rows = ledger.sparkSession, with_reasons(ledger)
    good = F.size("reasons") == 0
    parts = {"loaded": rows.filter(good).drop("reasons"), "quarantined": rows.filter(~good)}
    for name, part in parts.items():
        # One task writes a day's rows of one hash, so a busy day is spread but does not become thousands of files.
        spread = part.repartition("txn_date", F.pmod(F.xxhash64("from_acct", "to_acct"), F.lit(8)))
        spread.write.partitionBy("txn_date").mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{folder}/{name}")
    loaded, quarantined = (spark.read.schema(part.schema).parquet(f"{folder}/{name}") for name, part in parts.items())
    return loaded.select(COLUMNS), quarantined.select(*COLUMNS, "reasons")


def intake_counts(loaded: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Rows of both tables per day, repeats among the loaded ones, and their summed amount."""
    different = loaded.groupBy(COLUMNS).agg(F.count("*").alias("n"))
    days = different.groupBy("txn_date").agg(
        F.sum("n").alias("n_loaded"), F.sum(F.col("n") - 1).alias("n_repeats"), F.sum(F.col("txn_amt") * F.col("n")).alias("sum_loaded")
    )
    counts = days.join(quarantined.groupBy("txn_date").agg(F.count("*").alias("n_quarantined")), "txn_date", "full")
    names = ("n_loaded", "n_quarantined", "n_repeats")
    return counts.select("txn_date", *[F.coalesce(n, F.lit(0)).alias(n) for n in names], F.coalesce("sum_loaded", F.lit(0.0)).alias("sum_loaded"))
