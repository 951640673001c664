"""Short keys for accounts, so that links between them shuffle a fraction of the bytes of their texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hashed(seed: int) -> Callable[[str], Column]:
    return lambda acct: F.when(F.col(acct).isNotNull(), F.xxhash64(F.lit(seed), acct))


def account_keys(named: DataFrame, keys: Callable[[int], Callable[[str], Column]] = hashed) -> tuple[DataFrame, Callable[[str], Column]]:
    """acct and key of every distinct account in ``named``, and the expression that turns an account column into keys.

    A key is a 64-bit hash of the account. Should two accounts share one, the next seed is tried, so keys tell
    accounts apart exactly.
    """
    accounts, seed = named.filter("acct is not null").distinct().checkpoint(), 0
    while not accounts.groupBy(keys(seed)("acct").alias("key")).count().filter("count > 1").isEmpty():
        seed += 1
    return accounts.select("acct", keys(seed)("acct").alias("key")), keys(seed)


def both_ends(ledger: DataFrame) -> DataFrame:
    """Payers and payees of all rows, with repeats, as ``acct``."""
    return ledger.select("from_acct").union(ledger.select("to_acct")).toDF("acct")
