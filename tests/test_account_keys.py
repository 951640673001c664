from pyspark.sql import functions as F

from ledgerwatch.operators.account_keys import account_keys, hashed


def test_each_account_has_its_own_key(spark):
    named = spark.createDataFrame([("a",), ("b",), ("b",), (None,), ("B",)], "acct string")
    accounts, key = account_keys(named)
    assert sorted(row["acct"] for row in accounts.collect()) == ["B", "a", "b"]
    assert accounts.select("key").distinct().count() == 3
    assert accounts.filter(key("acct") != F.col("key")).isEmpty()
    assert named.filter("acct is null").select(key("acct")).first()[0] is None


def test_keys_that_accounts_share_are_not_used(spark):
    """The first two hashes are made up for the test: they take accounts of equal length for the same."""
    tried = []

    def keys(seed):
        tried.append(seed)
        return hashed(seed) if seed > 1 else lambda acct: F.length(acct).cast("long")

    accounts, _ = account_keys(spark.createDataFrame([("a",), ("b",), ("cc",)], "acct string"), keys)
    assert accounts.select("key").distinct().count() == 3
    assert set(tried) == {0, 1, 2}
