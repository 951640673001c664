"""All 63 feature columns on the hand-built boundary ledger."""

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators.derived import add_relative, population_means
from ledgerwatch.operators.ledger import prepare_ledger
from ledgerwatch.plans.features import FEATURE_COLUMNS, key_features
from tests.ledgers import BOUNDARY_EXPECTED, BOUNDARY_LEDGER, ledger

ACCOUNTS = ("A", "B", "C", "Z")


def _matrix(spark):
    flagged = prepare_ledger(ledger(spark, BOUNDARY_LEDGER))
    keys = spark.createDataFrame([(a, 40) for a in ACCOUNTS], "acct string, event_date long")
    per_key = key_features(flagged, keys)
    matrix = keys.withColumn("label", F.lit(0).cast("long")).join(per_key, ["acct", "event_date"])
    return add_relative(matrix, population_means(matrix))


def test_every_column_matches(spark):
    rows = {r["acct"]: r for r in _matrix(spark).collect()}
    assert set(rows) == set(ACCOUNTS)
    assert set(BOUNDARY_EXPECTED) == set(FEATURE_COLUMNS)
    for col, expected in BOUNDARY_EXPECTED.items():
        for acct, want in zip(ACCOUNTS, expected):
            got = rows[acct][col]
            assert got == pytest.approx(want, abs=1e-6), (col, acct, got, want)


def test_partitioning_and_row_order_do_not_matter(spark):
    keys = spark.createDataFrame([(a, 40) for a in ACCOUNTS], "acct string, event_date long")
    one = ledger(spark, BOUNDARY_LEDGER).coalesce(1)
    shuffled = ledger(spark, list(reversed(BOUNDARY_LEDGER))).repartition(3)
    a = {r["acct"]: r.asDict() for r in key_features(prepare_ledger(one), keys).collect()}
    b = {r["acct"]: r.asDict() for r in key_features(prepare_ledger(shuffled), keys).collect()}
    for acct in ACCOUNTS:
        for col, value in a[acct].items():
            other = b[acct][col]
            assert value == other or abs(value - other) < 1e-9, (acct, col)
