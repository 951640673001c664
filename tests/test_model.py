"""The learner's bookkeeping and a small end-to-end fit."""

import math

import numpy as np
from pyspark import TaskContext
from pyspark.sql import functions as F
from ledgerwatch.plans.features import MODEL_FEATURES, feature_matrices
from ledgerwatch.plans.model import final_tree_count, model_inputs, numeric_feature, one_task_each
from ledgerwatch.plans.scoring_run import alert_scoring_run, train_and_flag
from tests.ledgers import alerts, candidates, ledger


def test_final_tree_count():
    assert final_tree_count([120, 131], 100) == 125
    assert final_tree_count([10, 20], 100) == 100


def test_bad_values_become_zero(spark):
    df = spark.createDataFrame([("1.5",), ("x",), (None,), ("NaN",)], "v string")
    assert [r[0] for r in df.select(numeric_feature("v")).collect()] == [1.5, 0.0, 0.0, 0.0]


def _planted(spark):
    """Made-up ledger: ten mule accounts get many small inbound payments, then send out at night."""
    rows = []
    for m in range(10):
        mule = f"M{m}"
        for p in range(12):
            rows.append((f"P{m}_{p}", "02", mule, "01", "N", 100.0 + p, 40 + p % 5, "10:00:00", "TWD"))
        for k in range(6):
            rows.append((mule, "01", f"X{k}", "02", "N", 900.0, 46 + k % 3, "02:30:00", "TWD"))
    for n in range(40):
        acct = f"N{n}"
        rows.append((acct, "01", f"N{(n + 1) % 40}", "01", "N", 50.0, 10 + n % 30, "13:00:00", "TWD"))
        rows.append((f"N{(n + 7) % 40}", "01", acct, "01", "N", 60.0, 12 + n % 30, "14:00:00", "TWD"))
    al = [(f"M{m}", 50) for m in range(10)]
    cand = [(f"N{n}", 0) for n in range(40)] + [("M0", 1), ("M9", 0)]
    return ledger(spark, rows), alerts(spark, al), candidates(spark, cand)


def test_each_model_has_its_own_task(spark):
    rows = spark.range(20_000).withColumn("model", F.explode(F.sequence(F.lit(0), F.lit(4))))
    tasks = one_task_each(rows, 5).groupBy("model").applyInPandas(
        lambda found: found[["model"]].head(1).assign(task=TaskContext.get().partitionId()), "model int, task int"
    )
    assert len({r["task"] for r in tasks.collect()}) == 5


def test_model_inputs_have_62_columns(spark):
    tx, al, ca = _planted(spark)
    matrices = feature_matrices(tx, al, ca)
    assert len(MODEL_FEATURES) == 62 and "first_txn_date_out" not in MODEL_FEATURES
    assert len(matrices.train.columns) == 66 and matrices.train.columns == matrices.predict.columns
    inputs = model_inputs(matrices.predict, MODEL_FEATURES)
    assert inputs.columns[3:] == list(MODEL_FEATURES)
