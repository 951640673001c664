"""Plan shape of the feature computation: built-ins only, no pair explosion."""

import pytest
from pyspark.errors import PySparkException

from ledgerwatch.operators.flows import flow_amounts
from ledgerwatch.operators.ledger import horizon_value, prepare_ledger
from ledgerwatch.operators.observations import observation_keys
from ledgerwatch.operators.summaries import summarize
from ledgerwatch.plans import scoring_run
from ledgerwatch.plans.features import feature_matrices, key_features
from ledgerwatch.plans.scoring_run import checkpointed_matrices
from tests.ledgers import BOUNDARY_LEDGER, alerts, candidates, ledger


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_uses_no_python_and_no_cartesian_product(spark):
    tx = ledger(spark, BOUNDARY_LEDGER)
    al = alerts(spark, [("A", 40)])
    ca = candidates(spark, [("B", 0), ("C", 0)])
    keys = observation_keys(al, ca, horizon_value(tx))
    m = feature_matrices(tx, al, ca)
    for df in (key_features(prepare_ledger(tx), keys), m.train, m.predict):
        plan = _plan(df)
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in plan, banned


def test_many_features_read_the_ledger_at_most_three_times(spark, tmp_path):
    ledger(spark, BOUNDARY_LEDGER).write.parquet(str(tmp_path / "tx"))
    tx = spark.read.parquet(str(tmp_path / "tx"))
    keys = observation_keys(alerts(spark, [("A", 40)]), candidates(spark, [("B", 0)]), horizon_value(tx))
    days = summarize(prepare_ledger(tx))
    assert [_plan(df).count("FileScan") for df in (days.pairs, days.hours)] == [1, 1]
    assert "FileScan" not in _plan(key_features(days.checkpoint(), keys.checkpoint()))


def test_amounts_alone_need_no_counterparties(spark):
    tx = ledger(spark, BOUNDARY_LEDGER)
    keys = observation_keys(alerts(spark, [("A", 40)]), candidates(spark, [("B", 0)]), horizon_value(tx))
    plan = _plan(flow_amounts(summarize(prepare_ledger(tx)).checkpoint(), keys))
    assert "counterparty" not in plan


def test_transfers_between_other_accounts_are_summed_up_without_names(spark):
    others = [(f"P{k}", "01", f"Q{k}", "01", "N", 5.0, 30, "08:00:00", "TWD") for k in range(50)]
    tx = prepare_ledger(ledger(spark, BOUNDARY_LEDGER + others))
    keys = spark.createDataFrame([("A", 40), ("B", 45), ("Z", 40)], "acct string, event_date long")
    narrow, whole = summarize(tx, keys), summarize(tx)
    assert whole.pairs.count() - narrow.pairs.count() == len(others) - 1
    assert {row["holder"] for row in narrow.hours.collect()} == {"A", "B"}
    found, expected = (sorted(key_features(days.checkpoint(), keys).collect()) for days in (narrow, whole))
    assert len(found) == 3 and found == expected
    assert summarize(tx, keys, most_accounts=2).pairs.count() == whole.pairs.count()


def test_malformed_time_between_other_accounts_still_stops_the_job(spark):
    bad = ("P", "01", "Q", "01", "N", 5.0, 30, "9:30:00", "TWD")
    keys = spark.createDataFrame([("A", 40)], "acct string, event_date long")
    with pytest.raises(PySparkException, match="malformed txn_time"):
        summarize(prepare_ledger(ledger(spark, [*BOUNDARY_LEDGER, bad])), keys).checkpoint()


def test_points_meet_transfers_by_short_keys(spark, monkeypatch):
    seen = []

    def recorded(days, points):
        seen.extend([days.pairs, days.hours, points])
        return key_features(days, points)

    monkeypatch.setattr(scoring_run, "key_features", recorded)
    tx, own = ledger(spark, BOUNDARY_LEDGER), candidates(spark, [("A", 0), ("B", 0), ("Z", 0)])
    found = checkpointed_matrices(tx, alerts(spark, [("A", 40)]), own)
    assert len(seen) == 3 and "string" not in {kind for df in seen for _, kind in df.dtypes}
    expected = feature_matrices(tx, alerts(spark, [("A", 40)]), own)
    for one, other in ((found.train, expected.train), (found.predict, expected.predict)):
        assert sorted(one.collect()) == sorted(other.collect())
