"""The hot-account report and the per-day feature profiles, checked against direct counts."""

import math
from collections import Counter, defaultdict

from ledgerwatch.operators.hot_accounts import account_row_counts, hot_account_report
from ledgerwatch.plans.drift import feature_drift_by_day
from ledgerwatch.plans.features import MODEL_FEATURES, feature_matrices
from tests.ledgers import BOUNDARY_LEDGER, alerts, candidates, ledger


def _report_rows():
    """Made-up ledger: a hub receiving most rows, a busy payer, a self transfer and masked payees."""
    rows = [(f"P{i % 50}", "02", "HUB", "01", "N", 10.0, 1 + i % 90, "10:00:00", "TWD") for i in range(300)]
    rows += [("BUSY", "01", f"Q{i}", "02", "N", 5.0, 5, "02:00:00", "TWD") for i in range(40)]
    rows += [("BUSY", "01", None, None, None, 1.0, 6, None, None) for _ in range(5)]
    rows += [("SELF", "01", "SELF", "01", "Y", 3.0, 7, "12:00:00", "TWD")] * 2
    return rows


def _direct_counts(rows):
    sent, received = Counter(), Counter()
    for r in rows:
        sent[r[0]] += 1
        if r[2] is not None:
            received[r[2]] += 1
    return sent, received


def test_row_counts_match_direct_counts(spark):
    rows = _report_rows()
    sent, received = _direct_counts(rows)
    got = {r["acct"]: (r["sent_rows"], r["received_rows"]) for r in account_row_counts(ledger(spark, rows)).collect()}
    accounts = set(sent) | set(received)
    assert got == {a: (sent[a], received[a]) for a in accounts}


def test_report_lists_heavy_accounts(spark):
    rows = _report_rows()
    n = len(rows)
    report = hot_account_report(ledger(spark, rows), min_share=0.05).collect()
    sent, received = _direct_counts(rows)
    expected = {a for a in set(sent) | set(received) if max(sent[a], received[a]) >= 0.05 * n}
    assert [r["acct"] for r in report] == ["HUB", "BUSY"] and set(expected) == {"HUB", "BUSY"}
    hub, busy = report
    assert (hub["received_rows"], hub["sent_rows"]) == (300, 0)
    assert math.isclose(hub["received_share"], 300 / n)
    assert busy["sent_rows"] == 45


def test_drift_matches_direct_mean_and_spread(spark):
    tx = ledger(spark, BOUNDARY_LEDGER)
    al = alerts(spark, [("A", 40), ("B", 12)])
    ca = candidates(spark, [("C", 0), ("Z", 0), ("Z", 0), ("B", 1)])
    train = feature_matrices(tx, al, ca).train
    drift = feature_drift_by_day(train, MODEL_FEATURES).collect()
    values = defaultdict(lambda: defaultdict(list))
    for row in train.collect():
        for col in MODEL_FEATURES:
            v = row[col]
            values[row["event_date"]][col].append(0.0 if v is None or v != v else float(v))
    assert len(drift) == len(values) * len(MODEL_FEATURES)
    for r in drift:
        xs = values[r["event_date"]][r["feature"]]
        assert r["rows"] == len(xs)
        mean = sum(xs) / len(xs)
        assert math.isclose(r["mean"], mean, rel_tol=1e-9, abs_tol=1e-9)
        if len(xs) < 2:
            assert r["stddev"] is None
        else:
            var = sum((x - mean) ** 2 for x in xs) / (len(xs) - 1)
            assert math.isclose(r["stddev"], math.sqrt(var), rel_tol=1e-7, abs_tol=1e-9)
