"""Look-back joins, gaps and per-point reports against results worked out by hand."""

from ledgerwatch.operators.flows import sent_amounts_by_window
from ledgerwatch.operators.graph import graph_features
from ledgerwatch.operators.ledger import prepare_ledger
from ledgerwatch.operators.lookback import history_join, incoming_lookback_join, outgoing_lookback_join
from ledgerwatch.operators.observations import duplicate_observation_keys
from ledgerwatch.operators.stability import transfer_gaps
from tests.ledgers import ledger

# Made-up transfers around an observation on day 40.
ROWS = [
    ("A", "01", "B", "01", "N", 1.0, 9, "10:00:00", "TWD"),  # 31 days before
    ("A", "01", "B", "01", "N", 2.0, 10, "10:00:00", "TWD"),  # 30 days before
    ("A", "01", "C", "01", "N", 3.0, 39, "08:00:00", "TWD"),
    ("A", "01", "C", "01", "N", 3.0, 39, "08:30:00", "TWD"),  # the same hour and amount
    ("A", "01", None, None, "N", 4.0, 39, None, "TWD"),
    ("A", "01", "C", "01", "N", 5.0, 40, "08:00:00", "TWD"),  # the day itself
    ("B", "01", "A", "01", "N", 6.0, 33, "11:00:00", "TWD"),
]


def _points(spark):
    return spark.createDataFrame([("A", 40), ("X", 40)], "acct string, event_date long")


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_lookback_joins(spark):
    tx, points = ledger(spark, ROWS), _points(spark)
    assert _rows(outgoing_lookback_join(tx, points), "acct", "txn_amt", "d") == [("A", 2.0, 30), ("A", 3.0, 1), ("A", 3.0, 1), ("A", 4.0, 1)]
    assert _rows(incoming_lookback_join(tx, points), "from_acct", "txn_amt", "d") == [("B", 6.0, 7)]
    assert _rows(history_join(tx, points), "txn_amt") == [(1.0,), (2.0,), (3.0,), (3.0,), (4.0,)]


def test_gaps_with_ties_and_missing_times(spark):
    gaps = transfer_gaps(prepare_ledger(ledger(spark, ROWS)), _points(spark))
    first, second = 10 * 24 + 10, 39 * 24 + 8
    assert _rows(gaps, "txn_amt", "time_idx", "interval_hours") == sorted(
        [(2.0, first, None), (3.0, second, second - first), (3.0, second, 0), (4.0, None, None)], key=repr
    )


def test_sent_amounts(spark):
    found = sent_amounts_by_window(prepare_ledger(ledger(spark, ROWS)), _points(spark))
    assert _rows(found, "acct", "txn_cnt_out_30d", "sum_out_30d", "txn_cnt_out_7d", "sum_out_7d", "txn_cnt_out_1d") == [
        ("A", 4, 12.0, 3, 10.0, 3), ("X", 0, 0.0, 0, 0.0, 0),
    ]


def test_duplicate_keys(spark):
    rows = spark.createDataFrame([("A", 40, 1), ("A", 40, 0), ("A", 39, 1), ("B", 40, 0)], "acct string, event_date long, label long")
    assert [(r["acct"], r["event_date"]) for r in duplicate_observation_keys(rows).collect()] == [("A", 40)]


def test_masked_payee_has_its_own_degree_row(spark):
    assert _rows(graph_features(ledger(spark, ROWS)), "acct", "out_degree", "in_degree") == [
        ("A", 3, 1), ("B", 1, 1), ("C", 0, 1), (None, 0, 1),
    ]
