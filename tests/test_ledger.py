"""Reading the tables by name, the hour, the flags and the decision files."""

import os
import tempfile

import pytest

from ledgerwatch.operators.ledger import normalize_transactions, prepare_ledger
from ledgerwatch.sources import read_alerts, read_candidates, read_transactions
from tests.ledgers import ledger


@pytest.mark.parametrize("time", ["9:30:00", "", "x", "7\n", "-1", "1x:00:00", "٠٩:00:00"])
def test_malformed_hour_fails_the_job(spark, time):
    df = ledger(spark, [("A", "01", "B", "01", "N", 1.0, 1, time, "TWD")])
    with pytest.raises(Exception, match="malformed txn_time"):
        normalize_transactions(df).collect()


def test_one_digit_is_an_hour(spark):
    df = ledger(spark, [("A", "01", "B", "01", "N", 1.0, 1, time, "TWD") for time in ("7", "07:00:00", None)])
    assert [r["txn_hour"] for r in normalize_transactions(df).collect()] == [7, 7, None]


def test_null_inputs_give_zero_flags(spark):
    df = ledger(spark, [("A", "01", None, None, None, 5.0, 3, None, None)])
    row = prepare_ledger(df).first()
    assert row["txn_hour"] is None
    assert [row[c] for c in ("is_self_flag", "is_night", "is_twd", "is_cross_bank_out", "is_cross_bank_in")] == [0] * 5


def test_literal_codes(spark):
    df = ledger(
        spark,
        [
            ("A", "01", "B", "02", "y", 1.0, 3, "06:59:00", "twd"),
            ("B", "02", "A", "01", "N", 1.0, 3, "07:00:00", "TWD"),
        ],
    )
    rows = prepare_ledger(df).orderBy("from_acct").collect()
    assert (rows[0]["is_self_txn"], rows[0]["is_self_flag"], rows[0]["is_night"], rows[0]["is_twd"]) == ("Y", 1, 1, 0)
    assert (rows[0]["is_cross_bank_out"], rows[1]["is_cross_bank_in"], rows[1]["is_night"]) == (1, 1, 0)


def test_csv_binds_columns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="ledgerwatch-csv-")
    path = os.path.join(folder, "acct_transaction.csv")
    # Columns in an unusual order; ids and codes with leading zeros.
    with open(path, "w") as fh:
        fh.write("txn_amt,currency_type,to_acct,txn_date,from_acct,is_self_txn,from_acct_type,txn_time,to_acct_type\n")
        fh.write("12.5,TWD,007,3,0042,N,01,23:10:00,02\n")
        fh.write("1,USD,,4,0042,UNK,01,,\n")
    rows = read_transactions(spark, path).orderBy("txn_date").collect()
    assert rows[0]["from_acct"] == "0042" and rows[0]["to_acct"] == "007" and rows[0]["from_acct_type"] == "01"
    assert rows[0]["txn_amt"] == 12.5 and rows[0]["txn_date"] == 3
    assert rows[1]["to_acct"] is None and rows[1]["txn_time"] is None
    alerts_path = os.path.join(folder, "acct_alert.csv")
    with open(alerts_path, "w") as fh:
        fh.write("event_date,acct\n7,0042\n")
    assert [tuple(r) for r in read_alerts(spark, alerts_path).collect()] == [("0042", 7)]
    cand_path = os.path.join(folder, "acct_predict.csv")
    with open(cand_path, "w") as fh:
        fh.write("label,acct\n0,01\n,02\n")
    assert sorted(tuple(r) for r in read_candidates(spark, cand_path).collect()) == [("01", 0), ("02", None)]
