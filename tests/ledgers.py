"""Small hand-built inputs shared by the tests."""

from pyspark.sql import SparkSession

from ledgerwatch.sources.tables import ALERT_COLUMNS, CANDIDATE_COLUMNS, TRANSACTION_COLUMNS

LEDGER_DDL = ", ".join(f"{n} {t}" for n, t in TRANSACTION_COLUMNS)
ALERT_DDL = ", ".join(f"{n} {t}" for n, t in ALERT_COLUMNS)
CANDIDATE_DDL = ", ".join(f"{n} {t}" for n, t in CANDIDATE_COLUMNS)

# A ten-row boundary ledger observed on day 40: every row sits on or next to a
# window edge (d = 31, 30, 8, 7, 1, 0), with a self transfer, lower-case codes,
# a null flag, a same-hour pair, a cross-bank pair and a transfer after day 40.
BOUNDARY_LEDGER = [
    ("A", "01", "B", "01", "N", 1000.0, 9, "12:00:00", "TWD"),
    ("A", "01", "B", "01", "N", 100.0, 10, "06:59:59", "TWD"),
    ("A", "01", "C", "02", "UNK", 200.0, 32, "07:00:00", "USD"),
    ("A", "01", "B", "01", "N", 300.0, 33, "23:00:00", "TWD"),
    ("A", "01", "A", "01", "y", 50.0, 39, "22:10:00", "twd"),
    ("A", "01", "B", "01", None, 150.0, 39, "22:50:00", "TWD"),
    ("A", "01", "D", "02", "N", 999.0, 40, "00:00:00", "TWD"),
    ("C", "02", "A", "01", "N", 500.0, 38, "01:00:00", "TWD"),
    ("B", "01", "A", "01", "N", 70.0, 20, "10:00:00", "TWD"),
    ("E", "02", "B", "01", "N", 10.0, 45, "09:00:00", "TWD"),
]

# Expected matrix of the boundary ledger for points A, B, C and Z on day 40
# (Z has no ledger rows), with those four rows as the training set.
BOUNDARY_EXPECTED = {
    "txn_cnt_out_30d": (5, 1, 1, 0),
    "sum_out_30d": (800, 70, 500, 0),
    "mean_out_30d": (160, 70, 500, 0),
    "max_out_30d": (300, 70, 500, 0),
    "unique_to_30d": (3, 1, 1, 0),
    "self_ratio_out_30d": (0.2, 0, 0, 0),
    "night_ratio_out_30d": (0.4, 0, 1, 0),
    "twd_ratio_out_30d": (0.6, 1, 1, 0),
    "cross_bank_ratio_30d": (0.2, 0, 0, 0),
    "txn_cnt_out_7d": (3, 0, 1, 0),
    "sum_out_7d": (500, 0, 500, 0),
    "max_out_7d": (300, 0, 500, 0),
    "unique_to_7d": (3, 1, 1, 0),
    "self_ratio_out_7d": (0.333333, 0, 0, 0),
    "night_ratio_out_7d": (0.333333, 0, 1, 0),
    "twd_ratio_out_7d": (0.666667, 0, 1, 0),
    "cross_bank_ratio_7d": (0, 0, 0, 0),
    "txn_cnt_out_1d": (2, 0, 0, 0),
    "sum_out_1d": (200, 0, 0, 0),
    "txn_cnt_in_30d": (3, 3, 1, 0),
    "sum_in_30d": (620, 550, 200, 0),
    "unique_from_30d": (3, 1, 1, 0),
    "night_ratio_in_30d": (0.333333, 0.666667, 0, 0),
    "twd_ratio_in_30d": (0.666667, 1, 0, 0),
    "cross_bank_ratio_in_30d": (0.333333, 0, 0, 0),
    "txn_cnt_in_7d": (2, 2, 0, 0),
    "sum_in_7d": (550, 450, 0, 0),
    "unique_from_7d": (3, 2, 1, 0),
    "night_ratio_in_7d": (0.5, 0.5, 0, 0),
    "twd_ratio_in_7d": (0.5, 1, 0, 0),
    "cross_bank_ratio_in_7d": (0.5, 0, 0, 0),
    "txn_cnt_in_1d": (1, 1, 0, 0),
    "sum_in_1d": (50, 150, 0, 0),
    "history_active_days": (5, 1, 1, 0),
    "days_since_last_txn_out": (1, 20, 2, 0),
    "days_from_first_txn": (31, 20, 2, 0),
    "first_txn_date_out": (9, 20, 38, 0),
    "avg_interval_out_30d": (178, 0, 0, 0),
    "cv_interval_out_30d": (1.357467, 0, 0, 0),
    "hhi_out_30d": (0.44, 0.999998, 0.999998, 0),
    "max_share_out_30d": (0.6, 0.999999, 0.999999, 0),
    "burstiness_out_30d": (1.599999, 0.999999, 0.999999, 0),
    "out_degree": (4, 1, 1, 0),
    "in_degree": (3, 2, 1, 0),
    "degree_ratio": (1.25, 0.666667, 1, 0),
    "ratio_sum_out_7d_vs_30d": (0.625, 0, 1, 0),
    "ratio_cnt_out_7d_vs_30d": (0.6, 0, 0.999999, 0),
    "ratio_sum_in_7d_vs_30d": (0.887097, 0.818182, 0, 0),
    "ratio_unique_from_7d_vs_30d": (1, 1.999998, 0.999999, 0),
    "net_flow_7d": (50, 450, -500, 0),
    "net_flow_30d": (-180, 480, -300, 0),
    "growth_sum_out_7d": (1.5, -1, 3, 0),
    "growth_cnt_out_7d": (1.399999, -0.999996, 2.999988, 0),
    "growth_sum_in_7d": (2.548387, 2.272727, -1, 0),
    "inflow_ratio_7d": (0.52381, 1, 0, 0),
    "outflow_ratio_7d": (0.47619, 0, 1, 0),
    "unique_ratio_out_7d": (1, 1000000, 0.999999, 0),
    "unique_ratio_in_7d": (1.499999, 1, 1000000, 0),
    "night_self_interact": (0.111111, 0, 0, 0),
    "rel_sum_out_vs_global": (2.335766, 0.20438, 1.459854, 0),
    "rel_cnt_out_vs_global": (2.857141, 0.571428, 0.571428, 0),
    "rel_sum_in_vs_global": (1.810219, 1.605839, 0.583942, 0),
    "rel_cnt_in_vs_global": (1.714285, 1.714285, 0.571428, 0),
}


def ledger(spark: SparkSession, rows):
    return spark.createDataFrame(rows, LEDGER_DDL)


def alerts(spark: SparkSession, rows):
    return spark.createDataFrame(rows, ALERT_DDL)


def candidates(spark: SparkSession, rows):
    return spark.createDataFrame(rows, CANDIDATE_DDL)
