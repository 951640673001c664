"""Readers for the three input tables.

Columns are bound by **name**, never by position: a CSV file is read with its
header and every field as text, and each column is then cast by name. This
keeps account ids and bank codes such as ``01`` as exact text (schema inference
would turn ``01`` into ``1``), and makes the column order of the file
irrelevant. Parquet input is projected and cast by name the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Ledger columns and their types, in output order.
TRANSACTION_COLUMNS: tuple[tuple[str, str], ...] = (
    ("from_acct", "string"),
    ("from_acct_type", "string"),
    ("to_acct", "string"),
    ("to_acct_type", "string"),
    ("is_self_txn", "string"),
    ("txn_amt", "double"),
    ("txn_date", "long"),
    ("txn_time", "string"),
    ("currency_type", "string"),
)
ALERT_COLUMNS: tuple[tuple[str, str], ...] = (("acct", "string"), ("event_date", "long"))
CANDIDATE_COLUMNS: tuple[tuple[str, str], ...] = (("acct", "string"), ("label", "long"))

# File stems of the three tables inside a data folder.
TRANSACTIONS_TABLE = "acct_transaction"
ALERTS_TABLE = "acct_alert"
CANDIDATES_TABLE = "acct_predict"


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    lowered = path.rstrip("/").lower()
    if lowered.endswith(".csv"):
        return "csv"
    return "parquet"


def _read_by_name(spark: SparkSession, path: str, columns, fmt: str | None) -> DataFrame:
    kind = _format_of(path, fmt)
    if kind == "csv":
        # No schema and no inference: every field arrives as text under its header name.
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        raw = spark.read.format(kind).load(path)
    present = set(raw.columns)
    missing = [name for name, _ in columns if name not in present]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return raw.select(*[F.col(name).cast(kind_).alias(name) for name, kind_ in columns])


def read_transactions(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The transfer ledger, one row per posted transfer, repeats kept."""
    return _read_by_name(spark, path, TRANSACTION_COLUMNS, fmt)


def read_alerts(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Alerted accounts and their alert day, repeats kept."""
    return _read_by_name(spark, path, ALERT_COLUMNS, fmt)


def read_candidates(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Accounts to score and their label (0 unlabeled, 1 known, null unknown)."""
    return _read_by_name(spark, path, CANDIDATE_COLUMNS, fmt)


def table_path(spark: SparkSession, data_dir: str, stem: str) -> tuple[str, str]:
    """Locate ``stem`` in ``data_dir`` as Parquet, else as CSV."""
    base = data_dir.rstrip("/")
    for ext, kind in ((".parquet", "parquet"), (".csv", "csv")):
        candidate = f"{base}/{stem}{ext}"
        try:
            spark.read.format(kind).option("header", True).load(candidate).schema
        except AnalysisException:
            continue
        return candidate, kind
    raise FileNotFoundError(f"no {stem}.parquet or {stem}.csv under {data_dir}")


def load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read ledger, alerts and candidates from one folder (Parquet or CSV files)."""
    tx_path, tx_fmt = table_path(spark, data_dir, TRANSACTIONS_TABLE)
    al_path, al_fmt = table_path(spark, data_dir, ALERTS_TABLE)
    ca_path, ca_fmt = table_path(spark, data_dir, CANDIDATES_TABLE)
    return (
        read_transactions(spark, tx_path, tx_fmt),
        read_alerts(spark, al_path, al_fmt),
        read_candidates(spark, ca_path, ca_fmt),
    )
