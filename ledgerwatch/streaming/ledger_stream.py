"""Structured Streaming source for ledger files and its prepared form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.ledger import prepare_ledger
from ledgerwatch.sources.tables import TRANSACTION_COLUMNS

# Streaming sources need a schema up front; every field is read as text and
# cast by name, exactly like the batch reader.
_TEXT_SCHEMA = ", ".join(f"{name} STRING" for name, _ in TRANSACTION_COLUMNS)


def read_ledger_stream(spark: SparkSession, folder: str, fmt: str = "parquet", max_files_per_trigger: int = 100) -> DataFrame:
    """New ledger files in ``folder`` as a streaming DataFrame with the ledger's columns and types."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        raw = reader.option("header", True).schema(_TEXT_SCHEMA).csv(folder)
        return raw.select(*[F.col(n).cast(t).alias(n) for n, t in TRANSACTION_COLUMNS])
    typed = ", ".join(f"{n} {t.upper()}" for n, t in TRANSACTION_COLUMNS)
    return reader.schema(typed).format(fmt).load(folder)


def prepared_ledger_stream(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The stream with ``txn_hour`` and the five flags; a malformed hour fails the micro-batch."""
    return prepare_ledger(read_ledger_stream(spark, folder, fmt))
