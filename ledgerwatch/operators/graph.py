"""Transfer-graph degrees over the whole ledger.

The ledger is read as a directed edge list. Degrees use **every** day, later
ones included, so they look past the observation day of a point; they describe
the account, not the point, and are joined on the account alone.

Edges are deduplicated first (a shuffle on the payer-payee pair, which spreads
a hub's edges over all tasks), then counted per endpoint with map-side partial
counts, so no task ever holds a hub's whole edge list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAPH_COLUMNS = ("out_degree", "in_degree", "degree_ratio")


def distinct_edges(ledger: DataFrame) -> DataFrame:
    return ledger.select("from_acct", "to_acct").distinct()


def account_out_degrees(ledger: DataFrame) -> DataFrame:
    """Distinct payees per payer; a masked (null) payee counts as one payee."""
    return (
        distinct_edges(ledger)
        .groupBy(F.col("from_acct").alias("acct"))
        .agg(F.count(F.lit(1)).cast("long").alias("out_degree"))
    )


def account_in_degrees(ledger: DataFrame) -> DataFrame:
    """Distinct payers per payee; masked payees form one row with a null account."""
    return (
        distinct_edges(ledger)
        .groupBy(F.col("to_acct").alias("acct"))
        .agg(F.count("from_acct").cast("long").alias("in_degree"))
    )


def graph_features(ledger: DataFrame) -> DataFrame:
    """Out-degree, in-degree and ``(out + 1) / (in + 1)`` for every account that sends or receives.

    A full outer join of the two degree tables; the null-payee row keeps a null
    account, matches no point, and gets out-degree 0.
    """
    joined = account_out_degrees(ledger).join(account_in_degrees(ledger), "acct", "full")
    out_degree = F.coalesce(F.col("out_degree"), F.lit(0)).cast("long")
    in_degree = F.coalesce(F.col("in_degree"), F.lit(0)).cast("long")
    return joined.select(
        "acct",
        out_degree.alias("out_degree"),
        in_degree.alias("in_degree"),
        ((out_degree + 1).cast("double") / (in_degree + 1).cast("double")).alias("degree_ratio"),
    )
