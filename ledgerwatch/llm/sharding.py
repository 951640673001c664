"""Shards by weighted rendezvous hashing of a stable record key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.shared import documents, numbered


def bid(key: str, shard: int, weight: float) -> Column:
    """What a shard bids for a record: ``-weight / ln(u)``, u in (0, 1) from the hash of key and shard number."""
    u = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return F.lit(float(weight)) / -F.log(u)


def with_shard(df: DataFrame, weights: Sequence[float], key: str = "doc_id", name: str = "shard") -> DataFrame:
    """Add ``name``: the shard, from 0, that bids highest for the row's key.

    A shard receives rows in proportion to its weight, and bids do not depend on
    the other shards: appending a shard moves rows only into it, removing one
    moves only its rows. Rows with equal keys share a shard, and so do rows
    without a key. A shard of weight 0 gets nothing.
    """
    if not any(w > 0 for w in weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be above 0")
    bids = [F.struct(bid(key, i, w).alias("bid"), F.lit(i).alias("shard")) for i, w in enumerate(weights) if w > 0]
    best = F.greatest(*bids) if len(bids) > 1 else bids[0]
    return df.withColumn(name, best["shard"])


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Place every document in one of ``shards`` equal shards, with its slot there and its shard if one more is added.

    A missing text counts as no bytes; every row has its own slot, repeated rows too.
    """
    docs = documents(spark, data_dir)
    placed = with_shard(with_shard(docs, [1.0] * shards), [1.0] * (shards + 1), name="grown_shard")
    text = F.coalesce("text", F.lit(""))
    rows = placed.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "grown_shard",
    )
    rows = numbered(rows, "shard", "doc_id", "slot")
    return rows.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
