"""What several of the text jobs need: the shared work folder, private column names and gapless numbering."""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.session import ensure_checkpoint_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder for files that tasks write and other tasks read, below the session's checkpoint folder.

    Tasks open these files themselves, so the checkpoint folder must be mounted
    on every machine (a ``file:`` path on shared storage).
    """
    url = urlparse(ensure_checkpoint_dir(spark))
    if url.scheme not in ("", "file"):
        raise ValueError(f"spark.checkpoint.dir must be a mounted folder for {name}, not {url.scheme}:")
    folder = os.path.join(unquote(url.path), f"{name}-{uuid.uuid4().hex}")
    os.makedirs(folder)
    return folder


def write_whole(path: str, *parts: bytes | memoryview) -> None:
    """Write a file that other tasks see whole or not at all, however often the task is tried."""
    draft = f"{path}.{uuid.uuid4().hex}"
    with open(draft, "wb") as out:
        for part in parts:
            out.write(part)
    os.replace(draft, path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def numbered(df: DataFrame, group: str, order: str, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps within each ``group``.

    Rows are numbered inside hash buckets of ``order`` and shifted by the sizes
    of the group's earlier buckets, so no task has to hold a whole group.
    ``df`` is evaluated twice.
    """
    buckets = max(16, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(order), F.lit(buckets)))
    sizes = df.groupBy(group, "_bucket").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(group, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_shift"))
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(order))
    return (
        df.withColumn("_place", place)
        .join(shifts, [group, "_bucket"])
        .withColumn(name, F.col("_shift") + F.col("_place") - 1)
        .drop("_bucket", "_place", "_shift")
    )
