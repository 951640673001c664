"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

Candidates come from a pigeonring filter. The 64 bits form a ring of three
segments. If two fingerprints differ in at most two bits, then from some segment
on, the first segment has no difference, the first two have at most one and all
three at most two. So two candidates agree in one segment and in a half of the
next: 31 bits or more, which keeps unrelated fingerprints apart at any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.components import components
from ledgerwatch.llm.shared import documents, free_name

MAX_BITS = 2
SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit and number of bits
AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles, repeats included."""
    words = (text or "").encode().lower().split()
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends + 1])[: len(words)]
    n = max(1, len(words) - shingle + 1) if words else 0
    stops = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    ones = np.zeros(64, np.int64)
    for k in range(0, n, AT_ONCE):
        spans = zip(starts[k : min(n, k + AT_ONCE)].tolist(), stops[k : k + AT_ONCE].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big") if n else 0


def with_fingerprint(docs: DataFrame, name: str, shingle: int) -> DataFrame:
    """Add ``name``: the text's fingerprint as a signed long."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(x, shingle) for x in texts], dtype="uint64").astype("int64")

    return docs.withColumn(name, of(F.col("text").cast("string")))


def bits(value: Column, first: int, count: int) -> Column:
    return F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << count) - 1))


def near_links(prints: DataFrame, pairs_up_to: int = 50) -> DataFrame:
    """Links (a, b) that connect the distinct ``fingerprint`` values just as all pairs at most two bits apart do.

    Buckets of up to ``pairs_up_to`` fingerprints are compared pair by pair.
    Fingerprints in fuller buckets meet at the values one bit away from them:
    two of them share such a value, or one is such a value of the other, exactly
    if they are at most two bits apart. At most 65 can meet at a value.
    """
    f = F.col("fingerprint")
    keys = []
    for i, (first, count) in enumerate(SEGMENTS):
        after, width = SEGMENTS[(i + 1) % 3]
        for half in (0, 1):
            part = bits(f, after + half * (width // 2), width - width // 2 if half else width // 2)
            keys.append(F.shiftleft(bits(f, first, count), 16) + part + F.lit((2 * i + half) << 40))
    keyed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    keyed = keyed.join(sizes, "key").checkpoint()

    few = keyed.filter(F.col("size") <= pairs_up_to)
    segment = F.shiftright("key", 41)
    other = few.select("key", F.col("fingerprint").alias("b"))
    apart = f.bitwiseXOR(F.col("b"))
    ring = F.lit(0)
    for i in range(3):
        after, width = SEGMENTS[(i + 1) % 3]
        ring = F.when(segment == i, F.bit_count(bits(apart, after, width))).otherwise(ring)
    pairs = few.join(other, "key").filter((f < F.col("b")) & (ring <= 1) & (F.bit_count(apart) <= MAX_BITS))

    many = keyed.filter(F.col("size") > pairs_up_to).select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    met = many.select(f, F.explode(F.transform(flips, lambda x: f.bitwiseXOR(x))).alias("value"))
    met = met.groupBy("value").agg(F.collect_set("fingerprint").alias("near")).filter(F.size("near") > 1)
    hubs = met.select(F.array_min("near").alias("fingerprint"), F.explode("near").alias("b")).filter("fingerprint <> b")
    return pairs.select(f.alias("a"), "b").union(hubs.select(f.alias("a"), "b")).distinct()


def with_component(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Add ``fingerprint`` (long) and ``component_id`` to the columns doc_id and text.

    component_id is the smallest doc_id among the documents that chains of links
    reach, links joining fingerprints at most two bits apart. Texts without words
    have fingerprint 0. Rows without a doc_id take part, but give no component_id;
    repeated rows share theirs.
    """
    docs = with_fingerprint(docs.select("doc_id", "text"), "fingerprint", shingle).drop("text").checkpoint()
    least = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    found = components(near_links(least))
    found = least.join(found, F.col("fingerprint") == F.col("node"), "left")
    group = F.coalesce("component", "fingerprint")
    # A component's rows are summed up before they meet, so a large one loads no single task.
    firsts = found.groupBy(group.alias("group")).agg(F.min("first").alias("component_id"))
    named = found.select("fingerprint", group.alias("group")).join(firsts, "group").drop("group")
    return docs.join(named, "fingerprint")


def without_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest doc_id.

    All columns stay as they are. Rows without a doc_id are kept, and a kept
    document that is listed repeatedly is kept once for each time.
    """
    gone = free_name(docs, "gone")
    drop = with_component(docs, shingle).filter("doc_id <> component_id").select(F.col("doc_id").alias(gone)).distinct()
    return docs.join(drop, docs["doc_id"] == drop[gone], "left_anti")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = with_component(documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
