"""Removing passages of 50 words that an earlier document already has.

Windows are counted through super-k-mers. A window's minimiser is the smallest
hash of the short word runs inside it; consecutive windows mostly share theirs
and travel together, as one packed string, to the bucket of that minimiser.
Equal windows have equal minimisers, so each bucket settles its own windows by
sorting them; a bucket too large for one task is settled window by window across
the cluster. Only minimisers that occur in several documents, and each distinct
super-k-mer once, are sent at all: unique text never leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.shared import documents

WINDOW = 50
RUN = 8  # words whose joint hash can be a minimiser
ODD = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(ODD), -1, 2**64))
KEY = ["minimiser", "digest", "windows"]
FIRSTS = "minimiser long, digest long, windows int, firsts binary"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - width + size], values[width - size :]) if width > size else values


def super_kmers(words: list[bytes]) -> tuple[np.ndarray, ...]:
    """First window, number of windows, minimiser and digest of each stretch of windows with one minimiser."""
    n = len(words)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n)
    runs = hashes[: n - RUN + 1].copy()
    for k in range(1, RUN):
        runs = runs * ODD + hashes[k : n - RUN + 1 + k]
    runs = (runs ^ (runs >> np.uint64(31))) * BACK
    least = sliding_minimum(runs ^ (runs >> np.uint64(29)), WINDOW - RUN + 1)
    start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    count = np.diff(start, append=len(least))
    powers = np.cumprod(np.full(n, ODD))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    digest = (total[start + count + WINDOW - 1] - total[start]) * np.cumprod(np.full(n, BACK))[start]
    return start, count, least[start].view(np.int64), digest.view(np.int64)


def stretches(texts: DataFrame) -> DataFrame:
    """The super-k-mers of every text, without their words."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, rows = [], []
            for row, text in enumerate(batch["text"]):
                words = (text or "").encode().split()
                if len(words) >= WINDOW:
                    found.append(super_kmers(words))
                    rows.append(np.full(len(found[-1][0]), row))
            if found:
                start, count, minimiser, digest = map(np.concatenate, zip(*found, strict=True))
                own = batch[["doc_id", "version"]].iloc[np.concatenate(rows)].reset_index(drop=True)
                yield own.assign(start=start, windows=count, minimiser=minimiser, digest=digest)

    schema = "doc_id long, version long, start int, windows int, minimiser long, digest long"
    return texts.filter("doc_id is not null").mapInPandas(cut, schema)


def windows_of(packed: bytes, count: int) -> Iterator[bytes]:
    ends = [-1, *(i for i, c in enumerate(packed) if c == 32), len(packed)]
    return (packed[ends[i] + 1 : ends[i + WINDOW]] for i in range(count))


def first_documents(bucket: list[tuple]) -> Iterator[tuple[int, int, int, bytes]]:
    """For each super-k-mer of a bucket, the smallest doc_id that has each of its windows."""
    windows = []
    for k, (_, _, count, doc, packed) in enumerate(bucket):
        cuts = windows_of(packed, count) if len(bucket) > 1 else range(count)
        windows += [(xxhash.xxh3_128_digest(w) if len(bucket) > 1 else w, doc, k, i) for i, w in enumerate(cuts)]
    windows.sort()
    firsts = [np.zeros(row[2], np.int64) for row in bucket]
    for _, same in groupby(windows, itemgetter(0)):
        _, least, k, i = next(same)
        firsts[k][i] = least
        for _, _, k, i in same:
            firsts[k][i] = least
    for (minimiser, digest, count, *_), first in zip(bucket, firsts, strict=True):
        yield minimiser, digest, count, first.tobytes()


def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = chain.from_iterable(batch[[*KEY, "doc_id", "packed"]].itertuples(index=False, name=None) for batch in batches)
    found = chain.from_iterable(first_documents(list(bucket)) for _, bucket in groupby(rows, itemgetter(0)))
    while part := [row for _, row in zip(range(20_000), found, strict=False)]:
        yield pd.DataFrame(part, columns=[*KEY, "firsts"])


def single_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in range(0, len(batch), 1000):
            own = batch.iloc[part : part + 1000].reset_index(drop=True)
            counts = own["windows"].to_numpy()
            hashes = [xxhash.xxh3_128_digest(w) for packed, n in zip(own["packed"], counts, strict=True) for w in windows_of(packed, n)]
            rows = own[[*KEY, "doc_id"]].iloc[np.repeat(np.arange(len(own)), counts)]
            yield rows.assign(at=np.concatenate([np.arange(n) for n in counts]), window=hashes)


def as_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(firsts=[np.asarray(x, np.int64).tobytes() for x in batch["firsts"]])


def settle_apart(strings: DataFrame) -> DataFrame:
    """What ``settle`` finds, with the windows of a bucket spread over all tasks."""
    windows = strings.mapInPandas(single_windows, "minimiser long, digest long, windows int, doc_id long, at int, window binary").checkpoint()
    least = windows.groupBy("window").agg(F.min("doc_id").alias("least"))
    found = windows.drop("doc_id").join(least, "window").groupBy(*KEY).agg(F.sort_array(F.collect_set(F.struct("at", "least"))).alias("firsts"))
    return found.withColumn("firsts", F.col("firsts.least")).mapInPandas(as_bytes, FIRSTS)


def words_of(kmers: Iterable[dict], text: str) -> list[bytes]:
    words = text.encode().split()
    return [b" ".join(words[k["start"] : k["start"] + k["windows"] + WINDOW - 1]) for k in kmers]


def pack_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text, kmers in zip(batch["doc_id"], batch["text"], batch["kmers"], strict=True):
            if kmers is not None:
                packed = words_of(kmers, text)
                rows += [(k["minimiser"], k["digest"], k["windows"], doc, p) for k, p in zip(kmers, packed, strict=True)]
        yield pd.DataFrame(rows, columns=[*KEY, "doc_id", "packed"])


def keep_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text, repeats in zip(batch["doc_id"], batch["text"], batch["repeats"], strict=True):
            words = (text or "").encode().split()
            gone = np.zeros(len(words) + 1, np.int64)
            for repeat in repeats if repeats is not None else ():
                at = repeat["start"] + np.flatnonzero(np.frombuffer(repeat["firsts"], np.int64) < doc)
                np.add.at(gone, at, 1)
                np.add.at(gone, at + WINDOW, -1)
            gone = np.cumsum(gone[:-1]) > 0
            kept = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g]) if gone.any() else b" ".join(words)
            rows.append((doc, len(words), int(gone.sum()), kept.decode()))
        yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"]).astype({"doc_id": "Int64"})


def without_repeated_windows(docs: DataFrame, bucket_windows: int = 1_000_000) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words, joined by spaces, of every document.

    A word goes if it lies in a window of 50 words that also starts in a document
    with a smaller doc_id. Windows are judged on the texts as given. Words are
    what ASCII blanks separate. A missing text has no words; rows without a
    doc_id neither lose words nor cost others theirs; rows with equal doc_id
    never count against each other. One task settles at most ``bucket_windows`` windows
    of one minimiser; those of a more frequent one are spread.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.crc32(F.coalesce("text", F.lit(""))).alias("version"), F.col("text").cast("string"))
    found = stretches(texts).checkpoint()
    several = found.groupBy("minimiser").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b")
    found = found.join(several.select("minimiser"), "minimiser").checkpoint()

    place = F.struct("doc_id", "version", "start")
    once = found.groupBy(*KEY).agg(F.min(place).alias("at")).select(*KEY, "at.*")

    def strings(kmers: DataFrame) -> DataFrame:
        own = kmers.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", *KEY)).alias("kmers"))
        # A left join, like the last one, so that both share one shuffle of the texts.
        rows = texts.join(own, ["doc_id", "version"], "left").select("doc_id", "text", "kmers")
        return rows.mapInPandas(pack_strings, "minimiser long, digest long, windows int, doc_id long, packed binary")

    # Counted with copies, so a bucket may be spread needlessly, but never kept whole wrongly.
    large = found.groupBy("minimiser").agg(F.sum("windows").alias("n")).filter(F.col("n") > bucket_windows).select("minimiser").checkpoint()
    spread = not large.isEmpty()
    buckets = strings(once.join(large, "minimiser", "left_anti") if spread else once).repartition("minimiser").sortWithinPartitions("minimiser")
    firsts = buckets.mapInPandas(settle, FIRSTS)
    if spread:
        firsts = firsts.union(settle_apart(strings(once.join(large, "minimiser"))))

    repeats = found.join(firsts, KEY).groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "firsts")).alias("repeats"))
    rows = texts.join(repeats, ["doc_id", "version"], "left").select("doc_id", "text", "repeats")
    return rows.mapInPandas(keep_words, "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to earlier ones, with the SHA-256 of the words that it keeps."""
    kept = without_repeated_windows(documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
