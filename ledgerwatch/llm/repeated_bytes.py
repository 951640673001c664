"""Removing strings of 50 bytes that an earlier document already has, found with Burrows-Wheeler transforms.

Equal strings meet in the same task. The anchor of a 50-byte window is the
smallest hash of the 16-byte runs in it, so equal windows have equal anchors, and
neighbouring windows mostly share theirs. Three passes read the texts:

1. Count in how many texts each anchor occurs; only those of several texts matter.
2. Send the stretches of such anchors, each different one once a task, to the part
   of the anchor. There a Burrows-Wheeler transform of all stretches groups equal
   windows: common prefixes grow by one byte a step, from 0 to 50, where it stops.
   Each window learns the smallest doc_id that has it.
3. Look the stretches of each text up, and remove what an earlier document has.

The results of the first two passes are sorted arrays in the shared folder, which
tasks memory-map. An anchor that very many texts have would overload its task; its
windows are dealt one by one instead, each by its own hash.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.kneser_ney import by_part, expanded, find, mapped, summed
from ledgerwatch.llm.repeated_windows import sliding_minimum
from ledgerwatch.llm.shared import documents, shared_folder, write_whole
from ledgerwatch.llm.token_files import NO_ID

WINDOW = 50
RUN = 16
LONGEST = 256  # windows in one stretch
COMMON = 20_000  # texts with an anchor, above which its windows are dealt one by one
BLOCK = 100_000  # bytes that one transform covers, or all of one anchor; its arrays stay in the processor's cache
ODD, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
BACK = np.uint64(pow(int(ODD), -1, 2**64))
ANCHOR = np.dtype([("id", "<u8"), ("count", "<u4")])
#: A different stretch: digest, anchor, smallest and largest doc_id that have it, and its bytes.
STRETCH = np.dtype([("id", "<u8"), ("anchor", "<u8"), ("least", "<i8"), ("most", "<i8"), ("size", "<u4")])
#: Neighbouring windows of a stretch (the digest) that share their smallest doc_id.
FIRST = np.dtype([("id", "<u8"), ("start", "<u2"), ("stop", "<u2"), ("doc", "<i8")])


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


class Stretches:
    """Stretches of a text's windows with one anchor: first window, number of windows, anchor and digest."""

    def __init__(self, text: bytes):
        n = len(text)
        eight = np.ndarray(n - 7, "<u8", text, strides=(1,))
        runs = mixed(eight[: n - RUN + 1] * ODD + eight[8:])
        least = sliding_minimum(runs, WINDOW - RUN + 1)
        start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        powers = np.cumprod(np.full(n, ODD))
        self.back = np.cumprod(np.full(n, BACK))
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(runs * powers[: len(runs)])])
        self.start, self.count = self.split(start, np.diff(start, append=len(least)), LONGEST)
        self.anchor = least[self.start]
        self.digest = self.digests(self.start, self.count)

    def split(self, start: np.ndarray, count: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        times = -(-count // most)
        place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        return np.repeat(start, times) + place * most, np.minimum(np.repeat(count, times) - place * most, most)

    def digests(self, start: np.ndarray, count: np.ndarray) -> np.ndarray:
        return mixed((self.total[start + count + WINDOW - RUN] - self.total[start]) * self.back[start] + count.astype(np.uint64))

    def keep(self, held: np.ndarray, common: np.ndarray) -> None:
        """Keep the stretches ``held``, and cut the ``common`` ones into single windows, dealt by their digests."""
        single, _ = self.split(self.start[common], self.count[common], 1)
        digest, own = self.digests(single, np.ones(len(single), np.int64)), held & ~common
        self.count = np.concatenate([self.count[own], np.ones(len(single), np.int64)])
        self.start = np.concatenate([self.start[own], single])
        self.anchor, self.digest = np.concatenate([self.anchor[own], digest]), np.concatenate([self.digest[own], digest])


def part_of(folder: str, name: str, part: int, kind: np.dtype | str) -> np.ndarray:
    """A file of the first two passes; parts that got nothing have none."""
    path = f"{folder}/{name}-{part}"
    return mapped(path, kind) if os.path.exists(path) else np.zeros(0, kind)


def encoded(batch: pd.DataFrame) -> list[bytes]:
    return [(text or "").encode() for text in batch["text"]]


def count_anchors(texts: DataFrame, folder: str, parts: int) -> None:
    """Write the anchors that several texts have, and apart those that very many have."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in batched(encoded(batch), 2000):
                # 48 bits tell anchors apart well enough: a wrong match only sends a stretch in vain.
                found = [np.unique(Stretches(t).anchor >> np.uint64(16)) for t in some if len(t) >= WINDOW]
                if found:
                    table = np.ones(sum(map(len, found)), ANCHOR)
                    table["id"] = np.concatenate(found)
                    table = summed(table)
                    yield by_part(table, (table["id"] % np.uint64(parts)).astype(int), parts)

    def write(found: pd.DataFrame) -> pd.DataFrame:
        table, part = np.zeros(0, ANCHOR), int(found["part"].iat[0])
        for some in batched(found["data"], 50):
            table = summed(np.concatenate([table, *(expanded(x, ANCHOR) for x in some)]))
        write_whole(f"{folder}/anchors-{part}", table["id"][table["count"] > 1].tobytes())
        write_whole(f"{folder}/common-{part}", table["id"][table["count"] > COMMON].tobytes())
        return pd.DataFrame({"part": [part]})

    texts.mapInPandas(count, "part int, data binary").groupBy("part").applyInPandas(write, "part int").count()


def repeated_stretches(texts: list[bytes], folder: str, parts: int) -> list[Stretches | None]:
    """For each text its stretches whose anchors occur in several texts."""
    found = [Stretches(t) if len(t) >= WINDOW else None for t in texts]
    anchors = [f.anchor for f in found if f]
    if anchors:
        ids, place = np.unique(np.concatenate(anchors) >> np.uint64(16), return_inverse=True)
        part = (ids % np.uint64(parts)).astype(int)
        held, common = (find(ids, part, lambda k, name=name: part_of(folder, name, k, "<u8"))[place] >= 0 for name in ("anchors", "common"))
        at = 0
        for f in found:
            if f:
                size = len(f.anchor)
                f.keep(held[at : at + size], common[at : at + size])
                at += size
    return found


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Places of the text in the order of what follows them, over at least the first 56 symbols."""
    n, span = len(text), 7
    padded, key = np.concatenate([text, np.zeros(span, text.dtype)]).astype(np.uint64), np.zeros(n, np.uint64)
    for k in range(span):
        key = key << np.uint64(9) | padded[k : n + k]
    while True:
        order = np.argsort(key)
        held = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.concatenate([[1], held[1:] != held[:-1]]))
        if span > WINDOW:
            return order
        key = rank << np.uint64(32)
        key[: n - span] |= rank[span:]
        span *= 2


def short_common_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Where the places in ``order`` share fewer than ``length`` symbols with the one before.

    Works on the transform, the symbols before each place. A symbol put before all
    strings of an interval gives the next longer strings, whose intervals begin where
    the symbol first occurs in the old one. So step by step all places appear where
    exactly 0, 1, 2, ... symbols are shared; places that never appear share more.
    """
    transform = text[order - 1]
    before = np.argsort(transform, kind="stable")  # the interval place from which each place is reached backwards
    symbol = transform[before]
    apart = np.concatenate([[True], symbol[1:] != symbol[:-1]])
    for _ in range(length - 1):
        interval = np.cumsum(apart, dtype=np.int32).take(before)
        new = interval[1:] != interval[:-1]
        if not (new > apart[1:]).any():  # then no longer prefixes end either
            break
        apart[1:] |= new
    return apart


def first_documents(rows: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The FIRST rows of different stretches, for those with windows that several documents have."""
    sizes = rows["size"].astype(int)
    text = np.zeros(len(data) + len(rows), np.uint16)  # 0 ends a stretch
    stretch = np.repeat(np.arange(len(rows)), sizes + 1)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes + 1)
    text[offset < sizes[stretch]] = data.astype(np.uint16) + np.uint16(1)
    order = suffix_order(text)
    group = np.flatnonzero(short_common_prefixes(text, order, WINDOW))
    whole = offset <= sizes[stretch] - WINDOW
    docs = np.where(whole, rows["least"][stretch], np.iinfo(np.int64).max)
    first = np.empty(len(text), np.int64)
    first[order] = np.repeat(np.minimum.reduceat(docs[order], group), np.diff(group, append=len(text)))

    windows = np.flatnonzero(whole)
    stretch, first, offset = stretch[windows], first[windows], offset[windows]
    start = np.flatnonzero(np.concatenate([[True], (stretch[1:] != stretch[:-1]) | (first[1:] != first[:-1])]))
    out = np.empty(len(start), FIRST)
    out["id"], out["doc"], out["start"] = rows["id"][stretch[start]], first[start], offset[start]
    out["stop"] = out["start"] + np.diff(start, append=len(windows))
    return out[out["doc"] < rows["most"][stretch[start]]]


def settle_windows(texts: DataFrame, folder: str, parts: int) -> None:
    """Write for all windows of repeated stretches the smallest doc_id that has them, by the stretch's digest."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in batched(zip(batch["doc_id"], encoded(batch), strict=True), 2000):
                rows, strings = [], []
                for (doc, text), found in zip(some, repeated_stretches([t for _, t in some], folder, parts), strict=True):
                    if found and len(found.start):
                        own = np.empty(len(found.start), STRETCH)
                        own["id"], own["anchor"], own["least"], own["most"] = found.digest, found.anchor, doc, doc
                        own["size"] = found.count + WINDOW - 1
                        rows.append(own)
                        strings += [text[a:b] for a, b in zip(found.start.tolist(), (found.start + own["size"]).tolist(), strict=True)]
                if rows:
                    table, at = different(np.concatenate(rows))
                    part = (table["anchor"] % np.uint64(parts)).astype(int)
                    order = np.argsort(part, kind="stable")
                    ends = np.searchsorted(part[order], np.arange(parts + 1)).tolist()
                    packed = [(k, table[order[a:b]].tobytes(), b"".join([strings[i] for i in at[order[a:b]]])) for k, (a, b) in enumerate(zip(ends, ends[1:], strict=False)) if a < b]
                    yield pd.DataFrame([(k, zstandard.compress(t, 1), zstandard.compress(s, 1)) for k, t, s in packed], columns=["part", "stretches", "data"])

    def settle(found: pd.DataFrame) -> pd.DataFrame:
        part, tables = int(found["part"].iat[0]), [np.frombuffer(zstandard.decompress(t), STRETCH) for t in found["stretches"]]
        data = np.frombuffer(b"".join([zstandard.decompress(d) for d in found["data"]]), "u1")
        table = np.concatenate(tables)
        starts = np.cumsum(table["size"], dtype=np.int64) - table["size"]
        table, at = different(table)
        starts, sizes = starts[at], table["size"].astype(np.int64)
        # The only stretch of an anchor shares no window with others.
        edge = np.concatenate([[True], table["anchor"][1:] != table["anchor"][:-1], [True]])
        alone = edge[1:] & edge[:-1]
        own = table[alone & (table["least"] < table["most"])]
        known = np.zeros(len(own), FIRST)
        known["id"], known["stop"], known["doc"] = own["id"], own["size"] - (WINDOW - 1), own["least"]
        table, starts, sizes = table[~alone], starts[~alone], sizes[~alone]
        # A block ends where an anchor does, once it is full.
        anchor = np.append(np.flatnonzero(table["anchor"][1:] != table["anchor"][:-1]) + 1, len(table))
        held, out, a = np.cumsum(sizes), [known], 0
        while a < len(table):
            full = np.searchsorted(held, (held[a - 1] if a else 0) + BLOCK)
            b = int(anchor[min(np.searchsorted(anchor, max(full, a + 1)), len(anchor) - 1)])
            own = np.repeat(starts[a:b] - np.cumsum(sizes[a:b]) + sizes[a:b], sizes[a:b]) + np.arange(sizes[a:b].sum())
            out.append(first_documents(table[a:b], data[own]))
            a = b
        firsts = np.concatenate(out)
        firsts = firsts[np.lexsort((firsts["start"], firsts["id"]))]
        write_whole(f"{folder}/digests-{part}", firsts["id"].tobytes())
        write_whole(f"{folder}/first-{part}", firsts.tobytes())
        return pd.DataFrame({"part": [part]})

    sent = texts.mapInPandas(send, "part int, stretches binary, data binary")
    sent.groupBy("part").applyInPandas(settle, "part int").count()


def different(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different stretch once, by anchor, and where it was."""
    order = np.lexsort((table["id"], table["anchor"]))
    table = table[order]
    new = np.flatnonzero(np.concatenate([[True], (table["id"][1:] != table["id"][:-1]) | (table["anchor"][1:] != table["anchor"][:-1])]))
    out = table[new]
    out["least"], out["most"] = np.minimum.reduceat(table["least"], new), np.maximum.reduceat(table["most"], new)
    return out, order[new]


def removed(docs: np.ndarray, found: list[Stretches | None], folder: str, parts: int) -> list[np.ndarray]:
    """First bytes of the windows that each text loses."""
    sizes = [len(f.start) if f else 0 for f in found]
    own = [f for f in found if f]
    if not sum(sizes):
        return [np.zeros(0, np.int64) for _ in found]
    start, digest, anchor = (np.concatenate([getattr(f, name) for f in own]) for name in ("start", "digest", "anchor"))
    row = np.repeat(np.arange(len(found)), sizes)
    doc, part = docs[row], (anchor % np.uint64(parts)).astype(int)
    order = np.argsort(part, kind="stable")
    ends, gone = np.searchsorted(part[order], np.arange(parts + 1)), []
    for k in np.unique(part):
        ids, table = part_of(folder, "digests", k, "<u8"), part_of(folder, "first", k, FIRST)
        mine = order[ends[k] : ends[k + 1]]
        left, right = (np.searchsorted(ids, digest[mine], side) for side in ("left", "right"))
        times = right - left
        at = np.repeat(left - np.cumsum(times) + times, times) + np.arange(times.sum())
        rows, mine = table[at], np.repeat(mine, times)
        earlier = rows["doc"] < doc[mine]
        rows, mine = rows[earlier], mine[earlier]
        length = rows["stop"].astype(int) - rows["start"]
        first = start[mine] + rows["start"]
        gone.append((np.repeat(row[mine], length), np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())))
    rows, first = (np.concatenate([g[side] for g in gone]) for side in (0, 1))
    order = np.argsort(rows, kind="stable")
    ends = np.searchsorted(rows[order], np.arange(len(found) + 1))
    return [first[order[a:b]] for a, b in zip(ends, ends[1:], strict=False)]


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (removed runs) and the kept bytes of every text as UTF-8.

    A byte goes if it lies in a string of 50 bytes that also starts in a document
    with a smaller doc_id. Strings are judged on the texts as given and never cross
    documents. A missing text is an empty one. Rows without a doc_id neither lose
    bytes nor cost others theirs; rows with equal doc_id never count against each other.
    """
    spark = docs.sparkSession
    folder, parts = shared_folder(spark, "repeated-bytes"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")  # the smallest one: none is earlier
    rows = docs.select(doc, F.col("text").cast("string"))
    known = rows.filter((F.col("doc_id") != NO_ID) & (F.octet_length("text") >= WINDOW))
    count_anchors(known, folder, parts)
    settle_windows(known, folder, parts)

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                some = batch.iloc[start : start + 2000]
                texts, out = encoded(some), []
                found = repeated_stretches(texts, folder, parts)
                for text, first in zip(texts, removed(some["doc_id"].to_numpy(), found, folder, parts), strict=True):
                    depth = np.bincount(first, minlength=len(text) + 1) - np.bincount(first + WINDOW, minlength=len(text) + 1)
                    gone = np.cumsum(depth)[:-1] > 0
                    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                    out.append((len(text), int(gone.sum()), spans, np.frombuffer(text, "u1")[~gone].tobytes() if spans else text))
                out = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])
                yield pd.concat([some[["doc_id"]].reset_index(drop=True), out], axis=1)

    kept = rows.mapInPandas(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to earlier ones byte by byte, with the SHA-256 of what it keeps."""
    kept = without_repeated_bytes(documents(spark, data_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
