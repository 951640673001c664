"""Packing tokenized documents into training sequences: dominance reduction, then best fit.

Only lengths matter for packing, so the plan is made on their histogram, which
never has more entries than a sequence has tokens. The documents themselves
stay distributed and look their place up in the plan.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.shared import documents, numbered
from ledgerwatch.llm.word_tokens import word_tokens

Plan = list[tuple[tuple[int, ...], int]]  # lengths that share a sequence, and how many sequences hold just these


def reduce_by_dominance(counts: np.ndarray, room: int) -> Plan:
    """Fix sequences that some optimal packing has, and take them out of ``counts`` (pieces by length).

    For the pieces of a length, longest first, the partners that may join them
    are compared (Martello and Toth): a set dominates when the partners of any
    other feasible set fit into the places of its own, one for one.
    """
    fixed: Plan = []

    def smallest(n: int) -> list[int]:
        lengths = np.flatnonzero(counts)
        return np.repeat(lengths[:n], np.minimum(counts[lengths[:n]], n))[:n].tolist()

    def largest(most: int) -> int:
        lengths = np.flatnonzero(counts[: most + 1])
        return int(lengths[-1]) if len(lengths) else 0

    def fix(*lengths: int) -> None:
        kinds, uses = np.unique(lengths, return_counts=True)
        times = int((counts[kinds] // uses).min())
        if times:
            counts[kinds] -= times * uses
            fixed.append((lengths, times))

    for length in range(room, 0, -1):
        while counts[length]:
            before = counts[length]
            counts[length] -= 1  # the piece itself is no partner
            free, low = room - length, smallest(3)
            one = largest(free)
            two = 0
            dominated = not one or one == free or sum(low[:2]) > free or len(low) < 2
            if not dominated and (len(low) < 3 or sum(low) > free):
                # At most two more fit. The largest one with the largest second beside it wins
                # unless some pair has a larger second piece.
                counts[one] -= 1
                two = largest(free - one)
                counts[one] += 1
                rest = np.flatnonzero(counts[: free + 1])
                above = rest[rest > two]
                pair = np.repeat(above[:2], np.minimum(counts[above[:2]], 2))[:2]
                dominated = len(pair) < 2 or pair.sum() > free
            counts[length] += 1
            if dominated:
                fix(*[x for x in (length, one, two) if x])
            if counts[length] == before:
                break
    return fixed


def best_fit(counts: np.ndarray, room: int) -> Plan:
    """Best-fit decreasing over a histogram: each piece goes where the least space is left that holds it."""
    groups: dict[int, Plan] = {}  # by space left
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            space = min((s for s, group in groups.items() if s >= length and group), default=room)
            held, times = groups[space].pop() if groups.get(space) else ((), left)
            fit = min(space // length, left)
            used = min(times, left // fit)
            if held and times > used:
                groups[space].append((held, times - used))
            groups.setdefault(space - fit * length, []).append((held + (length,) * fit, used))
            left -= used * fit
    return [pattern for group in groups.values() for pattern in group]


class Places:
    """Where the n-th piece of each length goes, by the plan."""

    def __init__(self, plan: Plan):
        rows, sequence = [], 0
        taken: dict[int, int] = {}
        for lengths, times in plan:
            offset = 0
            for length in lengths:
                first = taken.get(length, 0)
                rows.append((length, first, sequence, offset))
                taken[length] = first + times
                offset += length
            sequence += times
        table = np.array(sorted(rows), np.int64).reshape(-1, 4)
        self.sequences, self.lengths, self.first, self.sequence, self.offset = sequence, *table.T

    def of(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given their length and number among the pieces of that length."""
        key = np.int64(2**48)
        at = np.searchsorted(self.lengths * key + self.first, length * key + number, "right") - 1
        return self.sequence[at] + number - self.first[at], self.offset[at]


def pieces(docs: DataFrame, tokenizer: str, end: int, room: int) -> DataFrame:
    """Each document's ids and an end id, cut into pieces of ``room`` ids; a shorter piece comes first."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_tokens(tokenizer)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["doc_id"], words.ids(batch["text"], end), strict=True):
                cuts = [0, *range(len(ids) % room or room, len(ids) + 1, room)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((doc, piece, start, stop - start, zlib.crc32(ids[start:stop])))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(cut, schema)


def pack(docs: DataFrame, tokenizer: str, end: int = 2, room: int = 1024) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``room`` ids.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset;
    the pieces of a sequence follow each other without gaps. A missing or empty
    text is a piece with just the end id. Rows with equal or missing doc_id are
    documents of their own. No documents, no rows.
    """
    cut = pieces(docs, tokenizer, end, room).checkpoint()
    counts = np.zeros(room + 1, np.int64)
    for length, n in cut.groupBy("length").count().collect():  # at most one row for each length up to ``room``
        counts[length] = n
    plan = reduce_by_dominance(counts, room)
    places = Places(plan + best_fit(counts, room))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = places.of(batch["length"].to_numpy(), batch.pop("number").to_numpy())
            yield batch.assign(sequence_id=sequence, offset=offset).astype({"doc_id": "Int64"})

    rows = numbered(cut.withColumn("order", F.xxhash64("doc_id", "piece")), "length", "order", "number").drop("order")
    rows = rows.select(*cut.columns, "number")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return rows.mapInPandas(place, schema)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of at most 1024 ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"))
