"""Perplexity scores from an interpolated modified Kneser-Ney bigram model.

Tasks count words and word pairs in numpy tables, a shuffle brings equal ones
together, and each reducer writes its share as sorted hash arrays to the shared
folder. Scoring tasks memory-map these arrays: no machine loads the model whole,
and all workers of a machine share its pages.

A word is known by the 64-bit hash of its bytes, then by its rank among the
sorted hashes; a pair by ``first * (words + 1) + second``, which no other pair
has. Up to 2**32 distinct words fit this numbering.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.shared import documents, shared_folder, write_whole

WORD = np.dtype([("id", "<u8"), ("count", "<u8")])
PAIR = np.dtype([("id", "<u8"), ("count", "<u4")])
#: For a word as the first of pairs: how many followers it has once, twice and more often, and its pairs in all.
#: For a word as the second: how many distinct words come before it.
CONTEXT = np.dtype([("id", "<u8"), ("once", "<u4"), ("twice", "<u4"), ("more", "<u4"), ("total", "<u8"), ("before", "<u4")])
AT_ONCE = 4_500_000


def summed(table: np.ndarray) -> np.ndarray:
    """One row for each id, in their order, with the other fields summed."""
    table = table[np.argsort(table["id"], kind="stable")]
    first = np.flatnonzero(np.concatenate([[True], table["id"][1:] != table["id"][:-1]])[: len(table)])
    out = table[first]
    for field in table.dtype.names[1:] if len(first) else ():
        out[field] = np.add.reduceat(table[field], first)
    return out


def squeezed(table: np.ndarray) -> bytes:
    """A sorted table as bytes for a shuffle: differences of the ids, byte planes together, compressed."""
    table = table.copy()
    table["id"] = np.diff(table["id"], prepend=np.uint64(0))
    return zstandard.compress(table.view("u1").reshape(-1, table.itemsize).T.tobytes(), 1)


def expanded(data: bytes, kind: np.dtype) -> np.ndarray:
    table = np.frombuffer(zstandard.decompress(data), "u1").reshape(kind.itemsize, -1).T.copy().view(kind).ravel()
    table["id"] = np.cumsum(table["id"])
    return table


def by_part(table: np.ndarray, part: np.ndarray, parts: int) -> pd.DataFrame:
    """Rows (part, data) with the table's rows of each part."""
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    found = [(k, squeezed(table[order[a:b]])) for k, (a, b) in enumerate(zip(ends, ends[1:], strict=False)) if a < b]
    return pd.DataFrame(found, columns=["part", "data"])


def tokenized(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
    """Up to about AT_ONCE tokens at a time: rows, hashes of the distinct words (the end first), tokens, tokens per row."""
    for batch in batches:
        texts = batch.pop("text")
        row = 0
        while row < len(batch):
            first, held, tokens = row, 0, []
            codes: dict[bytes, int] = defaultdict(count().__next__)
            end = codes[b""]
            while row < len(batch) and held < AT_ONCE:
                words = (texts.iat[row] or "").encode().lower().split()
                words.append(b"")
                tokens.append(np.fromiter(map(codes.__getitem__, words), np.uint32, len(words)))
                held, row = held + len(words), row + 1
            assert end == 0
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, codes), np.uint64, len(codes))
            yield batch.iloc[first:row], hashes, np.concatenate(tokens), np.array([len(t) for t in tokens])


def hash_part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Parts that follow the order of the hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def pair_part(pairs: np.ndarray, parts: int) -> np.ndarray:
    return hash_part(pairs * np.uint64(0x9E3779B97F4A7C15), parts)


def mapped(path: str, kind: np.dtype | str) -> np.ndarray:
    return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)


def find(keys: np.ndarray, part: np.ndarray, array_of: Callable[[int], np.ndarray]) -> np.ndarray:
    """Place of each key in the sorted array of its part, or -1."""
    order = np.lexsort((keys, part))
    ends = np.searchsorted(part[order], np.arange(part.max(initial=-1) + 2))
    at = np.full(len(keys), -1)
    for k, (a, b) in enumerate(zip(ends, ends[1:], strict=False)):
        if a < b and len(array := array_of(k)):
            own = keys[order[a:b]]
            place = np.minimum(np.searchsorted(array, own), len(array) - 1)
            at[order[a:b]] = np.where(array[place] == own, place, -1)
    return at


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What counts of 0, 1, 2 and 3 or more lose, from how many counts are 1, 2, 3 and 4 (Chen and Goodman)."""
    if not (n1 and n2):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    found = [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 0.5]
    return np.array([0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found[1:], 1))])


def how_often(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


@dataclass
class Words:
    """The vocabulary in the shared folder: sorted hashes and their counts, in parts."""

    folder: str
    sizes: list[int]
    tokens: int

    @cached_property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.sizes)]).astype(np.int64)

    @property
    def distinct(self) -> int:
        return sum(self.sizes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (-1 if unknown) and training count of words."""
        part = hash_part(hashes, len(self.sizes))
        at = find(hashes, part, lambda k: mapped(f"{self.folder}/words-{k}", "<u8") if self.sizes[k] else np.zeros(0, "<u8"))
        counts = np.zeros(len(at), np.int64)
        for k in np.unique(part[at >= 0]):
            own = (part == k) & (at >= 0)
            counts[own] = mapped(f"{self.folder}/counts-{k}", "<u8")[at[own]]
        return np.where(at >= 0, at + self.starts[part], -1), counts

    def pairs(self, ranks: np.ndarray, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and second word of each pair; the start of a text has the number after the last word's."""
        second = ranks[tokens]
        first = np.concatenate([[0], second[:-1]])
        first[np.cumsum(lengths) - lengths] = self.distinct
        return first, second


def count_words(texts: DataFrame, folder: str, parts: int) -> Words:
    def count_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, hashes, tokens, _ in tokenized(batches):
            table = np.empty(len(hashes), WORD)
            table["id"], table["count"] = hashes, np.bincount(tokens, minlength=len(hashes))
            table = summed(table)
            yield by_part(table, hash_part(table["id"], parts), parts)

    def write(found: pd.DataFrame) -> pd.DataFrame:
        table, part = summed(np.concatenate([expanded(x, WORD) for x in found["data"]])), int(found["part"].iat[0])
        write_whole(f"{folder}/words-{part}", table["id"].tobytes())
        write_whole(f"{folder}/counts-{part}", table["count"].tobytes())
        return pd.DataFrame({"part": [part], "words": [len(table)], "tokens": [int(table["count"].sum())]})

    counted = texts.mapInPandas(count_part, "part int, data binary").groupBy("part")
    sizes, tokens = [0] * parts, 0
    for part, words, held in counted.applyInPandas(write, "part int, words long, tokens long").collect():  # one row a part
        sizes[part], tokens = words, tokens + held
    if sum(sizes) >= 2**32:
        raise ValueError("more than 2**32 distinct words")
    return Words(folder, sizes, tokens)


@dataclass
class BigramModel:
    words: Words
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    pairs: int
    spread: float  # share of the continuation counts that goes to all words evenly

    @property
    def folder(self) -> str:
        return self.words.folder

    def context(self, ranks: np.ndarray) -> np.ndarray:
        """CONTEXT rows of words by rank; zeros for unknown ones."""
        parts = len(self.words.sizes)
        out = np.zeros(len(ranks), CONTEXT)
        part = ranks * parts // (self.words.distinct + 1)
        for k in np.unique(part[ranks >= 0]):
            own = (part == k) & (ranks >= 0)
            first = -(-int(k) * (self.words.distinct + 1) // parts)
            out[own] = mapped(f"{self.folder}/contexts-{k}", CONTEXT)[ranks[own] - first]
        return out

    def word_probability(self, before: np.ndarray) -> np.ndarray:
        """By how many distinct words come before it; what is left over goes to all words and one unknown evenly."""
        even = 1 / (self.words.distinct + 1)
        if not self.pairs:
            return np.full(len(before), even)
        return (before - self.word_discounts[np.minimum(before, 3)]) / self.pairs + self.spread * even

    def log10(self, ranks: np.ndarray, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log10 probability of each token, given the one before it in its text."""
        context = self.context(np.append(ranks, self.words.distinct if self.pairs else -1))
        alone = self.word_probability(context["before"][:-1])
        first, second = self.words.pairs(ranks, tokens, lengths)
        at = np.concatenate([[0], tokens[:-1]])  # row of the context
        at[np.cumsum(lengths) - lengths] = len(ranks)
        keys = np.where((first >= 0) & (second >= 0), first * (self.words.distinct + 1) + second, -1).view(np.uint64)
        distinct, place = np.unique(keys, return_inverse=True)
        part = pair_part(distinct, len(self.words.sizes))
        found = np.zeros(len(distinct), np.int64)
        where = find(distinct, part, lambda k: self.part(k, "pairs", "<u8"))
        for k in np.unique(part[where >= 0]):
            own = (part == k) & (where >= 0)
            found[own] = self.part(k, "pair-counts", "<u4")[where[own]]
        counts = found[place]
        lose = self.pair_discounts
        total = context["total"].astype(float)
        left = context["once"] * lose[1] + context["twice"] * lose[2] + context["more"] * lose[3]
        left = np.where(total > 0, left, 1) / np.maximum(total, 1)
        return np.log10((counts - lose[np.minimum(counts, 3)]) / np.maximum(total, 1)[at] + left[at] * alone[tokens])

    def part(self, k: int, name: str, kind: str) -> np.ndarray:
        path = f"{self.folder}/{name}-{k}"
        return mapped(path, kind) if os.path.exists(path) else np.zeros(0, kind)


def train(texts: DataFrame, folder: str) -> BigramModel:
    """Count all of ``texts`` (a column text; a missing one is empty) and leave the model in ``folder``."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = count_words(texts, folder, parts)
    size = words.distinct + 1

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, hashes, tokens, lengths in tokenized(batches):
            first, second = words.pairs(words.find(hashes)[0], tokens, lengths)
            keys, counts = np.unique((first * size + second).view(np.uint64), return_counts=True)
            table = np.empty(len(keys), PAIR)
            table["id"], table["count"] = keys, counts
            yield by_part(table, pair_part(keys, parts), parts)

    def write_pairs(found: pd.DataFrame) -> pd.DataFrame:
        table, part = summed(np.concatenate([expanded(x, PAIR) for x in found["data"]])), int(found["part"].iat[0])
        write_whole(f"{folder}/pairs-{part}", table["id"].tobytes())
        write_whole(f"{folder}/pair-counts-{part}", table["count"].tobytes())
        first, second = np.zeros(len(table), CONTEXT), np.zeros(len(table), CONTEXT)
        first["id"], second["id"] = np.divmod(table["id"], np.uint64(size))
        first["once"], first["twice"], first["more"] = (table["count"] == 1), (table["count"] == 2), (table["count"] > 2)
        first["total"], second["before"] = table["count"], 1
        contexts = summed(np.concatenate([summed(first), summed(second)]))
        rows = by_part(contexts, contexts["id"].astype(np.int64) * parts // size, parts)
        often = [how_often(table["count"])] + [[0] * 4] * (len(rows) - 1)
        return rows.assign(often=often)

    def write_contexts(found: pd.DataFrame) -> pd.DataFrame:
        table, part = summed(np.concatenate([expanded(x, CONTEXT) for x in found["data"]])), int(found["part"].iat[0])
        first, last = -(-part * size // parts), -(-(part + 1) * size // parts)
        dense = np.zeros(last - first, CONTEXT)
        dense[table["id"].astype(np.int64) - first] = table
        write_whole(f"{folder}/contexts-{part}", dense.tobytes())
        before = table["before"].astype(np.int64)
        often = np.stack(found["often"]).sum(0).tolist()
        more = int((before > 2).sum())
        return pd.DataFrame({"often": [often], "before": [how_often(before)], "more": [more], "pairs": [int(before.sum())]})

    rows = texts.mapInPandas(count_pairs, "part int, data binary").groupBy("part")
    rows = rows.applyInPandas(write_pairs, "part int, data binary, often array<long>").groupBy("part")
    rows = rows.applyInPandas(write_contexts, "often array<long>, before array<long>, more long, pairs long").collect()
    often = np.sum([r["often"] for r in rows], 0) if rows else [0] * 4
    before = np.sum([r["before"] for r in rows], 0) if rows else [0] * 4
    pairs, more = sum(r["pairs"] for r in rows), sum(r["more"] for r in rows)
    lose = discounts(*before)
    spread = float(lose[1] * before[0] + lose[2] * before[1] + lose[3] * more) / max(pairs, 1)
    return BigramModel(words, discounts(*often), lose, pairs, spread)


def score(docs: DataFrame, model: BigramModel) -> DataFrame:
    """Add to doc_id and held_out: n_tokens, n_known, train_tokens, base_score and score, all for the whole text.

    base_score is an additively smoothed unigram model's log10 probability, score the
    bigram model's; ``10 ** (-score / n_tokens)`` is the perplexity. A missing or
    empty text is just an end.
    """
    words = model.words

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, hashes, tokens, lengths in tokenized(batches):
            ranks, counts = words.find(hashes)
            base = np.log10((counts + 0.5) / (words.tokens + 0.5 * (words.distinct + 1)))
            starts = np.cumsum(lengths) - lengths
            yield rows.assign(
                n_tokens=lengths,
                n_known=np.add.reduceat((counts > 0)[tokens].astype(np.int64), starts),
                train_tokens=words.tokens,
                base_score=np.add.reduceat(base[tokens], starts),
                score=np.add.reduceat(model.log10(ranks, tokens, lengths), starts),
            ).astype({"doc_id": "Int64"})

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return docs.select("doc_id", "held_out", "text").mapInPandas(rate, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a model of four fifths of them; held_out tells the others, a fixed fifth by doc_id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    docs = documents(spark, data_dir).select(F.col("doc_id").cast("long"), F.col("text").cast("string"), held_out.alias("held_out"))
    return score(docs, train(docs.filter("not held_out").select("text"), shared_folder(spark, "bigrams")))
