"""Finding passages of benchmark items in training text with a BM25 index and block-max WAND.

The benchmark is indexed, and every passage of every document is a query. Scores
are shares of what an item's own text would score, so one threshold fits items
of any length. What reaches it is checked word by word: most of the item's
question and of its answer must occur in the passage.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.shared import documents, free_name

WORD = re.compile(r"\w+")
BLOCK = 32  # postings that share one upper bound
SHINGLE = 5
MIN_WORDS = 5  # of an item that can be told from ordinary language


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """An item's last sentence is its answer, what comes before its question; a single sentence is both."""
    sentences = [w for part in re.split(r"(?<=[.?!])\s+|\n+", text) if (w := words_of(part))]
    question = [w for part in sentences[:-1] for w in part]
    return (question or sentences[-1], sentences[-1]) if sentences else ([], [])


def overlap(part: list[str], passage: str) -> float:
    """Share of the part's runs of five words (of all its words, if it has fewer) that the passage has."""
    n = min(SHINGLE, len(part))
    runs = [" ".join(part[i : i + n]) for i in range(len(part) - n + 1)]
    return sum(f" {run} " in passage for run in runs) / len(runs)


@dataclass
class Postings:
    items: list[int]
    impacts: list[float]
    most: list[float]  # in each block


class Index:
    """Inverted index of benchmark items; a word's impact on an item is its share of the item's BM25 score for itself."""

    def __init__(self, items: list[tuple[int, str]], threshold: float, k1: float = 1.2, b: float = 0.75):
        self.items, self.threshold = items, threshold
        texts = [Counter(words_of(text)) for _, text in items]
        sizes = np.array([sum(t.values()) for t in texts])
        held = Counter(word for t in texts for word in t)
        self.longest = int(sizes.max(initial=1))
        found = defaultdict(list)
        for item, text in enumerate(texts):
            norm = k1 * (1 - b + b * sizes[item] / max(sizes.mean(), 1))
            impact = {w: np.log(1 + (len(items) - held[w] + 0.5) / (held[w] + 0.5)) * n * (k1 + 1) / (n + norm) for w, n in text.items()}
            for word, value in impact.items():
                found[word].append((item, float(value / sum(impact.values()))))
        self.terms = {word: k for k, word in enumerate(found)}
        self.postings = []
        for rows in found.values():
            own, impacts = map(list, zip(*rows, strict=True))
            self.postings.append(Postings(own, impacts, [max(impacts[i : i + BLOCK]) for i in range(0, len(own), BLOCK)]))
        self.split_terms()

    def split_terms(self) -> None:
        """Set the most common words aside, as many as leave every item below half the threshold.

        An item that reaches the threshold then has the other half from rare words,
        whose short lists can be added up for many passages at once.
        """
        self.aside = np.zeros(len(self.items))
        rare = np.ones(len(self.terms), bool)
        for k in sorted(range(len(self.terms)), key=lambda k: -len(self.postings[k].items)):
            own = self.postings[k]
            if len(own.items) > 1 and (self.aside[own.items] + own.impacts < self.threshold / 2).all():
                self.aside[own.items] += own.impacts
                rare[k] = False
        lists = [p if rare[k] else Postings([], [], []) for k, p in enumerate(self.postings)]
        self.sizes = np.array([len(p.items) for p in lists], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.array([i for p in lists for i in p.items], np.int64)
        self.impacts = np.array([x for p in lists for x in p.impacts])

    def likely(self, passages: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Passages that may reach the threshold for some item, by an upper bound; (passage, term) pairs are distinct."""
        sizes = self.sizes[terms]
        at = np.repeat(self.starts[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        key = np.repeat(passages, sizes) * len(self.items) + self.flat[at]
        pairs, place = np.unique(key, return_inverse=True)
        score = np.bincount(place, self.impacts[at], len(pairs)) + self.aside[pairs % len(self.items)]
        return np.unique(pairs[score >= self.threshold - 1e-9] // len(self.items))

    def search(self, terms: list[int]) -> list[tuple[int, float]]:
        """All items that reach the threshold for a set of words, by block-max WAND."""
        lists = [[self.postings[t], 0, max(self.postings[t].most)] for t in terms]
        need, found = self.threshold - 1e-9, []
        while True:
            lists = sorted((x for x in lists if x[1] < len(x[0].items)), key=lambda x: x[0].items[x[1]])
            total, pivot = 0.0, None
            for k, (_, _, most) in enumerate(lists):
                total += most
                if total >= need:
                    pivot = k
                    break
            if pivot is None:
                return found
            item = lists[pivot][0].items[lists[pivot][1]]
            while pivot + 1 < len(lists) and lists[pivot + 1][0].items[lists[pivot + 1][1]] == item:
                pivot += 1
            ahead = lists[: pivot + 1]
            for x in ahead:
                while x[1] < len(x[0].items) and x[0].items[x[1]] < item:
                    last = min(x[1] | (BLOCK - 1), len(x[0].items) - 1)
                    x[1] = last + 1 if x[0].items[last] < item else x[1] + 1
            here = [x for x in ahead if x[1] < len(x[0].items)]
            if sum(x[0].most[x[1] // BLOCK] for x in here) >= need:
                score = sum(x[0].impacts[x[1]] for x in here if x[0].items[x[1]] == item)
                if score >= need:
                    found.append((item, score))
                after = item + 1
            else:  # nothing in these blocks can do: go on behind the first that ends, or where the next list begins
                ends = [x[0].items[min(x[1] | (BLOCK - 1), len(x[0].items) - 1)] + 1 for x in here]
                after = max(item + 1, min(ends + [x[0].items[x[1]] for x in lists[pivot + 1 : pivot + 2]], default=item + 1))
            for x in here:
                while x[1] < len(x[0].items) and x[0].items[x[1]] < after:
                    x[1] += 1


def leaks_in(batch: pd.DataFrame, index: Index, similarity: float) -> Iterator[tuple]:
    """Passages are twice as long as the longest item and overlap by half, so one of them holds any copy whole."""
    step = index.longest
    texts, passages, terms, first = [], [], [], [0]
    get = index.terms.get
    for text in batch["text"]:
        words = words_of(text)
        known = np.array([get(w, -1) for w in words], np.int64)
        at = np.flatnonzero(known >= 0)
        own = at // step + first[-1]
        passages += [own, own[at >= step] - 1]  # each word lies in the passage that begins with its stretch and in the one before
        terms += [known[at], known[at[at >= step]]]
        texts.append(words)
        first.append(first[-1] + len(words) // step + 1)
    if not passages:
        return
    pairs = np.unique(np.concatenate(passages) * len(index.terms) + np.concatenate(terms))
    passage, term = np.divmod(pairs, len(index.terms))
    for k in index.likely(passage, term).tolist():
        row = int(np.searchsorted(first, k, "right")) - 1
        start = (k - first[row]) * step
        a, b = np.searchsorted(passage, [k, k + 1])
        words = texts[row][start : start + 2 * step]
        held = f" {' '.join(words)} "
        for item, score in index.search(term[a:b].tolist()):
            item_id, text = index.items[item]
            shares = [overlap(part, held) for part in question_and_answer(text)]
            if min(shares) >= similarity:
                yield batch["doc_id"].iat[row], item_id, start, len(words), score, *shares


def too_short(items: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The items (all columns) that ``benchmark_leaks`` leaves out, for a report of what was not checked."""
    return items.filter(F.coalesce(F.regexp_count("text", F.lit(r"(?U)\w+")), F.lit(0)) < min_words)


def benchmark_leaks(
    docs: DataFrame, items: DataFrame, threshold: float = 0.6, similarity: float = 0.8, at_once: int = 20_000, min_words: int = MIN_WORDS
) -> DataFrame:
    """Benchmark items found in documents: one row for each doc_id and item_id, with the best passage.

    Columns: doc_id, item_id, first_word and n_words of the passage, score,
    question_overlap, answer_overlap. Texts compare in lower case, by their
    letters and digits alone. Missing and wordless texts match nothing; rows
    without a doc_id are searched too. Items of fewer than ``min_words`` words, such as
    "Yes.", are ordinary language and match nothing; ``too_short`` lists them. A larger benchmark is searched in parts of
    ``at_once`` items, so an index never outgrows a task.
    """
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    items = items.filter(F.regexp_count("text", F.lit(r"(?U)\w+")) >= min_words)
    parts = -(-items.count() // at_once) or 1
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, first_word long, n_words long, score double, question_overlap double, answer_overlap double"
    columns = [part.split()[0] for part in schema.split(", ")]
    found = None
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct().collect()
        index = docs.sparkSession.sparkContext.broadcast(Index([tuple(x) for x in own if words_of(x["text"])], threshold))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = leaks_in(batch, index.value, similarity) if index.value.items else ()
                yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64", "item_id": "Int64"})

        rows = texts.mapInPandas(search, schema)
        found = rows if found is None else found.union(rows)
    best = F.max_by(F.struct(*columns[2:]), F.struct("score", -F.col("first_word"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Drop the documents that hold a benchmark item; rows without a doc_id are kept."""
    leaked = free_name(docs, "leaked")
    found = benchmark_leaks(docs, items).select(F.col("doc_id").alias(leaked)).distinct()
    return docs.join(found, docs["doc_id"] == found[leaked], "left_anti")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark items that documents contain."""
    return benchmark_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
