"""Exact ranked search: the documents with the highest BM25-like scores for each item, found with ball trees.

A score is the inner product of an item's term counts and a document's weighted
terms. Each task arranges its documents in balls around centroids. No document in
a ball can score more than the centroid does plus the item's length times the
radius, so the search opens the most promising ball first and stops once no ball
left can reach the last place. Bounds are rounded up; the documents themselves are
scored in whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.shared import documents

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased.
TERMS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
LEAF = 64  # documents in a smallest ball
TREE = 8192  # documents in a tree
ITEMS, VOCABULARY = 5000, 30_000  # items searched in one pass over the documents, and about as many terms at most


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERMS).split()


class BallTree:
    """Documents as sparse rows: ``starts`` of their terms in ``terms``, and the ``values`` of these."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, size: int):
        self.size, self.ranges, self.children, self.centres, self.radii = size, [], [], [], []
        self.ids, self.starts, self.terms, self.values = ids, starts, terms, values
        self.floats = values.astype(float)
        self.norms = np.add.reduceat(self.floats**2, starts)
        self.lengths = np.diff(starts, append=len(terms))
        self.order = np.arange(len(ids))
        self.grow(0, len(ids))
        # Lay the documents out in the order of the leaves.
        lengths = self.lengths[self.order]
        at = np.repeat(starts[self.order] - np.cumsum(lengths) + lengths, lengths) + np.arange(len(terms))
        self.ids, self.terms, self.values = ids[self.order], terms[at], values[at]
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        self.centres, self.radii = np.stack(self.centres), np.array(self.radii)

    def distances(self, own: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Squared distances of documents from a point, never too small."""
        lengths = self.lengths[own]
        first = np.cumsum(lengths) - lengths
        at = np.repeat(self.starts[own] - first, lengths) + np.arange(lengths.sum())
        products = np.add.reduceat(self.floats[at] * point[self.terms[at]], first)
        both = self.norms[own] + point @ point
        return np.maximum(both - 2 * products, 0) + 1e-10 * both

    def dense(self, own: np.ndarray) -> np.ndarray:
        """The sum of some documents."""
        lengths = self.lengths[own]
        at = np.repeat(self.starts[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(self.terms[at], self.floats[at], self.size)

    def grow(self, start: int, stop: int) -> int:
        """Add the ball of the documents at these places of ``order``, and the balls in it."""
        node, own = len(self.ranges), self.order[start:stop]
        centre = self.dense(own) / len(own)
        far = self.distances(own, centre)
        self.ranges.append((start, stop))
        self.children.append(None)
        self.centres.append(centre)
        self.radii.append(math.sqrt(far.max()))
        if len(own) > LEAF and far.max() > 1e-9 * self.norms[own].max():
            from_one = self.distances(own, self.dense(own[[far.argmax()]]))
            from_other = self.distances(own, self.dense(own[[from_one.argmax()]]))
            middle = len(own) // 2
            self.order[start:stop] = own[np.argpartition(from_one - from_other, middle)]
            self.children[node] = [self.grow(start, start + middle), self.grow(start + middle, stop)]
        return node

    def search(self, query: np.ndarray, counts: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Update the ``k`` best (scores, ids) found so far with the documents of this tree."""
        length = math.sqrt(float(counts @ counts))
        weights = np.zeros(self.size, np.int64)
        weights[query] = counts

        def bounds(nodes: list[int]) -> list[float]:
            return ((self.centres[nodes][:, query] @ counts + length * self.radii[nodes]) * (1 + 1e-9) + 1).tolist()

        heap = [(-bounds([0])[0], 0)]
        while heap:
            least = int(best[0][-1]) if len(best[0]) == k else 1
            bound, node = heapq.heappop(heap)
            if -bound < least:
                break
            if self.children[node]:
                for value, child in zip(bounds(self.children[node]), self.children[node], strict=True):
                    if value >= least:
                        heapq.heappush(heap, (-value, child))
                continue
            start, stop = self.ranges[node]
            a, b = self.starts[start], self.starts[stop]
            scores = np.add.reduceat(weights[self.terms[a:b]] * self.values[a:b], self.starts[start:stop] - a)
            good = np.flatnonzero(scores >= least)
            if len(good):
                scores, ids = np.concatenate([best[0], scores[good]]), np.concatenate([best[1], self.ids[start:stop][good]])
                order = np.lexsort((ids, -scores))[:k]
                best = scores[order], ids[order]
        return best


def blocks(items: DataFrame) -> Iterator[list]:
    """Different items, as many at a time as one pass over the documents searches."""
    held, known = [], set()
    for row in items.distinct().toLocalIterator():
        own = set(terms(row["text"]))
        if held and (len(held) == ITEMS or len(known | own) > VOCABULARY):
            yield held
            held, known = [], set()
        held.append(row)
        known |= own
    if held:
        yield held


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n_terms, and the numbers and counts of the terms of the vocabulary that each text has."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                held = terms(text)
                own = np.array([(number[t], n) for t, n in Counter(held).items() if t in number], np.int32).reshape(-1, 2)
                rows.append((len(held), own[:, 0].tobytes(), own[:, 1].tobytes()))
            yield pd.concat([batch.reset_index(drop=True), pd.DataFrame(rows, columns=["n_terms", "terms", "counts"])], axis=1)

    # As text, missing and large ids pass pandas unchanged.
    rows = docs.select(F.col("doc_id").cast("long").cast("string"), F.col("text").cast("string"))
    counted = rows.mapInPandas(count, "doc_id string, n_terms long, terms binary, counts binary")
    return counted.withColumn("doc_id", F.col("doc_id").cast("long"))


def documents_with(counted: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the ``size`` terms."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["terms"]), np.int32), minlength=size)
        yield pd.DataFrame({"term": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(size, np.int64)
    for term, n in counted.select("terms").mapInPandas(count, "term int, n long").groupBy("term").sum("n").collect():  # one row a term
        out[term] = n
    return out


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: item_id, rank, doc_id, score.

    Equal scores rank by ascending doc_id. Repeated items (equal item_id and text)
    are searched once; items or documents without terms match nothing. Documents
    without a doc_id count for the weights of terms but are not found; repeated
    rows are documents of their own.
    """
    spark, schema = docs.sparkSession, items.select("item_id").schema["item_id"].dataType.simpleString()
    out = spark.createDataFrame([], f"item_id {schema}, rank int, doc_id long, score long")
    for block in blocks(items.select("item_id", F.col("text").cast("string"))):
        out = out.union(best_of_block(docs, block, schema, k))
    return out


def best_of_block(docs: DataFrame, block: list, id_type: str, k: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = {t: i for i, t in enumerate(sorted({t for row in block for t in terms(row["text"])}))}
    queries = []
    for row in block:
        own = Counter(terms(row["text"]))
        queries.append((np.array([vocabulary[t] for t in own], int), np.array([*own.values()], np.int64)))
    size = len(vocabulary)
    counted = term_counts(docs, vocabulary).filter("n_terms > 0").checkpoint()
    n_docs, n_terms = counted.agg(F.count("*"), F.sum("n_terms")).first()
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in documents_with(counted, size).tolist()]
    shared = spark.sparkContext.broadcast((queries, np.array(weights, np.int64)))

    def trees(batches: Iterator[pd.DataFrame]) -> Iterator[BallTree]:
        weight = shared.value[1]
        for batch in batches:
            for start in range(0, len(batch), TREE):
                rows = batch.iloc[start : start + TREE]
                own, times = (np.frombuffer(b"".join(rows[c]), np.int32).astype(np.int64) for c in ("terms", "counts"))
                lengths = rows["terms"].map(len).to_numpy() // 4
                m = np.repeat(25 + 75 * rows["n_terms"].to_numpy() * n_docs // n_terms, lengths)
                values = weight[own] * (1_000_000_000 * times // (1000 * times + 8 * m))
                yield BallTree(rows["doc_id"].to_numpy(), np.cumsum(lengths) - lengths, own, values, size)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for tree in trees(batches):
            for number, (query, counts) in enumerate(shared.value[0]):
                if len(query):
                    best[number] = tree.search(query, counts, best[number], k)
        sizes = [len(scores) for scores, _ in best]
        scores, ids = (np.concatenate([b[side] for b in best]) for side in (0, 1))
        yield pd.DataFrame({"item": np.repeat(np.arange(len(best)), sizes), "doc_id": ids, "score": scores})

    found = counted.filter("doc_id is not null and length(terms) > 0").mapInPandas(search, "item int, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    found = found.withColumn("rank", place).filter(F.col("rank") <= k)
    names = spark.createDataFrame([(k, row["item_id"]) for k, row in enumerate(block)], f"item int, item_id {id_type}")
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return best_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
