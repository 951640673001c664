"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

from ledgerwatch.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def direct(docs, items, k=10):
    counts = {d: Counter(terms(t)) for d, t in docs if terms(t)}
    n_docs, total = len(counts), sum(sum(c.values()) for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, held in counts.items():
            m = 25 + 75 * sum(held.values()) * n_docs // total
            score = 0
            for t in terms(text):
                if held[t]:
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_search_matches_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS", 9)  # several passes over the documents
    rng = random.Random(4)
    words = [f"{w}{k}" for k in range(40) for w in ("Ab", "é", "Ünd")]

    def text(n):
        return " ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=n))

    docs = [(k, text(rng.randint(1, 60))) for k in range(900)]
    docs += [(1000 + k, docs[5][1]) for k in range(300)]  # copies tie
    docs += [(2000, None), (2001, ""), (2002, " -_- "), (2003, text(20_000)), (2004, "ab0-AB0_ab0")]
    items = [(k, text(rng.randint(1, 15))) for k in range(20)] + [(30, None), (31, "?"), (32, "unheard of"), (33, docs[5][1]), (33, docs[5][1])]
    rows = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, n_terms int").repartition(3)
    found = ranked_search.best_documents(rows, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == direct(docs, items)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "a b")], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in ranked_search.best_documents(docs.union(docs.selectExpr("null", "text")), items).collect()] == [(1, 1, 1)]
