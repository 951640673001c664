"""Bytes removed as repeats against a direct search over all 50-byte strings."""

import random

import pytest

from ledgerwatch.llm import repeated_bytes
from ledgerwatch.llm.repeated_bytes import WINDOW


def direct(docs):
    first = {}
    for doc, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - WINDOW + 1):
            first[data[i : i + WINDOW]] = min(doc, first.get(data[i : i + WINDOW], doc))
    out = []
    for doc, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - WINDOW + 1):
            if first[data[i : i + WINDOW]] < doc:
                gone[i : i + WINDOW] = b"\1" * WINDOW
        spans = len([run for run in bytes(gone).split(b"\0") if run])
        out.append((doc, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return sorted(out)


@pytest.mark.parametrize("common", [20_000, 3])  # with 3, the windows of usual anchors are dealt one by one
def test_removed_bytes_match_a_direct_search(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_bytes, "COMMON", common)
    monkeypatch.setattr(repeated_bytes, "BLOCK", 2000)
    rng = random.Random(common)

    def prose(n):
        return "".join(rng.choices("abcdeé \n", k=n))

    shared = [prose(n) for n in (49, 50, 51, 80, 400)]
    texts = [prose(rng.randint(0, 200)) + rng.choice(shared) + prose(rng.randint(0, 60)) + rng.choice(shared) for _ in range(60)]
    texts += [None, "", "x" * 49, "x" * 50, "x" * 900, "x" * 2000, "ab" * 300, "ba" * 300, texts[3], texts[3], shared[4] * 3, "\0" * 120, "\0" * 130]
    docs = [(k * 7 % len(texts) + 2**60, t) for k, t in enumerate(texts)]
    rows = spark.createDataFrame([*docs, (None, texts[0]), (None, None)], "doc_id long, text string").repartition(5)
    found = repeated_bytes.without_repeated_bytes(rows).collect()
    assert sorted((*r[:4], bytes(r["kept"])) for r in found if r["doc_id"] is not None) == direct(docs)
    assert [r["n_removed"] for r in found if r["doc_id"] is None] == [0, 0]


def test_rows_with_one_id_do_not_count_against_each_other(spark):
    rows = [(1, "a" * 60), (1, "a" * 60), (1, "a" * 70), (2, "a" * 55)]
    found = repeated_bytes.without_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in found) == [(1, 0), (1, 0), (1, 0), (2, 55)]
    assert repeated_bytes.without_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
