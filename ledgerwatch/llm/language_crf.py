"""Language identification with a linear-chain conditional random field over words.

A word's features are its character n-grams, its affixes (n-grams that touch its
ends) and the languages whose lexicon lists it. Learned transitions tie
neighbouring words together, and forward-backward gives each word its
probabilities, so texts that switch languages are labelled word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.shared import documents

GRAMS = (2, 3, 4)
SLOTS = 1 << 18  # hashed n-gram features
AT_ONCE = 1_000_000


@dataclass
class Features:
    """Sparse features of distinct words: slots of all words in a row, and each word's share of them."""

    slots: np.ndarray
    word: np.ndarray


def letters(words: list[bytes]) -> np.ndarray:
    """Whether each word has a letter; words are lower-case UTF-8."""
    return np.array([any(c.isalpha() for c in w.decode()) for w in words], bool)


def ngrams(words: list[bytes]) -> Features:
    """Byte n-grams of each word with a mark at both ends."""
    data = np.frombuffer(b"\n" + b"\n".join(words) + b"\n", "u1")
    mark = data == 10
    word = np.cumsum(mark) - 1
    slots, owner = [], []
    for n in GRAMS:
        key, inside = np.zeros(len(data) - n + 1, np.uint64), np.ones(len(data) - n + 1, bool)
        for k in range(n):
            key = (key + data[k : len(data) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
            if 0 < k < n - 1:
                inside &= ~mark[k : len(data) - n + 1 + k]
        slots.append((key[inside] >> np.uint64(40)).astype(np.int64) % SLOTS)
        owner.append(word[: len(inside)][inside])
    owner, slots = np.concatenate(owner), np.concatenate(slots)
    keep = owner < len(words)  # the last mark begins no word
    return Features(slots[keep], owner[keep])


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # SLOTS x languages
    lexicon: np.ndarray  # sorted word hashes
    listed: np.ndarray  # for each of them, 1 for the languages that list it
    lexicon_weights: np.ndarray  # languages x languages
    transitions: np.ndarray

    def lexicon_of(self, words: list[bytes]) -> np.ndarray:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        at = np.minimum(np.searchsorted(self.lexicon, hashes), len(self.lexicon) - 1)
        return self.listed[at] * (self.lexicon[at] == hashes)[:, None]

    def emissions(self, words: list[bytes]) -> np.ndarray:
        """Score of each language for each word."""
        found, size = ngrams(words), len(self.languages)
        out = self.lexicon_of(words) @ self.lexicon_weights
        for k in range(size):
            out[:, k] += np.bincount(found.word, self.weights[found.slots, k], len(words)) / 4
        return out


def forward_backward(scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Marginals of every word, expected transitions and log normaliser, for texts that follow each other in ``scores``.

    All texts advance together, one word a step, the longest ones to the end.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    top = scores.max(1, keepdims=True)
    local, step = np.exp(scores - top), np.exp(transitions)
    alpha, beta = np.empty_like(local), np.ones_like(local)
    scale = np.empty(len(local))
    active = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), "left")
    for t, n in enumerate(active):
        at = starts[:n] + t
        now = local[at] if t == 0 else (alpha[at - 1] @ step) * local[at]
        scale[at] = total = now.sum(1)
        alpha[at] = now / total[:, None]
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        beta[at - 1] = (beta[at] * local[at]) @ step.T / scale[at][:, None]
    inner = np.ones(len(local), bool)
    inner[starts[sizes > 0]] = False
    after = np.flatnonzero(inner)
    moves = step * (alpha[after - 1].T @ (beta[after] * local[after] / scale[after][:, None]))
    return alpha * beta, moves, np.log(scale).sum() + top.sum()


def code_switched(texts: list[tuple[str, str]], languages: list[str], length: int = 60) -> tuple[list[list[bytes]], list[np.ndarray]]:
    """Training sequences: stretches of 3 to 30 words of random texts, one after the other, with each word's language."""
    rng = np.random.default_rng(7)
    stretches = []
    for text, language in texts:
        words, at = text.encode().lower().split(), 0
        while at < len(words):
            size = int(rng.integers(3, 31))
            stretches.append((words[at : at + size], languages.index(language)))
            at += size
    rng.shuffle(order := np.arange(len(stretches)))
    sequences, labels, words, own = [], [], [], []
    for k in order:
        words += stretches[k][0]
        own += [stretches[k][1]] * len(stretches[k][0])
        if len(words) >= length:
            sequences.append(words)
            labels.append(np.array(own))
            words, own = [], []
    return (sequences + [words], labels + [np.array(own)]) if words else (sequences, labels)


def fit(texts: list[tuple[str, str]], epochs: int = 20, rate: float = 0.5) -> Model:
    """Maximise the conditional likelihood of labelled words by AdaGrad over all sequences."""
    languages = sorted({language for _, language in texts})
    size = len(languages)
    sequences, labels = code_switched(texts, languages)
    codes: dict[bytes, int] = defaultdict(count().__next__)
    tokens = np.array([codes[w] for words in sequences for w in words], np.int64)
    gold = np.concatenate(labels) if labels else np.zeros(0, np.int64)
    lengths = np.array([len(s) for s in sequences], np.int64)
    words = list(codes)

    # A language lists the words that it has at least three times and that are mostly its own.
    seen = np.zeros((len(words), size))
    np.add.at(seen, (tokens, gold), 1)
    listed = (seen >= 3) & (seen > 0.5 * seen.sum(1, keepdims=True))
    own = np.flatnonzero(listed.any(1))
    hashes = np.fromiter((xxhash.xxh64_intdigest(words[k]) for k in own), np.uint64, len(own))
    order = np.argsort(hashes)
    lexicon = np.append(hashes[order], np.uint64(2**64 - 1))
    model = Model(languages, np.zeros((SLOTS, size)), lexicon, np.vstack([listed[own[order]], np.zeros(size)]).astype(float),
                  np.zeros((size, size)), np.zeros((size, size)))

    if not words:  # nothing to learn from: every text is undetermined
        return model
    found, in_lexicon = ngrams(words), model.lexicon_of(words)
    one = np.eye(size)[gold]
    inner = np.ones(len(tokens), bool)
    inner[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    after = np.flatnonzero(inner)
    moved = one[after - 1].T @ one[after]
    squares = [np.full(x.shape, 1e-8) for x in (model.weights, model.lexicon_weights, model.transitions)]
    for _ in range(epochs):
        marginals, moves, _ = forward_backward(model.emissions(words)[tokens], model.transitions, lengths)
        error = np.stack([np.bincount(tokens, (one - marginals)[:, k], len(words)) for k in range(size)], 1)
        slots = np.stack([np.bincount(found.slots, error[found.word, k], SLOTS) for k in range(size)], 1) / 4
        for value, gradient, square in zip(
            (model.weights, model.lexicon_weights, model.transitions), (slots, in_lexicon.T @ error, moved - moves), squares, strict=True
        ):
            gradient = gradient - 0.01 * value
            square += gradient**2
            value += rate * gradient / np.sqrt(square)
    return model


def labelled_sample(docs: DataFrame, per_language: int) -> list[tuple[str, str]]:
    """About ``per_language`` different whole texts of every language, or all if it has fewer, chosen by a hash of the text."""
    known = docs.filter("lang is not null and text is not null").select("text", F.col("lang").cast("string"))
    counts = known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("count")).collect()  # one row for each language
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col("lang") == row["lang"], per_language / row["count"]).otherwise(share)
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    return [(r["text"], r["lang"]) for r in known.filter(draw < share).distinct().collect()]


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """Add to doc_id and held_out: lang_pred, its score and n_switches for every whole text.

    The language is the one with the highest probability summed over the words that
    have letters, the score its mean probability. Texts without letters, and missing
    ones, are ``und`` with score 0. n_switches counts neighbouring words whose most
    likely languages differ.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(rows: pd.DataFrame, texts: list[list[bytes]], languages: list[str]) -> pd.DataFrame:
        codes: dict[bytes, int] = defaultdict(count().__next__)
        lengths = np.array([len(words) for words in texts], np.int64)
        tokens = np.concatenate([np.fromiter(map(codes.__getitem__, words), np.int64, len(words)) for words in texts])
        names, scores, switches = ["und"] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        if len(tokens) and languages:
            words = list(codes)
            model = shared.value
            marginals, _, _ = forward_backward(model.emissions(words)[tokens], model.transitions, lengths)
            text = np.repeat(np.arange(len(texts)), lengths)
            spelled = letters(words)[tokens]
            sums = np.stack([np.bincount(text[spelled], marginals[spelled, k], len(texts)) for k in range(len(languages))], 1)
            totals, best, each = np.bincount(text[spelled], minlength=len(texts)), sums.argmax(1), marginals.argmax(1)
            names = [languages[b] if n else "und" for b, n in zip(best, totals, strict=True)]
            scores = np.clip(sums.max(1) / np.maximum(totals, 1), 0, 1)
            switches = np.bincount(text[1:], (each[1:] != each[:-1]) & (text[1:] == text[:-1]), len(texts)).astype(np.int64)
        return rows.assign(lang_pred=names, score=scores, n_switches=switches).astype({"doc_id": "Int64"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        languages = shared.value.languages
        for batch in batches:
            texts, held, first = [], 0, 0
            for row, text in enumerate(batch.pop("text"), 1):
                texts.append((text or "").encode().lower().split())
                held += len(texts[-1])
                if held >= AT_ONCE or row == len(batch):
                    yield label(batch.iloc[first:row], texts, languages)
                    texts, held, first = [], 0, row

    schema = "doc_id long, held_out boolean, lang_pred string, score double, n_switches long"
    return docs.select("doc_id", "held_out", "text").mapInPandas(run, schema)


def document_languages(spark: SparkSession, data_dir: str, per_language: int = 150) -> DataFrame:
    """Language of every document.

    The model learns from about ``per_language`` texts of each language, never
    from the quarter of documents that held_out marks.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = documents(spark, data_dir).withColumns({"held_out": held_out, "doc_id": F.col("doc_id").cast("long")})
    return predict(docs, fit(labelled_sample(docs.filter("not held_out"), per_language)))
