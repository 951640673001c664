"""Which tokens of one tokenizer stand for which tokens of another, and how often over a corpus.

Both tokenizers cut the same bytes. Where both cut, a group ends; every token of
the one in a group is linked with every token of the other in it. The libraries
report where tokens end, which settles all cuts between characters; tokens that
hold only a part of a character are placed by their decoded bytes.

Neither tokenizer joins text across a single space between other characters. So
texts are aligned word by word, and each worker remembers the words it has seen.
The corpus-wide counts of linked pairs lie in sorted arrays in the shared folder,
which tasks memory-map.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.kneser_ney import by_part, expanded, find, mapped, squeezed, summed
from ledgerwatch.llm.shared import documents, shared_folder, write_whole

LINK = np.dtype([("id", "<u8"), ("count", "<u8")])  # the first token's id in the upper half, the second's in the lower
LOW = np.uint64(32)
BETWEEN = re.compile(r"(?<=\S) (?=\S)")
ODD = re.compile(r"\s | \s|\A | \Z")  # spaces that are not between other characters


def byte_of_character() -> dict[str, int]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the others as the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def links_of(first: np.ndarray, second: np.ndarray, first_group: np.ndarray, second_group: np.ndarray, groups: int):
    """A LINK for every pair of tokens with the same group, and how many of them each group has.

    A large group gives each pair of ids once, with how often it occurs.
    """
    n_first, n_second = np.bincount(first_group, minlength=groups), np.bincount(second_group, minlength=groups)
    large = n_first * n_second > 4096
    own = np.flatnonzero(~large[first_group])
    times = n_second[first_group[own]]
    place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    place += np.repeat((np.cumsum(n_second) - n_second)[first_group[own]], times)
    links = np.ones(len(place), LINK)
    links["id"] = np.repeat(first[own], times) << LOW | second[place]
    sizes = np.where(large, 0, n_first * n_second)
    for g in np.flatnonzero(large):
        (a, count_a), (b, count_b) = (np.unique(x[y == g], return_counts=True) for x, y in ((first, first_group), (second, second_group)))
        some = np.empty(len(a) * len(b), LINK)
        some["id"], some["count"] = (a[:, None] << LOW | b).ravel(), np.outer(count_a, count_b).ravel()
        links, sizes[g] = np.insert(links, sizes[:g].sum(), some), len(some)
    return links, sizes


class Aligner(dict):
    """For each word its groups as text, its links, and its numbers of tokens and groups; None if bytes get lost.

    The mapping starts afresh once its values take about ``most`` bytes.
    """

    def __init__(self, byte_level: str, pieces: str, most: int = 150_000_000):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b, self.most, self.held = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces), most, 0
        self.a.encode_special_tokens = True
        written = byte_of_character()
        vocabulary = {i: token for token, i in self.a.get_vocab().items()}
        self.bytes_a = [bytes(written.get(c, 63) for c in vocabulary.get(i, "")) for i in range(max(vocabulary) + 1)]
        size = self.b.get_piece_size()
        self.is_byte = np.array([self.b.is_byte(i) for i in range(size)])
        self.bytes_b = [bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in zip(map(self.b.id_to_piece, range(size)), self.is_byte, strict=True)]
        self.size_a, self.size_b = np.array([*map(len, self.bytes_a)]), np.array([*map(len, self.bytes_b)])
        # Every id as text with what may follow it among the groups.
        self.written = [f"{i}{mark}" for n, marks in ((len(self.bytes_a), ",|"), (size, ",;")) for mark in marks for i in range(n)]

    def cuts(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and ends (in bytes, after a space put before the text) by both tokenizers."""
        found, pieces = self.a.encode(" " + text, add_special_tokens=False), self.b.encode(text, return_type="proto").pieces
        own_a, own_b, whole = found.ids, [p.id for p in pieces], (" " + text).encode()
        if b"".join(map(self.bytes_a.__getitem__, own_a)) != whole or b"".join(map(self.bytes_b.__getitem__, own_b)) != whole:
            return None
        ids_a, ids_b, ends_b = np.array(own_a, np.int64), np.array(own_b, np.int64), np.array([p.end for p in pieces], np.int64)
        spans = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(own_a)).reshape(-1, 2)
        codes = np.frombuffer((" " + text).encode("utf-32-le"), "<u4")
        at = np.concatenate([[0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))])
        inside = np.append(spans[1:, 0] < spans[:-1, 1], False)  # the next token has a part of the same character
        ends_a = np.where(inside, np.cumsum(self.size_a[ids_a]), at[spans[:, 1]])
        return ids_a, ends_a, ids_b, np.where(self.is_byte[ids_b], np.cumsum(self.size_b[ids_b]), ends_b + 1)

    def learn(self, words: list[str]) -> None:
        found = self.cuts(" ".join(words))
        ends = np.cumsum([1 + len(w.encode()) for w in words])
        common = np.intersect1d(found[1], found[3], assume_unique=True) if found else ends[:0]
        if not np.isin(ends, common).all():
            if len(words) == 1:
                self[words[0]] = None
            else:
                self.learn(words[: len(words) // 2])
                self.learn(words[len(words) // 2 :])
            return
        ids_a, ends_a, ids_b, ends_b = found
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        links, sizes = links_of(ids_a.astype("u8"), ids_b.astype("u8"), group_a, group_b, len(common))
        cut_a, cut_b = (np.searchsorted(g, np.arange(len(common) + 1)) for g in (group_a, group_b))
        marks = np.empty(len(ids_a) + len(ids_b), np.int64)  # places in ``written``, group by group
        marks[np.arange(len(ids_a)) + cut_b[group_a]] = ids_a
        marks[cut_a[1:] + cut_b[:-1] - 1] += len(self.bytes_a)
        marks[np.arange(len(ids_b)) + cut_a[group_b + 1]] = ids_b + 2 * len(self.bytes_a)
        marks[cut_a[1:] + cut_b[1:] - 1] += len(self.bytes_b)
        texts = [*map(self.written.__getitem__, marks.tolist())]
        last = np.searchsorted(common, ends) + 1
        link_ends, data, first, link = np.concatenate([[0], np.cumsum(sizes)])[last].tolist(), links.tobytes(), 0, 0
        cut_a, cut_b = cut_a.tolist(), cut_b.tolist()
        for word, end, link_end in zip(words, last.tolist(), link_ends, strict=True):
            n_a, n_b = cut_a[end] - cut_a[first], cut_b[end] - cut_b[first]
            self[word] = value = "".join(texts[cut_a[first] + cut_b[first] : cut_a[end] + cut_b[end]]), data[16 * link : 16 * link_end], n_a + (n_b << 40) + (end - first << 80)
            self.held += len(value[0]) + len(value[1]) + 2 * len(word) + 300
            first, link = end, link_end

    def align(self, text: str | None) -> tuple[str, np.ndarray, int, int, int]:
        """Groups as text, summed links, and numbers of tokens and groups; all empty where tokens lose bytes."""
        words = (BETWEEN.split(text) if ODD.search(text) else text.split(" ")) if text else []
        if self.held > self.most:
            self.clear()
            self.held = 0
        for new in batched([w for w in set(words) if w not in self], 2000):
            self.learn(list(new))
        found = [self[w] for w in words]
        if not found or None in found:
            return "", np.zeros(0, LINK), 0, 0, 0
        numbers, low = sum([x[2] for x in found]), (1 << 40) - 1
        links = summed(np.frombuffer(b"".join([x[1] for x in found]), LINK))
        return "".join([x[0] for x in found])[:-1], links, numbers & low, numbers >> 40 & low, numbers >> 80


@lru_cache(1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """The same object for all tasks of a Python worker."""
    return Aligner(byte_level, pieces)


def count_links(aligned: DataFrame, folder: str, parts: int) -> None:
    """Write, for each linked pair of ids, in how many rows it occurs and whether no pair of its first id occurs in more."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(0, LINK)
        for batch in batches:
            for some in batched(batch["links"], 1000):
                tables = [expanded(x, LINK) for x in some]
                ids, rows = np.unique(np.concatenate([t["id"] for t in tables]), return_counts=True)
                new = np.empty(len(ids), LINK)
                new["id"], new["count"] = ids, rows
                held = summed(np.concatenate([held, new]))
        yield by_part(held, (held["id"] >> LOW) % np.uint64(parts), parts)

    def write(found: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros(0, LINK)
        for some in batched(found["data"], 50):
            table = summed(np.concatenate([table, *(expanded(x, LINK) for x in some)]))
        first = table["id"] >> LOW
        start = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
        most = np.repeat(np.maximum.reduceat(table["count"], start), np.diff(start, append=len(table)))
        part = int(found["part"].iat[0])
        write_whole(f"{folder}/ids-{part}", table["id"].tobytes())
        write_whole(f"{folder}/counts-{part}", (table["count"] << np.uint64(1) | (table["count"] == most)).tobytes())
        return pd.DataFrame({"part": [part]})

    counted = aligned.select("links").mapInPandas(count, "part int, data binary").groupBy("part")
    counted.applyInPandas(write, "part int").count()


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, digest: bool = False) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a sentencepiece model correspond in each text.

    Columns: doc_id; n_a and n_b (tokens); n_groups; n_links (pairs of tokens in one
    group); n_best (links whose pair of ids no other pair with the same first id
    exceeds in documents); count_sum (over the links, documents that have the same
    pair linked); groups (``a1,a2|b1;a3|b2`` with ids in their order, or its SHA-256 with
    ``digest``). Both tokenizers read the text after one space, special tokens as
    plain text. Missing and empty texts, and those of which a tokenizer loses
    bytes, have no tokens: zeros and ''. Repeated rows count as documents of their own.
    """
    spark = docs.sparkSession
    folder, parts = shared_folder(spark, "token-links"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = ["n_a", "n_b", "n_groups", "groups", "links"]

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = aligner(byte_level, pieces)
        for batch in batches:
            texts, rows = batch.pop("text"), []
            for text in texts:
                groups, links, n_a, n_b, n_groups = both.align(text)
                groups = hashlib.sha256(groups.encode()).hexdigest() if digest and groups else groups
                rows.append((n_a, n_b, n_groups, groups, squeezed(links)))
            yield pd.concat([batch.reset_index(drop=True), pd.DataFrame(rows, columns=names)], axis=1)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = []
            for some in batched(batch.pop("links"), 1000):
                tables = [expanded(x, LINK) for x in some]
                links, ends = np.concatenate(tables), np.cumsum([0, *map(len, tables)])
                ids, place = np.unique(links["id"], return_inverse=True)
                part = ((ids >> LOW) % np.uint64(parts)).astype(np.int64)
                at, counts = find(ids, part, lambda k: mapped(f"{folder}/ids-{k}", "<u8")), np.zeros(len(ids), np.uint64)
                for k in np.unique(part):
                    counts[part == k] = mapped(f"{folder}/counts-{k}", "<u8")[at[part == k]]
                counts, times = counts[place], links["count"]
                each = np.stack([times, times * (counts & np.uint64(1)), times * (counts >> np.uint64(1))])
                total = np.concatenate([np.zeros((3, 1), np.uint64), np.cumsum(each, axis=1)], axis=1)
                sums.append(total[:, ends[1:]] - total[:, ends[:-1]])
            if sums:
                batch["n_links"], batch["n_best"], batch["count_sum"] = np.concatenate(sums, axis=1).astype(np.int64)
                yield batch

    # As text, missing and large ids pass pandas unchanged.
    rows = docs.select(F.col("doc_id").cast("long").cast("string"), F.col("text").cast("string"))
    schema = "doc_id string, n_a long, n_b long, n_groups long, groups string"
    aligned = rows.mapInPandas(align, f"{schema}, links binary").checkpoint()
    count_links(aligned, folder, parts)
    found = aligned.mapInPandas(look_up, f"{schema}, n_links long, n_best long, count_sum long")
    return found.select(F.col("doc_id").cast("long"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How byte-level BPE and sentencepiece tokens correspond in every document, with the SHA-256 of its groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = align_tokens(documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")
