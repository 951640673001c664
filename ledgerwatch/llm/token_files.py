"""Token ids of documents in files of patched frame-of-reference blocks.

A file holds documents in ascending order of their ids. Its tokens are cut into
blocks of 256. A block stores its smallest id once and the differences from it
in as few bits as a chosen share of them needs; what the others have beyond
those bits goes to a list of exceptions. Layout, all little-endian:

    packed blocks, one after the other:
        width * 32 bytes   low bits of the differences
        n bytes            positions of the exceptions in the block
        n * 4 bytes        their remaining bits, shifted down by the width
    block table            start (u8), smallest id (u4), width (u1), n (u2) for each block
    document table         doc_id (i8), number of tokens (u8) for each document
    two u8                 number of blocks, number of documents
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.shared import documents, shared_folder
from ledgerwatch.llm.word_tokens import word_tokens

SIZE = 256
BLOCK = np.dtype([("start", "<u8"), ("least", "<u4"), ("width", "u1"), ("exceptions", "<u2")])
DOCUMENT = np.dtype([("doc_id", "<i8"), ("tokens", "<u8")])
NO_ID = np.iinfo(np.int64).min  # stands for a missing doc_id


def packed(ids: np.ndarray, start: int, share: float) -> tuple[bytes, np.ndarray]:
    """Blocks of ``ids`` (padded by repeating the last one) and their table rows; ``start`` is the first one's place."""
    blocks = np.pad(ids, (0, -len(ids) % SIZE), "edge").reshape(-1, SIZE)
    table = np.zeros(len(blocks), BLOCK)
    table["least"] = blocks.min(1)
    rest = blocks - table["least"][:, None]
    covered = np.partition(rest, int(share * (SIZE - 1)), axis=1)[:, int(share * (SIZE - 1))]
    table["width"] = width = np.ceil(np.log2(covered + 1.0)).astype("u1")
    high = rest >> width[:, None].astype("<u4")
    table["exceptions"] = (high > 0).sum(1)
    low: list[bytes] = [b""] * len(blocks)
    for bits in np.unique(width):
        own = np.flatnonzero(width == bits)
        planes = np.unpackbits(rest[own].view("u1").reshape(len(own), SIZE, 4), axis=2, count=int(bits), bitorder="little")
        data, size = np.packbits(planes.reshape(len(own), -1), axis=1).tobytes(), int(bits) * SIZE // 8
        for n, k in enumerate(own.tolist()):
            low[k] = data[n * size : (n + 1) * size]
    block, at = np.nonzero(high)
    places, remaining, stops = at.astype("u1").tobytes(), high[block, at].astype("<u4").tobytes(), np.cumsum(table["exceptions"], dtype=int).tolist()
    out = [own + places[a:b] + remaining[4 * a : 4 * b] for own, a, b in zip(low, [0, *stops], stops, strict=False)]
    table["start"] = start + np.cumsum([0, *map(len, out[:-1])])
    return b"".join(out), table


def unpacked(data: bytes | memoryview, table: np.ndarray) -> np.ndarray:
    """The ids of the blocks in ``table``, whose bytes begin at the first one's start."""
    ids = np.zeros((len(table), SIZE), "<u4")
    data, starts = np.frombuffer(data, "u1"), (table["start"] - table["start"][:1]).astype(np.int64)
    for bits in np.unique(table["width"]):
        own, size = np.flatnonzero(table["width"] == bits), int(bits) * SIZE // 8
        if bits:
            wide = -(-int(bits) // 8)  # bytes that hold so many bits
            planes = np.zeros((len(own), SIZE, 8 * wide), "u1")
            planes[:, :, :bits] = np.unpackbits(data[starts[own, None] + np.arange(size)], axis=1).reshape(len(own), SIZE, bits)
            found = np.zeros((len(own), SIZE, 4), "u1")
            found[:, :, :wide] = np.packbits(planes.ravel(), bitorder="little").reshape(len(own), SIZE, wide)
            ids[own] = found.view("<u4")[:, :, 0]
    n = table["exceptions"].astype(np.int64)
    block, nth = np.repeat(np.arange(len(n)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    at = (starts + table["width"].astype(np.int64) * SIZE // 8)[block]
    high = data[(at + n[block] + 4 * nth)[:, None] + np.arange(4)].view("<u4")[:, 0]
    ids[block, data[at + nth]] |= high << table["width"][block].astype("<u4")
    return (ids + table["least"][:, None]).ravel()


class Writer:
    """Writes one file; it appears under its name once it is whole."""

    def __init__(self, path: str, share: float, at_once: int = 4096 * SIZE):
        self.path, self.share, self.at_once = path, share, at_once
        self.draft = f"{path}.{uuid.uuid4().hex}"
        self.file, self.size, self.waiting, self.held = open(self.draft, "wb"), 0, [], 0
        self.tables: list[np.ndarray] = []
        self.docs: list[tuple[int, int]] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.docs.append((doc_id, len(ids)))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= self.at_once:
            self.flush(self.held - self.held % SIZE)

    def flush(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, "<u4")
        if count:
            data, table = packed(ids[:count], self.size, self.share)
            self.file.write(data)
            self.size += len(data)
            self.tables.append(table)
        self.waiting, self.held = [ids[count:]], len(ids) - count

    def close(self) -> int:
        """The number of tokens written."""
        self.flush(self.held)
        blocks = np.concatenate(self.tables) if self.tables else np.zeros(0, BLOCK)
        docs = np.array(self.docs, DOCUMENT)
        self.file.write(blocks.tobytes() + docs.tobytes() + np.array([len(blocks), len(docs)], "<u8").tobytes())
        self.file.close()
        os.replace(self.draft, self.path)
        return int(docs["tokens"].sum())


class Reader:
    """Random access to one file through its block index."""

    def __init__(self, path: str):
        self.data = np.memmap(path, "u1", "r")
        blocks, docs = self.data[-16:].view("<u8").astype(int)
        docs_at = len(self.data) - 16 - docs * DOCUMENT.itemsize
        self.end = docs_at - blocks * BLOCK.itemsize
        self.blocks = np.frombuffer(self.data[self.end : docs_at].tobytes(), BLOCK)
        self.docs = np.frombuffer(self.data[docs_at:-16].tobytes(), DOCUMENT)
        self.starts = np.concatenate([[0], np.cumsum(self.docs["tokens"])]).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Tokens ``start`` to ``stop`` of the file, reading only their blocks."""
        first, last = start // SIZE, -(-stop // SIZE)
        table = self.blocks[first:last]
        if not len(table):
            return np.zeros(0, "<u4")
        end = self.blocks["start"][last] if last < len(self.blocks) else self.end
        return unpacked(self.data[int(table["start"][0]) : int(end)].tobytes(), table)[start - first * SIZE : stop - first * SIZE]

    def documents(self, at_once: int = 4096 * SIZE) -> Iterator[tuple[int, int, np.ndarray]]:
        """(doc_id, start in the file, ids) of each document, decoding about ``at_once`` tokens at a time."""
        k = 0
        while k < len(self.docs):
            n = max(k + 1, int(np.searchsorted(self.starts, self.starts[k] + at_once, "right")) - 1)
            ids = self.ids(self.starts[k], self.starts[n])
            for i in range(k, n):
                yield int(self.docs["doc_id"][i]), int(self.starts[i]), ids[self.starts[i] - self.starts[k] : self.starts[i + 1] - self.starts[k]]
            k = n


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int = 0, share: float = 0.95) -> DataFrame:
    """Write the ids of every whole text, with ``end`` after each, and return the files in their order.

    Columns: path, start (tokens in earlier files), tokens. Documents without an
    id come first; a missing text is an empty one; repeated rows are all
    written. ``folder`` must be reachable under this path by every task.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        words, out = word_tokens(tokenizer), Writer(os.path.join(folder, f"tokens-{part:06d}"), share)
        for batch in batches:
            for doc, ids in zip(batch["doc_id"], words.ids(batch["text"], end), strict=True):
                out.add(doc, ids)
        yield pd.DataFrame({"part": [part], "path": [out.path], "tokens": [out.close()]})

    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string"))
    rows = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    files = sorted(rows.mapInPandas(write, "part int, path string, tokens long").collect())  # one row for each task
    table, start = [], 0
    for _, path, tokens in files:
        table.append((path, start, tokens))
        start += tokens
    return spark.createDataFrame(table, "path string, start long, tokens long")


def read_token_files(files: DataFrame) -> DataFrame:
    """doc_id, start (tokens of all documents before it), n_tokens and the crc32 of the ids, read from the files."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, base in zip(batch["path"], batch["start"], strict=True):
                rows = [(doc, base + start, len(ids), zlib.crc32(ids)) for doc, start, ids in Reader(path).documents()]
                out = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"]).astype("Int64")
                yield out.assign(doc_id=out["doc_id"].mask(out["doc_id"] == NO_ID))

    spread = files.repartition(max(1, files.count()), "path")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files in the session's shared folder and read them back."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(documents(spark, data_dir), shared_folder(spark, "token-files"), tokenizer))
