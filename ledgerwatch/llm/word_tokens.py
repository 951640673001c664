"""Token ids of whole texts, word by word through a bounded cache."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


# A word with marks after it, and perhaps the first word of the next line. No token reaches from one group into another.
LETTERS, MARKS = "[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-Ωα-ωЀ-ҁ]+", "[.,;:!?%]*"
PARTS = re.compile(f"({LETTERS})({MARKS})(?:\n({LETTERS})({MARKS}))?")


class WordTokens(dict):
    """The ids of a byte-level BPE tokenizer with its usual split pattern, as little-endian 32-bit bytes.

    Such a tokenizer never joins text across a space that a non-blank character
    follows, so a text is the sum of its words with their leading spaces. Texts
    with other spacing are encoded in one piece: their words that are empty or begin
    with a blank have None for ids. The mapping holds ids by word and starts afresh
    at ``most`` words.
    """

    def __init__(self, path: str, most: int = 900_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        self.encode, self.most = tokenizer.encode_batch_fast, most  # fast: without offsets in the text
        vocabulary = tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that begin with a space
        self.begins[[i for token, i in vocabulary.items() if token[0] == "Ġ"]] = True
        self.line, self.marks, self.first = self.plain("\n"), {}, {}  # ids of line ends, of marks, and of words that begin a line

    def plain(self, text: str) -> np.ndarray:
        return np.array(self.encode([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(self, words: Iterable[str]) -> None:
        """Encode new words many at a time; those with marks or a line end are put together from their parts."""
        whole, parted = [], []
        for word in words:
            parts = None if word.isalpha() else PARTS.fullmatch(word)
            if parts and len(parts[1]) < len(word):
                parted.append((word, *parts.groups()))
            elif not word or word[0].isspace():
                self[word] = None
            else:
                whole.append(word)
        whole += {parts[1] for parts in parted}.difference(self, whole)
        self.encode_each(whole, " ", self)
        self.encode_each({parts[3] for parts in parted if parts[3]}.difference(self.first), "\n", self.first)
        for marks in {parts[k] for parts in parted for k in (2, 4) if parts[k]}.difference(self.marks):
            self.marks[marks] = self.plain(marks).tobytes()
        self.marks[""], line = b"", self.line.tobytes()
        for word, one, marks, other, more in parted:
            self[word] = self[one] + self.marks[marks] + (line + self.first[other] + self.marks[more] if other else b"")

    def encode_each(self, words: Iterable[str], before: str, out: dict[str, bytes]) -> None:
        """Add the ids of words after a space, which go with its id, or after a line end, which is an id of its own."""
        words, skip = iter(words), 0 if before == " " else 1
        while some := list(islice(words, 2000)):
            ids = self.plain(before + before.join(some))
            starts = np.flatnonzero(ids == self.line[0] if skip else self.begins[ids]).tolist()
            data = ids.tobytes()
            for word, a, b in zip(some, starts, [*starts[1:], len(ids)], strict=True):
                out[word] = data[4 * (a + skip) : 4 * b]

    def ids(self, texts: Iterable[str | None], end: int, at_once: int = 10_000_000) -> Iterator[np.ndarray]:
        """For each text all its ids (none if it is missing) and then ``end``; about ``at_once`` characters are held split."""
        held, size, last = [], 0, end.to_bytes(4, "little")
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= at_once:
                yield from self.joined(held, last)
                held, size = [], 0
        yield from self.joined(held, last)

    def joined(self, texts: list[str], last: bytes) -> Iterator[np.ndarray]:
        """Each distinct word is looked up once; the texts are then put together from the places of their words."""
        if not texts:
            return
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        coded, ends = split.flatten().dictionary_encode(), np.cumsum(pc.list_value_length(split).to_numpy())
        words, place = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().copy()
        new = [word for word in words if word not in self]
        if len(self) + len(self.first) + len(new) > self.most:
            self.clear()
            self.first.clear()
            self.marks.clear()
            new = words
        self.learn(new)
        found = [self[word] for word in words]
        odd = np.array([ids is None for ids in found])
        rows = np.arange(len(texts))
        firsts = np.concatenate([[0], ends[:-1]])
        place[firsts] = len(found) + rows  # without a space before it, a first word has ids of its own
        whole = np.logical_or.reduceat(np.append(odd, np.zeros(len(texts), bool))[place], firsts)
        found = [ids or b"" for ids in found]
        found += [self.plain(text if one else text.partition(" ")[0]).tobytes() for text, one in zip(texts, whole.tolist(), strict=True)]
        sizes = np.array([*map(len, found), len(last)]) // 4
        place = np.insert(place, ends, len(found))  # the end id after each text
        firsts, ends, starts, count = firsts + rows, ends + rows, np.cumsum(sizes) - sizes, sizes[place]
        # A text encoded in one piece has all its ids in place of its first word.
        later = np.repeat(whole, ends - firsts + 1)
        later[firsts] = later[ends] = False
        count[later] = 0
        stops = np.cumsum(count)
        ids = np.frombuffer(b"".join(found) + last, "<u4")[np.repeat(starts[place] - stops + count, count) + np.arange(stops[-1])]
        stops = stops[ends].tolist()
        for start, stop in zip([0, *stops], stops, strict=False):
            yield ids[start:stop]


@lru_cache(1)
def word_tokens(path: str) -> WordTokens:
    """The same object for all tasks of a Python worker, so that it knows most words already."""
    return WordTokens(path)
