"""Aligned tokens against a plain version that works on decoded bytes alone."""

import os
from collections import Counter, defaultdict
from itertools import accumulate

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerwatch.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
# Made up for the test: odd spacing, special tokens as text, characters that tokens split.
TEXTS = [None, "", " ", "one", "hello wörld 日本 🤗", "  two  spaces \n x", "line\n\n next \n\tline ", "<|endoftext|> <s> </s> é", "a▁b", "é ﬁ 　x", "\x00 nul", "end ",
         "x" * 30_000, "the cat sat on the mat, the end", "the cat sat on the mat, the end", "ß🤗🤗ß 12345 it's 's x  y  z"]


def direct(text, a, b):
    if not text:
        return []
    whole, written = (" " + text).encode(), token_alignment.byte_of_character()
    tokens = [[(i, bytes(written[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]]
    pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
    tokens.append([(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces])
    if any(b"".join(x for _, x in own) != whole for own in tokens):
        return []
    ends = [list(accumulate(len(x) for _, x in own)) for own in tokens]
    groups, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple([i for (i, _), e in zip(own, at, strict=True) if start < e <= end] for own, at in zip(tokens, ends, strict=True)))
        start = end
    return groups


def test_alignment_matches_a_plain_version(spark):
    a, b = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    groups = [direct(t, a, b) for t in TEXTS]
    links = [Counter((x, y) for own, other in g for x in own for y in other) for g in groups]
    counts = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(TEXTS)], "doc_id long, text string, links string").repartition(3)
    found = {r["doc_id"]: r for r in token_alignment.align_tokens(docs, BYTE_LEVEL, PIECES).collect()}
    assert sum(not g for g in groups) == 3
    for k, (group, link) in enumerate(zip(groups, links, strict=True)):
        n_a, n_b = (sum(len(g[side]) for g in group) for side in (0, 1))
        n_best = sum(n for pair, n in link.items() if counts[pair] == best[pair[0]])
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in group)
        expected = (k, n_a, n_b, len(group), sum(link.values()), n_best, sum(n * counts[pair] for pair, n in link.items()), written)
        assert tuple(found[k]) == expected, TEXTS[k]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(docs, BYTE_LEVEL, PIECES).count() == 0
