"""Token ids put together from words, against those of whole texts."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer, decoders, models, pre_tokenizers, trainers

from ledgerwatch.llm.word_tokens import WordTokens

# Made up for the test: every kind of boundary between words, marks, digits and blanks.
PIECES = ["the", "Then", "Été", "жук", "漢", "'s", "'", "1", "_", "é", ".", ",", "%%", "\n", "\n", "\t", " ", " ", " ", "  ", "　", "<|end|>"]


@pytest.fixture(scope="module")
def words(tmp_path_factory):
    tokenizer = Tokenizer(models.BPE())
    tokenizer.pre_tokenizer, tokenizer.decoder = pre_tokenizers.ByteLevel(add_prefix_space=False), decoders.ByteLevel()
    trainer = trainers.BpeTrainer(vocab_size=400, special_tokens=["<|end|>"], initial_alphabet=pre_tokenizers.ByteLevel.alphabet())
    tokenizer.train_from_iterator(["the then.\n\nThe Été, жук %% \n\n 漢's 11"] * 9, trainer)
    path = str(tmp_path_factory.mktemp("tokenizer") / "tokenizer.json")
    tokenizer.save(path)
    return WordTokens(path, most=500)


def test_ids_are_those_of_the_whole_text(words):
    draw = random.Random(3)
    texts = [None, "", " ", *("".join(draw.choices(PIECES, k=draw.randrange(15))) for _ in range(3000))]
    for text, ids in zip(texts, words.ids(texts, 7, at_once=2000), strict=True):
        assert np.array_equal(ids, [*words.plain(text or ""), 7]), text
    assert not list(words.ids([], 7))


def test_a_word_is_encoded_once_whatever_marks_follow(words):
    seen, encode = [], words.encode
    words.encode = lambda texts, **options: seen.extend(texts) or encode(texts, **options)
    list(words.ids(["x zebra zebra. zebra, zebra%% zebra.\nThen zebra;\nThen, zebra"], 7))
    words.encode = encode
    assert "".join(seen).count("zebra") == 1
