"""Text jobs against plain versions of themselves, on small rows with odd ones among them."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from ledgerwatch.llm import (
    decontamination, kneser_ney, language_crf, line_frequency, line_templates, packing, repeated_windows, sharding, simhash, token_files,
)
from ledgerwatch.llm.components import components
from ledgerwatch.llm.shared import shared_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, fingerprint string, gone_lines int"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed, n=80):
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


TEXTS = [None, "", " \n\t ", "one", "Tab\there  and   gaps \n \n", "x" * 50_000, prose(0), prose(0), prose(0) + " more", prose(1, 3000), prose(2, 49), prose(3, 50),
         prose(4, 60) + " " + prose(0), " ".join(["again"] * 300), "é <|endoftext|> ü 7"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, "host", 0, "clash", "clash", 1) for i, t in enumerate(TEXTS)]
    rows += [rows[6], (None, prose(0), None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect() if r["doc_id"] is not None}


def ids_of(text, end):
    return np.array(Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids + [end], "<u4")


def test_shards_move_only_into_a_new_one(spark):
    keys = spark.range(4000).withColumnRenamed("id", "doc_id")
    rows = sharding.with_shard(sharding.with_shard(keys, [1.0, 2.0, 1.0, 0.0]), [1.0, 2.0, 1.0, 0.0, 1.0], name="grown").collect()
    assert all(r["grown"] in (r["shard"], 4) for r in rows)
    counts = Counter(r["shard"] for r in rows)
    assert set(counts) == {0, 1, 2} and abs(counts[1] - 2000) < 150
    with pytest.raises(ValueError):
        sharding.with_shard(keys, [0.0])


def test_token_files_round_trip(spark, docs, nothing):
    rows = token_files.read_token_files(token_files.write_token_files(docs, shared_folder(spark, "test"), TOKENIZER)).collect()
    assert len(rows) == len(TEXTS) + 3
    place = 0
    for row in sorted(rows, key=lambda r: r["start"]):
        assert row["start"] == place
        place += row["n_tokens"]
        if row["doc_id"] is not None:
            ids = ids_of(TEXTS[row["doc_id"]], 0)
            assert (row["n_tokens"], row["ids_crc32"]) == (len(ids), zlib.crc32(ids))
    assert token_files.read_token_files(token_files.write_token_files(nothing, shared_folder(spark, "test"), TOKENIZER)).count() == 0


@pytest.mark.parametrize("top", [1, 2, 300, 2**32 - 1])
def test_blocks_hold_any_ids(top):
    ids = np.random.default_rng(top).integers(0, top, 1000, "u4")
    ids[::100] = 2**32 - 1
    data, table = token_files.packed(ids, 0, 0.9)
    assert (token_files.unpacked(data, table)[:1000] == ids).all()


def test_blocks_of_every_width_keep_their_ids_and_exceptions():
    rng = np.random.default_rng(0)
    blocks = [rng.integers(0, 2**width, token_files.SIZE, np.uint64).astype("<u4") for width in range(33)]
    for block in blocks[:32]:
        block[[3, 200]] = 2**32 - 1, 0
    data, table = token_files.packed(np.concatenate(blocks), 0, 0.95)
    assert table["width"].tolist() == list(range(33)) and set(table["exceptions"][:32].tolist()) == {1}
    assert (token_files.unpacked(data, table) == np.concatenate(blocks)).all()


def least_bins(lengths, room):
    """The fewest sequences, by trying all placements."""
    best = [len(lengths)]

    def place(k, bins):
        if len(bins) >= best[0]:
            return
        if k == len(lengths):
            best[0] = len(bins)
            return
        for i in {b: i for i, b in enumerate(bins) if b >= lengths[k]}.values():
            place(k + 1, bins[:i] + [bins[i] - lengths[k]] + bins[i + 1 :])
        place(k + 1, [*bins, room - lengths[k]])

    place(0, [])
    return best[0]


def test_fixed_sequences_leave_the_optimum_reachable():
    rng = random.Random(5)
    for _ in range(150):
        room = rng.choice([10, 17, 30])
        lengths = sorted((rng.randint(1, room) for _ in range(rng.randint(1, 10))), reverse=True)
        counts = np.bincount(lengths, minlength=room + 1)
        fixed = packing.reduce_by_dominance(counts, room)
        assert all(sum(held) <= room for held, _ in fixed)
        rest = [n for n, times in enumerate(counts) for _ in range(times)][::-1]
        assert sum(times for _, times in fixed) + (least_bins(rest, room) if rest else 0) == least_bins(lengths, room)
        filled = packing.best_fit(counts, room)
        assert Counter(x for held, times in filled for x in held * times) == Counter(rest)


def test_packed_pieces_fill_sequences_without_gaps(docs, nothing):
    rows = packing.pack(docs, TOKENIZER).collect()
    held = defaultdict(list)
    for r in rows:
        held[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in held.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 1024
    for doc, text in enumerate(TEXTS):
        ids = ids_of(text, 2)
        own = {(r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == doc}
        assert sum(n for _, _, n, _ in own) == len(ids) and all(zlib.crc32(ids[s : s + n]) == c for _, s, n, c in own)
    assert packing.pack(nothing, TOKENIZER).count() == 0


def test_repeated_windows_match_a_direct_search(docs, nothing):
    split = {i: (t or "").encode().split() for i, t in enumerate(TEXTS)}
    first = {}
    for doc, words in split.items():
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i : i + 50]), doc)
    found = by_id(repeated_windows.without_repeated_windows(docs))
    for doc, words in split.items():
        gone = {k for i in range(len(words) - 49) if first[tuple(words[i : i + 50])] < doc for k in range(i, i + 50)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert (found[doc]["n_words"], found[doc]["n_removed"], found[doc]["kept"]) == (len(words), len(gone), kept)
    assert by_id(repeated_windows.without_repeated_windows(docs, bucket_windows=10)) == found
    assert repeated_windows.without_repeated_windows(nothing).count() == 0


def test_a_phrase_in_every_document_is_settled_apart(spark):
    phrase = prose(70, 55)
    rows = [(i, f"{prose(71 + i % 7, 60)} {phrase} {prose(200 + i, 60)}") for i in range(30)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    whole, apart = (by_id(repeated_windows.without_repeated_windows(texts, n)) for n in (10**6, 100))
    assert whole == apart and whole[0]["n_removed"] == 0 and all(whole[i]["n_removed"] >= 55 for i in range(1, 30))


def test_fingerprints_and_groups(docs, nothing):
    def direct(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    found = by_id(simhash.with_component(docs))
    for doc, text in enumerate(TEXTS):
        assert found[doc]["fingerprint"] % 2**64 == direct(text)
    assert {found[d]["component_id"] for d in (0, 1, 2)} == {0} and found[7]["component_id"] == 6
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert 6 in by_id(kept) and 7 not in by_id(kept) and simhash.without_near_duplicates(nothing).count() == 0


def test_links_join_what_is_two_bits_apart(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(0, 2**63, 40, "u8")
    for _ in range(3):  # chains and crowds of near ones
        values = np.unique(np.concatenate([values, values ^ (np.uint64(1) << rng.integers(0, 64, len(values), "u8"))]))
    group = {int(v): int(v) for v in values.view("i8")}

    def top(v):
        while group[v] != v:
            v = group[v]
        return v

    for v in values:
        for w in values[np.bitwise_count(values ^ v) <= 2]:
            a, b = sorted((top(int(v.view("i8"))), top(int(w.view("i8")))))
            group[b] = a
    prints = spark.createDataFrame([(int(v),) for v in values.view("i8")], "fingerprint long")
    for limit in (1, 50):
        found = {r["node"]: r["component"] for r in components(simhash.near_links(prints, limit)).collect()}
        assert all(found.get(v, v) == top(v) for v in group)


def test_benchmark_items_are_found_whole(spark, docs, nothing):
    items = [(1, prose(91, 30) + ". " + prose(92, 4) + "."), (2, prose(93, 12)), (3, None), (4, ""), (2, prose(93, 12)), (5, prose(94, 30) + ". " + prose(95, 5))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = [(100, f"{prose(9, 500)} {items[0][1].upper()} {prose(8)}"), (101, prose(93, 12)), (102, prose(94, 30)), (103, prose(7, 900))]
    leaky = spark.createDataFrame([(i, t, None, None, None, None, None, None) for i, t in rows], SCHEMA).union(docs)
    found = decontamination.benchmark_leaks(leaky, bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(100, 1), (101, 2)}  # 102 has a question without its answer
    assert set(by_id(decontamination.without_leaks(leaky, bench))) == set(range(len(TEXTS))) | {102, 103}
    assert decontamination.benchmark_leaks(nothing, bench).count() == 0
    short = spark.createDataFrame([(8, "Yes."), (9, None), (10, prose(9, 5))], "item_id long, text string")
    assert {r["item_id"] for r in decontamination.benchmark_leaks(leaky, short).collect()} == {10}
    assert {r["item_id"] for r in decontamination.too_short(short).collect()} == {8, 9}
    assert decontamination.benchmark_leaks(leaky, bench.limit(0)).count() == 0


def test_bigram_probabilities_sum_to_one(spark, nothing):
    texts = [prose(k % 7, 40) for k in range(20)] + [None]
    model = kneser_ney.train(spark.createDataFrame([(t,) for t in texts], "text string"), shared_folder(spark, "test"))
    words = sorted({w for t in texts if t for w in t.encode().split()} | {b""})
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in [*words, b"never seen"]], np.uint64)
    ranks, counts = model.words.find(hashes)
    assert (ranks >= 0).sum() == len(words) == model.words.distinct and counts.sum() == model.words.tokens
    for context in (0, 5, len(words)):
        pairs = np.array([x for k in range(len(hashes)) for x in (context, k)], np.uint32)
        chance = 10 ** model.log10(ranks, pairs, np.full(len(hashes), 2))[1::2]
        assert math.isclose(chance.sum(), 1, abs_tol=1e-9)
    empty = kneser_ney.train(nothing.select("text"), shared_folder(spark, "test"))
    rows = spark.createDataFrame([(1, True, "a b"), (None, None, None)], "doc_id long, held_out boolean, text string")
    assert all(math.isfinite(r["score"]) for r in kneser_ney.score(rows, empty).collect())


def test_languages_of_held_out_and_mixed_texts(spark):
    letters = {"aa": "abcde", "bb": "vwxyz"}  # two made-up languages

    def text(lang, seed, n=30):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(n))

    model = language_crf.fit([(text(lang, k), lang) for lang in letters for k in range(30)])
    rows = [(k, True, text("aa" if k % 2 else "bb", 100 + k)) for k in range(20)]
    rows += [(50, False, text("aa", 7, 40) + " " + text("bb", 8, 20)), (51, False, None), (52, False, "12 34 !"), (None, None, "")]
    found = by_id(language_crf.predict(spark.createDataFrame(rows, "doc_id long, held_out boolean, text string"), model))
    assert all(found[k]["lang_pred"] == ("aa" if k % 2 else "bb") for k in range(20))
    assert found[50]["lang_pred"] == "aa" and found[50]["n_switches"] == 1
    assert [(found[k]["lang_pred"], found[k]["score"]) for k in (51, 52)] == [("und", 0.0)] * 2


def test_forward_backward_matches_all_label_sequences():
    rng = np.random.default_rng(2)
    scores, moves = rng.normal(size=(4, 3)), rng.normal(size=(3, 3))
    total, each = 0.0, np.zeros((4, 3))
    for path in np.ndindex(3, 3, 3, 3):
        weight = math.exp(sum(scores[t, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:], strict=False)))
        total += weight
        for t, k in enumerate(path):
            each[t, k] += weight
    marginals, expected, norm = language_crf.forward_backward(scores, moves, np.array([4]))
    assert np.allclose(marginals, each / total) and math.isclose(norm, math.log(total)) and math.isclose(expected.sum(), 3)


def test_widespread_lines_go_but_copies_stay(spark, docs, nothing):
    shared = "Accept all cookies to continue reading on this site"
    rows = [(k, f"{shared}\n{prose(200 + k, 70)}", None, "a", 0, "", "", 0) for k in range(30)]
    rows += [(k, prose(300, 60), None, "a", 0, "", "", 0) for k in range(100, 160)]  # copies of one document
    rows += [(200, "\n".join([shared] * 9), None, "a", 0, "", "", 0)]
    site = spark.createDataFrame(rows, SCHEMA)
    found = by_id(line_frequency.judged(site))
    assert all(found[k]["kept"] for k in [*range(30), *range(100, 160)]) and not found[200]["kept"]
    clean = by_id(line_frequency.cleaned(site))
    assert clean[3]["text"] == prose(203, 70) and clean[3]["n_chars"] == len(prose(203, 70)) and clean[100]["text"] == prose(300, 60)
    odd = by_id(line_frequency.judged(docs))
    assert not odd[0]["kept"] and odd[13]["n_repeat_words"] == 300 and odd[13]["base_failed"]
    assert line_frequency.cleaned(docs).columns == docs.columns and line_frequency.cleaned(nothing).count() == 0


@pytest.mark.parametrize(("n_shared", "n_own"), [(50, 50), (200, 20)])
def test_shared_boilerplate_does_not_make_copies(spark, n_shared, n_own):
    shared = "\n".join(prose(600 + k, 10) for k in range(n_shared // 10))
    rows = [(k, f"{shared}\n{prose(700 + k, n_own)}", None, "a", 0, "", "", 0) for k in range(60)]
    copied = prose(800, 150).split()
    for k in range(100, 160):  # copies of one document, each with words of its own in five places
        places = set(random.Random(k).sample(range(150), 5))
        words = [f"changed{k}" if i in places else w for i, w in enumerate(copied)]
        rows.append((k, "\n".join(" ".join(words[i : i + 10]) for i in range(0, 150, 10)), None, "a", 0, "", "", 0))
    site = spark.createDataFrame(rows, SCHEMA)
    judged = by_id(line_frequency.judged(site))
    assert {judged[k]["n_removed"] for k in range(60)} == {n_shared} and {judged[k]["n_removed"] for k in range(100, 160)} == {0}
    assert all(judged[k]["kept"] == (k >= 100 or n_shared <= n_own) for k in judged)
    left = by_id(line_templates.without_recurring_lines(site))
    assert all(left[k]["text"] == (prose(700 + k, n_own) if k < 60 else rows[k - 40][1]) for k in left)


def test_lines_of_recurring_templates_go(spark, docs, nothing):
    rows = [(k, f"{prose(400 + k, 30)}\nUser {k} logged in from {prose(500 + k, 1)} at {k}:00 today", None, "a", 0, "", "", 0) for k in range(40)]
    logs = spark.createDataFrame(rows, SCHEMA)
    found = by_id(line_templates.without_recurring_lines(logs))
    assert all(found[k]["text"] == prose(400 + k, 30) for k in range(40))
    same = line_templates.without_recurring_lines(docs)
    assert same.columns == docs.columns and same.count() == len(TEXTS) + 3
    assert all(by_id(same)[k]["text"] == t for k, t in enumerate(TEXTS))
    assert line_templates.without_recurring_lines(nothing).count() == 0


def test_access_lines_go_though_most_of_their_tokens_have_digits(spark):
    def line(k):  # a made-up access line
        return f'10.0.0.{k} - - [10/Oct/2000:13:55:{k} -0700] "GET /a{k} HTTP/1.1" 200 {2326 + k}'

    rows = [(k, f"{prose(900 + k, 30)}\n{line(k)}", None, "a", 0, "", "", 0) for k in range(40)]
    found = by_id(line_templates.without_recurring_lines(spark.createDataFrame(rows, SCHEMA)))
    assert all(found[k]["text"] == prose(900 + k, 30) for k in range(40))


def test_values_that_many_texts_have_are_still_fields(spark):
    names, cities = ([prose(seed + k, 1) + "x" * k for k in range(12)] for seed in (1000, 1100))
    rows = [(k, f"{prose(1200 + k, 30)}\nSession was opened for {names[k % 12]} from {cities[k // 12 % 12]} today", None, "a", 0, "", "", 0) for k in range(288)]
    found = by_id(line_templates.without_recurring_lines(spark.createDataFrame(rows, SCHEMA)))
    assert all(found[k]["text"] == prose(1200 + k, 30) for k in range(288))
