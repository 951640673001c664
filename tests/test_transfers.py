"""Reports on single transfers against plain versions on small random ledgers."""

import random
from collections import Counter, defaultdict

import numpy as np
from ledgerwatch.operators.proximity import alert_proximity
from ledgerwatch.operators.split_payments import split_payments
from ledgerwatch.sources.intake import intake_counts, load_ledger
from ledgerwatch.streaming.alert_hits import write_alert_hits
from ledgerwatch.streaming.ledger_stream import read_ledger_stream
from tests.ledgers import alerts, ledger


def random_rows(seed, n, accounts=6, days=4):
    """Made-up transfers with repeats, self transfers, masked payees and odd amounts."""
    rng = random.Random(seed)
    names = [f"N{k}" for k in range(accounts)]
    rows = []
    for _ in range(n):
        amount = rng.choice([0.01, 10.0, 33.33, 250.5, 12_000.0, 25_000.0, 49_999.99, 50_000.0, 0.0, -5.0, float("nan"), float("inf")])
        time = rng.choice([None, "7", *(f"{h:02d}:15:00" for h in range(24))])
        rows.append((rng.choice(names), "01", rng.choice([*names, None]), "02", "N", amount, rng.randint(1, days), time, rng.choice(["TWD", "TWD", "TWD", "usd", None])))
    return rows + rows[:5]


def hour(row):
    return row[6] * 24 + int((row[7] or "0")[:2])


def moves_money(row):
    return 0 < row[5] < float("inf") and row[0] != row[2]


def test_bursts_match_a_plain_scan(spark):
    rows = random_rows(2, 900, accounts=3, days=12)
    pairs = defaultdict(list)
    for row in filter(moves_money, rows):
        if row[2] and row[7] and row[8] == "TWD" and row[5] < 50_000:
            pairs[row[0], row[2]].append((hour(row), round(row[5] * 100)))
    expected = set()
    for pair, own in pairs.items():
        own.sort()
        bursts = [[own[0]]]
        for one, other in zip(own, own[1:], strict=False):
            if other[0] - one[0] > 6:
                bursts.append([])
            bursts[-1].append(other)
        expected |= {(*pair, b[0][0], b[-1][0], len(b), sum(c for _, c in b) / 100) for b in bursts if len(b) > 1 and sum(c for _, c in b) >= 5_000_000}
    found = [tuple(r) for r in split_payments(ledger(spark, rows)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 5


def test_proximity_matches_a_direct_solution(spark):
    rng = random.Random(3)
    rows = [(f"N{rng.randrange(12)}", f"N{rng.randrange(12)}") for _ in range(20)] + [(f"N{k}", f"N{k + 1}") for k in range(11, 20)]
    rows += [("N1", "N2")] * 5 + [("far", "away"), ("self", "self"), ("N3", None)]
    alerted = ["N0", "N1", "alone", "N1"]
    names = sorted({x for row in rows for x in row if x} | set(alerted))
    links, start = np.zeros((len(names), len(names))), np.array([float(n in alerted) for n in names])
    for a, b in rows:
        if b and a != b:
            links[names.index(a), names.index(b)] += 1
            links[names.index(b), names.index(a)] += 1
    degree = links.sum(1)
    visits = np.linalg.solve(np.eye(len(names)) - 0.85 * (links / np.maximum(degree, 1)[:, None]).T, start)
    transfers = ledger(spark, [(a, "01", b, "01", "N", 1.0, 1, None, "TWD") for a, b in rows])
    found = dict(alert_proximity(transfers, alerts(spark, [(a, 5) for a in alerted])).collect())
    assert set(found) == set(names) and abs(sum(found.values()) - 1) < 1e-9
    for name, score in zip(names, visits / visits.sum(), strict=True):
        assert abs(found[name] - score) <= 0.01 * score
    assert alert_proximity(transfers, alerts(spark, [])).count() == 0


def test_a_second_load_changes_nothing(spark, tmp_path):
    rows = random_rows(4, 200)
    rows += [("A", "03", "B", None, "N", 1.0, 9, "24:00:00", "TWD"), ("A", None, "B", "1", "N", 1.0, 9, "", None), ("A", "01", "B", "02", None, 2.5, 9, "7", None)]
    good = [r for r in rows if abs(r[5]) < float("inf") and r[1] != "03" and r[3] != "1"]
    for _ in range(2):
        loaded, quarantined = load_ledger(ledger(spark, rows), str(tmp_path))
        assert Counter(map(tuple, loaded.collect())) == Counter(good) and quarantined.count() == len(rows) - len(good)
    assert {tuple(r["reasons"]) for r in quarantined.filter("txn_date = 9").collect()} == {("txn_time", "from_acct_type"), ("txn_time", "to_acct_type")}
    counts = {r["txn_date"]: r for r in intake_counts(loaded, quarantined).collect()}
    for day in {r[6] for r in rows}:
        own = [r for r in good if r[6] == day]
        expected = (len(own), sum(r[6] == day for r in rows) - len(own), len(own) - len(set(own)), round(sum(r[5] for r in own), 6))
        assert (*counts[day][1:4], round(counts[day][4], 6)) == expected
    assert intake_counts(*load_ledger(ledger(spark, []), str(tmp_path / "none"))).count() == 0


def test_hits_survive_a_restart(spark, tmp_path):
    rows = [r for r in random_rows(5, 120) if r[5] == r[5]]
    alerted = alerts(spark, [("N1", 2), ("N1", 3), ("N2", 4), ("N2", 4), ("N9", 1)])
    first = {"N1": 2, "N2": 4}
    files, output, progress = (str(tmp_path / name) for name in ("ledger", "hits", "progress"))
    for start in (0, 40, 80):  # each run reads what has arrived, stops, and starts again
        ledger(spark, rows[start : start + 40] if start < 80 else rows[80:]).coalesce(1).write.mode("append").parquet(files)
        for _ in range(2):
            write_alert_hits(read_ledger_stream(spark, files), alerted, output, progress, once=True).awaitTermination()
    expected = Counter()
    for row in rows:
        days = [first[a] if a in first and first[a] <= row[6] else None for a in (row[0], row[2])]
        if days != [None, None]:
            expected[(*row, *days)] += 1
    assert Counter(map(tuple, spark.read.parquet(output).collect())) == expected and expected
