"""Accounts reached by money from alerted accounts, worked by hand and against a search over all chains."""

import random

from ledgerwatch.operators.money_trail import money_trail
from tests.ledgers import alerts, ledger


def transfer(payer, payee, day):
    return (payer, "01", payee, "01", "N", 1.0, day, None, "TWD")


def trail(spark, transfers, alerted):
    found = money_trail(ledger(spark, [transfer(*t) for t in transfers]), alerts(spark, alerted)).collect()
    assert len(found) == len({r["acct"] for r in found})
    return {r["acct"]: (r["hops"], r["first_day"]) for r in found}


def test_shortest_chain_and_earliest_day_may_differ(spark):
    transfers = [
        ("A", "B", 9),  # before A counts as reached
        ("A", "C", 10),
        ("C", "D", 10),  # the same day counts
        ("D", "E", 12),
        ("A", "E", 50),  # fewer transfers, but later
        ("E", "F", 11),  # before E was reached
        ("E", "G", 20),  # too early for the short chain to E
        ("A", None, 15),
        ("A", "A", 16),
        ("A", "C", 10),
    ]
    expected = {"A": (0, 10), "C": (1, 10), "D": (2, 10), "E": (1, 12), "G": (4, 20)}
    assert trail(spark, transfers, [("A", 40), ("A", 60), ("A", 40)]) == expected


def test_no_alerts_give_no_rows(spark):
    assert trail(spark, [("A", "B", 5)], []) == {}


def test_random_ledger_matches_a_search_over_all_chains(spark):
    draw = random.Random(3)
    transfers = [(f"N{draw.randrange(25)}", f"N{draw.randrange(25)}", draw.randint(1, 30)) for _ in range(60)]
    alerted = [("N1", 35), ("N2", 45), ("OUTSIDE", 3)]
    states, seen = [(a, day - 30, 0) for a, day in alerted], set()
    while states:
        state = states.pop()
        if state in seen or state[2] > 25:
            continue
        seen.add(state)
        states += [(payee, day, state[2] + 1) for payer, payee, day in transfers if payer == state[0] and day >= state[1]]
    accounts = {a for a, _, _ in seen}
    expected = {a: (min(h for b, _, h in seen if b == a), min(d for b, d, _ in seen if b == a)) for a in accounts}
    assert trail(spark, transfers, alerted) == expected
