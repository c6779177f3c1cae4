"""How the process runs: paths, waits, shifts, overlaps and mistyped accounts.

All accounts, dates and notes are made up for the tests. Small tables are searched exhaustively.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from offerwatch.operators import contacts, offer_test, orphans, overdue, paths, shifts, waiting
from tests.fixtures import d
from tests.test_follow_up import rows, table

FEEDS = ("call_record", "decision", "change_record", "letter")


def test_mistyped_accounts_against_all_pairs(spark):
    draw = random.Random(2)
    known = [*{draw.randrange(10**4) for _ in range(150)}, 4111_0000_2222_3333, 9_000_000_000_000_000_000, -52, -5, 0]
    strange = [draw.randrange(10**4) for _ in range(80)] + [4111_0000_2222_3338, 4111_0000_2222_333, 900_000_000_000_000_000, -25, -53, -1, 50]

    def one_slip(a, b):
        x, y = f"{abs(a):019}", f"{abs(b):019}"
        wrong = [k for k in range(19) if x[k] != y[k]]
        swapped = len(wrong) == 2 and wrong[1] == wrong[0] + 1 and x[wrong[0]] == y[wrong[1]] and x[wrong[1]] == y[wrong[0]]
        return (a < 0) == (b < 0) and (len(wrong) == 1 or swapped)

    feeds = {name: table(spark, name, (None,), *[(a,) for k, a in enumerate(strange + known) if k % 4 == i or k % 7 == i]) for i, name in enumerate(FEEDS)}
    found = orphans.orphan_account_matches(table(spark, "base", (None,), *[(a,) for a in known + known[:9]]), *feeds.values())
    seen = Counter(r[0] for df in feeds.values() for r in df.collect())
    expected = []
    for a in set(seen) - {None, *known}:
        near = [b for b in known if one_slip(a, b)]
        expected += [(a, b, seen[a], len(near)) for b in near]
    assert len(expected) > 20 and rows(found) == sorted(expected, key=repr)


def test_waits_by_hand(spark):
    base = table(spark, "base", *[(i,) for i in (1, 1, 2, 3, 4, 5, 6, 7, 8, None)])
    calls = table(spark, "call_record", (1, d(3, 1)), (1, d(3, 4)), (2, d(3, 1)), (3, d(3, 1)), (4, d(3, 6)), (5, d(3, 9)), (6, d(3, 1)), (7, None), (9, d(3, 1)), (None, d(3, 1)))
    decision = table(
        spark, "decision",
        (1, "AP", d(3, 3)), (1, "DL", d(3, 2)), (2, "PD", d(3, 3)), (2, None, d(3, 1)),  # waits of 1 and 2 days
        (4, None, d(3, 7)),  # undecided: waited 5 days up to the last decision day, as 3 did 10
        (5, "AP", d(3, 8)), (6, "AP", None), (8, "AP", d(3, 2)), (9, "AP", d(3, 11)),  # 5 to 9 are left out
    )
    found = waiting.decision_waiting_curve(base, calls, decision).collect()
    assert sorted(map(tuple, found)) == [(1, 4, 1, 0.75), (2, 3, 1, pytest.approx(0.5))]
    empty = waiting.decision_waiting_curve(base, calls, decision.limit(0))
    assert empty.collect() == []


def plain_score(approved, decided, cuts):
    total = -10.0 * (len(cuts) - 2)
    for i, j in itertools.pairwise(cuts):
        a, n = sum(approved[i:j]), sum(decided[i:j])
        total += sum(k * math.log(k / n) for k in (a, n - a) if k)
    return total


def test_best_periods_against_all_splits():
    draw = random.Random(5)
    for _ in range(40):
        days = draw.randint(1, 9)
        decided = [draw.randint(1, 60) for _ in range(days)]
        approved = [draw.randint(0, n) if draw.random() < 0.5 else n * (k > 4) for k, n in enumerate(decided)]
        every = [[0, *inner, days] for size in range(days) for inner in itertools.combinations(range(1, days), size)]
        found = shifts.best_periods(np.array(approved), np.array(decided))
        cuts = [i for i, _ in found] + [days]
        assert [j + 1 for _, j in found] == cuts[1:]
        assert plain_score(approved, decided, cuts) == pytest.approx(max(plain_score(approved, decided, c) for c in every))


def test_planted_shift_is_found_and_no_other(spark):
    base = table(spark, "base", *[(i, None, None, None, "ON" if i % 2 else "QC") for i in range(4000)], (1, None, None, None, None))
    made = []
    for i in range(4000):
        day = i // 2 % 20
        approved = i // 40 % 10 < (8 if i % 2 and day >= 12 else 4)
        made += [(i, "AP" if approved else "DL", d(3, 1 + day))] * (1 + (i % 5 == 0))
    found = shifts.approval_rate_shifts(base, table(spark, "decision", *made, (5, "ap", d(3, 1)), (7, "AP", None), (None, "AP", d(3, 1))))
    assert rows(found, "province", "period_start", "period_end", "decided") == [
        ("ON", d(3, 1), d(3, 12), 1200), ("ON", d(3, 13), d(3, 20), 800), ("QC", d(3, 1), d(3, 20), 2000)]
    assert all(r["approval_rate"] == r["approved"] / r["decided"] for r in found.collect())


def test_offer_test_balance(spark):
    draw = random.Random(3)
    steps = [draw.randint(1, 5) for _ in range(3000)]
    base = table(spark, "base", *[(i, None, None, "AB"[step > 3], draw.choice(["ON", "QC", "BC"]), dt.date(draw.randint(2000, 2019), 1, 1)) for i, step in enumerate(steps)])
    drawn = table(spark, "offer_assignment", *enumerate(steps), *list(enumerate(steps))[:50], (7, steps[7] % 5 + 1), (None, 1), (8, None))
    found = {r["attribute"]: r for r in offer_test.offer_assignment_balance(base.union(base.limit(99)), drawn).collect()}
    assert {k: r["accounts"] for k, r in found.items()} == {"segment": 2999, "province": 2999, "open_year": 2999, "credit_limit": 0}
    assert found["segment"]["p_value"] == 0 and found["province"]["p_value"] > 0.01 and found["open_year"]["p_value"] > 0.01
    assert found["segment"]["statistic"] == pytest.approx(2999) and tuple(found["credit_limit"])[2:] == (0.0, 1.0)
    again = offer_test.offer_assignment_balance(base.orderBy("province").repartition(3), drawn.repartition(5))
    assert {r["attribute"]: r["p_value"] for r in again.collect()} == {k: r["p_value"] for k, r in found.items()}


def test_dealing_anew_gives_every_deal_its_chance():
    """Three accounts of one value and two of another, steps 1, 1, 2, 2, 3: all 120 orders are as likely."""
    pack, values = [0, 0, 1, 1, 2], [0, 0, 0, 1, 1]
    true = Counter()
    for order in itertools.permutations(pack):
        counts = np.zeros((2, 3), int)
        np.add.at(counts, (values, order), 1)
        true[counts.tobytes()] += 1 / 120
    drawn = Counter(t.tobytes() for t in offer_test.dealt_anew(np.array([3, 2]), np.array([2, 2, 1]), 20_000).astype(int))
    assert set(drawn) == set(true) and all(abs(drawn[k] / 20_000 - p) < 0.02 for k, p in true.items())


def test_paths_against_all_sequences(spark):
    draw = random.Random(8)
    happened = {(draw.randrange(40), name, draw.randint(1, 6)) for name in FEEDS for _ in range(60)}
    day_column = {"call_record": 1, "decision": 2, "change_record": 2, "letter": 2}

    def row(name, account, day):
        at = dt.datetime(d(3, 1).year, 3, day, 23) if name == "change_record" else d(3, day)
        return (account, at) if day_column[name] == 1 else (account, None, at)

    feeds = [table(spark, name, *[row(n, a, day) for a, n, day in sorted(happened) if n == name], row(name, None, 1), (1,)) for name in FEEDS]
    short = dict(zip(FEEDS, ("call", "decision", "change", "letter")))
    history = {}
    for account, name, day in happened:
        history.setdefault(account, {}).setdefault(day, set()).add(short[name])
    steps = [frozenset(s) for n in range(1, 5) for s in itertools.combinations(sorted(short.values()), n)]

    def follows(path, days):
        left = iter([days[k] for k in sorted(days)])
        return all(any(step <= day for day in left) for step in path)

    expected, level = {}, [()]
    while level:
        level = [(*p, s) for p in level for s in steps]
        counts = {p: sum(follows(p, days) for days in history.values()) for p in level}
        level = [p for p in level if 100 * counts[p] >= 15 * len(history)]
        expected |= {" > ".join("+".join(sorted(s)) for s in p): counts[p] for p in level}
    found = paths.usual_account_paths(*feeds, percent=15).collect()
    assert {r["path"]: r["accounts"] for r in found} == expected and len(found) == len(expected) > 20
    assert all(r["share"] == r["accounts"] / len(history) for r in found)
    assert paths.usual_account_paths(*[f.limit(0) for f in feeds]).collect() == []


def test_overlaps_by_hand(spark):
    found = contacts.campaign_overlap_periods(table(
        spark, "campaign_contact",
        (1, "A", d(3, 1)), (1, "B", d(3, 10)), (1, "A", d(3, 12)), (1, "A", d(3, 12)),  # A until the 25th, B until the 23rd
        (1, "C", d(3, 23)), (1, "A", d(5, 1)), (1, "B", d(5, 1)),
        (2, "A", d(3, 1)), (2, "B", d(3, 15)), (3, "A", d(3, 1)), (3, None, d(3, 1)), (3, "B", None), (None, "A", d(3, 1)), (None, "B", d(3, 1)),
    ))
    assert rows(found) == [
        (1, d(3, 10), d(3, 22), ["A", "B"]), (1, d(3, 23), d(3, 23), ["A", "B", "C"]), (1, d(3, 24), d(3, 25), ["A", "C"]), (1, d(5, 1), d(5, 14), ["A", "B"])]


def test_overdue_letters_by_hand(spark):
    decision = table(spark, "decision", *[(i, "AP", d(3, 1)) for i in (1, 1, 2, 3, 4)], (4, "DL", d(3, 2)), (5, None, d(3, 1)), (6, "AP", d(3, 9)), (None, "AP", d(3, 1)))
    letter = table(spark, "letter", (1, None, d(3, 8)), (2, None, d(3, 9)), (3, None, d(2, 28)), (4, None, d(3, 1)), (None, None, d(3, 10)))
    assert rows(overdue.overdue_letters(decision, letter)) == [(2, d(3, 1), d(3, 8)), (3, d(3, 1), d(3, 8)), (4, d(3, 2), d(3, 9))]
