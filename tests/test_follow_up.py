"""Batches that follow from the audit, campaign attribution, backlog and offer steps, against hand-worked rows.

All accounts, amounts and dates are made up for the test.
"""

import datetime as dt
from decimal import Decimal as M

import pytest
from pyspark.sql import functions as F

from offerwatch.operators import backlog, campaigns, follow_up
from offerwatch.sources.schemas import SCHEMAS
from tests.fixtures import d


def table(spark, name, *rows):
    """Rows of a feed, given by their first columns; the rest is NULL."""
    width = len(SCHEMAS[name])
    return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], SCHEMAS[name])


def rows(df, *columns):
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=repr)


def test_letters_to_send_again(spark):
    base = table(spark, "base", *[(i,) for i in (1, 1, 2, 3, 4, 5, 6, None)])
    decision = table(
        spark, "decision",
        (1, "AP", d(3, 1)), (1, "DL", d(3, 9)),  # declined in the end
        (2, "AP", d(3, 1)), (3, "AP", d(3, 1)), (4, "AP", d(3, 1)), (4, "DL", d(3, 1)),
        (5, "DL", d(3, 1)), (6, "AP", None), (7, "AP", d(3, 1)), (None, "AP", d(3, 1)),
    )
    letter = table(
        spark, "letter",
        (1, "RE001", d(3, 8), "English"),  # sent before the last decision
        (2, "AE001", d(3, 1), "English"), (2, "AE001", None, "French"),  # two languages: any approval letter will do
        (3, "AE001", d(3, 2), "French"),  # wrong version
        (5, "RE001", None, "English"),  # undated letters serve nobody
    )
    batch = follow_up.letter_reissues(base, decision, letter)
    assert rows(follow_up.due(batch)) == [
        (1, "DL", d(3, 9), "English", "RE001"),
        (3, "AP", d(3, 1), "French", "AE002"),
        (5, "DL", d(3, 1), "English", "RE001"),
    ]
    assert rows(follow_up.set_aside(batch), "acct_num") == [(4,)]


def _limits(spark, extra=()):
    base = table(spark, "base", *[(i, M(1000), M(500)) for i in range(1, 8)], (6, M(1000), None), (7, M(1000), M(500)))
    decision = table(spark, "decision", *[(i, "AP") for i in range(1, 8)], (2, None), (5, "ap"))
    at = dt.datetime(2020, 3, 1, 9)
    change = table(
        spark, "change_record",
        (1, M(1400), at), (1, M(1500), at + dt.timedelta(hours=1)),  # put right later
        (2, M(1400), at), (2, None, at + dt.timedelta(hours=1)),
        (4, M(1400), at), (4, M(1500), at),  # two amounts at once
        (7, M(1500), None),
        *extra,
    )
    return follow_up.limit_corrections(base, decision, change)


def test_limits_to_correct(spark):
    batch = _limits(spark)
    assert rows(follow_up.due(batch)) == [(2, M(1400), M(1500), M(100)), (3, M(1000), M(1500), M(500))]
    assert rows(follow_up.set_aside(batch), "acct_num", "reason") == [
        (4, "current limit ambiguous"),
        (5, "other decisions beside the approval"),
        (6, "limit or offer missing or ambiguous"),
        (7, "current limit ambiguous"),
    ]
    later = dt.datetime(2020, 4, 1)
    posted = [(r[0], M(r[2]), later) for r in rows(follow_up.due(batch))]
    assert rows(follow_up.due(_limits(spark, posted))) == []


def test_calls_go_to_the_latest_campaign(spark):
    contact = table(
        spark, "campaign_contact",
        (1, "A", d(3, 1)), (1, "A", d(3, 1)), (1, "B", d(3, 5)), (1, "C", d(3, 5)),
        (2, "B", d(3, 9)), (None, "A", d(3, 1)), (3, None, d(3, 1)), (4, "D", None),
    )
    calls = table(
        spark, "call_record",
        (1, d(3, 1)), (1, d(3, 4)), (1, d(3, 5)), (1, d(3, 5)), (2, d(3, 8)), (3, d(3, 8)), (None, d(3, 8)), (1, None),
    )
    assert rows(campaigns.response_by_campaign(contact, calls)) == sorted(
        [("A", 1, 1, 2, 1.0), ("B", 2, 1, 2, 0.5), ("C", 1, 1, 2, 1.0), (None, 0, 2, 2, None)], key=repr
    )


def test_backlog_counts_accounts_between_two_events(spark):
    base = table(spark, "base", (1,), (1,), (2,), (3,))
    calls = table(spark, "call_record", (1, d(3, 1)), (1, d(3, 8)), (2, d(3, 2)), (9, d(3, 3)))
    decision = table(spark, "decision", (1, "AP", d(3, 4)), (2, "DL", d(3, 2)), (3, None, d(3, 5)))
    change = table(spark, "change_record", (1, None, dt.datetime(2020, 3, 5, 9)), (1, M(5), dt.datetime(2020, 3, 6, 23)))
    letter = table(spark, "letter", (1, "AE001", d(3, 3)), (1, "AE001", d(3, 8)), (2, "RE001", d(3, 2)))
    assert rows(backlog.campaign_backlog_by_day(base, calls, decision, change, letter)) == [
        (d(3, 1), 1, 0, 0),
        (d(3, 2), 1, 0, 0),
        (d(3, 3), 1, 0, 0),
        (d(3, 4), 0, 1, 1),
        (d(3, 5), 0, 1, 1),
        (d(3, 6), 0, 0, 1),
        (d(3, 8), 0, 0, 0),
    ]


def test_offer_steps_never_lose(spark):
    """Of four accounts per step 1, 3, 2 and 4 respond; steps 2 and 3 share a rate."""
    answered = {1: 1, 2: 3, 4: 2, 5: 4}
    ids = {(step, k): 10 * step + k for step in answered for k in range(4)}
    base = table(spark, "base", *[(i, None, None, " Mass" if i % 2 else "MASS") for i in ids.values()], (99, None, None, "MASS"))
    drawn = table(spark, "offer_assignment", *[(i, step) for (step, _), i in ids.items()], (99, 1), (99, 2))
    calls = table(spark, "call_record", *[(i,) for (step, k), i in ids.items() if k < answered[step]])
    got = rows(campaigns.uplift_by_offer_step(base, drawn, calls).orderBy("offer_step"))
    assert got == [
        ("MASS", 1, 4, 1, 0.25, None),
        ("MASS", 2, 4, 3, 0.625, 0.375),
        ("MASS", 4, 4, 2, 0.625, 0.0),
        ("MASS", 5, 4, 4, 1.0, 0.375),
    ]


@pytest.mark.parametrize("run", ["backlog", "letters", "limits", "campaigns", "steps"])
def test_empty_feeds_give_no_rows(spark, run):
    t = {name: table(spark, name) for name in SCHEMAS}
    found = {
        "backlog": lambda: backlog.campaign_backlog_by_day(*[t[n] for n in ("base", "call_record", "decision", "change_record", "letter")]),
        "letters": lambda: follow_up.letter_reissues(t["base"], t["decision"], t["letter"]),
        "limits": lambda: follow_up.limit_corrections(t["base"], t["decision"], t["change_record"]),
        "campaigns": lambda: campaigns.response_by_campaign(t["campaign_contact"], t["call_record"]),
        "steps": lambda: campaigns.uplift_by_offer_step(t["base"], t["offer_assignment"], t["call_record"]),
    }
    assert found[run]().collect() == []
