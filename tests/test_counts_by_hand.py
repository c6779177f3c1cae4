"""Counts and lists over one small campaign, made up for the tests, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as M

import pytest

from offerwatch.operators import  quality
from tests.fixtures import d
from tests.test_follow_up import rows, table

AT = dt.datetime(2020, 3, 9, 12)


@pytest.fixture(scope="module")
def feeds(spark):
    return {
        "base": table(
            spark, "base",
            (1, M(1000), M(500), None, "ON"), (2, M(1000), M(500), None, "ON"), (3, M(1000), M(500), None, "QC"), (4, M(1000), M(500), None, None),
            (4, M(1000), M(500), None, None), (None, M(1), M(1), None, "ON"),
        ),
        "call_record": table(
            spark, "call_record",
            *[(1, d(3, 1), None, None, "WEB")] * 2, (1, d(3, 2), None, None, "IVR"), (2, d(3, 2), None, None, "IVR"), (3, None, None, None, "IVR"),
            (9, d(3, 4), None, None, None), (None, d(3, 4), None, None, None), (None, d(3, 5), None, None, "WEB"),
        ),
        "decision": table(
            spark, "decision",
            (1, "AP", d(3, 4)), (1, "DL", d(3, 3)), (2, None, d(3, 1)), (4, "DL", None), (4, "DL", None), (8, "ap", d(3, 3)), (None, "DL", d(3, 3)),
        ),
        "change_record": table(
            spark, "change_record",
            (1, M(1500), AT), (1, M(1400), AT), (1, None, AT), (4, M(1700), AT), (4, M(1700), None), (3, M(1), AT), (None, M(1), AT), (None, M(2), AT),
        ),
        "letter": table(
            spark, "letter",
            (1, "AE001", d(3, 9), "French"), (1, "RE002", d(4, 1), "French"), (2, "AE002", d(2, 27), "French"), (2, "AE002", None, "French"),
            (4, "AE001", d(3, 2), "English"), (7, "re001", d(3, 2), None), (None, "AE001", d(3, 2), "French"),
        ),
    }


def test_records_of_unknown_accounts(feeds):
    others = {name: feed for name, feed in feeds.items() if name != "base"}
    assert rows(quality.orphan_records(feeds["base"], others)) == [
        ("call_record", 1, 1), ("change_record", 0, 0), ("decision", 1, 1), ("letter", 1, 1)]
