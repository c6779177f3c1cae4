"""A ten-account campaign built in the test, covering the edge cases of every check.

All accounts, amounts and dates are made up for the test. `base` holds accounts 1 to 10, each
with limit 1000 and offer 500; account 99 exists only in the feeds.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from offerwatch.sources.tables import CampaignTables
from offerwatch.sources.schemas import SCHEMAS


def d(month: int, day: int) -> dt.date:
    return dt.date(2020, month, day)


M = Decimal


def edge_tables(spark: SparkSession) -> CampaignTables:
    base = [(i, M("1000.00"), M("500.00"), "MASS" if i % 2 else "PRIME", "ON" if i < 6 else "QC",
             d(1, 1)) for i in range(1, 11)]
    decision = [
        (1, "AP", d(3, 10), None),
        (2, "AP", d(3, 10), None),
        (3, "AP", d(3, 10), None),
        (4, "DL", d(3, 10), "R1"),
        (5, "DL", d(3, 10), "R1"),
        (7, "AP", d(3, 10), None),
        (8, None, d(3, 10), None),
        (9, "AP", None, None),
        (10, "DL", d(3, 10), "R2"),
        (10, "DL", d(3, 13), "R2"),
        (99, "AP", d(3, 10), None),
    ]
    change = [
        (1, M("1500.00"), dt.datetime(2020, 3, 11, 9), "CAMPAIGN_BATCH"),
        (2, M("1400.00"), dt.datetime(2020, 3, 11, 9), "CAMPAIGN_BATCH"),
        (4, M("1500.00"), dt.datetime(2020, 3, 11, 9), "MANUAL"),
        (7, M("1500.00"), dt.datetime(2020, 3, 11, 9), "CAMPAIGN_BATCH"),
        (9, M("1600.00"), dt.datetime(2020, 3, 11, 9), "CAMPAIGN_BATCH"),
    ]
    letter = [
        (1, "AE001", d(3, 10), "English", None),
        (2, "AE001", d(3, 12), "French", None),
        (3, "AE002", d(3, 9), "French", None),
        (4, "RE002", d(2, 28), "English", None),
        (6, "RE001", d(3, 11), "French", None),
        (7, "AE001", d(3, 11), "English", None),
        (7, "AE002", d(3, 20), "English", None),
        (9, "RE001", d(3, 11), "Spanish", None),
        (10, "RE001", d(3, 11), "English", None),
        (99, "AE001", d(2, 1), "English", None),
    ]
    t0 = dt.datetime(2020, 3, 1, 9)
    calls = [
        (1, d(3, 1), t0, t0, "IVR", None),
        (1, d(3, 1), t0, t0, "IVR", None),
        (2, d(3, 1), t0, t0, "AGENT", None),
        (1, d(3, 2), t0, t0 + dt.timedelta(days=2), "WEB", None),
        (None, d(3, 2), t0, t0, "IVR", None),
        (None, d(3, 3), t0, t0, "IVR", None),
        (3, None, None, t0, "IVR", None),
    ]
    rows = {"base": base, "call_record": calls, "decision": decision,
            "change_record": change, "letter": letter}
    return CampaignTables(
        **{name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}
    )
