"""Projections of the feeds onto the shared account key.

Each feed names the account differently (`acct_num`, `acct_decision_id`, `account_number`).
Operators project a feed to the columns they need and rename its key to `acct_num` before
joining, which keeps column names unambiguous and lets Catalyst prune the rest of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "acct_num"


def keyed(df: DataFrame, key: str, *cols: str) -> DataFrame:
    """`df` projected to its key, renamed `acct_num`, and `cols`."""
    return df.select(F.col(key).alias(KEY), *cols)


def decisions(decision: DataFrame, *cols: str) -> DataFrame:
    return keyed(decision, "acct_decision_id", *cols)


def letters(letter: DataFrame, *cols: str) -> DataFrame:
    return keyed(letter, "account_number", *cols)


def changes(change_record: DataFrame, *cols: str) -> DataFrame:
    return keyed(change_record, "account_number", *cols)


def accounts(df: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct non-NULL account keys of `df`, as one column `acct_num`.

    The distinct runs as a partial aggregate before the shuffle, so an account that fills a
    large share of the feed (a shared test line) leaves one row per map task, not one per call.
    """
    return df.select(F.col(key).alias(KEY)).where(F.col(KEY).isNotNull()).distinct()


def decided_accounts(decision: DataFrame) -> DataFrame:
    """Accounts with at least one decision row that has a status."""
    return accounts(decision.where(F.col("decision_status").isNotNull()), "acct_decision_id")
