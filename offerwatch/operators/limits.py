"""Limit reconciliation: were approved increases applied, and applied correctly?

The checks join base, decision and change rows on the account. Every join shares that one key,
so Spark hash-partitions each input once and the joins need no exchange between them; the
status and amount filters are pushed into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerwatch.functions.rules import APPROVED, DECLINED, expected_limit, limit_gap
from offerwatch.operators.keys import KEY, changes, decisions

BASE_COLUMNS = ("acct_num", "credit_limit", "offer_amount", "segment", "province", "open_date")


def _approved_with_change(base: DataFrame, decision: DataFrame, change_record: DataFrame):
    approved = decisions(decision, "decision_status").where(F.col("decision_status") == APPROVED)
    applied = changes(change_record, "credit_limit_after").where(
        F.col("credit_limit_after").isNotNull()
    )
    return base.join(approved, KEY).join(applied, KEY)


def limit_mismatches(base: DataFrame, decision: DataFrame, change_record: DataFrame) -> DataFrame:
    """Base rows of approved accounts whose applied limit differs from limit plus offer.

    One row per base, approval and change triple; approvals without a change are not seen here
    (see `unapplied_limit_changes`).
    """
    should = expected_limit(F.col("credit_limit"), F.col("offer_amount"))
    return (
        _approved_with_change(base, decision, change_record)
        .where(should != F.col("credit_limit_after"))
        .select(*base.columns, should.alias("should_up_to"), F.col("credit_limit_after").alias("set_limit"))
    )


def limit_mismatch_amounts(
    base: DataFrame, decision: DataFrame, change_record: DataFrame
) -> DataFrame:
    """Approved triples with the signed gap, expected minus applied; positive is too little."""
    gap = limit_gap(F.col("credit_limit"), F.col("offer_amount"), F.col("credit_limit_after"))
    return (
        _approved_with_change(base, decision, change_record)
        .select(
            KEY,
            "credit_limit",
            "offer_amount",
            "decision_status",
            "credit_limit_after",
            gap.alias("mismatch"),
        )
        .where(F.col("mismatch") != 0)
    )


def unapplied_limit_changes(
    base: DataFrame, decision: DataFrame, change_record: DataFrame
) -> DataFrame:
    """Base rows of approved accounts that have no applied limit change at all.

    Semi and anti joins: repeated approvals do not multiply rows, repeated base rows keep theirs.
    """
    approved = decisions(decision).where(F.col("decision_status") == APPROVED)
    applied = changes(change_record).where(F.col("credit_limit_after").isNotNull())
    return (
        base.join(approved, KEY, "left_semi")
        .join(applied, KEY, "left_anti")
        .select(*base.columns, expected_limit(F.col("credit_limit"), F.col("offer_amount")).alias("should_up_to"))
    )


def limit_increase_totals(
    base: DataFrame, decision: DataFrame, change_record: DataFrame
) -> DataFrame:
    """Per decision status: matched triples, accounts, money offered and money granted."""
    applied = changes(change_record, "credit_limit_after").where(
        F.col("credit_limit_after").isNotNull()
    )
    return (
        base.select(KEY, "credit_limit", "offer_amount")
        .join(decisions(decision, "decision_status"), KEY)
        .join(applied, KEY)
        .groupBy("decision_status")
        .agg(
            F.count("*").alias("triples"),
            F.count_distinct(KEY).alias("accounts"),
            F.sum("offer_amount").alias("offered_total"),
            F.sum(F.col("credit_limit_after") - F.col("credit_limit")).alias("granted_total"),
        )
    )


def mismatch_direction_summary(
    base: DataFrame, decision: DataFrame, change_record: DataFrame
) -> DataFrame:
    """Under- and over-granted limits: rows, accounts, total gap and the largest gap."""
    gaps = limit_mismatch_amounts(base, decision, change_record)
    return (
        gaps.withColumn("direction", F.when(F.col("mismatch") > 0, "under").otherwise("over"))
        .groupBy("direction")
        .agg(
            F.count("*").alias("mismatch_rows"),
            F.count_distinct(KEY).alias("accounts"),
            F.sum("mismatch").alias("total_gap"),
            F.max(F.abs("mismatch")).alias("max_abs_gap"),
        )
    )


def declined_with_limit_change(decision: DataFrame, change_record: DataFrame) -> DataFrame:
    """Declined decisions whose account still had its limit changed."""
    declined = decision.where(F.col("decision_status") == DECLINED).select(
        "acct_decision_id", "decision_date"
    )
    applied = change_record.where(F.col("credit_limit_after").isNotNull()).select(
        "account_number", "credit_limit_after", "change_ts"
    )
    return declined.join(
        applied, declined["acct_decision_id"] == applied["account_number"]
    ).select("acct_decision_id", "decision_date", "credit_limit_after", "change_ts")


def conflicting_change_records(change_record: DataFrame) -> DataFrame:
    """Accounts whose limit was set to two or more different amounts."""
    return (
        change_record.where(F.col("account_number").isNotNull())
        .groupBy("account_number")
        .agg(
            F.count("*").alias("change_rows"),
            F.count_distinct("credit_limit_after").alias("distinct_limits"),
            F.min("credit_limit_after").alias("min_limit"),
            F.max("credit_limit_after").alias("max_limit"),
        )
        .where(F.col("distinct_limits") >= 2)
    )


LIMIT_MISMATCHES_SQL = """
SELECT b.acct_num, b.credit_limit, b.offer_amount, b.segment, b.province, b.open_date,
       b.credit_limit + b.offer_amount AS should_up_to, c.credit_limit_after AS set_limit
FROM base b JOIN decision d ON b.acct_num = d.acct_decision_id
JOIN change_record c ON d.acct_decision_id = c.account_number
WHERE d.decision_status = 'AP' AND b.credit_limit + b.offer_amount <> c.credit_limit_after
"""


UNAPPLIED_LIMIT_CHANGES_SQL = """
SELECT b.*, b.credit_limit + b.offer_amount AS should_up_to FROM base b
WHERE EXISTS (SELECT 1 FROM decision d
              WHERE d.acct_decision_id = b.acct_num AND d.decision_status = 'AP')
  AND NOT EXISTS (SELECT 1 FROM change_record c
                  WHERE c.account_number = b.acct_num AND c.credit_limit_after IS NOT NULL)
"""

LIMIT_INCREASE_TOTALS_SQL = """
SELECT d.decision_status, count(*) AS triples, count(DISTINCT b.acct_num) AS accounts,
       sum(b.offer_amount) AS offered_total,
       sum(c.credit_limit_after - b.credit_limit) AS granted_total
FROM base b JOIN decision d ON b.acct_num = d.acct_decision_id
JOIN change_record c ON b.acct_num = c.account_number
WHERE c.credit_limit_after IS NOT NULL
GROUP BY d.decision_status
"""

MISMATCH_DIRECTION_SUMMARY_SQL = f"""
SELECT if(should_up_to > set_limit, 'under', 'over') AS direction, count(*) AS mismatch_rows,
       count(DISTINCT acct_num) AS accounts, sum(should_up_to - set_limit) AS total_gap,
       max(abs(should_up_to - set_limit)) AS max_abs_gap
FROM ({LIMIT_MISMATCHES_SQL})
GROUP BY ALL
"""

DECLINED_WITH_LIMIT_CHANGE_SQL = """
SELECT d.acct_decision_id, d.decision_date, c.credit_limit_after, c.change_ts
FROM decision d JOIN change_record c ON c.account_number = d.acct_decision_id
WHERE d.decision_status = 'DL' AND c.credit_limit_after IS NOT NULL
"""

CONFLICTING_CHANGE_RECORDS_SQL = """
SELECT account_number, count(*) AS change_rows,
       count(DISTINCT credit_limit_after) AS distinct_limits,
       min(credit_limit_after) AS min_limit, max(credit_limit_after) AS max_limit
FROM change_record WHERE account_number IS NOT NULL
GROUP BY account_number HAVING count(DISTINCT credit_limit_after) >= 2
"""
