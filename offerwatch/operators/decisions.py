"""Underwriting outcomes: shares and rates of decision statuses, and who is still undecided."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerwatch.functions.rules import APPROVED, DECLINED
from offerwatch.operators.keys import KEY, decided_accounts
from offerwatch.operators.response import campaign_population

ID = "acct_decision_id"
STATUS = "decision_status"


def _status_counts(decision: DataFrame, denominator) -> DataFrame:
    return (
        decision.groupBy(F.col(STATUS).alias("status"))
        .agg(F.count_distinct(ID).alias("number"))
        .select(
            "status",
            "number",
            F.when(F.col("status").isNotNull(), F.try_divide(F.col("number"), denominator)).alias(
                "rate"
            ),
        )
    )


def decision_share(decision: DataFrame) -> DataFrame:
    """Per status as stored: distinct decided accounts over all decision rows with an account.

    Repeated decisions stay in the denominator, so shares can sum to less than 1. The NULL
    status group keeps its count and gets a NULL rate.
    """
    total = decision.agg(F.count(ID)).scalar()
    return _status_counts(decision, total)


def decision_share_of_base(decision: DataFrame, base: DataFrame) -> DataFrame:
    """Per status: distinct decided accounts over the campaign population (conversion)."""
    return _status_counts(decision, campaign_population(base).scalar())


def decision_coverage(base: DataFrame, decision: DataFrame) -> DataFrame:
    """Per status: matched decided accounts over base accounts in the same group.

    Base accounts without a decision fall in the NULL group. Both counts are distinct, so each
    side is de-duplicated on the columns the result depends on before the join; that keeps
    repeated rows from multiplying the join.
    """
    left = base.select(KEY).distinct()
    right = decision.select(ID, STATUS).where(F.col(ID).isNotNull()).distinct()
    return (
        left.join(right, left[KEY] == right[ID], "left")
        .groupBy(STATUS)
        .agg(F.count_distinct(ID).alias("number"), F.count_distinct(KEY).alias("accounts"))
        .select(STATUS, "number", F.try_divide(F.col("number"), F.col("accounts")).alias("rate"))
    )


def approval_decline_rates(decision: DataFrame) -> DataFrame:
    """One row: rows approved and rows declined, each over decision rows with an account."""
    total = F.count(ID)
    return decision.agg(
        F.try_divide(F.sum(F.when(F.col(STATUS) == APPROVED, 1).otherwise(0)), total).alias(
            "approval_rate"
        ),
        F.try_divide(F.sum(F.when(F.col(STATUS) == DECLINED, 1).otherwise(0)), total).alias(
            "decline_rate"
        ),
    )


def undecided_accounts(base: DataFrame, decision: DataFrame) -> DataFrame:
    """Base rows whose account has no decision with a status (NULL accounts included)."""
    return base.join(decided_accounts(decision), KEY, "left_anti")


def daily_decisions_by_status(decision: DataFrame) -> DataFrame:
    """Decision rows and distinct accounts per decision day and status."""
    return decision.groupBy("decision_date", STATUS).agg(
        F.count("*").alias("decision_rows"), F.count_distinct(ID).alias("accounts")
    )


def repeated_decisions(decision: DataFrame) -> DataFrame:
    """Accounts with two or more decision rows, which multiply every joined check."""
    return (
        decision.where(F.col(ID).isNotNull())
        .groupBy(ID)
        .agg(
            F.count("*").alias("decision_rows"),
            F.count_distinct(STATUS).alias("distinct_statuses"),
            F.min("decision_date").alias("first_date"),
            F.max("decision_date").alias("last_date"),
        )
        .where(F.col("decision_rows") >= 2)
    )


DECISION_SHARE_SQL = """
SELECT decision_status AS status, count(DISTINCT acct_decision_id) AS number,
       CASE WHEN decision_status IS NOT NULL THEN
         count(DISTINCT acct_decision_id)
           / NULLIF((SELECT count(acct_decision_id) FROM decision), 0) END AS rate
FROM decision GROUP BY decision_status
"""

DECISION_SHARE_OF_BASE_SQL = """
SELECT decision_status AS status, count(DISTINCT acct_decision_id) AS number,
       CASE WHEN decision_status IS NOT NULL THEN
         count(DISTINCT acct_decision_id) / NULLIF((SELECT count(acct_num) FROM base), 0) END
         AS rate
FROM decision GROUP BY decision_status
"""

DECISION_COVERAGE_SQL = """
SELECT d.decision_status, count(DISTINCT d.acct_decision_id) AS number,
       count(DISTINCT d.acct_decision_id) / NULLIF(count(DISTINCT b.acct_num), 0) AS rate
FROM base b LEFT JOIN decision d ON b.acct_num = d.acct_decision_id
GROUP BY d.decision_status
"""

APPROVAL_DECLINE_RATES_SQL = """
SELECT sum(CASE WHEN decision_status = 'AP' THEN 1 ELSE 0 END) / NULLIF(count(acct_decision_id), 0)
         AS approval_rate,
       sum(CASE WHEN decision_status = 'DL' THEN 1 ELSE 0 END) / NULLIF(count(acct_decision_id), 0)
         AS decline_rate
FROM decision
"""

UNDECIDED_ACCOUNTS_SQL = """
SELECT b.* FROM base b
WHERE NOT EXISTS (SELECT 1 FROM decision d
                  WHERE d.acct_decision_id = b.acct_num AND d.decision_status IS NOT NULL)
"""

DAILY_DECISIONS_BY_STATUS_SQL = """
SELECT decision_date, decision_status, count(*) AS decision_rows,
       count(DISTINCT acct_decision_id) AS accounts
FROM decision GROUP BY decision_date, decision_status
"""

REPEATED_DECISIONS_SQL = """
SELECT acct_decision_id, count(*) AS decision_rows,
       count(DISTINCT decision_status) AS distinct_statuses,
       min(decision_date) AS first_date, max(decision_date) AS last_date
FROM decision WHERE acct_decision_id IS NOT NULL
GROUP BY acct_decision_id HAVING count(*) >= 2
"""
