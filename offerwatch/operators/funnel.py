"""The campaign funnel: from targeted to responded, decided, approved, applied and lettered.

Feeds are reduced to one row per account (partial aggregation first, so a hot account such as
a shared test line never reaches a join as more than a handful of rows) and only then joined
to the population.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerwatch.functions.rules import APPROVED, expected_limit
from offerwatch.operators.facts import account_facts, lacks_dated_letter, targeted, wrong_limit
from offerwatch.operators.keys import KEY, accounts, changes, decided_accounts, decisions


def campaign_kpi_summary(base: DataFrame, call_record: DataFrame, decision: DataFrame,
                         change_record: DataFrame, letter: DataFrame) -> DataFrame:
    """One-row scorecard of the five audit questions, from one row of facts per account."""
    has_account, decided = F.col(KEY).isNotNull(), F.col("with_status") > 0

    def number(condition: Column) -> Column:
        return F.count(F.when(targeted() & condition, 1))

    def share(of: str) -> Column:
        return F.try_divide(F.sum(of), F.sum(F.when(has_account, F.col("decisions")).otherwise(0)))

    responders = number(F.col("calls") > 0)
    return account_facts(base, decision, change_record, letter, call_record).agg(
        F.coalesce(F.sum(F.when(has_account, F.col("base_rows"))), F.lit(0)).alias("total_population"),
        responders.alias("responders"),
        F.try_divide(responders, number(F.lit(True))).alias("response_rate"),
        share("approvals").alias("approval_rate"),
        share("declines").alias("decline_rate"),
        number(wrong_limit()).alias("mismatched_accounts"),
        number((F.col("approvals") > 0) & F.col("most_applied").isNull()).alias("unapplied_accounts"),
        number(decided & lacks_dated_letter()).alias("missing_letter_accounts"),
        number(decided & (F.col("wrong_letters") > 0)).alias("wrong_language_accounts"),
    )


def _account_activity(call_record: DataFrame, decision: DataFrame, letter: DataFrame) -> DataFrame:
    """One row per account seen in any feed, with what it did: responded, decided, approved,
    lettered. Built as one union of per-feed key sets and one grouping, i.e. one shuffle."""
    status = F.col("decision_status")
    parts = [
        accounts(call_record).select(KEY, F.lit(True).alias("responded"), F.lit(False).alias("decided"),
                                     F.lit(False).alias("approved"), F.lit(False).alias("lettered")),
        decisions(decision, "decision_status")
        .where(status.isNotNull() & F.col(KEY).isNotNull())
        .select(KEY, F.lit(False).alias("responded"), F.lit(True).alias("decided"),
                (status == APPROVED).alias("approved"), F.lit(False).alias("lettered")),
        accounts(letter, "account_number").select(KEY, F.lit(False).alias("responded"),
                                                  F.lit(False).alias("decided"),
                                                  F.lit(False).alias("approved"),
                                                  F.lit(True).alias("lettered")),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.groupBy(KEY).agg(
        *[F.max(c).alias(c) for c in ("responded", "decided", "approved", "lettered")]
    )


def campaign_funnel_by_segment(base: DataFrame, call_record: DataFrame, decision: DataFrame,
                               change_record: DataFrame, letter: DataFrame) -> DataFrame:
    """Per segment as stored: distinct accounts targeted, responded, decided, approved,
    correctly applied (a change row equal to that base row's limit plus offer) and lettered."""
    should = expected_limit(F.col("credit_limit"), F.col("offer_amount"))
    b = base.select(KEY, "segment", should.alias("should_up_to"))
    c = changes(change_record, "credit_limit_after").where(F.col("credit_limit_after").isNotNull())
    matched_change = c.select(F.col(KEY).alias("_c_acct"), "credit_limit_after")
    rows = (
        b.join(
            matched_change,
            (F.col(KEY) == F.col("_c_acct")) & (F.col("should_up_to") == F.col("credit_limit_after")),
            "left",
        )
        .select(KEY, "segment", F.col("_c_acct").isNotNull().alias("applied_row"))
        .join(_account_activity(call_record, decision, letter), KEY, "left")
    )
    per_account = rows.groupBy("segment", KEY).agg(
        F.max("responded").alias("responded"),
        F.max("decided").alias("decided"),
        F.max("approved").alias("approved"),
        F.max(F.col("approved") & F.coalesce(F.col("applied_row"), F.lit(False))).alias("applied"),
        F.max("lettered").alias("lettered"),
    )
    return per_account.groupBy("segment").agg(
        F.count(KEY).alias("accounts"),
        *[
            F.count(F.when(F.col(c), F.col(KEY))).alias(c if c != "responded" else "responders")
            for c in ("responded", "decided", "approved", "applied", "lettered")
        ],
    )


def response_rate_by_offer_amount(base: DataFrame, call_record: DataFrame) -> DataFrame:
    """Per offered increase: distinct accounts, those that called, and the response rate."""
    callers = accounts(call_record).withColumn("responded", F.lit(True))
    return (
        base.select("offer_amount", KEY)
        .distinct()
        .join(callers, KEY, "left")
        .groupBy("offer_amount")
        .agg(
            F.count(KEY).alias("accounts"),
            F.count(F.when(F.col("responded"), F.col(KEY))).alias("responders"),
        )
        .withColumn("response_rate", F.try_divide(F.col("responders"), F.col("accounts")))
    )


def responders_without_decision(base: DataFrame, call_record: DataFrame,
                                decision: DataFrame) -> DataFrame:
    """Base accounts that called in but have no decision with a status."""
    per_caller = (
        call_record.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count("*").alias("calls"),
            F.min("call_date").alias("first_call_date"),
            F.max("call_date").alias("last_call_date"),
        )
    )
    return per_caller.join(accounts(base), KEY, "left_semi").join(
        decided_accounts(decision), KEY, "left_anti"
    )


def decisions_without_call(decision: DataFrame, call_record: DataFrame) -> DataFrame:
    """Decision rows (with account and status) of accounts that never called in."""
    return (
        decision.where(F.col("acct_decision_id").isNotNull() & F.col("decision_status").isNotNull())
        .select("acct_decision_id", "decision_status", "decision_date")
        .join(accounts(call_record), F.col("acct_decision_id") == F.col(KEY), "left_anti")
    )


def _first_day(df: DataFrame, key: str, day: str, name: str) -> DataFrame:
    return (
        df.where(F.col(key).isNotNull() & F.col(day).isNotNull())
        .groupBy(F.col(key).alias(KEY))
        .agg(F.min(day).alias(name))
    )


def _lag_distribution(first: DataFrame, then: DataFrame, start: str, end: str) -> DataFrame:
    return (
        first.join(then, KEY)
        .select(F.datediff(F.col(end), F.col(start)).alias("lag_days"))
        .groupBy("lag_days")
        .agg(F.count("*").alias("accounts"))
    )


def call_to_decision_lag(call_record: DataFrame, decision: DataFrame) -> DataFrame:
    """Accounts per number of days from first call to first decision (negative: decided first)."""
    return _lag_distribution(
        _first_day(call_record, KEY, "call_date", "first_call"),
        _first_day(decision, "acct_decision_id", "decision_date", "first_decision"),
        "first_call",
        "first_decision",
    )


def decision_to_letter_lag(decision: DataFrame, letter: DataFrame) -> DataFrame:
    """Accounts per number of days from first decision to first letter (negative: letter first)."""
    return _lag_distribution(
        _first_day(decision, "acct_decision_id", "decision_date", "first_decision"),
        _first_day(letter, "account_number", "letter_trigger_date", "first_letter"),
        "first_decision",
        "first_letter",
    )


CAMPAIGN_KPI_SUMMARY_SQL = r"""
WITH ba AS (SELECT DISTINCT acct_num FROM base WHERE acct_num IS NOT NULL),
resp AS (SELECT count(*) AS n FROM (SELECT DISTINCT c.acct_num FROM call_record c
         JOIN ba ON c.acct_num = ba.acct_num)),
mm AS (SELECT count(DISTINCT b.acct_num) AS n FROM base b
       JOIN decision d ON b.acct_num = d.acct_decision_id
       JOIN change_record c ON b.acct_num = c.account_number
       WHERE d.decision_status = 'AP'
         AND b.credit_limit + b.offer_amount - c.credit_limit_after <> 0),
ua AS (SELECT count(DISTINCT b.acct_num) AS n FROM base b
       WHERE EXISTS (SELECT 1 FROM decision d WHERE d.acct_decision_id = b.acct_num
                     AND d.decision_status = 'AP')
         AND NOT EXISTS (SELECT 1 FROM change_record c WHERE c.account_number = b.acct_num
                         AND c.credit_limit_after IS NOT NULL)),
ml AS (SELECT count(DISTINCT b.acct_num) AS n FROM base b
       JOIN decision d ON b.acct_num = d.acct_decision_id
       LEFT JOIN letter l ON b.acct_num = l.account_number
       WHERE d.decision_status IS NOT NULL AND l.letter_trigger_date IS NULL),
wl AS (SELECT count(DISTINCT b.acct_num) AS n FROM base b
       JOIN decision d ON b.acct_num = d.acct_decision_id
       JOIN letter l ON b.acct_num = l.account_number
       WHERE d.decision_status IS NOT NULL
         AND ((l.language = 'French' AND l.letter_code IN ('AE001', 'RE001'))
           OR (l.language = 'English' AND l.letter_code IN ('AE002', 'RE002'))))
SELECT (SELECT count(acct_num) FROM base) AS total_population,
       (SELECT n FROM resp) AS responders,
       (SELECT n FROM resp) / NULLIF((SELECT count(*) FROM ba), 0) AS response_rate,
       (SELECT sum(CASE WHEN decision_status = 'AP' THEN 1 ELSE 0 END)
          / NULLIF(count(acct_decision_id), 0) FROM decision) AS approval_rate,
       (SELECT sum(CASE WHEN decision_status = 'DL' THEN 1 ELSE 0 END)
          / NULLIF(count(acct_decision_id), 0) FROM decision) AS decline_rate,
       (SELECT n FROM mm) AS mismatched_accounts,
       (SELECT n FROM ua) AS unapplied_accounts,
       (SELECT n FROM ml) AS missing_letter_accounts,
       (SELECT n FROM wl) AS wrong_language_accounts
"""

CAMPAIGN_FUNNEL_BY_SEGMENT_SQL = r"""
SELECT b.segment,
  count(DISTINCT b.acct_num) AS accounts,
  count(DISTINCT b.acct_num) FILTER (WHERE EXISTS (
      SELECT 1 FROM call_record c WHERE c.acct_num = b.acct_num)) AS responders,
  count(DISTINCT b.acct_num) FILTER (WHERE EXISTS (
      SELECT 1 FROM decision d WHERE d.acct_decision_id = b.acct_num
      AND d.decision_status IS NOT NULL)) AS decided,
  count(DISTINCT b.acct_num) FILTER (WHERE EXISTS (
      SELECT 1 FROM decision d WHERE d.acct_decision_id = b.acct_num
      AND d.decision_status = 'AP')) AS approved,
  count(DISTINCT b.acct_num) FILTER (WHERE EXISTS (
      SELECT 1 FROM decision d WHERE d.acct_decision_id = b.acct_num
      AND d.decision_status = 'AP') AND EXISTS (
      SELECT 1 FROM change_record c WHERE c.account_number = b.acct_num
      AND c.credit_limit_after = b.credit_limit + b.offer_amount)) AS applied,
  count(DISTINCT b.acct_num) FILTER (WHERE EXISTS (
      SELECT 1 FROM letter l WHERE l.account_number = b.acct_num)) AS lettered
FROM base b GROUP BY b.segment
"""

RESPONSE_RATE_BY_OFFER_AMOUNT_SQL = r"""
SELECT b.offer_amount, count(DISTINCT b.acct_num) AS accounts,
       count(DISTINCT b.acct_num) FILTER (WHERE EXISTS (
           SELECT 1 FROM call_record c WHERE c.acct_num = b.acct_num)) AS responders,
       (count(DISTINCT b.acct_num) FILTER (WHERE EXISTS (
           SELECT 1 FROM call_record c WHERE c.acct_num = b.acct_num)))
         / NULLIF(count(DISTINCT b.acct_num), 0) AS response_rate
FROM base b GROUP BY b.offer_amount
"""

RESPONDERS_WITHOUT_DECISION_SQL = r"""
SELECT c.acct_num, count(*) AS calls, min(c.call_date) AS first_call_date,
       max(c.call_date) AS last_call_date
FROM call_record c
WHERE c.acct_num IN (SELECT acct_num FROM base WHERE acct_num IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM decision d WHERE d.acct_decision_id = c.acct_num
                  AND d.decision_status IS NOT NULL)
GROUP BY c.acct_num
"""

DECISIONS_WITHOUT_CALL_SQL = r"""
SELECT d.acct_decision_id, d.decision_status, d.decision_date FROM decision d
WHERE d.acct_decision_id IS NOT NULL AND d.decision_status IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM call_record c WHERE c.acct_num = d.acct_decision_id)
"""

CALL_TO_DECISION_LAG_SQL = r"""
WITH c AS (SELECT acct_num, min(call_date) AS f FROM call_record
           WHERE acct_num IS NOT NULL AND call_date IS NOT NULL GROUP BY 1),
d AS (SELECT acct_decision_id AS acct_num, min(decision_date) AS f FROM decision
      WHERE acct_decision_id IS NOT NULL AND decision_date IS NOT NULL GROUP BY 1)
SELECT CAST(d.f - c.f AS INTEGER) AS lag_days, count(*) AS accounts
FROM c JOIN d ON c.acct_num = d.acct_num GROUP BY 1
"""

DECISION_TO_LETTER_LAG_SQL = r"""
WITH d AS (SELECT acct_decision_id AS acct_num, min(decision_date) AS f FROM decision
           WHERE acct_decision_id IS NOT NULL AND decision_date IS NOT NULL GROUP BY 1),
l AS (SELECT account_number AS acct_num, min(letter_trigger_date) AS f FROM letter
      WHERE account_number IS NOT NULL AND letter_trigger_date IS NOT NULL GROUP BY 1)
SELECT CAST(l.f - d.f AS INTEGER) AS lag_days, count(*) AS accounts
FROM d JOIN l ON d.acct_num = l.acct_num GROUP BY 1
"""
