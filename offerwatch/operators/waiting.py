"""How long callers wait for a decision, those still waiting included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerwatch.operators.keys import KEY, accounts, decisions

DECISION_WAITING_CURVE_SQL = """
WITH called AS (
    SELECT acct_num, min(call_date) AS called FROM call_record WHERE acct_num IN (SELECT acct_num FROM base) GROUP BY acct_num
), decided AS (
    SELECT acct_decision_id AS acct_num, min(decision_date) AS decided FROM decision
    WHERE decision_status IS NOT NULL GROUP BY acct_decision_id
), wait AS (
    SELECT d.acct_num IS NOT NULL AS ended,
        coalesce(d.decided, CASE WHEN d.acct_num IS NULL THEN (SELECT max(decision_date) FROM decision) END) - called AS days
    FROM called LEFT JOIN decided d USING (acct_num)
), ending AS (
    SELECT days, count(*) FILTER (ended) AS decided, sum(count(*)) OVER (ORDER BY days DESC) AS at_risk
    FROM wait WHERE days >= 0 GROUP BY days
)
SELECT days::INT AS wait_days, at_risk::BIGINT AS at_risk, decided,
    product(1 - decided / at_risk) OVER (ORDER BY days) AS still_waiting
FROM ending WHERE decided > 0
"""


def decision_waiting_curve(base: DataFrame, call_record: DataFrame, decision: DataFrame) -> DataFrame:
    """Share of callers still waiting after each number of days (the Kaplan-Meier estimate).

    An account waits from its first call to its first decision with a status, or, without one, up
    to the last decision day of all: it then counts as waiting for as long as it was seen to.
    Waits below zero and accounts whose decisions all lack a date are left out.
    """
    first_call = call_record.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min("call_date").alias("called"))
    with_status = decisions(decision.where(F.col("decision_status").isNotNull()), "decision_date")
    first_decision = with_status.groupBy(KEY).agg(F.min("decision_date").alias("decided"), F.lit(True).alias("ended"))
    last_day = decision.agg(F.max("decision_date"))
    waits = accounts(base).join(first_call, KEY).join(first_decision, KEY, "left")
    end = F.when(F.col("ended"), F.col("decided")).otherwise(last_day.scalar())
    waits = waits.select(F.datediff(end, "called").alias("wait_days"), F.coalesce("ended", F.lit(False)).alias("ended"))
    by_length = waits.where(F.col("wait_days") >= 0).groupBy("wait_days")
    ending = by_length.agg(F.count("*").alias("accounts"), F.count_if("ended").alias("decided"))
    # One row per length from here on, so these windows see a few hundred rows.
    longest_first = Window.orderBy(F.desc("wait_days"))
    ending = ending.withColumn("at_risk", F.sum("accounts").over(longest_first)).where(F.col("decided") > 0)
    left = F.product(1 - F.col("decided") / F.col("at_risk")).over(Window.orderBy("wait_days"))
    return ending.select("wait_days", "at_risk", "decided", left.alias("still_waiting"))
