"""Decisions that no letter followed in time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerwatch.operators.keys import decisions, letters

#: Days from a decision within which a letter must be triggered.
DAYS = 7
ACCOUNT = "acct_decision_id"

OVERDUE_LETTERS_SQL = """
WITH today AS (
    SELECT greatest((SELECT max(decision_date) FROM decision), (SELECT max(letter_trigger_date) FROM letter)) AS day
)
SELECT DISTINCT acct_decision_id, decision_date, decision_date + 7 AS due_date FROM decision d, today
WHERE acct_decision_id IS NOT NULL AND decision_status IS NOT NULL AND decision_date + 7 < day AND NOT EXISTS (
    SELECT 1 FROM letter l WHERE l.account_number = d.acct_decision_id
    AND l.letter_trigger_date BETWEEN d.decision_date AND d.decision_date + 7)
"""


def served_decisions(decision: DataFrame, letter: DataFrame, days: int = DAYS) -> DataFrame:
    """Different dated decisions with a status, when their letter is due, and whether one came in time.

    A letter serves every decision of its account from `days` before it on. Spelling these days out
    makes a join on account and day, which stays small for accounts with many letters.
    """
    made = decision.where(F.col("decision_status").isNotNull()).select(ACCOUNT, "decision_date").dropna().distinct()
    sent = letters(letter, "letter_trigger_date").dropna().distinct().toDF(ACCOUNT, "sent")
    serves = F.explode(F.sequence(F.date_sub("sent", days), "sent")).alias("decision_date")
    served = sent.select(ACCOUNT, serves).distinct().withColumn("served", F.lit(True))
    found = made.join(served, [ACCOUNT, "decision_date"], "left")
    return found.select(ACCOUNT, "decision_date", F.date_add("decision_date", days).alias("due_date"), F.coalesce("served", F.lit(False)).alias("served"))


def latest_day(decision: DataFrame, letter: DataFrame) -> dt.date | None:
    """The last day that either feed speaks of, whatever else its row lacks."""
    days = decisions(decision, F.col("decision_date").alias("day")).unionAll(letters(letter, F.col("letter_trigger_date").alias("day")))
    return days.agg(F.max("day")).first()[0]


def overdue(served: DataFrame, today: Column) -> DataFrame:
    """Of `served_decisions` those without a letter whose due date is before `today`."""
    return served.where(~F.col("served") & (F.col("due_date") < today)).drop("served")


def overdue_letters(decision: DataFrame, letter: DataFrame) -> DataFrame:
    """Decisions without a letter within DAYS days, as of the last day that the feeds speak of."""
    return overdue(served_decisions(decision, letter), F.lit(latest_day(decision, letter)).cast("date"))
