"""How many accounts wait for a decision, a limit change or a letter at the end of each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerwatch.functions.rules import APPROVED
from offerwatch.operators.keys import KEY, accounts, changes, decisions, letters

#: What a dated row of an account can say about its day.
_FACTS = ("called", "decided", "approved", "changed", "lettered")
WAITING = ("awaiting_decision", "awaiting_change", "awaiting_letter")


def campaign_backlog_by_day(
    base: DataFrame, call_record: DataFrame, decision: DataFrame, change_record: DataFrame, letter: DataFrame
) -> DataFrame:
    """Base accounts in each queue at the end of every day on which one of them has a dated row.

    An account waits for a decision from its first call to its first decision, for a change from
    its first approval to its first applied limit, and for a letter from its first decision to
    the first letter from that day on. So it enters and leaves each queue once at most, and the
    backlog of a day is a running sum of entries and exits.
    """
    none = F.lit(False)

    def dated(rows: DataFrame, day: Column, **facts: Column) -> DataFrame:
        return rows.select(KEY, day.cast("date").alias("day"), *[facts.get(f, none).alias(f) for f in _FACTS])

    status = F.col("decision_status")
    rows = (
        dated(call_record, F.col("call_date"), called=F.lit(True))
        .unionByName(
            dated(decisions(decision, "decision_status", "decision_date"), F.col("decision_date"),
                  decided=status.isNotNull(), approved=F.coalesce(status == APPROVED, none))
        )
        .unionByName(
            dated(changes(change_record, "credit_limit_after", "change_ts"), F.col("change_ts"),
                  changed=F.col("credit_limit_after").isNotNull())
        )
        .unionByName(dated(letters(letter, "letter_trigger_date"), F.col("letter_trigger_date"), lettered=F.lit(True)))
    )
    # One row per account and day: a line with a large share of the calls shrinks before it moves.
    days = rows.dropna(subset=[KEY, "day"]).groupBy(KEY, "day").agg(*[F.max(f).alias(f) for f in _FACTS])
    first = {f: F.min(F.when(F.col(f), F.col("day"))).alias(f) for f in _FACTS[:-1]}
    lettered = F.collect_list(F.when(F.col("lettered"), F.col("day"))).alias("lettered")
    per_account = (
        days.join(accounts(base), KEY, "left_semi")
        .groupBy(KEY)
        .agg(*first.values(), lettered, F.collect_list("day").alias("days"))
        .withColumn("lettered", F.array_min(F.filter("lettered", lambda day: day >= F.col("decided"))))
    )

    def moves(start: str, end: str) -> Column:
        """1 on the day an account enters a queue, -1 on the day it leaves, if it was ever in it."""
        waits = F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start)))
        step = F.when(F.col("day") == F.col(start), 1).when(F.col("day") == F.col(end), -1)
        return F.when(waits, F.coalesce(step, F.lit(0))).otherwise(0)

    queues = dict(zip(WAITING, (("called", "decided"), ("approved", "changed"), ("decided", "lettered"))))
    moved = (
        per_account.withColumn("day", F.explode("days"))
        .groupBy("day")
        .agg(*[F.sum(moves(*ends)).alias(name) for name, ends in queues.items()])
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return moved.select("day", *[F.sum(name).over(so_far).alias(name) for name in WAITING])


CAMPAIGN_BACKLOG_BY_DAY_SQL = """
WITH account AS (
    SELECT DISTINCT acct_num FROM base WHERE acct_num IS NOT NULL
), decided AS (
    SELECT acct_decision_id AS acct_num, min(decision_date) AS decided,
           min(decision_date) FILTER (WHERE decision_status = 'AP') AS approved
    FROM decision WHERE decision_status IS NOT NULL GROUP BY ALL
), called AS (
    SELECT acct_num, min(call_date) AS called FROM call_record GROUP BY ALL
), changed AS (
    SELECT account_number AS acct_num, min(CAST(change_ts AS DATE)) AS changed
    FROM change_record WHERE credit_limit_after IS NOT NULL GROUP BY ALL
), lettered AS (
    SELECT acct_num, min(letter_trigger_date) AS lettered
    FROM letter JOIN decided ON acct_num = account_number AND letter_trigger_date >= decided GROUP BY ALL
), state AS (
    SELECT * FROM account LEFT JOIN called USING (acct_num) LEFT JOIN decided USING (acct_num)
    LEFT JOIN changed USING (acct_num) LEFT JOIN lettered USING (acct_num)
), dated AS (
    SELECT acct_num, call_date AS day FROM call_record
    UNION SELECT acct_decision_id, decision_date FROM decision
    UNION SELECT account_number, CAST(change_ts AS DATE) FROM change_record
    UNION SELECT account_number, letter_trigger_date FROM letter
), days AS (
    SELECT DISTINCT day FROM dated WHERE day IS NOT NULL AND acct_num IN (SELECT acct_num FROM account)
)
SELECT day,
       count(*) FILTER (WHERE called <= day AND (decided IS NULL OR decided > day)) AS awaiting_decision,
       count(*) FILTER (WHERE approved <= day AND (changed IS NULL OR changed > day)) AS awaiting_change,
       count(*) FILTER (WHERE decided <= day AND (lettered IS NULL OR lettered > day)) AS awaiting_letter
FROM days, state GROUP BY day
"""
