"""What the audit's findings call for: letters still to send and limit corrections to post.

Each function returns every account concerned, with a ``reason`` where it has to be looked at by
hand; `due` and `set_aside` take the two apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerwatch.functions.rules import (
    APPROVAL_PREFIX,
    APPROVED,
    DECLINED,
    KNOWN_STATUSES,
    LANGUAGES,
    LETTER_CODES,
    REJECTION_PREFIX,
    expected_limit,
)
from offerwatch.operators.keys import KEY, accounts, changes, decisions, letters

REASON = "reason"


def due(batch: DataFrame) -> DataFrame:
    """The part of a batch to act on."""
    return batch.where(F.col(REASON).isNull()).drop(REASON)


def set_aside(batch: DataFrame) -> DataFrame:
    """The part of a batch to look at by hand, with the reasons."""
    return batch.where(F.col(REASON).isNotNull())


def letter_reissues(base: DataFrame, decision: DataFrame, letter: DataFrame) -> DataFrame:
    """Decided accounts that never got a letter of the right kind and language, with the code due.

    The latest decision counts. Accounts approved and declined on that same day are set aside. The
    language is the one that an account's letters name, if they name only one; without it the
    code stays open, and any letter of the right kind will do.
    """
    decided = (
        decisions(decision, "decision_status", "decision_date")
        .where(F.col("decision_status").isin(*KNOWN_STATUSES))
        .dropna()
        .groupBy(KEY, "decision_date")
        .agg(F.min("decision_status").alias("decision_status"), F.max("decision_status").alias("other"))
        .groupBy(KEY)
        .agg(F.max(F.struct("decision_date", "decision_status", "other")).alias("last"))
        .select(KEY, "last.*")
    )
    # All that matters of an account's letters: the languages they name and the last day of each code.
    code, day = F.col("letter_code"), F.col("letter_trigger_date")
    prefixes = (APPROVAL_PREFIX, REJECTION_PREFIX)
    sent = (
        letters(letter, "letter_code", "letter_trigger_date", "language")
        .groupBy(KEY)
        .agg(
            *[F.max(F.col("language") == name).alias(name) for name in LANGUAGES],
            *[F.max(F.when(code == c, day)).alias(c) for c in LETTER_CODES],
            *[F.max(F.when(F.startswith(code, F.lit(p)), day)).alias(p) for p in prefixes],
        )
    )
    named = [F.coalesce(F.col(name), F.lit(False)) for name in LANGUAGES]
    language = F.when(named[0] & ~named[1], LANGUAGES[0]).when(named[1] & ~named[0], LANGUAGES[1])
    prefix = F.when(F.col("decision_status") == APPROVED, APPROVAL_PREFIX).otherwise(REJECTION_PREFIX)
    suffix = F.when(F.col("language") == LANGUAGES[0], "001").when(F.col("language") == LANGUAGES[1], "002")
    wanted = F.coalesce("due_code", prefix)
    last_sent = F.coalesce(*[F.when(wanted == c, F.col(c)) for c in (*LETTER_CODES, *prefixes)])
    both = F.col("other") != F.col("decision_status")
    return (
        decided.join(accounts(base), KEY, "left_semi")
        .join(sent, KEY, "left")
        .withColumn("language", language)
        .withColumn("due_code", F.concat(prefix, suffix))
        .withColumn(REASON, F.when(both, "approved and declined on the same day"))
        .where(both | last_sent.isNull() | (last_sent < F.col("decision_date")))
        .select(KEY, "decision_status", "decision_date", "language", "due_code", REASON)
    )


def limit_corrections(base: DataFrame, decision: DataFrame, change_record: DataFrame) -> DataFrame:
    """Approved accounts whose limit isn't the old one plus the offer, with the correction to post.

    Accounts are set aside if their old limit, offer, decision or current limit can't be told.
    """
    money = ("credit_limit", "offer_amount")
    targeted = (
        base.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            *[F.min(c).alias(c) for c in money],
            F.max(F.greatest(*[F.col(c).isNull() for c in money])).alias("incomplete"),
            *[F.max(c).alias(f"most_{c}") for c in money],
        )
    )
    status = F.col("decision_status")
    approved = (
        decisions(decision, "decision_status")
        .dropna()
        .groupBy(KEY)
        .agg(F.max(status == APPROVED).alias("approved"), F.max(status != APPROVED).alias("otherwise"))
        .where("approved")
    )
    amount, at = F.col("credit_limit_after"), F.col("change_ts")
    applied = (
        changes(change_record, "credit_limit_after", "change_ts")
        .dropna(subset=[KEY, "credit_limit_after"])
        .groupBy(KEY)
        .agg(
            F.max(F.struct(at, amount)).alias("most"),
            F.max(F.struct(at, (-amount).alias("less"))).alias("least"),
            F.max(at.isNull()).alias("undated"),
        )
    )
    unclear_base = (
        F.col("incomplete")
        | (F.col("credit_limit") != F.col("most_credit_limit"))
        | (F.col("offer_amount") != F.col("most_offer_amount"))
    )
    unclear_limit = F.col("undated") | (F.col("most.credit_limit_after") != -F.col("least.less"))
    reason = (
        F.when(unclear_base, "limit or offer missing or ambiguous")
        .when(F.col("otherwise"), "other decisions beside the approval")
        .when(unclear_limit, "current limit ambiguous")
    )
    return (
        approved.join(targeted, KEY)
        .join(applied, KEY, "left")
        .withColumn("current_limit", F.coalesce("most.credit_limit_after", "credit_limit"))
        .withColumn("due_limit", expected_limit(F.col("credit_limit"), F.col("offer_amount")))
        .withColumn("correction", F.col("due_limit") - F.col("current_limit"))
        .withColumn(REASON, reason)
        .where(F.col(REASON).isNotNull() | (F.col("correction") != 0))
        .select(KEY, "current_limit", "due_limit", "correction", REASON)
    )


LETTER_REISSUE_SQL = """
WITH known AS (
    SELECT DISTINCT acct_decision_id AS acct_num, decision_status, decision_date FROM decision
    WHERE decision_status IN ('AP', 'DL') AND decision_date IS NOT NULL
      AND acct_decision_id IN (SELECT acct_num FROM base)
), last AS (
    SELECT acct_num, min(decision_status) AS decision_status, decision_date FROM known
    WHERE (acct_num, decision_date) IN (SELECT (acct_num, max(decision_date)) FROM known GROUP BY acct_num)
    GROUP BY acct_num, decision_date HAVING count(*) = 1
), spoken AS (
    SELECT account_number AS acct_num, min(language) AS language FROM letter
    WHERE language IN ('English', 'French') GROUP BY ALL HAVING count(DISTINCT language) = 1
), wanted AS (
    SELECT last.*, language, CASE decision_status WHEN 'AP' THEN 'AE' ELSE 'RE' END AS prefix,
           prefix || CASE language WHEN 'English' THEN '001' WHEN 'French' THEN '002' END AS due_code
    FROM last LEFT JOIN spoken USING (acct_num)
)
SELECT acct_num, decision_status, decision_date, language, due_code FROM wanted
WHERE NOT EXISTS (
    SELECT 1 FROM letter WHERE account_number = acct_num AND letter_trigger_date >= decision_date
      AND (letter_code = due_code OR (due_code IS NULL AND starts_with(letter_code, prefix)))
)
"""

LIMIT_CORRECTION_SQL = """
WITH approved AS (
    SELECT acct_decision_id AS acct_num FROM decision WHERE decision_status IS NOT NULL
    GROUP BY ALL HAVING bool_and(decision_status = 'AP')
), targeted AS (
    SELECT acct_num, min(credit_limit) AS credit_limit, min(offer_amount) AS offer_amount FROM base
    GROUP BY acct_num
    HAVING count(*) = count(credit_limit) AND count(*) = count(offer_amount)
       AND count(DISTINCT credit_limit) = 1 AND count(DISTINCT offer_amount) = 1
), amount AS (
    SELECT account_number AS acct_num, credit_limit_after, change_ts,
           rank() OVER (PARTITION BY account_number ORDER BY change_ts DESC NULLS FIRST) AS place
    FROM change_record WHERE credit_limit_after IS NOT NULL
), applied AS (
    SELECT acct_num, min(credit_limit_after) AS applied,
           count(DISTINCT credit_limit_after) > 1 OR bool_or(change_ts IS NULL) AS unclear
    FROM amount WHERE place = 1 GROUP BY acct_num
)
SELECT acct_num, coalesce(applied, credit_limit) AS current_limit, credit_limit + offer_amount AS due_limit,
       due_limit - current_limit AS correction
FROM approved JOIN targeted USING (acct_num) LEFT JOIN applied USING (acct_num)
WHERE NOT coalesce(unclear, false) AND credit_limit + offer_amount <> coalesce(applied, credit_limit)
"""
