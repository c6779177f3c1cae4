"""One row per account with all that the account-level checks need to know of its rows.

The checks ask whether some combination of an account's rows breaks a rule. Counts and extremes
answer that without building the combinations: some limit differs from some expected one unless
both have a single, equal value, and some letter precedes some decision if the first letter
precedes the last decision. So each feed is read once and reduced before one common shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerwatch.functions.rules import APPROVED, DECLINED, expected_limit, wrong_language
from offerwatch.operators.keys import KEY, changes, decisions, letters


def account_facts(base: DataFrame, decision: DataFrame, change_record: DataFrame, letter: DataFrame,
                  call_record: DataFrame | None = None) -> DataFrame:
    """Facts per account of any feed; rows without an account share one row with a NULL key."""
    status, decided_on, triggered_on = F.col("decision_status"), F.col("decision_date"), F.col("letter_trigger_date")
    parts = [
        base.select(KEY, F.lit(1).alias("base_row"),
                    expected_limit(F.col("credit_limit"), F.col("offer_amount")).alias("expected")),
        decisions(decision, F.lit(1).alias("decision_row"), status, decided_on),
        letters(letter, F.lit(1).alias("letter_row"), triggered_on,
                wrong_language(F.col("language"), F.col("letter_code")).alias("wrong")),
        changes(change_record, F.col("credit_limit_after").alias("applied")),
    ]
    if call_record is not None:
        parts.append(call_record.select(KEY, F.lit(1).alias("call_row")))
    else:
        parts[0] = parts[0].withColumn("call_row", F.lit(None).cast("int"))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def count(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    undated = (F.col("decision_row") == 1) & decided_on.isNull()
    return rows.groupBy(KEY).agg(
        F.count("base_row").alias("base_rows"),
        F.count("call_row").alias("calls"),
        F.count("decision_row").alias("decisions"),
        count(status == APPROVED).alias("approvals"),
        count(status == DECLINED).alias("declines"),
        F.count("decision_status").alias("with_status"),
        count(undated).alias("undated_decisions"),
        F.max(decided_on).alias("last_decision"),
        F.max(F.when(status.isNotNull(), decided_on)).alias("last_with_status"),
        F.count("letter_row").alias("letters"),
        F.count("letter_trigger_date").alias("dated_letters"),
        F.min(triggered_on).alias("first_letter"),
        count(F.col("wrong")).alias("wrong_letters"),
        *[f(c).alias(f"{name}_{c}") for c in ("expected", "applied") for name, f in (("least", F.min), ("most", F.max))],
    )


def targeted() -> Column:
    return F.col(KEY).isNotNull() & (F.col("base_rows") > 0)


def wrong_limit() -> Column:
    """Approved, and some applied limit differs from some expected one."""
    differs = (F.col("least_expected") != F.col("most_applied")) | (F.col("most_expected") != F.col("least_applied"))
    return (F.col("approvals") > 0) & F.coalesce(differs, F.lit(False))


def lacks_dated_letter() -> Column:
    """No letter at all, or one without a date."""
    return (F.col("letters") == 0) | (F.col("dated_letters") < F.col("letters"))
