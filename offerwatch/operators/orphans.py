"""Finding the account that a record with an unknown account number probably belongs to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerwatch.operators.keys import KEY, accounts
from offerwatch.sources.schemas import KEY_COLUMNS

#: Digits of the longest account number.
DIGITS = 19

ORPHAN_ACCOUNT_MATCHES_SQL = """
WITH seen AS (
    SELECT acct_num AS a FROM call_record UNION ALL SELECT acct_decision_id FROM decision
    UNION ALL SELECT account_number FROM change_record UNION ALL SELECT account_number FROM letter
), orphan AS (
    SELECT a, count(*) AS n, lpad(abs(a::HUGEINT)::VARCHAR, 19, '0') AS d
    FROM seen WHERE a IS NOT NULL AND a NOT IN (SELECT acct_num FROM base WHERE acct_num IS NOT NULL) GROUP BY a
), slip AS (
    SELECT a, n, left(d, i::INT) || c || substr(d, i::INT + 2) AS d2
    FROM orphan, range(19) p(i), (SELECT k::VARCHAR AS c FROM range(10) q(k)) WHERE substr(d, i::INT + 1, 1) <> c
    UNION ALL
    SELECT a, n, left(d, i::INT) || substr(d, i::INT + 2, 1) || substr(d, i::INT + 1, 1) || substr(d, i::INT + 3)
    FROM orphan, range(18) p(i) WHERE substr(d, i::INT + 1, 1) <> substr(d, i::INT + 2, 1)
), found AS (
    SELECT DISTINCT a, b.acct_num, n FROM slip
    JOIN base b ON b.acct_num::HUGEINT = CASE WHEN a < 0 THEN -(d2::HUGEINT) ELSE d2::HUGEINT END AND (b.acct_num < 0) = (a < 0)
)
SELECT a AS orphan_acct, acct_num, n AS orphan_rows, count(*) OVER (PARTITION BY a) AS candidates FROM found
"""


def one_slip_away(number: Column) -> Column:
    """All account numbers that one wrong digit or two neighbouring digits swapped turn `number` into.

    Numbers are padded with zeros to DIGITS; negative ones stay negative.
    """
    digits = F.lpad(F.abs(number.cast(f"decimal({DIGITS + 1},0)")).cast("string"), DIGITS, "0")

    def digit(k: Column) -> Column:
        return F.substr(digits, k, F.lit(1))

    def changed(k: Column, new: Column, width: int) -> Column:
        """`digits` with `width` of them from place `k` on replaced by `new`."""
        return F.concat(F.substr(digits, F.lit(1), k - 1), new, F.substr(digits, k + width))

    def wrong(k: Column) -> Column:
        others = F.filter(F.array(*[F.lit(str(d)) for d in range(10)]), lambda d: d != digit(k))
        return F.transform(others, lambda d: changed(k, d, 1))

    places = F.sequence(F.lit(1), F.lit(DIGITS - 1))
    swapped = F.transform(F.filter(places, lambda k: digit(k) != digit(k + 1)), lambda k: changed(k, F.concat(digit(k + 1), digit(k)), 2))
    texts = F.concat(F.flatten(F.transform(F.sequence(F.lit(1), F.lit(DIGITS)), wrong)), swapped)
    sign = F.when(number < 0, F.lit("-")).otherwise(F.lit(""))
    numbers = F.transform(texts, lambda t: F.concat(sign, t).try_cast("bigint"))
    return F.filter(numbers, lambda n: n.isNotNull() & ((n < 0) == (number < 0)))


def orphan_account_matches(base: DataFrame, call_record: DataFrame, decision: DataFrame, change_record: DataFrame,
                           letter: DataFrame) -> DataFrame:
    """Account numbers missing from the population, with each base account one typing slip away.

    The few unknown numbers are spelled out with all their slips and looked up in the population,
    so the population moves once and is never compared with itself. Rows are counted per account
    before the shuffle, so an account with a great share of the calls is no burden.
    """
    feeds = {"call_record": call_record, "decision": decision, "change_record": change_record, "letter": letter}
    seen = reduce(DataFrame.unionAll, [df.select(F.col(KEY_COLUMNS[name]).alias("orphan_acct")) for name, df in feeds.items()])
    counts = seen.where(F.col("orphan_acct").isNotNull()).groupBy("orphan_acct").agg(F.count("*").alias("orphan_rows"))
    known = accounts(base)
    orphans = counts.join(known, F.col("orphan_acct") == F.col(KEY), "left_anti")
    slips = orphans.select("*", F.explode(one_slip_away(F.col("orphan_acct"))).alias(KEY))
    found = slips.join(known, KEY).groupBy("orphan_acct", "orphan_rows").agg(F.collect_list(KEY).alias("found"))
    return found.select("orphan_acct", F.explode("found").alias(KEY), "orphan_rows", F.size("found").cast("long").alias("candidates"))
