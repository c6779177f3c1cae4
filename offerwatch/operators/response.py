"""How customers responded: calls per day, distinct responders and response rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerwatch.operators.keys import KEY


def campaign_population(base: DataFrame) -> DataFrame:
    """One row: `total_population`, the base rows with an account number (repeats count)."""
    return base.agg(F.count(KEY).alias("total_population"))


def daily_call_volume(call_record: DataFrame) -> DataFrame:
    """Calls per day with an account, repeat calls included; a NULL day is its own group."""
    return call_record.groupBy("call_date").agg(F.count(KEY).alias("number_calls"))


def daily_responders(call_record: DataFrame) -> DataFrame:
    """Distinct callers per day: the campaign's daily response.

    A customer calling several times a day counts once; a day whose callers are all NULL
    appears with 0.
    """
    return call_record.groupBy("call_date").agg(F.count_distinct(KEY).alias("number_calls"))


def daily_response_rate(call_record: DataFrame, base: DataFrame) -> DataFrame:
    """Daily responders over the campaign population (base rows with an account).

    The population is a scalar subquery, computed once; the rate is NULL when it is 0.
    """
    population = campaign_population(base).scalar()
    return daily_responders(call_record).select(
        "call_date",
        F.col("number_calls").alias("responders"),
        F.try_divide(F.col("number_calls"), population).alias("response_rate"),
    )


def cumulative_responders(call_record: DataFrame) -> DataFrame:
    """Per call day: customers calling for the first time, and the running total of responders.

    Each account's first call day is found with a grouped min (one row per account), then
    first-time callers are counted per day. The running sum orders the per-day rows, whose
    number is bounded by the campaign calendar, not by the data volume.
    """
    calls = call_record.where(F.col(KEY).isNotNull() & F.col("call_date").isNotNull())
    days = calls.select("call_date").distinct()
    first = (
        calls.groupBy(KEY)
        .agg(F.min("call_date").alias("call_date"))
        .groupBy("call_date")
        .agg(F.count("*").alias("new_responders"))
    )
    running = Window.orderBy("call_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.join(first, "call_date", "left")
        .select("call_date", F.coalesce("new_responders", F.lit(0)).alias("new_responders"))
        .withColumn("cumulative_responders", F.sum("new_responders").over(running))
    )


def calls_by_channel_day(call_record: DataFrame) -> DataFrame:
    """Call rows and distinct callers per day and channel, both as stored."""
    return call_record.groupBy("call_date", "channel").agg(
        F.count("*").alias("calls"), F.count_distinct(KEY).alias("callers")
    )


def _clock_us(ts: str) -> Column:
    """Microseconds on the clock since midnight, whatever the session's time zone."""
    whole = F.hour(ts) * 3600 + F.minute(ts) * 60
    return ((whole + F.extract(F.lit("SECOND"), F.col(ts))) * 1_000_000).cast("bigint")


def late_call_arrivals(call_record: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per call day: rows, rows that reached the feed more than a day late, and the worst delay.

    Delays are measured on the time-zone-free timestamps, so daylight-saving changes of the
    session time zone cannot shift them.
    """
    day = F.lit(86_400_000_000)
    delay_us = F.date_diff("received_at", "call_ts") * day + _clock_us("received_at") - _clock_us("call_ts")
    return (
        call_record.where(F.col("call_date").isNotNull())
        .groupBy("call_date")
        .agg(
            F.count("*").alias("calls"),
            F.count(F.when(delay_us > F.lit(late_after_hours * 3_600_000_000), 1)).alias(
                "late_calls"
            ),
            F.max(delay_us).alias("max_delay_us"),
        )
        .select(
            "call_date",
            "calls",
            "late_calls",
            F.floor(F.col("max_delay_us") / F.lit(1_000_000)).cast("bigint").alias(
                "max_delay_seconds"
            ),
        )
    )


def call_counts(call_record: DataFrame) -> DataFrame:
    """Call rows per non-NULL account (`acct_num`, `calls`), partially aggregated map-side."""
    return call_record.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count("*").alias("calls"))


def call_frequency_distribution(call_record: DataFrame) -> DataFrame:
    """How many accounts called once, twice, and so on."""
    return call_counts(call_record).groupBy("calls").agg(F.count("*").alias("accounts"))


def top_callers(call_record: DataFrame, base: DataFrame, n: int = 20) -> DataFrame:
    """The `n` accounts with the most call rows, ties to the smaller account number.

    The top-n is a per-partition top-k merged once (TakeOrderedAndProject); membership in
    `base` is then checked by broadcasting those `n` keys into a semi join with the base scan,
    so base is never shuffled.
    """
    top = call_counts(call_record).orderBy(F.desc("calls"), F.asc(KEY)).limit(n)
    in_base = (
        base.select(KEY)
        .join(F.broadcast(top.select(KEY)), KEY, "left_semi")
        .distinct()
        .withColumn("in_base", F.lit(True))
    )
    ranked = Window.orderBy(F.desc("calls"), F.asc(KEY))
    return top.join(F.broadcast(in_base), KEY, "left").select(
        F.row_number().over(ranked).cast("int").alias("rank"),
        KEY,
        "calls",
        F.coalesce("in_base", F.lit(False)).alias("in_base"),
    )


CAMPAIGN_POPULATION_SQL = """
SELECT count(acct_num) AS total_population FROM base
"""

DAILY_CALL_VOLUME_SQL = """
SELECT call_date, count(acct_num) AS number_calls FROM call_record GROUP BY call_date
"""

DAILY_RESPONDERS_SQL = """
SELECT call_date, count(DISTINCT acct_num) AS number_calls FROM call_record GROUP BY call_date
"""

DAILY_RESPONSE_RATE_SQL = """
SELECT call_date, count(DISTINCT acct_num) AS responders,
       count(DISTINCT acct_num) / NULLIF((SELECT count(acct_num) FROM base), 0) AS response_rate
FROM call_record GROUP BY call_date
"""

CUMULATIVE_RESPONDERS_SQL = """
WITH c AS (SELECT acct_num, call_date FROM call_record
           WHERE acct_num IS NOT NULL AND call_date IS NOT NULL),
     d AS (SELECT DISTINCT call_date FROM c),
     f AS (SELECT acct_num, min(call_date) AS first_day FROM c GROUP BY acct_num)
SELECT d.call_date,
       (SELECT count(*) FROM f WHERE f.first_day = d.call_date) AS new_responders,
       (SELECT count(*) FROM f WHERE f.first_day <= d.call_date) AS cumulative_responders
FROM d
"""

CALLS_BY_CHANNEL_DAY_SQL = """
SELECT call_date, channel, count(*) AS calls, count(DISTINCT acct_num) AS callers
FROM call_record GROUP BY call_date, channel
"""

LATE_CALL_ARRIVALS_SQL = """
SELECT call_date, count(*) AS calls,
       count(*) FILTER (WHERE received_at - call_ts > INTERVAL 24 HOUR) AS late_calls,
       CAST(floor(max(epoch_us(received_at) - epoch_us(call_ts)) / 1000000) AS BIGINT)
         AS max_delay_seconds
FROM call_record WHERE call_date IS NOT NULL GROUP BY call_date
"""

CALL_FREQUENCY_DISTRIBUTION_SQL = """
SELECT calls, count(*) AS accounts FROM
  (SELECT acct_num, count(*) AS calls FROM call_record WHERE acct_num IS NOT NULL
   GROUP BY acct_num)
GROUP BY calls
"""

TOP_CALLERS_SQL = """
WITH c AS (SELECT acct_num, count(*) AS calls FROM call_record WHERE acct_num IS NOT NULL
           GROUP BY acct_num)
SELECT CAST(row_number() OVER (ORDER BY calls DESC, acct_num) AS INTEGER) AS rank, acct_num,
       calls, acct_num IN (SELECT acct_num FROM base WHERE acct_num IS NOT NULL) AS in_base
FROM c ORDER BY calls DESC, acct_num LIMIT 20
"""
