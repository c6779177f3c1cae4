"""Which campaign a response belongs to, and what each step up the offer ladder gains."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerwatch.functions import ship_with_tasks
from offerwatch.functions.text import clean_code
from offerwatch.operators.keys import KEY, accounts

ship_with_tasks(__name__)


def response_by_campaign(campaign_contact: DataFrame, call_record: DataFrame) -> DataFrame:
    """Accounts contacted, responders and calls per campaign, each call credited to the caller's latest contact.

    Campaigns that contacted the caller on the same latest date are each credited. Calls without
    an earlier contact form a row of their own, with a NULL campaign.

    Both tables shrink to one row per account and day before they meet, so a line that makes a
    large share of all calls leaves a row per day, and the latest contact is a running value over
    an account's few days instead of a join of all its calls with all its contacts.
    """
    contacts = campaign_contact.select(KEY, F.col("contact_date").alias("day"), "campaign_id").dropna()
    days = (
        contacts.withColumn("call", F.lit(0))
        .unionByName(
            call_record.select(KEY, F.col("call_date").alias("day"), F.lit(None).cast("string").alias("campaign_id"))
            .dropna(subset=[KEY, "day"])
            .withColumn("call", F.lit(1))
        )
        .groupBy(KEY, "day")
        .agg(F.collect_set("campaign_id").alias("campaigns"), F.sum("call").alias("calls"))
    )
    so_far = Window.partitionBy(KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.last(F.when(F.size("campaigns") > 0, F.col("campaigns")), ignorenulls=True).over(so_far)
    credited = (
        days.withColumn("campaigns", latest)
        .where(F.col("calls") > 0)
        .select(KEY, F.explode_outer("campaigns").alias("campaign_id"), "calls", F.lit(0).alias("contacted"))
    )
    reached = contacts.select(KEY, "campaign_id", F.lit(0).cast("bigint").alias("calls"), F.lit(1).alias("contacted"))
    per_account = (
        credited.unionByName(reached)
        .groupBy("campaign_id", KEY)
        .agg(F.sum("calls").alias("calls"), F.max("contacted").alias("contacted"))
    )
    return (
        per_account.groupBy("campaign_id")
        .agg(
            F.sum("contacted").alias("contacted"),
            F.count(F.when(F.col("calls") > 0, 1)).alias("responders"),
            F.sum("calls").alias("calls"),
        )
        .withColumn("response_rate", F.try_divide(F.col("responders").cast("double"), F.col("contacted").cast("double")))
    )


def _never_falling(cells: pd.DataFrame) -> pd.DataFrame:
    """Most likely response rates of one segment's offer steps if a larger offer never deters."""
    cells = cells.sort_values("offer_step")
    pools: list[list[int]] = []  # accounts, responders and steps that share one rate
    for n, k in zip(cells["accounts"].tolist(), cells["responders"].tolist()):
        pools.append([n, k, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return cells.assign(modelled_rate=[k / n for n, k, steps in pools for _ in range(steps)])


def uplift_by_offer_step(base: DataFrame, offer_assignment: DataFrame, call_record: DataFrame) -> DataFrame:
    """Per segment and randomly assigned offer step: accounts, responders, modelled rate, and its gain over the step below.

    Accounts with several steps or several segments, once spelling is cleaned, are left out: what
    they were offered, or who they are, can't be told. Modelled rates never fall as the offer
    grows, so chance can't make a larger offer look worse than a smaller one.
    """

    def only(rows: DataFrame, column: str) -> DataFrame:
        """Accounts with exactly one value in `column`, NULLs ignored."""
        found = rows.dropna().groupBy(KEY).agg(F.min(column).alias(column), F.max(column).alias("largest"))
        return found.where(F.col(column) == F.col("largest")).drop("largest")

    steps = only(offer_assignment.select(KEY, "offer_step"), "offer_step")
    segments = only(base.select(KEY, clean_code(F.col("segment")).alias("segment")), "segment")
    callers = accounts(call_record).withColumn("called", F.lit(1))
    cells = (
        steps.join(segments, KEY)
        .join(callers, KEY, "left")
        .groupBy("segment", "offer_step")
        .agg(F.count("*").alias("accounts"), F.count("called").alias("responders"))
    )
    schema = "segment string, offer_step int, accounts bigint, responders bigint, modelled_rate double"
    modelled = cells.groupBy("segment").applyInPandas(_never_falling, schema)
    below = F.lag("modelled_rate").over(Window.partitionBy("segment").orderBy("offer_step"))
    return modelled.withColumn("gain", F.col("modelled_rate") - below)


RESPONSE_BY_CAMPAIGN_SQL = """
WITH contact AS (
    SELECT DISTINCT acct_num, campaign_id, contact_date FROM campaign_contact
    WHERE acct_num IS NOT NULL AND campaign_id IS NOT NULL AND contact_date IS NOT NULL
), call AS (
    SELECT acct_num, call_date, count(*) AS n FROM call_record
    WHERE acct_num IS NOT NULL AND call_date IS NOT NULL GROUP BY ALL
), latest AS (
    SELECT call.acct_num, call.call_date, any_value(n) AS n, max(contact_date) AS contact_date
    FROM call LEFT JOIN contact ON contact.acct_num = call.acct_num AND contact_date <= call_date
    GROUP BY ALL
), credited AS (
    SELECT campaign_id, count(DISTINCT latest.acct_num) AS responders, CAST(sum(n) AS BIGINT) AS calls
    FROM latest LEFT JOIN contact USING (acct_num, contact_date) GROUP BY campaign_id
), contacted AS (
    SELECT campaign_id, count(DISTINCT acct_num) AS contacted FROM contact GROUP BY campaign_id
)
SELECT campaign_id, contacted, coalesce(responders, 0) AS responders, coalesce(calls, 0) AS calls,
       coalesce(responders, 0) / contacted AS response_rate
FROM contacted LEFT JOIN credited USING (campaign_id)
UNION ALL
SELECT NULL, 0, responders, calls, NULL FROM credited WHERE campaign_id IS NULL
"""

# The rate of a step is the largest, over all steps up to it, of the smallest pooled rate from
# there to any step from it on: another way to state the most likely rates that never fall.
UPLIFT_BY_OFFER_STEP_SQL = """
WITH step AS (
    SELECT acct_num, min(offer_step) AS offer_step FROM offer_assignment
    WHERE acct_num IS NOT NULL GROUP BY acct_num HAVING count(DISTINCT offer_step) = 1
), spelled AS (
    SELECT acct_num, nullif(upper(trim(segment)), '') AS segment FROM base WHERE acct_num IS NOT NULL
), one AS (
    SELECT acct_num, min(segment) AS segment FROM spelled GROUP BY acct_num HAVING count(DISTINCT segment) = 1
), cell AS (
    SELECT segment, offer_step, count(*) AS accounts,
           count(*) FILTER (WHERE acct_num IN (SELECT acct_num FROM call_record WHERE acct_num IS NOT NULL)) AS responders
    FROM step JOIN one USING (acct_num) GROUP BY ALL
), pool AS (
    SELECT a.segment, a.offer_step AS first, b.offer_step AS last, sum(c.responders) / sum(c.accounts) AS rate
    FROM cell a JOIN cell b ON a.segment = b.segment AND a.offer_step <= b.offer_step
    JOIN cell c ON c.segment = a.segment AND c.offer_step BETWEEN a.offer_step AND b.offer_step
    GROUP BY ALL
), lowest AS (
    SELECT cell.segment, offer_step, first, min(rate) AS rate
    FROM cell JOIN pool ON pool.segment = cell.segment AND offer_step BETWEEN first AND last GROUP BY ALL
), modelled AS (
    SELECT segment, offer_step, max(rate) AS modelled_rate FROM lowest GROUP BY ALL
)
SELECT segment, offer_step, accounts, responders, modelled_rate,
       modelled_rate - lag(modelled_rate) OVER (PARTITION BY segment ORDER BY offer_step) AS gain
FROM cell JOIN modelled USING (segment, offer_step)
"""
