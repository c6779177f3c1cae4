"""Accounts that several campaigns work at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerwatch.operators.keys import KEY

#: Days that a campaign works an account from each contact on.
DAYS = 14

CAMPAIGN_OVERLAP_PERIODS_SQL = """
WITH worked AS (
    SELECT DISTINCT acct_num, campaign_id, (contact_date + i::INT)::DATE AS day
    FROM campaign_contact, range(14) d(i)
    WHERE acct_num IS NOT NULL AND campaign_id IS NOT NULL AND contact_date IS NOT NULL
), days AS (
    SELECT acct_num, day, list(campaign_id ORDER BY campaign_id) AS campaign_ids FROM worked GROUP BY ALL HAVING count(*) > 1
), runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY acct_num, campaign_ids ORDER BY day))::INT AS run FROM days
)
SELECT acct_num, min(day) AS from_date, max(day) AS to_date, campaign_ids FROM runs GROUP BY acct_num, campaign_ids, run
"""


def campaign_overlap_periods(campaign_contact: DataFrame, days: int = DAYS) -> DataFrame:
    """Longest runs of days on which the same two or more campaigns work an account.

    Which campaigns work an account can only change on a day of contact or `days` later, so one look
    at each such day is enough. An account's different contacts, one per campaign and day at most,
    come together as a list.
    """
    contacts = campaign_contact.select(KEY, "campaign_id", "contact_date").dropna().groupBy(KEY)
    found = contacts.agg(
        F.collect_set(F.struct("contact_date", "campaign_id")).alias("contacts"),
        (F.min("campaign_id") < F.max("campaign_id")).alias("several"),
    )
    turns = F.flatten(F.transform("contacts", lambda c: F.array(c["contact_date"], F.date_add(c["contact_date"], days))))
    found = found.where("several").select(KEY, "contacts", F.sort_array(F.array_distinct(turns)).alias("turns"))

    def working(day: Column) -> Column:
        now = F.filter("contacts", lambda c: (c["contact_date"] <= day) & (F.date_add(c["contact_date"], days) > day))
        return F.sort_array(F.array_distinct(F.transform(now, lambda c: c["campaign_id"])))

    spans = F.transform(
        "turns",
        lambda day, k: F.struct(
            day.alias("from_date"), F.date_sub(F.get("turns", k + 1), 1).alias("to_date"), working(day).alias("campaign_ids")
        ),
    )
    spans = found.select(KEY, F.inline(spans)).where(F.size("campaign_ids") > 1)
    in_order = Window.partitionBy(KEY).orderBy("from_date")
    goes_on = (F.lag("campaign_ids").over(in_order) == F.col("campaign_ids")) & (F.lag("to_date").over(in_order) == F.date_sub("from_date", 1))
    begins = spans.withColumn("begins", F.when(goes_on, 0).otherwise(1))
    runs = begins.withColumn("run", F.sum("begins").over(in_order)).groupBy(KEY, "run")
    runs = runs.agg(F.min("from_date").alias("from_date"), F.max("to_date").alias("to_date"), F.first("campaign_ids").alias("campaign_ids"))
    return runs.drop("run")
