"""Usual orders of what happens to accounts: calls, decisions, letters and limit changes."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerwatch.operators.keys import KEY, changes, decisions, letters

#: Paths that fewer accounts follow, in hundredths of all accounts with events, are left out.
LEAST_PERCENT = 5
#: No account has more events than days of all kinds together.
ANY_LENGTH = 2**31 - 1


def daily_events(call_record: DataFrame, decision: DataFrame, change_record: DataFrame, letter: DataFrame) -> DataFrame:
    """Per account its days with events in order, each as the different events of that day."""
    feeds = {
        "call": call_record.select(KEY, F.col("call_date").alias("day")),
        "change": changes(change_record, F.to_date("change_ts").alias("day")),
        "decision": decisions(decision, F.col("decision_date").alias("day")),
        "letter": letters(letter, F.col("letter_trigger_date").alias("day")),
    }
    events = reduce(DataFrame.unionAll, [df.withColumn("event", F.lit(name)) for name, df in feeds.items()])
    days = events.dropna().groupBy(KEY, "day").agg(F.sort_array(F.collect_set("event")).alias("events"))
    ordered = F.sort_array(F.collect_list(F.struct("day", "events")))
    return days.groupBy(KEY).agg(F.transform(ordered, lambda x: x["events"]).alias("sequence"))


def usual_account_paths(call_record: DataFrame, decision: DataFrame, change_record: DataFrame, letter: DataFrame,
                        percent: int = LEAST_PERCENT) -> DataFrame:
    """Paths that at least `percent` hundredths of the accounts with events follow.

    A path's steps happened on different days, in order; other events may lie between. An account
    takes at most a row per day into the search (PrefixSpan), however often it called. Accounts with
    the same history are alike to the search, but each is one row, since it counts rows.
    """
    histories = daily_events(call_record, decision, change_record, letter).select("sequence").persist()
    try:
        every = histories.count()
        if not every:
            return histories.sparkSession.createDataFrame([], "path string, accounts long, share double")
        least = -(-percent * every // 100)
        search = PrefixSpan(minSupport=(least - 0.5) / every, maxPatternLength=ANY_LENGTH, sequenceCol="sequence")
        found = search.findFrequentSequentialPatterns(histories)
    finally:
        histories.unpersist()
    path = F.array_join(F.transform("sequence", lambda step: F.array_join(F.sort_array(step), "+")), " > ")
    return found.select(path.alias("path"), F.col("freq").alias("accounts"), (F.col("freq") / F.lit(every)).alias("share"))
