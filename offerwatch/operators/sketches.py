"""Approximate answers from compact, mergeable sketches, for very large call feeds.

* distinct responders use HyperLogLog sketches (`hll_sketch_agg`): a day's sketch is a few KiB
  whatever the number of calls, and day sketches union into campaign totals;
* heavy hitters use a frequent-items sketch (`approx_top_k`) built in one pass;
* quantiles use Spark's `percentile_approx` with a tight rank accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerwatch.operators.keys import KEY
from offerwatch.operators.limits import limit_mismatch_amounts

# log2 of the number of HLL buckets; 2**14 buckets give about 0.8% relative standard error.
HLL_LG_K = 14
QUANTILE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def daily_responder_sketches(call_record: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One HLL sketch of the day's callers per call day (`call_date`, `callers_sketch`).

    Sketches of the same day from different feed partitions or loads can be merged with
    `hll_union_agg`, which makes them a compact store for dashboards.
    """
    return call_record.groupBy("call_date").agg(F.hll_sketch_agg(KEY, lg_k).alias("callers_sketch"))


def approx_daily_responders(call_record: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct callers per day; a day with only NULL callers estimates 0."""
    return daily_responder_sketches(call_record, lg_k).select(
        "call_date", F.hll_sketch_estimate("callers_sketch").alias("number_calls")
    )


def approx_total_responders(call_record: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct callers over the whole campaign, from the union of the day sketches."""
    return daily_responder_sketches(call_record, lg_k).agg(
        F.hll_sketch_estimate(F.hll_union_agg("callers_sketch")).alias("responders")
    )


def approx_top_callers(call_record: DataFrame, k: int = 20, max_items_tracked: int = 10000) -> DataFrame:
    """Heavy-hitter callers with estimated call counts, ranked, from one pass over the feed.

    The frequent-items sketch keeps at most `max_items_tracked` counters per partition and
    merges partition sketches, so memory does not grow with the feed.
    """
    top = call_record.where(F.col(KEY).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(KEY), F.lit(k), F.lit(max_items_tracked)).alias("top")
    )
    return top.select(F.posexplode("top").alias("pos", "item")).select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("item.item").alias(KEY),
        F.col("item.count").alias("approx_calls"),
    )


def approx_mismatch_quantiles(base: DataFrame, decision: DataFrame, change_record: DataFrame,
                              probabilities=QUANTILE_PROBABILITIES,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the signed limit gaps of wrongly applied approvals.

    One row per probability; all NULL when there are no gaps. `accuracy` bounds the rank error
    by 1/accuracy of the number of gaps.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    gaps = limit_mismatch_amounts(base, decision, change_record)
    q = gaps.agg(
        F.percentile_approx(F.col("mismatch").cast("double"), probs, accuracy).alias("q")
    )
    empty = F.array().cast("array<double>")
    return q.select(
        F.inline(F.arrays_zip(probs.alias("probability"), F.coalesce("q", empty).alias("mismatch_q")))
    )
