"""Mixing sources to target weights by repeating documents a random number of times.

A source that should weigh more than it does has its documents repeated, one that should weigh
less has some left out. How often a document appears is drawn from a Poisson distribution whose
mean is its source's target rate, by inverting the distribution at a hash of the document. So a
draw needs no state, a rerun repeats it, and a source of any size is mixed where its rows lie.
The copies are then dealt out at random over all partitions and ordered at random within each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerwatch.llm.common import cut_lineage, read

#: 0 gives every source the same weight, 1 leaves the sources as they are.
TEMPER = 0.5
SEED = 17
#: Larger means are drawn as a sum of draws with means up to this, where exp(-mean) is exact enough.
LARGEST_MEAN = 64.0
#: Rates of up to so many sources are sent to every task.
MOST_SENT = 100_000


def tempered_weights(docs: DataFrame, source: str = "source", text: str = "text", temper: float = TEMPER) -> DataFrame:
    """Per source its characters and a weight in proportion to their power `temper`."""
    sizes = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.char_length(text), F.lit(0)).cast("double")).alias("size")
    )
    return sizes.withColumn("weight", F.pow("size", F.lit(temper)))


def repetition_rates(weights: DataFrame) -> DataFrame:
    """Mean number of copies per source that keeps the total size and gives each source its weight.

    A source without text keeps its documents about as they are, at a rate of 1.
    """
    total = weights.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight")).first()
    size, weight = float(total["all_size"] or 0), float(total["all_weight"] or 0)
    share = F.col("weight") / F.lit(weight or 1.0)
    rate = F.when(F.col("size") > 0, share * F.lit(size) / F.col("size")).otherwise(F.lit(1.0))
    return weights.select("source", rate.alias("rate"))


def _uniform(*keys: Column) -> Column:
    """A number in [0, 1) that depends on `keys` alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def poisson_count(rate: Column, *keys: Column) -> Column:
    """A Poisson draw with mean `rate`: how many steps of the distribution lie at or below a hash of `keys`."""
    parts = F.greatest(F.ceil(rate / LARGEST_MEAN), F.lit(1)).cast("int")

    def draw(part: Column) -> Column:
        mean, u = rate / parts, _uniform(*keys, part)
        # Beyond this many steps the rest of the distribution is under double precision.
        steps = F.sequence(F.lit(1), (mean + 12 * F.sqrt(mean) + 30).cast("int"))
        first = F.exp(-mean)
        start = F.struct(first.alias("p"), first.alias("below"), F.lit(0).alias("count"))
        return F.aggregate(
            steps,
            start,
            lambda s, k: F.struct(
                (s["p"] * mean / k).alias("p"),
                (s["below"] + s["p"] * mean / k).alias("below"),
                (s["count"] + F.when(s["below"] <= u, 1).otherwise(0)).alias("count"),
            ),
            lambda s: s["count"],
        )

    counts = F.transform(F.sequence(F.lit(1), parts), draw)
    return F.aggregate(counts, F.lit(0), lambda a, b: a + b)


def mix(docs: DataFrame, rates: DataFrame, seed: int = SEED, key: str = "doc_id", source: str = "source") -> DataFrame:
    """`docs` as one column ``row``, each repeated by its draw, with ``copy`` from 1, in random order.

    `rates` holds source and rate; a null source is a source like others, and one without a rate
    keeps rate 1. Each row has a draw of its own: it depends on all the row's values, and for fully
    equal rows also on where they lie, which a rerun over the same files repeats.
    """
    # Maps have no hash.
    own = F.xxhash64(F.lit(seed), F.col(key), *[F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind])
    equal = cut_lineage(docs.select(own.alias("equal")).groupBy("equal").count().filter("count > 1").select("equal"))
    several = equal.count()
    rates = cut_lineage(rates.select(F.col("source").alias("rated"), "rate"))
    if rates.count() <= MOST_SENT:  # else the documents meet them in a shuffle
        rates = F.broadcast(rates)
    docs = docs.select(F.struct("*").alias("row"), F.col(source).alias("from"), own.alias("own"))
    if several:
        docs = docs.withColumn("at", F.monotonically_increasing_id())
        docs = docs.join(F.broadcast(equal) if several <= MOST_SENT else equal, F.col("own") == F.col("equal"), "left")
        docs = docs.withColumn("own", F.when(F.col("equal").isNotNull(), F.xxhash64("own", "at")).otherwise(F.col("own")))
    docs = docs.join(rates, F.col("from").eqNullSafe(F.col("rated")), "left")
    count = poisson_count(F.coalesce("rate", F.lit(1.0)), F.lit(seed), F.col("own"))
    docs = docs.withColumn("count", count).filter("count > 0")
    docs = docs.select("row", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"), "own")
    place = F.xxhash64(F.lit(~seed), "own", "copy")
    return (
        docs.select("row", "copy", place.alias("place"))
        .repartition("place")
        .sortWithinPartitions(F.xxhash64("place"))
        .select("row", "copy")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` mixed to tempered source weights: all their columns, and ``copy``."""
    docs = read(spark, folder, "documents")
    mixed = mix(docs, repetition_rates(tempered_weights(docs)))
    return mixed.select("row.*", "copy")
