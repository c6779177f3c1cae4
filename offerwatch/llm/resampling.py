"""Drawing the documents that look most like a target text collection, with some chance.

Every word, or run of words, falls into one of a fixed number of buckets. A bucket gains if it is
more usual in the target than in the documents. A document's weight is the mean gain of its words.
Adding Gumbel noise to the weights and taking the highest sums draws documents without replacement,
in proportion to how much likelier they are under the target (importance resampling).

The highest sums are found without sorting all of them: a quantile sketch brackets the last one to
draw, exact counts show whether it lies in the bracket, and only the bracket is sorted.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerwatch.functions import ship_with_tasks
from offerwatch.llm.common import cut_lineage, read

ship_with_tasks(__name__)

BUCKETS = 10_000
#: Documents with fewer words are weighed but never drawn.
LEAST_WORDS = 20
#: The share of the others that is drawn, in hundredths.
PERCENT = 10
SEED = 2024
#: Lower-cases A to Z and turns the other ASCII characters, digits and letters aside, into blanks.
PLAIN = bytes(c | 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
#: Different features whose gains a worker keeps at a time.
MOST_FEATURES = 600_000
#: First distance of the bracket's ends from the expected cutoff, as a share of all ranks.
SLACK = 0.002


def features(text: bytes | None, longest: int = 1) -> tuple[list[bytes], int]:
    """All runs of 1 to `longest` words of a UTF-8 text, repeats included, and the number of words."""
    words = (text or b"").translate(PLAIN).split()
    runs = [b" ".join(words[k : k + n]) for n in range(2, longest + 1) for k in range(len(words) - n + 1)]
    return words + runs, len(words)


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = 1) -> list[int]:
    """How many features of all of `texts` fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                found = Counter(features(value.as_py(), longest)[0])
                np.add.at(counts, np.array([zlib.crc32(f) % BUCKETS for f in found], np.int64), list(found.values()))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    found = texts.select(F.col(text).cast("binary")).mapInArrow(counted, "bucket long, n long")
    counts = [0] * BUCKETS
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log-ratio of each bucket's smoothed shares in target and source."""
    all_source, all_target = float(sum(source) + BUCKETS), float(sum(target) + BUCKETS)
    return [math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source, target)]


def weighted(docs: DataFrame, gains: list[int], key: str = "doc_id", text: str = "text", longest: int = 1) -> DataFrame:
    """Per row of `docs` its key, n_features, n_words, weight and score, the weight with noise.

    The noise depends on the key alone, so a rerun draws the same; a null key counts as empty text.
    A document without words weighs 0.
    """
    numbers = [T.StructField(name, T.LongType()) for name in ("n_features", "n_words", "weight")]
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *numbers])

    class Gains(dict):
        def __missing__(self, feature: bytes) -> int:
            if len(self) >= MOST_FEATURES:
                self.clear()
            self[feature] = gain = gains[zlib.crc32(feature) % BUCKETS]
            return gain

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = Gains()
        for batch in batches:
            rows = []
            for value in batch.column(1):
                found, words = features(value.as_py(), longest)
                rows.append((len(found), words, sum(map(gain.__getitem__, found)) // max(1, len(found))))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=schema.names)

    named = F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    rows = docs.select(F.col(key), F.col(text).cast("binary").alias("text")).mapInArrow(weigh, schema)
    return rows.withColumn("score", F.col("weight") + noise)


def numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """`rows` with their place in `order` as ``rank``, from 1. `order` must tell all rows apart.

    They are sorted in ranges, one per task; each range starts where the earlier ones end.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = cut_lineage(placed.withColumn("_place", F.monotonically_increasing_id()))
    task = F.shiftright("_place", 33).cast("int")
    start, starts = 1, []
    for row in placed.groupBy(task.alias("task")).count().orderBy("task").collect():  # a row per task
        starts.append((row["task"], start))
        start += row["count"]
    starts = F.broadcast(rows.sparkSession.createDataFrame(starts, "_task int, _start long"))
    rank = F.col("_start") + F.col("_place").bitwiseAND((1 << 33) - 1)
    return placed.join(starts, task == F.col("_task")).withColumn("rank", rank).drop("_place", "_task", "_start")


def last_drawn(able: DataFrame, wanted: int, order: list[Column], slack: float = SLACK) -> DataFrame | None:
    """The row of `able` that comes in place `wanted` by score, largest first, then by `order`.

    None if `wanted` is 0. `able` must be stored: it is read once for the sketch and once for each
    bracket tried.
    """
    rows = able.count()
    if not wanted:
        return None
    while True:
        share = 1 - (wanted - 0.5) / rows
        ends = [max(0.0, share - slack), min(1.0, share + slack)]
        low, high = able.agg(F.percentile_approx("score", ends, 10_000)).first()[0]
        if ends == [0.0, 1.0]:  # the sketch may miss the extremes
            low, high = able.agg(F.min("score"), F.max("score")).first()
        above, inside = able.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            bracket = numbered(able.filter(F.col("score").between(low, high)), [F.desc("score"), *order])
            return bracket.filter(F.col("rank") == wanted - above).drop("rank").first()
        slack *= 4


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, key: str = "doc_id", text: str = "text", longest: int = 1
) -> DataFrame:
    """Every row of `docs` with its n_features, weight, score and, if it is drawn, its rank.

    Of the rows with LEAST_WORDS words or more, `percent` hundredths are drawn, rounded down: those
    with the highest scores, ties by key, null keys first. Repeated rows take part one by one.
    Empty tables give no rows, and an empty `target` makes the weights favour rare words.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest), bucket_counts(target, text, longest))
    rows = weighted(docs, gains, key, text, longest).withColumnRenamed(key, "_key")
    rows = cut_lineage(rows.withColumn("_row", F.monotonically_increasing_id()))
    able = F.col("n_words") >= LEAST_WORDS
    order = [F.asc("_key"), F.asc("_row")]
    last = last_drawn(rows.filter(able), rows.filter(able).count() * percent // 100, order)
    if last is None:
        result = rows.withColumn("rank", F.lit(None).cast("long"))
    else:
        cutoff = [F.lit(-last["score"]), F.lit(last["_key"]), F.lit(last["_row"])]
        place = F.struct((-F.col("score")).alias("score"), "_key", "_row")
        drawn = able & (place <= F.struct(*cutoff).cast(rows.select(place).schema[0].dataType))
        left = rows.filter(~drawn).withColumn("rank", F.lit(None).cast("long"))
        result = numbered(rows.filter(drawn), [F.desc("score"), *order]).unionByName(left)
    return result.select(F.col("_key").alias(key), "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` with its likeness to the texts of ``benchmark``, and which are drawn."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
