"""Finding stretches of text that repeat themselves over and over, and cutting them to one copy.

A run is a stretch of words that equals itself moved by its period, and that no neighbouring word
extends. Periods are sought octave by octave. For each octave a document falls into overlapping
tiles, each around a block of words so short that every run covers some block whole. If the block
does not come again at a distance within the octave, the tile holds no run. Else two Z-functions at
the block's edge, one looking ahead and one looking back, tell for every period how far the tile
repeats itself. These fragments are shuffled by document and period and stitched to whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerwatch.functions import ship_with_tasks
from offerwatch.llm.common import stored

ship_with_tasks(__name__)

#: A run has at least so many words, and at least so many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Words in a block of the two lowest octaves. Any run of a period below it covers such a block whole.
LEAST_BLOCK = 8

FOUND = "words string, found array<struct<period:int,start:int,end:int>>"
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def z_function(words: Sequence[int]) -> list[int]:
    """For each place, how many words from there on equal those from the start on."""
    z, left, right = [0] * len(words), 0, 0
    for i in range(1, len(words)):
        if i < right and z[i - left] < right - i:
            z[i] = z[i - left]
            continue
        end = max(i, right)
        while end < len(words) and words[end] == words[end - i]:
            end += 1
        z[i], left, right = end - i, i, end
    return z


def tiles(words: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Tiles that may hold part of a run: where the block starts, its size, and the octave's ends.

    A run in the octave equals itself over two periods or more, so it covers a whole block and that
    block comes again one period later.
    """
    packed = words.astype("<u4").tobytes()
    low, high = 1, LEAST_BLOCK
    while len(words) >= max(LEAST_WORDS, LEAST_PERIODS * low):
        size = max(LEAST_BLOCK, low)
        for start in range(0, len(words) - size - low + 1, size):
            block, end = packed[4 * start : 4 * (start + size)], 4 * (start + high - 1 + size)
            found = packed.find(block, 4 * (start + low), end)
            while found >= 0 and found % 4:  # not at the edge of a word
                found = packed.find(block, found + 1, end)
            if found >= 0:
                yield start, size, low, high
        low, high = high, 2 * high


def solve(words: np.ndarray, start: int, size: int, low: int, high: int) -> Iterator[tuple[int, int, int]]:
    """Fragments of a tile: a period, and from where to where words equal those one period later.

    A period is left out if a shorter one divides it and holds as well: the run then has that one.
    """
    ahead = z_function(words[start : start + 2 * size + high].tolist())
    shortest, periods = 1, []
    for period in range(low, min(high, len(ahead))):
        while shortest + ahead[shortest] < period:  # the shortest period of the next `period` words
            shortest += 1
        if ahead[period] >= size and (shortest == period or period % shortest):
            periods.append(period)
    if periods:
        first, end = max(0, start - size), min(start + high, len(words))
        back = words[first:end][::-1].tolist()
        behind = z_function([*back[end - start :], -1, *back])
        for period in periods:
            yield period, start - behind[end - first + 1 - period], start + ahead[period]


def fragments(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per row its key, the words of its text joined by single blanks, and the fragments found in them."""
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), *T.DataType.fromDDL(FOUND).fields])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = [], []
            for value in batch.column(1):
                words = (value.as_py() or b"").split()
                known = {w: k for k, w in enumerate(dict.fromkeys(words))}
                codes = np.array([known[w] for w in words], np.int64)
                texts.append(b" ".join(words).decode("utf-8", "replace"))
                found.append([f for tile in tiles(codes) for f in solve(codes, *tile)])
            ends = np.cumsum([0] + [len(f) for f in found]).astype(np.int32)
            columns = np.array([f for own in found for f in own], np.int32).reshape(-1, 3).T
            parts = pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["period", "start", "end"])
            arrays = [batch.column(0), pa.array(texts, pa.string()), pa.ListArray.from_arrays(pa.array(ends), parts)]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.select(F.col(key), F.col(text).cast("binary")).mapInArrow(search, schema)


def stitched(found: DataFrame, by: list[str]) -> DataFrame:
    """Whole runs from fragments of the same period that touch: columns `by`, start, length, period.

    A repeated stretch is one period longer than where it equals its later self.
    """
    before = Window.partitionBy(*by, "period").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True))
    piece = F.sum(F.col("apart").cast("int")).over(before.rowsBetween(Window.unboundedPreceding, 0))
    runs = found.distinct().withColumn("apart", apart).withColumn("piece", piece).groupBy(*by, "period", "piece")
    runs = runs.agg(F.min("start").cast("long").alias("start"), F.max("end").alias("end"))
    runs = runs.select(*by, "start", (F.col("end") + F.col("period") - F.col("start")).alias("length"), F.col("period").cast("long"))
    return runs.filter((F.col("length") >= LEAST_WORDS) & (F.col("length") >= LEAST_PERIODS * F.col("period")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with `words` cut to the first period of every run of the column `runs`."""
    at = docs.columns.index("words")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, runs in zip(batch.column("words"), batch.column("runs")):
                words = np.array(text.as_py().split(" "), object)
                kept = np.ones(len(words), bool)
                for run in runs.as_py():
                    kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
                texts.append(" ".join(words[kept]))
            yield batch.set_column(at, "words", pa.array(texts, pa.string()))

    return docs.mapInArrow(cut, docs.schema)


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs` its key, the runs in its text by start and period, and the text cut short.

    Words are what ASCII white space separates, numbered from 0. A run of a period has LEAST_WORDS
    words and LEAST_PERIODS periods or more. ``collapsed`` has the words, joined by single blanks,
    that no run contains after its first period. Null and empty texts have no runs and an empty
    ``collapsed``; keys may be null or repeat.
    """
    rows = fragments(docs, key, text)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "periodic_runs")
    found = rows.select("row", F.inline("found"))
    runs = stitched(found, ["row"]).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    some = F.size("found") > 0
    named = rows.filter(some).join(runs, "row", "left")
    named = named.select("key", "words", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"))
    plain = rows.filter(~some).select("key", "words", F.array().cast(RUNS).alias("runs"))
    result = without_repeats(named).unionByName(plain)
    return result.select(F.col("key").alias(key), "runs", F.col("words").alias("collapsed"))


def run_summary(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per row of `found` the number of runs, the one with most periods, and digests of all runs and of the text.

    Of runs with equally many periods the first counts, then the one of the shorter period. A text
    without runs has nulls for it.
    """
    def more(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    best = F.aggregate("runs", F.get("runs", F.lit(0)), more)
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.withColumn("best", best).select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start"),
        F.col("best.length"),
        F.col("best.period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"),
    )
