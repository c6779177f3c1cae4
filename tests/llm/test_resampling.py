"""Importance resampling against a plain version of itself, on small rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from offerwatch.llm import resampling

from .test_corpus import ODD, prose

TEXTS = ODD + [prose(k, 3 + k % 40) for k in range(300)] + [prose(5, 30)] * 40 + ["Same words here " * 9] * 30
TARGET = [None, "", *[prose(k, 25) for k in range(0, 300, 7)]]


def plain_features(text, longest):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
    return [zlib.crc32(r.encode()) % 10_000 for r in runs], len(words)


def plain(keyed, target, longest, percent):
    found = [(k, *plain_features(t, longest)) for k, t in keyed]
    s = Counter(b for _, f, _ in found for b in f)
    t = Counter(b for text in target for b in plain_features(text, longest)[0])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = []
    for key, f, words in found:
        weight = math.floor(sum(map(gain, f)) / len(f)) if f else 0
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        rows.append([key, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words, None])
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for place, row in enumerate(able[: percent * len(able) // 100], 1):
        row[5] = place
    return Counter((*r[:4], r[5]) for r in rows)


@pytest.mark.parametrize(("longest", "percent"), [(1, 10), (2, 55), (1, 0), (1, 100)])
def test_draws_what_the_plain_version_draws(spark, longest, percent):
    keyed = [*enumerate(TEXTS), (12, TEXTS[12]), (50, TEXTS[50]), (None, prose(9, 40)), (None, None)]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in keyed], "doc_id long, text string, score string, _row string")
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    rows = resampling.resample(docs.repartition(5), target, percent, longest=longest).collect()
    assert Counter(map(tuple, rows)) == plain(keyed, TARGET, longest, percent)


def test_cutoff_is_found_from_a_bracket_that_misses_it_at_first(spark):
    scores = spark.range(5000).select((F.col("id") % 700).alias("score"), F.col("id").alias("key"))
    expected = sorted(((-(k % 700), k) for k in range(5000)))
    for wanted in (1, 7, 2500, 4999, 5000):
        last = resampling.last_drawn(scores, wanted, [F.asc("key")], slack=1e-9)
        assert (-last["score"], last["key"]) == expected[wanted - 1]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, prose(1, 30))], none.schema)
    assert resampling.resample(none, some).collect() == []
    assert resampling.resample(some, none, percent=100).first()["rank"] == 1
