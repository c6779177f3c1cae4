"""Repeated stretches of text against a search through all periods and places."""

from __future__ import annotations

import hashlib
import random
import time
from fractions import Fraction

from offerwatch.llm import periodic_runs

from .test_corpus import ODD


def plain_runs(words):
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for k, equal in enumerate(same):
            if not equal:
                length = k - start + period
                if k > start and length >= max(24, 3 * period):
                    runs.setdefault((start, length), period)
                start = k + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def plain_collapsed(words, runs):
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def repetitive(seed):
    """Made-up words in which stretches of all lengths come back several times."""
    draw, words = random.Random(seed), []
    size = draw.randint(1, 500)
    while len(words) < size:
        words += draw.choices("ab" if seed % 2 else "abcdefgh", k=draw.randint(1, draw.choice([3, 20, 120]))) * draw.randint(1, 8)
    return draw.choice([" ", "\n", " \t"]).join(words[:size])


def test_runs_and_collapsed_text(spark):
    texts = [*ODD, *[repetitive(k) for k in range(250)], "a " * 23, "a " * 24, "a b " * 12, " ".join("abcdefgh" * 3), " ".join("abcdefghi" * 3)[:-2]]
    keyed = [*enumerate(texts), (20, texts[20]), (None, texts[30])]
    docs = spark.createDataFrame([(k, t, "clash", 1) for k, t in keyed], "doc_id long, text string, runs string, row int")
    found = periodic_runs.periodic_runs(docs.repartition(4))
    rows = found.collect()
    assert len(rows) == len(keyed)
    for r in rows:
        words = [w.decode() for w in (texts[30 if r["doc_id"] is None else r["doc_id"]] or "").encode().split()]
        runs = plain_runs(words)
        assert ([tuple(x) for x in r["runs"]], r["collapsed"]) == (runs, plain_collapsed(words, runs))
    digests = {r["doc_id"]: r for r in periodic_runs.run_summary(found).collect()}
    for r in rows:
        runs, d = [tuple(x) for x in r["runs"]], digests[r["doc_id"]]
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2])) if runs else (None,) * 3
        assert (d["n_runs"], d["start"], d["length"], d["period"]) == (len(runs), *best)
        assert d["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert d["runs_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert d["collapsed_sha256"] == hashlib.sha256(r["collapsed"].encode()).hexdigest()


def test_very_long_texts_take_time_in_proportion(spark):
    began = time.monotonic()
    words = [str(k) for k in random.Random(4).choices(range(50_000), k=60_000)]
    texts = [(1, "x " * 200_000), (2, " ".join(words * 4))]
    rows = {r["doc_id"]: r for r in periodic_runs.periodic_runs(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [tuple(r) for r in rows[1]["runs"]] == [(0, 200_000, 1)] and rows[1]["collapsed"] == "x"
    assert [tuple(r) for r in rows[2]["runs"]] == [(0, 240_000, 60_000)] and rows[2]["collapsed"] == " ".join(words)
    assert time.monotonic() - began < 120


def test_no_rows(spark):
    none = periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string"))
    assert periodic_runs.run_summary(none).collect() == []
