"""Corpus operators against plain versions of themselves, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from offerwatch.llm import (
    archives,
    graphs,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    packing,
    quality,
    token_counts,
    url_filter,
    vectors,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, raw string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    made = ["".join(draw.choices(["ta", "ri", "mo", "ne", "su", "él"], k=draw.randint(1, 4))) for _ in range(words)]
    return " ".join(made).capitalize() + "."


ODD = [None, "", " \n\t", "word", "Zwei Wörter", "a\x0bb\x0cc\x1cd\u00a0e\u2028f", "x " * 3000, "Don't stop,now!! <|endoftext|> ΑΣ ΑΣ. İI é, e\u0301."]
TEXTS = ODD + [prose(k, 5 + 9 * k) for k in range(30)] + [prose(7, 400)] * 3


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "xx", f"s{k % 3}" if k % 7 else None, None, "clash", "clash") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[9], (None, "No key here.", None, None, None, None, None)], DOCS).repartition(3)


def test_packing_cuts_one_gapless_stream(docs):
    tokenizer = packing.vocabulary()
    plain = Tokenizer.from_str(tokenizer)
    pieces = packing.pack(docs.dropDuplicates(["doc_id"]), tokenizer, length=128)
    rows = sorted(pieces.collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    place = 0
    for r in rows:
        assert r["sequence_id"] * 128 + r["offset"] == place and zlib.crc32(r["ids"]) == r["ids_crc32"]
        place += r["length"]
    for key, text in [*enumerate(TEXTS), (None, "No key here.")]:
        own = sorted((r for r in rows if r["doc_id"] == key), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r["start"] for r in own] == [sum(x["length"] for x in own[:k]) for k in range(len(own))]
    whole = packing.sequences(pieces).collect()
    assert sorted(len(r["ids"]) // 4 for r in whole)[1:] == [128] * (len(whole) - 1)


def plain_quality(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    often, covered = Counter(windows), set()
    for k, window in enumerate(windows):
        covered |= set(range(k, k + 8)) if often[window] > 1 else set()
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_measures(spark):
    draw = random.Random(3)
    texts = TEXTS + [" ".join(draw.choices("ab", k=n)) for n in range(0, 60, 4)] + ["a b\n#a b\na b\n\n a b\n" * 2]
    rows = quality.judged(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        assert plain_quality(texts[r["row"]["doc_id"]]) == tuple(r)[1:6]
        assert r["kept"] <= (not r["base_failed"])


def test_quality_takes_out_lines_and_then_documents(spark):
    good = "\n".join(prose(k, 30) for k in range(4))
    noise = "Home | News | Shop | About\nTous droits réservés.\n" + good + "\nAll rights reserved.\nAlle Rechte vorbehalten."
    bad = good[:100] + "\n" + "\n".join("BUY!! " * 3 + f"NOW!! {k}" for k in range(60))
    docs = spark.createDataFrame([(1, good, 9), (2, noise, None), (3, bad, 1), (4, None, 1)], "doc_id long, text string, n_chars long")
    assert {tuple(r) for r in quality.clean_documents(docs).collect()} == {(1, good, len(good)), (2, good, len(good))}


def test_url_rules(spark):
    urls = [None, "", "no scheme/en/", "http://A.Example.NET/en/x?q#f", "http://example.net/EN/", "http://x.net", "http://x.net/",
            "http://notexample.com/de/", "https://a.b.example.com/de/x/y", "x://org/fr/?a://b", "http://fr.org/fr", "http://.net/a", "http://a.net:80/"]
    rules = [*url_filter.RULES, ("block", "a.org", "/pre"), ("allow", "a.org", "")]
    urls += ["http://a.org/prefix", "http://a.org/pr/e", "http://a.org"]
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls + urls[:4])], "page_id long, url string, host string")
    for r in url_filter.judge_urls(pages, url_filter.rule_table(spark, rules)).collect():
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r["row"]["url"] or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fits = [(len(h + p), len(h), v, h + p) for v, h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        expected = max(fits)[2:] if fits else ("allow", None)
        assert (r["host"], r["path"], r["verdict"], r["rule"]) == (host, path, *expected), r


def test_first_of_each_takes_any_column_names(spark):
    names = ["doc_id", "text", "code", "chosen", "_code", "row", "own", "key"]
    rows = [(k, t, *names[2:]) for k, t in [(1, prose(1, 50)), (1, prose(2, 50)), (None, prose(3, 50)), (None, prose(3, 50)), (2, prose(4, 50))]]
    docs = spark.createDataFrame(rows, "doc_id long, " + ", ".join(f"{n} string" for n in names[1:]))
    kept = near_duplicates.first_of_each(docs)
    assert kept.columns == names and sorted(map(repr, kept.collect())) == sorted({repr(r) for r in docs.collect()})


def test_fingerprints_and_groups(docs, spark):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        codes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
        return sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))

    rows = near_duplicates.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    code = {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in rows}
    assert all(code[k] == plain(t) for k, t in enumerate(TEXTS))
    assert {r["component_id"] for r in rows if r["doc_id"] in (0, 1, 2)} == {0}
    kept = near_duplicates.first_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted({r["component_id"] for r in rows if r["doc_id"] is not None})


def test_one_row_of_each_group_stays_whatever_the_keys(spark):
    rows = [(1, prose(1, 60)), (1, prose(2, 60)), (2, prose(2, 60)), (None, prose(3, 60)), (None, prose(3, 60)), (None, prose(1, 60)), (3, prose(4, 60))]
    kept = near_duplicates.first_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[1], rows[3], rows[6]], key=str)


@pytest.mark.parametrize("radius,largest", [(3, 1 << 15), (3, 16), (5, 1 << 15)])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, radius, largest):
    monkeypatch.setattr(near_duplicates, "LARGEST_GROUP", largest)
    draw, codes = random.Random(radius), {0, (1 << 64) - 1}
    for _ in range(40):
        code = draw.getrandbits(64)
        for _ in range(8):
            codes.add(code)
            for bit in draw.sample(range(64), draw.randint(1, radius + 2)):
                code ^= 1 << bit
    codes = sorted(codes)
    root = {c: c for c in codes}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c

    for k, a in enumerate(codes):
        for b in codes[:k]:
            if (a ^ b).bit_count() <= radius:
                root[find(a)] = find(b)
    signed = [(c - (1 << 64) if c >> 63 else c,) for c in codes]
    links = near_duplicates.near_links(spark.createDataFrame(signed, "fingerprint long"), radius)
    found = {r["node"] % (1 << 64): r["root"] % (1 << 64) for r in graphs.components(links, "a", "b").collect()}
    groups = Counter(frozenset(x for x in codes if find(x) == find(c)) for c in codes)
    for group in groups:
        assert len({found.get(c, c) for c in group}) == 1
    assert len(set(found.values())) == sum(len(g) > 1 for g in groups)


def test_components_of_a_chain(spark):
    links = [(k, k + 1) for k in range(0, 60) if k != 30] + [(5, 5), (None, 3), (2, 1), (1, 2)]
    found = dict(map(tuple, graphs.components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()))
    assert all(found.get(k, k) == (0 if k <= 30 else 31) for k in range(61))


def test_mixing_reaches_the_weights_and_repeats_itself(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"),
        F.when(F.col("id") % 10 < 8, "big").when(F.col("id") % 10 < 9, "small").alias("source"),
    )
    rates = mixing.repetition_rates(mixing.tempered_weights(docs, temper=0.0))
    mixed = mixing.mix(docs, rates)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("row.source").count().collect()}
    assert all(abs(n - 10_000) < 500 for n in counts.values()) and len(counts) == 3
    assert mixed.orderBy("row.doc_id", "copy").collect() == mixing.mix(docs.repartition(5), rates).orderBy("row.doc_id", "copy").collect()


def test_rows_that_share_a_key_are_drawn_apart(spark):
    """A third of the rows each: no key, one key for different texts, and fully equal rows."""
    key, text = F.when(F.col("id") % 3 > 0, F.col("id") % 3), F.when(F.col("id") % 3 < 2, F.col("id").cast("string"))
    docs = spark.range(6000).select(key.alias("doc_id"), text.alias("text"), F.lit("web").alias("source"))
    rates = spark.createDataFrame([("web", 0.5)], "source string, rate double")
    mixed = mixing.mix(docs, rates)
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("row.doc_id").count().collect()}
    assert set(counts) == {None, 1, 2} and all(abs(n - 1000) < 150 for n in counts.values())
    assert Counter(mixed.collect()) == Counter(mixing.mix(docs, rates).collect())
    runs = "".join(str(r["row"]["doc_id"] == 2)[0] for r in mixed.collect()).split("F")
    assert max(map(len, runs)) < 50


@pytest.mark.parametrize("mean", [0.0, 0.7, 5.0, 150.0])
def test_draws_are_poisson(spark, mean):
    draws = spark.range(20_000).select(mixing.poisson_count(F.lit(mean), F.col("id")).alias("n"))
    found = draws.agg(F.avg("n"), F.var_samp("n")).first()
    assert found[0] == pytest.approx(mean, rel=0.05) and found[1] == pytest.approx(mean, rel=0.1)


def test_archives_come_back_whole_and_after_damage(spark, scratch_dir):
    payloads = ["same", "same", None, "", "WARC/1.1\r\nfake", prose(1, 3000), "\x1f\x8b\x08 é"]
    rows = [(k, f"http://a/{k} \r\n" if k % 2 else None, p) for k, p in enumerate(payloads)]
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), scratch_dir + "/a")
    found = {r["record_id"]: r for r in archives.read_archives(spark, scratch_dir + "/a").collect()}
    for k, p in enumerate(payloads):
        r = found[f"urn:page:{k}"]
        first = max(i for i, q in enumerate(payloads) if (q or "") == (p or ""))
        assert r["payload_bytes"] == len((p or "").encode()) and r["payload_digest"] == archives.payload_digest((p or "").encode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if first == k else ("revisit", f"urn:page:{first}"))
        assert r["payload"] == ((p or "").encode() if first == k else None)


@pytest.mark.parametrize("pack", [archives.compressed, bytes])
def test_salvage_goes_on_after_damaged_bytes(pack):
    parts = [pack(archives.record(f"urn:page:{k}", None, f"page {k} {prose(k, 50)}".encode(), None, "2026-01-01T00:00:00Z")) for k in range(5)]
    hurt = bytearray(parts[2])
    hurt[len(hurt) // 2] ^= 0xFF  # a byte flipped on purpose
    found = list(archives.salvage(b"".join([*parts[:2], bytes(hurt), b"noise", *parts[3:]])))
    assert [r.get("record_id") for r in found] == ["urn:page:0", "urn:page:1", None, "urn:page:3", "urn:page:4"]
    assert (found[2]["at"], found[2]["size"]) == (len(parts[0] + parts[1]), len(parts[2]) + 5)
    assert [r["size"] for r in archives.salvage(parts[0][:-9])] == [len(parts[0]) - 9]


def test_a_record_longer_than_a_member(monkeypatch):
    monkeypatch.setattr(archives, "MEMBER", 1000)
    payload = random.Random(1).randbytes(5000)
    found = list(archives.salvage(archives.compressed(archives.record("urn:page:1", None, payload, None, "now"))))
    assert len(found) == 1 and found[0]["payload"] == payload


def test_nearest_vectors(spark):
    draw = np.random.default_rng(1)
    rows = [(int(k), v.tolist()) for k, v in enumerate(draw.normal(size=(1500, 16)).round(2))]
    rows += [(2000 + k, rows[20][1]) for k in range(60)]  # many copies of one vector
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16), (9080, [1.0]), (None, rows[0][1])]
    found = vectors.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0)
    got, hits = found.toPandas().groupby("query_id"), 0
    ids, all_vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    asked = ids[ids % 20 == 0]
    assert set(got.groups) == set(asked.tolist())
    for q in asked:
        scores = (all_vectors * all_vectors[ids == q][0]).sum(axis=1)
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:20]
        own = got.get_group(q).sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21))
        assert np.allclose(own["score"], [scores[ids == i][0] for i in own["vec_id"]], rtol=1e-12)
        hits += len(set(own["vec_id"]) & set(ids[best].tolist()))
    assert hits / (20 * len(asked)) > 0.9
    assert vectors.nearest(spark.createDataFrame(odd[:3], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0


def test_alignment_finds_notices(docs, spark):
    notice = licenses.NOTICES["GPL-3.0"][0]
    near = notice.replace("General Public License", "General Public Software License").replace("This", "the")
    texts = {1: f"{prose(1, 50)}\n{notice}\n{prose(2, 50)} {notice}", 2: near, 3: "This license is public, a general work.", 4: None, 5: ""}
    rows = licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"], r["coverage"]) for r in rows) == [(1, "GPL-3.0", 1.0)] * 2 + [(2, "GPL-3.0", pytest.approx(11 / 12))]
    assert licenses.scan_licenses(docs).count() == 0


@pytest.mark.parametrize("text", [
    "Licensed under CC BY 4.0.",
    "Released under the BSD License.",
    "This work is licensed under the GNU General Public License, version 2.",
    "This work is licensed under the GNU Lesser General Public License, version 3.",
])
def test_a_notice_is_not_taken_for_that_of_another_licence(text):
    found = {name for name, *_ in licenses.Scanner(licenses.NOTICES).scan(text)}
    assert not found & {"CC-BY-NC-4.0", "MIT", "GPL-3.0"}


@pytest.mark.parametrize("text,expected", [
    ("Licensed under CC BY 4.0.", ["CC-BY-4.0"]),
    ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
    ("Released under the BSD License.", ["BSD"]),
    ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("This work is licensed under the GNU General Public License (GPL) v3.0.", ["GPL-3.0"]),
    ("This work is licensed under the GNU General Public License, version 4.", []),
    ("It refers to the GNU Lesser General Public License, version 2.1, in passing.", []),
])
def test_a_notice_names_its_own_licence(text, expected):
    assert [found[0] for found in licenses.Scanner(licenses.NOTICES).scan(f"{prose(3, 30)} {text} {prose(4, 30)}")] == expected


GNU = "redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation; either version {} of the License"


@pytest.mark.parametrize("text,expected", [
    (GNU.format("General Public", 3), "GPL-3.0"),
    (GNU.format("Lesser General Public", 2.1), "LGPL-2.1"),
    (GNU.format("Affero General Public", 3), "AGPL-3.0"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.\nIf a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.", "MPL-2.0"),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.", "ISC"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("Creative Commons Legal Code\n\nCC0 1.0 Universal", "CC0-1.0"),
    ("SPDX-License-Identifier: LGPL-3.0-or-later", "LGPL-3.0"),
])
def test_usual_headers_are_known(text, expected):
    assert [found[0] for found in licenses.Scanner(licenses.NOTICES).scan(f"{prose(3, 30)} {text} {prose(4, 30)}")] == [expected]


@pytest.mark.parametrize("text,expected", [
    ("Licensed under MIT or Apache-2.0.", ["Apache-2.0", "MIT"]),
    ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
    ("License: MIT", ["MIT"]),
    ("Licence: Apache 2.0", ["Apache-2.0"]),
    ("Text is available under the Creative Commons Attribution-ShareAlike License 4.0; additional terms may apply.", ["CC-BY-SA-4.0"]),
    ("The photos were published under CC BY 2.0.", ["CC-BY-2.0"]),
    ("The license of MIT students is no licence at all.", []),
])
def test_short_and_double_notices(text, expected):
    assert sorted(found[0] for found in licenses.Scanner(licenses.NOTICES).scan(f"{prose(3, 30)} {text} {prose(4, 30)}")) == expected


@pytest.mark.parametrize("words", ["licensed under the", "license mit gnu", "creative commons attribution", "apache license version"])
def test_repeated_leading_words_take_little_time(words):
    began = time.monotonic()
    licenses.Scanner(licenses.NOTICES).scan(f"{words} " * 20_000)
    assert time.monotonic() - began < 20


def test_alignment_rises_and_reaches_the_longest_for_unique_words():
    draw = random.Random(2)
    for _ in range(200):
        a, b = draw.sample(range(12), 9), draw.sample(range(12), 9)
        pairs = licenses.align(list(map(str, a)), list(map(str, b)))
        assert all(a[i] == b[j] for i, j in pairs) and all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
        best = [[0] * 10 for _ in range(10)]
        for i in range(9):
            for j in range(9):
                best[i + 1][j + 1] = best[i][j] + 1 if a[i] == b[j] else max(best[i][j + 1], best[i + 1][j])
        assert len(pairs) == best[9][9]


def test_token_counts_match_every_split(spark, docs):
    draw = random.Random(4)
    scores = {token_counts.BLANK: -3.0, "a": -2.0, "b": -2.5}
    scores |= {"".join(draw.choices("ab▁", k=draw.randint(2, 4))): -draw.uniform(2, 6) for _ in range(12)}
    trie = token_counts.Trie(scores)

    def best(text):
        if not text:
            return 0.0, 0
        size = len(text[-1].encode())
        options = [(trie.unknown * size + best(text[:-1])[0], -size - best(text[:-1])[1])]
        options += [(scores[text[k:]] + best(text[:k])[0], -1 - best(text[:k])[1]) for k in range(len(text)) if text[k:] in scores]
        top = max(options)
        return top[0], -top[1]

    for _ in range(100):
        word = "".join(draw.choices("abé", k=draw.randint(1, 7)))
        assert trie[word] == best(token_counts.BLANK + word)[1]
    rows = {r["doc_id"]: r for r in token_counts.count_tokens(docs, scores).collect()}
    assert (rows[0]["n_words"], rows[0]["n_tokens"]) == (0, 0) and rows[6]["n_words"] == 3000


def test_very_long_words_are_counted_without_keeping_them(spark):
    scores = {"a": -2.0, "ab": -2.5, "ba": -2.6, token_counts.BLANK: -1.0}
    trie = token_counts.Trie(scores)
    assert trie["ab" * 1_000_000] == 1_000_001 and len(trie) == 0 and len(trie.nodes) == token_counts.DEEPEST
    assert trie["ab" * 60_000 + "ba"] == 60_002


def test_piece_scores_follow_the_texts(spark):
    """Pieces counted in whole texts, as the vocabulary's own merges split them."""
    model = token_counts.vocabulary()
    plain, texts = token_counts.SentencePieceProcessor(model_proto=model), [*TEXTS, "the cat " * 9, "x" * 120_000]
    scores = token_counts.piece_scores(spark.createDataFrame([(t,) for t in texts], "text string"), model)
    counts = Counter(plain.id_to_piece(i) for t in texts[:-1] for w in (t or "").split() for i in plain.encode(w))
    counts.update(plain.id_to_piece(i) for part in ("x" * 50_000, "x" * 50_000, "x" * 20_000) for i in plain.encode(part))
    total = sum(counts[p] + 1 for p in scores)
    assert all(s == pytest.approx(np.log((counts[p] + 1) / total)) for p, s in scores.items())


def test_the_network_learns_what_stands_around_a_word(spark):
    """Texts in which words follow each other in fixed order score above the same words shuffled."""
    draw, words = random.Random(5), [f"w{k}" for k in range(40)]
    rows = [(k, " ".join(words[(k + i) % 40] for i in range(200))) for k in range(400)]
    for k in range(400, 440):
        rows.append((k, " ".join(draw.choices(words, k=200))))
    rows += [(900, None), (901, ""), (902, "w1")]
    found = {r["doc_id"]: r for r in language_model.score(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    ordered = np.mean([found[k]["mean_log_likelihood"] for k in range(400)])
    shuffled = np.mean([found[k]["mean_log_likelihood"] for k in range(400, 440)])
    assert ordered > np.log(1 / 40) + 1 and ordered > shuffled + 1
    assert (found[900]["n_words"], found[900]["log_likelihood"], found[901]["mean_log_likelihood"]) == (0, 0.0, None)


def test_every_word_is_predicted_in_each_round(spark, monkeypatch):
    """A copy's share is the number of words it was trained on, also for texts of one word."""
    texts = [("one",), ("two words",), (None,), (prose(5, 100),)]
    seen = spark.sparkContext.accumulator(0)

    class Counted(language_model.Network):
        def learn(self, around, words, squares):
            seen.add(len(words))

    monkeypatch.setattr(language_model, "Network", Counted)
    docs = spark.createDataFrame(texts, "text string")
    language_model.trained(docs, language_model.word_classes(language_model.word_counts(docs))[0])
    assert seen.value == language_model.ROUNDS * 103


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert packing.pack(none, packing.vocabulary()).count() == 0
    assert near_duplicates.near_duplicates(none).count() == near_duplicates.first_of_each(none).count() == 0
    assert mixing.mix(none, mixing.repetition_rates(mixing.tempered_weights(none))).count() == 0
    assert quality.clean_documents(none).count() == language_model.score(none).count() == token_counts.count_tokens(none, {}).count() == 0


def test_ties_among_nearest_go_to_the_smaller_key(spark):
    """Equal vectors under many keys, in both orders of storage."""
    rows = [(k, [1.0, 0.0], "clash") for k in (9, 3, 7, 1, 5, 8)] + [(20, [2.0, 0.0], "clash"), (4, [0.0, 1.0], "clash")]
    for kept in (rows, rows[::-1]):
        table = spark.createDataFrame(kept, "vec_id long, embedding array<double>, score string").repartition(3)
        found = vectors.nearest(table, F.col("vec_id") == 20, k=4).orderBy("rank").collect()
        assert [tuple(r) for r in found] == [(20, n, key, 2.0) for n, key in enumerate((1, 3, 5, 7), 1)]


def test_tables_without_rows_or_with_clashing_names(spark, scratch_dir):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.scan_licenses(none).count() == 0
    urls = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge_urls(urls, url_filter.rule_table(spark, url_filter.RULES)).count() == 0
    names = "page_id long, url string, html string, " + ", ".join(f"{n} string" for n in ("key", "digest", "kept", "payload"))
    pages = spark.createDataFrame([(1, "u", "a", *"wxyz"), (2, "u", "a", *"wxyz"), (3, None, None, *"wxyz")], names)
    archives.write_archives(pages.limit(0), f"{scratch_dir}/none")
    archives.write_archives(pages.repartition(2), f"{scratch_dir}/some")
    assert archives.read_archives(spark, f"{scratch_dir}/none").count() == 0
    assert sorted(r["record_type"] for r in archives.read_archives(spark, f"{scratch_dir}/some").collect()) == ["response", "response", "revisit"]
