"""The language model against sums worked out word by word, on texts made up for the tests."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from offerwatch.llm import language_model

TEXTS = [None, "", " \n", "one", "Two words", "the cat and the dog " * 30, "Ende gut, alles gut. " * 9, "one"]


def plain_log_probability(network, counts, classes, around, word):
    """Of one word given the classes around it: that of its class, and its share of that class."""
    hidden = np.tanh(sum(table[c] for table, c in zip(network.places, around)) + network.shift)
    odds = np.exp(hidden @ network.out + network.bias)
    mates = classes == classes[word]
    return np.log(odds[classes[word]] / odds.sum()) + np.log((counts[word] + 1) / (counts[mates] + 1).sum())


def test_scores_are_sums_of_conditional_log_probabilities(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, "one")], "doc_id long, text string").coalesce(1)
    counts = language_model.word_counts(docs)
    classes, _ = language_model.word_classes(counts)
    network = language_model.trained(docs, classes)
    none = language_model.CLASSES  # stands before and after each text
    found = language_model.score(docs).collect()
    assert len(found) == len(TEXTS) + 1
    for r in found:
        text = "one" if r["doc_id"] is None else TEXTS[r["doc_id"]]
        words = [zlib.crc32(w.lower().encode()) % language_model.BUCKETS for w in (text or "").split()]
        row, total = [none, none, *(classes[w] for w in words), none, none], 0.0
        for k, word in enumerate(words):
            total += plain_log_probability(network, counts, classes, [row[k], row[k + 1], row[k + 3], row[k + 4]], word)
        assert r["n_words"] == len(words) and r["log_likelihood"] == pytest.approx(total, rel=1e-4, abs=1e-4)
        assert r["mean_log_likelihood"] == (pytest.approx(total / len(words), rel=1e-4) if words else None)


def test_texts_are_split_once(spark, monkeypatch):
    """Counting, training and scoring all read the stored words."""
    seen, split = spark.sparkContext.accumulator(0), language_model.buckets_of

    def counted(texts):
        seen.add(len(texts))
        return split(texts)

    monkeypatch.setattr(language_model, "buckets_of", counted)
    assert language_model.score(spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string")).count() == len(TEXTS)
    assert seen.value == len(TEXTS)


def test_a_step_follows_the_slope_of_all_its_words():
    """Against the slopes of a whole batch at once, in double precision, for batches that do and don't fill their blocks."""
    draw, classes, places = np.random.default_rng(3), language_model.CLASSES, len(language_model.PLACES)
    for n in (1, language_model.BLOCK, 3 * language_model.BLOCK + 7):
        network, squares = language_model.Network(), np.full(len(language_model.Network().weights), 1e-6, np.float32)
        around, words = draw.integers(0, classes + 1, (places, n)), draw.integers(0, classes, n)
        tables, shift, out, bias = (x.astype(float) for x in (network.places, network.shift, network.out, network.bias))
        hidden = np.tanh(sum(table[seen] for table, seen in zip(tables, around)) + shift)
        odds = np.exp(hidden @ out + bias)
        wrong = (odds / odds.sum(axis=1, keepdims=True) - np.eye(classes)[words]) / n
        inner = wrong @ out.T * (1 - hidden**2)
        slopes = [np.eye(classes + 1)[seen].T @ inner for seen in around]
        slope = np.concatenate([x.ravel() for x in (*slopes, inner.sum(axis=0), hidden.T @ wrong, wrong.sum(axis=0))])
        expected = network.weights - language_model.LEARNING_RATE * slope / (np.sqrt(1e-6 + slope**2) + 1e-6)
        network.learn(around, words, squares)
        assert np.allclose(network.weights, expected, rtol=0, atol=1e-5)
        assert np.allclose(squares, 1e-6 + slope**2, rtol=1e-3, atol=0)
