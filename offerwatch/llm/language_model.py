"""Scoring documents by how well a small network predicts each word from the words around it.

The network sees two words on either side and gives a probability to every word class. Frequent
words are classes of their own; the others share classes, in which each has its own share of the
corpus. A document's score is the sum of the log-probabilities of all its words (a
pseudo-likelihood). Word counts come from all documents, and every word trains the network: each task trains a copy on its own rows, and the copies are averaged up a tree.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerwatch.functions import ship_with_tasks
from offerwatch.llm.common import cut_lineage, per_worker, read

ship_with_tasks(__name__)

#: Words are counted by hash, in this many buckets.
BUCKETS = 1 << 16
CLASSES = 256
#: Classes that hold one frequent word each.
OWN_CLASS = 192
HIDDEN = 24
#: Words seen on either side.
SIDE = 2
PLACES = [p for p in range(-SIDE, SIDE + 1) if p]
#: Passes over all documents. In each, every word is predicted once.
ROUNDS = 2
LEARNING_RATE = 0.1
BATCH = 1024
#: Words whose predictions are worked out at once. So few fit the processor's cache.
BLOCK = 128
#: Copies of the network that one task averages.
FAN_IN = 16
MOST_WORDS = 1_000_000
#: Sums up the columns of a matrix as a product, which is faster than its sum.
ONES = np.ones((CLASSES, 1), np.float32)


class Buckets(dict):
    """Bucket of each word, A to Z in lower case."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MOST_WORDS:
            self.clear()
        self[word] = found = zlib.crc32(word.lower()) % BUCKETS
        return found


def buckets_of(texts: pa.Array) -> list[np.ndarray]:
    known: Buckets = per_worker("buckets", Buckets)
    words = ((text.as_py() or b"").split() for text in texts)
    return [np.fromiter(map(known.__getitem__, found), np.uint16, len(found)) for found in words]


def hashed(docs: DataFrame, text: str, *keys: str) -> DataFrame:
    """The `keys` of every row and the buckets of its words in order, two bytes each, so never longer than the text."""
    rows = docs.select(*keys, F.col(text).cast("binary").alias("buckets"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.array([x.tobytes() for x in buckets_of(batch.columns[-1])], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], words], names=batch.schema.names)

    return rows.mapInArrow(found, rows.schema)


def _stored(buckets: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(words.as_py(), np.uint16) for words in buckets]


def bucket_counts(words: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the rows of `hashed`."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            counts += np.bincount(np.concatenate([np.empty(0, np.uint16), *_stored(batch.column(0))]), minlength=BUCKETS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["bucket", "n"])

    parts = words.select("buckets").mapInArrow(counted, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def word_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often the words of each bucket occur in all documents."""
    return bucket_counts(hashed(docs, text))


def word_classes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of each bucket, and the log of its share of the words in that class (one added to each count)."""
    order = np.argsort(-counts, kind="stable")
    classes = np.empty(BUCKETS, np.int16)
    classes[order[:OWN_CLASS]] = np.arange(OWN_CLASS)
    classes[order[OWN_CLASS:]] = OWN_CLASS + np.arange(BUCKETS - OWN_CLASS) % (CLASSES - OWN_CLASS)
    totals = np.bincount(classes, weights=counts + 1, minlength=CLASSES)
    return classes, np.log((counts + 1) / totals[classes])


class Network:
    """Embeddings per place around a word, one hidden layer, and a softmax over word classes."""

    def __init__(self, weights: np.ndarray | None = None):
        shapes = [(len(PLACES), CLASSES + 1, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,)]
        sizes = [int(np.prod(s)) for s in shapes]
        if weights is None:
            weights = np.random.default_rng(5).normal(0, 0.1, sum(sizes))
        self.weights = np.array(weights, np.float32)
        parts = np.split(self.weights, np.cumsum(sizes)[:-1])
        self.places, self.shift, self.out, self.bias = (p.reshape(s) for p, s in zip(parts, shapes))
        #: `out` with `bias` as its last row, which meets the constant 1 in the hidden layer.
        self.top = self.weights[-sum(sizes[2:]) :].reshape(HIDDEN + 1, CLASSES)
        self.cells = np.arange(sizes[0] // len(PLACES)).reshape(CLASSES + 1, HIDDEN)

    def hidden(self, around: np.ndarray) -> np.ndarray:
        """The hidden layer of each word, and a last column of ones."""
        total = (self.places[0] + self.shift).take(around[0], axis=0)
        for place, seen in zip(self.places[1:], around[1:]):
            total += place.take(seen, axis=0)
        layer = np.ones((len(total), HIDDEN + 1), np.float32)
        layer[:, :-1] = np.tanh(total, out=total)
        return layer

    def log_probabilities(self, around: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Of each word's class, given the classes around it (one row per place)."""
        hidden, found = self.hidden(around), np.empty(len(words), np.float32)
        for k in range(0, len(words), BLOCK):
            some = words[k : k + BLOCK]
            logits = hidden[k : k + BLOCK] @ self.top
            chosen = logits[np.arange(len(some)), some]
            # The hidden layer is bounded, so the exponentials are safe without a shift.
            found[k : k + BLOCK] = chosen - np.log(np.exp(logits, out=logits) @ ONES)[:, 0]
        return found

    def learn(self, around: np.ndarray, words: np.ndarray, squares: np.ndarray) -> None:
        """One step of AdaGrad on a batch; `squares` sums up the squared gradients."""
        hidden, n, size = self.hidden(around), len(words), self.cells.size
        slope, inner = np.zeros(len(self.weights), np.float32), np.empty((n, HIDDEN), np.float32)
        top, out, totals = slope[-self.top.size :].reshape(self.top.shape), self.out.T.copy(), np.empty((n, 1), np.float32)
        own = np.arange(n) % BLOCK * CLASSES + words
        for k in range(0, n, BLOCK):
            some = slice(k, k + BLOCK)
            wrong = hidden[some] @ self.top
            np.exp(wrong, out=wrong)
            total = np.matmul(wrong, ONES, out=totals[some])
            wrong.ravel()[own[some]] -= total[:, 0]
            np.matmul(wrong, out, out=inner[some])
            # Dividing the narrow layers by the totals, not the odds of all classes, gives the same slopes.
            top += (hidden[some] / total).T @ wrong
        top /= n
        inner *= (1 - hidden[:, :-1] ** 2) / (n * totals)
        flat = inner.ravel().astype(np.float64)
        for k, seen in enumerate(around):
            slope[k * size : (k + 1) * size] = np.bincount(self.cells.take(seen, axis=0).ravel(), flat, size)
        slope[len(around) * size :][:HIDDEN] = np.ones(n, np.float32) @ inner
        squares += slope * slope
        slope *= LEARNING_RATE
        slope /= np.sqrt(squares) + 1e-6
        self.weights -= slope


def _in_a_row(found: list[np.ndarray], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all words in a row, with SIDE marks before, between and after texts; and where the words are."""
    gap = np.full(SIDE, CLASSES, classes.dtype)
    row = np.concatenate([gap, *[x for words in found for x in (classes[words], gap)]])
    return row, np.flatnonzero(row != CLASSES)


def _around(row: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.stack([row[at + p] for p in PLACES], dtype=np.intp)


def trained(docs: DataFrame, classes: np.ndarray, text: str = "text") -> Network:
    """A network trained on every document."""
    return trained_on_buckets(cut_lineage(hashed(docs, text)), classes)


def trained_on_buckets(words: DataFrame, classes: np.ndarray) -> Network:
    """A network trained on every row of `hashed`: in each round a copy per task, then their average."""
    schema = "copy long, share double, weights binary"
    words, network = words.select("buckets"), Network()

    def averaged(key: tuple, copies: pd.DataFrame) -> pd.DataFrame:
        share = copies["share"].to_numpy()
        total = sum(s * np.frombuffer(w, np.float32) for s, w in zip(share, copies["weights"])) / share.sum()
        return pd.DataFrame({"copy": [key[0]], "share": [share.sum()], "weights": [total.astype(np.float32).tobytes()]})

    for turn in range(ROUNDS):

        def train(batches: Iterator[pa.RecordBatch], turn=turn, weights=network.weights) -> Iterator[pa.RecordBatch]:
            own, seen = Network(weights), 0
            squares = np.full(len(own.weights), 1e-6, np.float32)
            for batch in batches:
                row, at = _in_a_row(_stored(batch.column(0)), classes)
                at = np.random.default_rng(turn).permutation(at)
                for k in range(0, len(at), BATCH):
                    some = at[k : k + BATCH]
                    own.learn(_around(row, some), row[some], squares)
                seen += len(at)
            if seen:
                columns = [[TaskContext.get().partitionId()], [float(seen)], [own.weights.tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["copy", "share", "weights"])

        copies, count = words.mapInArrow(train, schema), words.rdd.getNumPartitions()
        while count > 1:
            copies = copies.groupBy(F.floor(F.col("copy") / FAN_IN).alias("copy")).applyInPandas(averaged, schema)
            count = -(-count // FAN_IN)
        for row in copies.collect():  # one at most
            network = Network(np.frombuffer(row["weights"], np.float32))
    return network


def score(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs` its words, the sum of their conditional log-probabilities, and the mean.

    The model comes from the same documents. A text without words, null ones included, has the
    sum 0 and a null mean. Repeated rows and null keys are scored like any others.
    """
    hashes = cut_lineage(hashed(docs, text, key))  # every pass reads these, so that texts are split once
    classes, shares = word_classes(bucket_counts(hashes))
    weights = trained_on_buckets(hashes, classes).weights
    fields = [("n_words", T.LongType()), ("log_likelihood", T.DoubleType()), ("mean_log_likelihood", T.DoubleType())]
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *[T.StructField(*f) for f in fields]])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(weights)
        for batch in batches:
            found = _stored(batch.column(1))
            row, at = _in_a_row(found, classes)
            logs = np.concatenate([[0.0], *[shares[words] for words in found]])
            for k in range(0, len(at), BATCH):
                some = at[k : k + BATCH]
                logs[1 + k : 1 + k + len(some)] += network.log_probabilities(_around(row, some), row[some])
            ends, sizes = np.cumsum([len(words) for words in found]), np.array([len(words) for words in found])
            sums = np.cumsum(logs)
            sums = sums[ends] - sums[ends - sizes]
            sums[sizes == 0] = 0
            means = pa.array(sums / np.maximum(sizes, 1), mask=sizes == 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(sums), means], names=schema.names)

    return hashes.mapInArrow(scored, schema)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every row of ``documents`` under a model of all of them."""
    return score(read(spark, folder, "documents").select("doc_id", "text"))
