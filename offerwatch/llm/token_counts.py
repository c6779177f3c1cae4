"""Counting the tokens of documents under a unigram vocabulary, without tokenizing each word anew.

The best split of a word into pieces is found by adding up scores from its start. Words with the
same beginning share these sums, so all different words go into a trie: each node holds the best
score of the text up to it and the number of pieces in it, worked out once. A document's count is
the sum of what its words' last nodes hold.

The scores are log-probabilities estimated from the documents themselves: how often each piece of
the vocabulary occurs when all texts are split by the vocabulary's own merges.
"""

from __future__ import annotations

import itertools
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from offerwatch.functions import ship_with_tasks
from offerwatch.llm.common import per_worker, read

ship_with_tasks(__name__)

VOCABULARY = "piece_bpe_32k.model"
#: Stands for the white space before a word.
BLANK = "▁"
#: A character outside the vocabulary takes a piece per byte, each scored this much below the rarest piece.
UNKNOWN = 2.0
#: Nodes that a worker keeps at a time, and how far into a word they go.
MOST_NODES = 1_500_000
DEEPEST = 64
#: Characters that the vocabulary's merges see at a time.
STRETCH = 50_000


def vocabulary(folder: str | None = None) -> bytes:
    """The vocabulary file, from `folder` or else the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def piece_scores(docs: DataFrame, model: bytes, text: str = "text") -> dict[str, float]:
    """Log-probabilities of the vocabulary's pieces, from their counts in all of `docs`, plus one each."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = SentencePieceProcessor(model_proto=model)
        counts = np.zeros(pieces.get_piece_size(), np.int64)
        for batch in batches:
            often = Counter()  # merges never join words, so different words are enough
            for value in batch.column(0):
                often.update((value.as_py() or "").split())
            for word in [w for w in often if len(w) > STRETCH]:
                again = often.pop(word)
                for start in range(0, len(word), STRETCH):
                    often[word[start : start + STRETCH]] += again
            for words in itertools.batched(often, 10_000):
                found = pieces.encode(list(words))
                ids = np.fromiter(itertools.chain.from_iterable(found), np.int64)
                np.add.at(counts, ids, np.repeat([often[w] for w in words], [len(x) for x in found]))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["piece", "n"])

    rows = docs.select(text).mapInArrow(counted, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    counts, own = {r["piece"]: r["n"] for r in rows}, SentencePieceProcessor(model_proto=model)
    special = lambda i: own.is_control(i) or own.is_unknown(i) or own.is_byte(i)
    found = {own.id_to_piece(i): counts.get(i, 0) + 1 for i in range(own.get_piece_size()) if not special(i)}
    logs = np.log(np.array(list(found.values()), float)) - np.log(sum(found.values()))
    return dict(zip(found, logs.tolist()))


class Trie(dict):
    """Tokens of words by word, worked out from a trie when first asked for.

    ``nodes`` leads from a node and a character to the next node; ``scores`` and ``pieces`` hold each
    node's best score up to it, and the number of pieces in that split.
    """

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN
        self.vocabulary = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.vocabulary.add_word(piece, (len(piece), score))
        self.vocabulary.make_automaton()
        self._empty()

    def _empty(self) -> None:
        self.clear()
        self.nodes: dict[tuple[int, str], int] = {}
        self.scores, self.pieces = [0.0], [0]

    def __missing__(self, word: str) -> int:
        """Number of pieces in the best split of `word`; of equal scores the one with fewer pieces."""
        if len(self.nodes) > MOST_NODES:
            self._empty()
        text, node = BLANK + word, 0
        scores, pieces = [0.0], [0]  # of the text up to each place
        for character in text[:DEEPEST]:
            below = self.nodes.get((node, character))
            if below is None:
                break
            node = below
            scores.append(self.scores[node])
            pieces.append(self.pieces[node])
        done = len(scores) - 1
        while done < len(text):  # of a very long word, only what pieces can reach is kept
            start, end = max(0, done + 1 - self.longest), min(len(text), done + STRETCH)
            self._extend(text[start:end], node, scores, pieces, done - start, max(0, DEEPEST - start))
            done = end
            del scores[: -self.longest], pieces[: -self.longest]
        if len(word) < DEEPEST:
            self[word] = pieces[-1]
        return pieces[-1]

    def _extend(self, text: str, node: int, scores: list[float], pieces: list[int], done: int, deepest: int) -> None:
        """Work out what follows the first `done` characters of `text`; add it below `node` up to `deepest`."""
        found = [x for x in self.vocabulary.iter(text) if x[0] >= done] if len(self.vocabulary) else []
        found.append((len(text), (0, 0.0)))
        offset = len(scores) - done
        matches = iter(found)
        last, (length, score) = next(matches)
        for place in range(done, len(text)):
            character = text[place]
            size = 1 if character < "\x80" else len(character.encode("utf-8", "replace"))
            best, count = scores[-1] + size * self.unknown, pieces[-1] + size
            while last == place:
                at = place - length + offset
                score += scores[at]
                if score > best or (score == best and pieces[at] + 1 < count):
                    best, count = score, pieces[at] + 1
                last, (length, score) = next(matches)
            scores.append(best)
            pieces.append(count)
            if place < deepest:
                self.nodes[node, character] = node = len(self.scores)
                self.scores.append(best)
                self.pieces.append(count)


def count_tokens(docs: DataFrame, scores: dict[str, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, words and tokens of every row of `docs`. Null and empty texts have none of either.

    A word may be as long as a text: what a worker keeps doesn't grow with it.
    """
    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())]
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *fields])
    name = f"trie_{zlib.crc32(repr(sorted(scores.items())).encode())}"

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie: Trie = per_worker(name, lambda: Trie(scores))
        for batch in batches:
            rows = []
            for value in batch.column(1):
                words = (value.as_py() or "").split()
                rows.append((len(words), sum(map(trie.__getitem__, words))))
            columns = np.array(rows, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=schema.names)

    return docs.select(key, F.col(text)).mapInArrow(counted, schema)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every row of ``documents``."""
    docs = read(spark, folder, "documents")
    return count_tokens(docs, piece_scores(docs, vocabulary()))
