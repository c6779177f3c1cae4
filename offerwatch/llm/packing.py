"""Packing tokenized documents into sequences of one fixed length.

All documents form one stream of token ids, which is cut every LENGTH ids, so only the last
sequence needs padding. Where a document lies in the stream follows from two prefix sums: one
inside each task over its own documents, and one over the tasks' totals. No row has to move.
"""

from __future__ import annotations

import itertools
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from offerwatch.functions import ship_with_tasks
from offerwatch.llm.common import cut_lineage, per_worker, read

ship_with_tasks(__name__)

LENGTH = 2048
VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
#: Latin letters whose lower case is one letter, and the same followed by other ASCII characters.
LETTERS = re.compile(r"[A-Za-zªµºÀ-ÖØ-öø-įı-ž]+")
LETTERS_AND_MORE = re.compile(rf"({LETTERS.pattern})([!-@\[-`{{-~].*)", re.S)
#: Words whose ids a worker keeps at a time.
MOST_WORDS = 600_000


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit bytes, each word tokenized when first asked for.

    The vocabulary drops white space and never joins words across it, so a text's ids are its
    words' ids in a row. Nor does it join letters with what follows them or look at case, which lets
    "The", "the" and "the," share the work.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        latin = [chr(c) for c in range(0x80, 0x180) if chr(c).isalpha()]
        #: How the vocabulary spells letters outside ASCII.
        self.spelling = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in latin if len(c.lower()) == 1}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MOST_WORDS:
            self.clear()
        text = word.decode()
        lower = text.lower()
        if (cut := LETTERS_AND_MORE.fullmatch(text)) is not None:
            found = self[cut[1].encode()] + self[cut[2].encode()]
        elif LETTERS.fullmatch(text) is None:
            found = _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        elif lower != text:
            found = self[lower.encode()]
        else:
            found = _packed([t.id for t in self.model.tokenize(text.translate(self.spelling))])
        self[word] = found
        return found


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def tokenized(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its key, ids (compressed), their number, and where it starts in its task's stream.

    A null or empty text has the end mark alone.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    schema = T.StructType(
        [
            T.StructField("key", docs.schema[key].dataType),
            T.StructField("part", T.IntegerType()),
            T.StructField("part_start", T.LongType()),
            T.StructField("n", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: WordIds = per_worker(f"words_{zlib.crc32(tokenizer.encode())}", lambda: WordIds(tokenizer))
        part, start = TaskContext.get().partitionId(), 0
        pack = pa.Codec("lz4_raw")
        for batch in batches:
            ids, sizes = [], []
            for value in batch.column(1):
                found = b"".join(map(words.__getitem__, (value.as_py() or b"").split())) + end
                sizes.append(len(found) // 4)
                ids.append(pack.compress(found, asbytes=True))
            ends = start + np.cumsum(sizes, dtype=np.int64)
            columns = [
                batch.column(0),
                pa.array(np.full(len(sizes), part, np.int32)),
                pa.array(ends - np.array(sizes, np.int64)),
                pa.array(sizes, pa.int64()),
                pa.array(ids, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)
            start = int(ends[-1]) if len(ends) else start

    return docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text")).mapInArrow(encode, schema)


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` cut into pieces of sequences of `length` ids, one row per piece, ids included.

    A piece has its document's key, where it starts in the document, its length and the CRC-32 of
    its ids; its sequence and where it starts there; and ``ids``, little-endian 32-bit. Every
    document has at least one piece; repeated rows and null keys are packed like any others.
    """
    # Stored once: the cuts must see the very streams that were summed, whatever executors are lost.
    stored = cut_lineage(tokenized(docs, tokenizer, key, text))
    totals = {r["part"]: r["n"] for r in stored.groupBy("part").agg(F.sum("n").alias("n")).collect()}
    parts = sorted(totals)
    base = dict(zip(parts, itertools.accumulate((totals[p] for p in parts), initial=0)))
    schema = T.StructType(
        [
            T.StructField(key, stored.schema["key"].dataType),
            *[T.StructField(n, T.LongType()) for n in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")],
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = pa.Codec("lz4_raw")
        for batch in batches:
            part, start, n, ids = (batch.column(k).to_pylist() for k in range(1, 5))
            of, rows = [], []
            for i in range(batch.num_rows):
                data = unpack.decompress(ids[i], decompressed_size=4 * n[i], asbytes=True)
                place, done = base[part[i]] + start[i], 0
                while done < n[i]:
                    sequence, offset = divmod(place + done, length)
                    size = min(length - offset, n[i] - done)
                    piece = data[4 * done : 4 * (done + size)]
                    of.append(i)
                    rows.append((done, size, zlib.crc32(piece), n[i], sequence, offset, piece))
                    done += size
            columns = list(zip(*rows)) or [()] * 7
            arrays = [pa.array(c, pa.int64()) for c in columns[:6]] + [pa.array(columns[6], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of, pa.int64())), *arrays], names=schema.names)

    return stored.mapInArrow(cut, schema)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: ids joined from the pieces of each, in order."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda a, x: F.concat(a, x["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))


def vocabulary(folder: str | None = None) -> str:
    """The tokenizer's definition, from `folder` or else the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` packed: one row per piece, without the ids themselves."""
    return pack(read(spark, folder, "documents"), vocabulary()).drop("ids")
