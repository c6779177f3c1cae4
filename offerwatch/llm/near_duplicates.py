"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Documents with the same fingerprint are one node. Fingerprints within the radius must agree on
some three of radius + 3 blocks of bits, so they meet under the key of those blocks. Under each
key they are compared bit by bit rather than pair by pair: bit k of many fingerprints lies in one
row of machine words, and one pass over these rows counts the differences of all pairs that stand
a given distance apart. A pass ends as soon as every pair in it is beyond the radius.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerwatch.functions import ship_with_tasks
from offerwatch.llm.common import cut_lineage, read
from offerwatch.llm.graphs import components

ship_with_tasks(__name__)

SHINGLE = 3
RADIUS = 3
HASH_SEED = 42
BITS = 64
#: Keys with more fingerprints than this are compared part against part in tasks of their own.
LARGEST_GROUP = 1 << 15


def simhash(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of UTF-8 `text` over runs of `shingle` words, A to Z in lower case; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    size = min(shingle, len(words))
    stops = (ends[size - 1 :] - 1).tolist()
    starts = [0, *ends[: len(stops) - 1].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], HASH_SEED) for a, b in zip(starts, stops)), np.uint64, len(stops))
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 14):
        rows = hashes[k : k + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and 64-bit fingerprint (signed) of every row; null texts count as empty."""
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("fingerprint", T.LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([simhash(x.as_py() or b"", shingle) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], names=schema.names)

    return docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text")).mapInArrow(hashed, schema)


def _shifted(planes: np.ndarray, by: int) -> np.ndarray:
    """Bit planes moved down by `by` lanes; lanes beyond the end are 0."""
    words, bits = divmod(by, 64)
    moved = np.zeros_like(planes)
    width = planes.shape[1] - words
    moved[:, :width] = planes[:, words:] >> np.uint64(bits)
    if bits:
        moved[:, : width - 1] |= planes[:, words + 1 :] << np.uint64(64 - bits)
    return moved


def _lanes(flags: np.ndarray, width: int) -> np.ndarray:
    """One bit per flag, in `width` 64-bit words."""
    packed = np.zeros(width * 8, np.uint8)
    bits = np.packbits(flags, bitorder="little")
    packed[: len(bits)] = bits
    return packed.view(np.uint64)


def near_pairs(keys: np.ndarray, codes: np.ndarray, radius: int = RADIUS) -> list[tuple[int, int]]:
    """Positions of pairs under one key that differ in up to `radius` bits, enough to connect all such.

    `keys` must be sorted. Pairs already connected through others are left out.
    """
    n = len(keys)
    _, run = np.unique(keys, return_inverse=True)
    sizes = np.bincount(run)[run] if n else run
    group, pairs = np.arange(n), []
    width = n // 64 + 2
    planes = np.stack([_lanes((codes >> np.uint64(k)) & np.uint64(1), width) for k in range(BITS)]) if n else None
    digits = radius.bit_length()
    for apart in range(1, int(sizes.max(initial=1))):
        asked = np.flatnonzero((run[:-apart] == run[apart:]) & (group[:-apart] != group[apart:]))
        if not len(asked):
            continue
        flags = np.zeros(n, np.uint8)
        flags[asked] = 1
        open_ = _lanes(flags, width)
        differ = planes ^ _shifted(planes, apart)
        count = [np.zeros(width, np.uint64) for _ in range(digits)]
        for k in range(BITS):
            carry = differ[k]
            for digit in range(digits):
                count[digit], carry = count[digit] ^ carry, count[digit] & carry
            open_ &= ~carry  # counted past the last digit
            if k % 8 == 7 and not open_.any():
                break
        else:
            over, equal = np.zeros(width, np.uint64), ~np.zeros(width, np.uint64)
            for digit in reversed(range(digits)):
                bound = np.uint64(0xFFFFFFFFFFFFFFFF if radius >> digit & 1 else 0)
                over |= equal & count[digit] & ~bound
                equal &= ~(count[digit] ^ bound)
            hits = np.flatnonzero(np.unpackbits((open_ & ~over).view(np.uint8), bitorder="little")[:n])
            joined = False
            for i in hits.tolist():
                a, b = i, i + apart
                while group[a] != a:
                    a = group[a]
                while group[b] != b:
                    b = group[b]
                if a != b:
                    group[max(a, b)] = min(a, b)
                    pairs.append((i, i + apart))
                    joined = True
            while joined and (group[group] != group).any():
                group = group[group]
    return pairs


def near_links(codes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links between distinct fingerprints up to `radius` bits apart, enough to connect all such."""
    edges = [round(k * BITS / (radius + 3)) for k in range(radius + 4)]
    blocks = [sum(1 << b for b in range(*edge)) for edge in itertools.pairwise(edges)]
    masks = [sum(chosen) for chosen in itertools.combinations(blocks, 3)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    code = F.col("fingerprint")
    keyed = codes.select(
        "fingerprint",
        F.explode(F.array(*[F.xxhash64(F.lit(i), code.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])).alias("at"),
    )
    crowded = keyed.groupBy("at").count().filter(F.col("count") > LARGEST_GROUP)
    crowded = crowded.select("at", F.ceil(F.col("count") / LARGEST_GROUP).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.xxhash64("at", F.least(own, other), F.greatest(own, other)),
    )
    keyed = keyed.join(crowded, "at", "left").select(
        F.explode(F.when(F.col("parts").isNull(), F.array("at")).otherwise(cells)).alias("at"), "fingerprint"
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_at, held = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held_at = np.concatenate([held_at, batch.column(0).to_numpy(zero_copy_only=False)])
                held = np.concatenate([held, batch.column(1).to_numpy(zero_copy_only=False)])
            # The last key may go on in the next batch.
            whole = len(held) if batch is None else int(np.searchsorted(held_at, held_at[-1])) if len(held) else 0
            at, codes_ = held_at[:whole], held[:whole]
            held_at, held = held_at[whole:], held[whole:]
            shared = np.zeros(whole, bool)
            shared[1:] = at[1:] == at[:-1]
            shared[:-1] |= shared[1:]
            at, codes_ = at[shared], codes_[shared]
            pairs = near_pairs(at, codes_.view(np.uint64), radius)
            if pairs:
                a, b = np.array(pairs).T
                yield pa.RecordBatch.from_arrays([pa.array(codes_[a]), pa.array(codes_[b])], names=["a", "b"])

    return keyed.repartition("at").sortWithinPartitions("at").mapInArrow(compared, "a long, b long")


def _rooted(stored: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint of `stored` with its smallest key, ``first``, and the ``root`` of its group."""
    codes = cut_lineage(stored.groupBy("fingerprint").agg(F.min("key").alias("first")))
    roots = components(near_links(codes, radius), "a", "b")
    rooted = codes.join(roots, F.col("fingerprint") == F.col("node"), "left")
    return rooted.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each row's key and fingerprint, and the smallest key among all documents it is linked to.

    Links chain: two documents belong together if a row of near ones leads from one to the other.
    Documents without words share fingerprint 0 and are linked like others. Every input row gives
    one output row. Null keys are never the smallest; a group of nothing else has a null one.
    """
    stored = cut_lineage(fingerprints(docs, shingle, key, text))
    rooted = _rooted(stored, radius)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return stored.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def first_of_each(
    docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """`docs` with one row of each group of near duplicates: one with the group's smallest key.

    A group is known by that key and a fingerprint, so groups that share a key keep a row each. A
    group without keys keeps one row as well.
    """
    stored = cut_lineage(fingerprints(docs, shingle, key, text))
    least = F.min(F.struct(F.col("first").isNull().alias("unnamed"), F.col("first").alias("key"), "fingerprint"))
    chosen = _rooted(stored, radius).groupBy("root").agg(least.alias("least")).select("least.key", "least.fingerprint")
    rows = stored.filter("key is not null").groupBy("key").agg(F.count("*").alias("rows"))
    chosen = cut_lineage(chosen.join(rows, "key", "left"))
    once = docs.join(chosen.filter("rows = 1").select(F.col("key").alias(key)), key, "left_semi")
    again = chosen.filter("rows > 1 or key is null").select(F.col("key").alias("chosen"), F.col("fingerprint").alias("code"))
    if again.isEmpty():
        return once

    @F.pandas_udf(T.LongType())
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(x or b"", shingle) for x in texts], np.uint64).view(np.int64))

    # Keys don't tell these rows apart, so their fingerprints are worked out beside them.
    rows = docs.select(F.struct("*").alias("row"), fingerprint(F.col(text).cast("binary")).alias("own"))
    same = (F.col("own") == F.col("code")) & F.col("row").getField(key).eqNullSafe(F.col("chosen"))
    return once.unionByName(rows.join(again, same, "left_semi").dropDuplicates(["own"]).select("row.*"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (hexadecimal) and group of every row of ``documents``."""
    found = near_duplicates(read(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")))
