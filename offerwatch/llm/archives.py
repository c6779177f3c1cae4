"""Web archives (WARC): writing pages with repeated payloads stored once, and salvaging damaged files.

Each record is a gzip member of its own, so a reader can start at any of them. The reader checks
every record; where one fails, it searches on for the next place where a valid record begins,
goes on from there, and reports the bytes in between.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerwatch.config import output_root
from offerwatch.functions import ship_with_tasks
from offerwatch.llm.common import cut_lineage, read

ship_with_tasks(__name__)

#: Records per archive file, to keep files small enough to be read whole.
RECORDS_PER_FILE = 2000
#: A gzip member ends with its size; below 16 MB the last byte of that is NUL.
MEMBER = 8 << 20
VERSION = b"WARC/1.1\r\n"
MAGIC = b"\x1f\x8b\x08"
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
CHUNK = 1 << 16

FOUND = (
    "file string, at long, size long, problem string, record_id string, record_type string, uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record of an HTTP response; with `refers_to` a revisit, which leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(uri, safe="%/:=&?~#+!$,;'@()*[]") if uri else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return VERSION + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def compressed(data: bytes) -> bytes:
    """`data` as gzip members of less than 16 MB each, so that the last byte is NUL."""
    members = []
    for k in range(0, len(data), MEMBER):
        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
        members.append(pack.compress(data[k : k + MEMBER]) + pack.flush())
    return b"".join(members)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write a record per row of `pages` to new archive files in the folder `path`.

    Of rows with equal payloads, the one with the largest key is a response with the payload, and
    the others revisit it; rows that share that largest key are all responses. A null payload
    counts as empty. A row without a key is always a response, under an id of its own.
    """
    pages = pages.select(
        F.col(key).alias("key"),
        F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    repeated = pages.groupBy("digest").agg(F.max("key").alias("kept"), F.count("*").alias("rows")).filter("rows > 1")
    pages = pages.join(cut_lineage(repeated.select("digest", "kept")), "digest", "left")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = []
            for row in zip(*[c for c in batch.columns]):
                name, uri, data, kept = (x.as_py() for x in row)
                own = f"urn:page:{name}" if name is not None else f"urn:uuid:{uuid.uuid4()}"
                first = f"urn:page:{kept}" if None not in (kept, name) and kept != name else None
                members.append(compressed(record(own, uri, data, first, date))[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])

    members = pages.select("key", "url", "payload", "kept").mapInArrow(written, "member binary")
    # Spark's text writer commits whole files only, and puts back the NUL that ends each member.
    members = members.select(F.col("member").cast("string").alias("value"))
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _unpacked(data: memoryview, at: int) -> tuple[bytes, int]:
    """Content of the gzip member at `at` and where it ends; raises zlib.error if it is damaged."""
    unpack, parts = zlib.decompressobj(31), []
    while not unpack.eof:
        chunk = data[at : at + CHUNK]
        if not chunk:
            raise zlib.error("the file ends inside a member")
        parts.append(unpack.decompress(chunk))
        at += len(chunk)
    return b"".join(parts), at - len(unpack.unused_data)


def _parsed(content: bytes) -> tuple[dict[str, str], int, int]:
    """Fields of the record at the start of `content`, where its block starts and how long it is."""
    end = content.find(b"\r\n\r\n")
    if not START.match(content) or content[:1] != b"W" or end < 0:
        raise ValueError("no version line and header")
    lines = content[:end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    return fields, end + 4, int(fields["content-length"])


def _record_at(data: memoryview, at: int) -> tuple[dict[str, str], bytes, int]:
    """Fields and block of the record at `at` of a file, and where the next one may start."""
    if data[at : at + 3] == MAGIC:
        content, end = _unpacked(data, at)
        fields, start, size = _parsed(content)
        more = [content]
        have = len(content)
        while have < start + size + 4:  # a long record goes on in further members
            content, end = _unpacked(data, end)
            more.append(content)
            have += len(content)
        content = b"".join(more)
    else:
        header = bytes(data[at : at + CHUNK])
        fields, start, size = _parsed(header)
        end = at + start + size + 4
        content = bytes(data[at:end])
    if content[start + size : start + size + 4] != b"\r\n\r\n":
        raise ValueError("the block doesn't end where it should")
    return fields, content[start : start + size], end


def _described(fields: dict[str, str], block: bytes) -> dict:
    kind, http = fields.get("warc-type"), b""
    if fields.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(b"\r\n\r\n")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind == "revisit":
        length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        size, payload = int(length[1]) if length else None, None
    else:
        size, payload = len(block), block
        if digest and digest != payload_digest(block):
            raise ValueError("the payload doesn't match its digest")
    inner = {k: fields[k].strip("<>") if k in fields else None for k in ("warc-record-id", "warc-refers-to")}
    return {
        "record_id": inner["warc-record-id"],
        "record_type": kind,
        "uri": fields.get("warc-target-uri"),
        "refers_to": inner["warc-refers-to"],
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
    }


def salvage(data: bytes) -> Iterator[dict]:
    """Records of an archive and the gaps between them, in order, as dicts with ``at`` and ``size``.

    A gap has a ``problem``: what was wrong where it begins.
    """
    view, at, gap, problem = memoryview(data), 0, None, None
    while at < len(data):
        try:
            fields, block, end = _record_at(view, at)
            found = _described(fields, block)
        except (zlib.error, ValueError) as error:
            if gap is None:
                gap, problem = at, str(error)
            later = START.search(data, at + 1)
            at = later.start() if later else len(data)
            continue
        if gap is not None:
            yield {"at": gap, "size": at - gap, "problem": problem}
            gap = None
        yield {"at": at, "size": end - at, **found}
        at = end
    if gap is not None:
        yield {"at": gap, "size": len(data) - gap, "problem": problem}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archive files under `path`, and a row with a ``problem`` per gap of lost bytes."""
    names = [c.split()[0] for c in FOUND.split(", ")]
    schema = pa.schema(
        [(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]]) for n, c in zip(names, FOUND.split(", "))]
    )

    def salvaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                rows, held = [], 0
                for row in salvage(content.as_py()):
                    size = len(row.get("payload") or b"")
                    rows.append(row | {"file": file.as_py()} | ({} if payloads else {"payload": None}))
                    held += size if payloads else 0
                    if held > MEMBER or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(salvaged, FOUND)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every row of ``pages`` in a new folder of the output, then read what the archives hold."""
    path = output_root(spark, "archives", uuid.uuid4().hex)
    write_archives(read(spark, folder, "pages"), path)

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    return (
        read_archives(spark, path, payloads=False)
        .filter("problem is null")
        .select(
            page("record_id").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            page("refers_to").alias("refers_to"),
        )
    )
