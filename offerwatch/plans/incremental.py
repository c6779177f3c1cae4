"""Keeping the campaign monitor current as rows of its four feeds arrive in batches.

The store keeps, under one root folder:

* ``received/batch=<id>/feed=<f>/bucket=<b>/`` every row received so far, by batch, feed and
  hash bucket of the account, in one layout shared by the feeds (`tag_feed`)
* ``monitor/bucket=<b>/``                 the monitor table
* ``applied/batch=<id>/``                 the files of each applied batch, written last
* ``ready/``                              the number of buckets, written first

Applying a batch writes its rows in one job, recomputes the monitor for the buckets its accounts
fall in and overwrites just those bucket partitions. An account touched by a batch therefore has
all its rows replaced, and untouched buckets are never read or rewritten.

Every step is an idempotent overwrite keyed by the batch id, and the record of the batch is
written last: a batch applied twice changes nothing, and after a stop the next run redoes the
half-applied one. Until its record is there, a batch's rows are read by no other batch, so they
count once even if more files have come and the next run takes them all together. Stored feeds are
taken file by file, so a row counts as new because its file is new, whatever date it bears.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerwatch.operators.keys import KEY
from offerwatch.operators.letters import judged_letters, wrong_language_letters
from offerwatch.operators.monitor import campaign_monitor
from offerwatch.operators.overdue import ACCOUNT, latest_day, overdue, served_decisions
from offerwatch.sources.schemas import KEY_COLUMNS, SCHEMAS
from offerwatch.sources.tables import table_path

FEEDS = ("base", "decision", "letter", "change_record")
BUCKET = "bucket"
#: What is kept of an applied batch.
RECORD = "file string, last_day date"
_BUCKET_FIELD = T.StructField(BUCKET, T.IntegerType())
_BATCH_FIELD = T.StructField("batch", T.StringType())
_FEED_FIELD = T.StructField("feed", T.StringType())


def _tagged_name(feed: str, column: str) -> str:
    return f"{feed}__{column}"


TAGGED_SCHEMA = T.StructType(
    [T.StructField(_tagged_name(feed, f.name), f.dataType) for feed in FEEDS for f in SCHEMAS[feed].fields]
)


def tag_feed(feed: str, rows: DataFrame) -> DataFrame:
    """Rows of `feed` in the layout shared by all feeds, with the feed's name in `feed`.

    Each feed fills its own columns and leaves the others NULL (which Parquet stores at
    almost no cost), so rows of every feed can travel in one DataFrame, stream or write.
    """
    cols = [F.lit(feed).alias("feed")]
    for field in TAGGED_SCHEMA.fields:
        source, column = field.name.split("__", 1)
        value = F.col(column) if source == feed else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*cols)


def untag(tagged: DataFrame, feed: str) -> DataFrame:
    """The rows of `feed` from the shared layout, in the feed's own columns."""
    return tagged.where(F.col("feed") == feed).select(
        *[F.col(_tagged_name(feed, f.name)).alias(f.name) for f in SCHEMAS[feed].fields]
    )


class MonitorStore:
    """The monitor table and everything needed to update it, under one folder.

    `buckets` fixes how finely the accounts are split. When not given, the first batch sets it to
    one bucket per `rows_per_bucket` of its largest feed, and at least `min_buckets`.
    """

    min_buckets = 8
    rows_per_bucket = 50_000

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        # A store keeps the bucket count it was created with.
        stored = self._stored_buckets()
        if stored is not None and buckets is not None and buckets != stored:
            raise ValueError(f"store at {root} has {stored} buckets, not {buckets}")
        self.buckets = stored or buckets

    # -- layout ---------------------------------------------------------------------------

    def _path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _bucket(self, key: str, *others: str) -> Column:
        """The bucket of an account. Rows without one meet no others, so `others` spread them."""
        place = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(key, *others))
        return F.pmod(place, F.lit(self.buckets or self.min_buckets)).cast("int")

    def _read(self, path: str, schema: T.StructType, *partitions: T.StructField) -> DataFrame:
        """Read a store table with its known schema; an empty or missing table reads as empty."""
        full = T.StructType([*schema.fields, *partitions])
        if not self._exists(path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", path).parquet(path)

    def _exists(self, path: str) -> bool:
        """Whether `path` holds a committed table (Spark writes `_SUCCESS` last)."""
        jvm = self.spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        fs = marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(marker):
            return True
        # A partitioned table keeps its marker at the top; a folder of markers per batch has one
        # in each batch folder.
        top = jvm.org.apache.hadoop.fs.Path(path)
        return fs.exists(top) and any(
            fs.exists(jvm.org.apache.hadoop.fs.Path(f"{st.getPath().toString()}/_SUCCESS"))
            for st in fs.listStatus(top)
            if st.isDirectory()
        )

    # -- state ----------------------------------------------------------------------------

    def _stored_buckets(self) -> int | None:
        if not self._exists(self._path("ready")):
            return None
        return self.spark.read.parquet(self._path("ready")).first()["buckets"]

    def initialise(self, base: DataFrame) -> None:
        """Apply the population as the first batch, unless the store has it already."""
        self.apply_batch("base", {"base": base})

    def _settle(self, feeds: dict[str, DataFrame]) -> None:
        """Fix the number of buckets before the first batch."""
        if self._stored_buckets() is not None:
            return
        if self.buckets is None:
            rows = max((rows.count() for rows in feeds.values()), default=0)
            self.buckets = max(self.min_buckets, -(-rows // self.rows_per_bucket))
        self.spark.createDataFrame([(self.buckets,)], "buckets int").write.mode("overwrite").parquet(
            self._path("ready")
        )

    def applied_batches(self) -> set[str]:
        """Ids of the batches whose marker was committed, read from the marker folder names."""
        jvm = self.spark.sparkContext._jvm
        top = jvm.org.apache.hadoop.fs.Path(self._path("applied"))
        fs = top.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(top):
            return set()
        done = set()
        for st in fs.listStatus(top):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("batch=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(f"{st.getPath().toString()}/_SUCCESS")
            ):
                done.add(name[len("batch="):])
        return done

    def table(self) -> DataFrame:
        """The monitor as it stands, in the columns of `campaign_monitor`."""
        empty = self._monitor_for([], [])
        top = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path("monitor"))
        if not top.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(top):
            return empty.drop(BUCKET)
        return self.spark.read.schema(empty.schema).parquet(self._path("monitor")).drop(BUCKET)

    def _records(self) -> DataFrame:
        """The records of all applied batches: a row per file, or one without a file."""
        done = [self._path("applied", f"batch={b}") for b in self.applied_batches()]
        if not done:
            return self.spark.createDataFrame([], RECORD)
        return self.spark.read.schema(RECORD).parquet(*done)

    def applied_files(self) -> DataFrame:
        """Feed files whose rows the store has, each with its size and time of change, as ``file``."""
        return self._records().select("file").where(F.col("file").isNotNull())

    def apply_files(self, files: dict[str, dict[str, str]]) -> bool:
        """Apply the feed files (`feed_files` by feed) that the store doesn't have yet, as one batch."""
        taken = {r["file"] for r in _listed(self.spark, files).join(self.applied_files(), "file", "left_anti").collect()}
        if not taken:
            return False
        new = {name: [p for p, f in own.items() if f in taken] for name, own in files.items()}
        rows = {n: self.spark.read.schema(SCHEMAS[n]).parquet(*own) for n, own in new.items() if own}
        return self.apply_batch(f"f{hashlib.sha256(repr(sorted(taken)).encode()).hexdigest()[:24]}", rows, sorted(taken))

    # -- applying batches -----------------------------------------------------------------

    def apply_batch(self, batch_id: str, feeds: dict[str, DataFrame], files: Sequence[str] = ()) -> bool:
        """Merge one batch of new rows (`feeds` maps feed name to its new rows, `files` tells their origin).

        Returns False when the batch was applied before, True otherwise.
        """
        applied = self.applied_batches()
        if batch_id in applied:
            return False
        self._settle(feeds)
        tagged = None
        for name, rows in feeds.items():
            if name not in FEEDS:
                raise ValueError(f"unknown feed {name!r}")
            if name != "base":  # a row without an account meets no base row
                rows = rows.where(F.col(KEY_COLUMNS[name]).isNotNull())
            others = [_tagged_name(name, c) for c in SCHEMAS[name].fieldNames()]
            t = tag_feed(name, rows).withColumn(BUCKET, self._bucket(_tagged_name(name, KEY_COLUMNS[name]), *others))
            tagged = t if tagged is None else tagged.unionByName(t)
        path = self._path("received", f"batch={batch_id}")
        if tagged is not None:
            # One job per batch; one writer per (feed, bucket), so each lands in one file.
            (
                tagged.repartition("feed", BUCKET)
                .write.mode("overwrite")
                .partitionBy("feed", BUCKET)
                .parquet(path)
            )
        buckets = self._written_buckets(path)
        if buckets:
            self._write_monitor(self._monitor_for(buckets, [*applied, batch_id]))
        last_day = self._last_day(feeds)
        record = self.spark.createDataFrame([(f, last_day) for f in files or [None]], RECORD)
        record.write.mode("overwrite").parquet(self._path("applied", f"batch={batch_id}"))
        return True

    def _last_day(self, feeds: dict[str, DataFrame]) -> dt.date | None:
        """What the table must know of a batch's days, if anything."""
        return None

    def _written_buckets(self, batch_path: str) -> list[int]:
        """Buckets holding rows of the batch, from its partition folder names (no Spark job)."""
        jvm = self.spark.sparkContext._jvm
        top = jvm.org.apache.hadoop.fs.Path(batch_path)
        fs = top.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(top):
            return []
        found = set()
        for feed_dir in fs.listStatus(top):
            if feed_dir.isDirectory() and feed_dir.getPath().getName().startswith("feed="):
                for bucket_dir in fs.listStatus(feed_dir.getPath()):
                    name = bucket_dir.getPath().getName()
                    if bucket_dir.isDirectory() and name.startswith(f"{BUCKET}="):
                        found.add(int(name[len(BUCKET) + 1:]))
        return sorted(found)

    def _received(self, name: str, buckets: list[int], batches: list[str]) -> DataFrame:
        df = self._read(self._path("received"), TAGGED_SCHEMA, _BATCH_FIELD, _FEED_FIELD, _BUCKET_FIELD)
        # All filters prune partition folders: only this feed's folders of these buckets are read.
        wanted = (F.col("feed") == name) & F.col(BUCKET).isin(buckets) & F.col("batch").isin(batches)
        # Spark guesses a feed's size from its share of the common layout's columns, far too low: it
        # would send millions of rows to every executor through the driver. So joins sort and merge.
        return untag(df.where(wanted), name).hint("merge")

    def _monitor_for(self, buckets: list[int], batches: list[str]) -> DataFrame:
        """The table's rows of `buckets` from the rows that came with `batches`, each with its bucket."""
        feeds = (self._received(n, buckets, batches) for n in ("base", "decision", "letter", "change_record"))
        return campaign_monitor(*feeds).withColumn(BUCKET, self._bucket(KEY, *SCHEMAS["base"].fieldNames()))

    def _write_monitor(self, df: DataFrame) -> None:
        (
            df.repartition(BUCKET)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(self._path("monitor"))
        )


class LetterExceptionStore(MonitorStore):
    """Missing and mistimed letters, kept current in the way of the monitor.

    Stored are all pairs of decisions and letters, those in order too: so a bucket whose last
    exception is withdrawn still has rows to replace it with.
    """

    def _monitor_for(self, buckets: list[int], batches: list[str]) -> DataFrame:
        feeds = (self._received(n, buckets, batches) for n in ("base", "decision", "letter"))
        return judged_letters(*feeds).withColumn(BUCKET, self._bucket(KEY))

    def table(self) -> DataFrame:
        """The exceptions as they stand, in the columns of `letter_exceptions`."""
        return super().table().where(F.col("reason").isNotNull())


class WrongLetterStore(MonitorStore):
    """Letters in the wrong language, whichever comes first of the letter and its decision."""

    def _monitor_for(self, buckets: list[int], batches: list[str]) -> DataFrame:
        feeds = (self._received(n, buckets, batches) for n in ("base", "decision", "letter"))
        return wrong_language_letters(*feeds).withColumn(BUCKET, self._bucket(KEY))


class OverdueLetterStore(MonitorStore):
    """Decisions and whether a letter followed in time; those overdue follow from the last day seen.

    A day that passes makes decisions overdue without touching their accounts' rows. So the last
    day of each batch is kept with its record, and compared when the table is read.
    """

    def _monitor_for(self, buckets: list[int], batches: list[str]) -> DataFrame:
        feeds = (self._received(n, buckets, batches) for n in ("decision", "letter"))
        return served_decisions(*feeds).withColumn(BUCKET, self._bucket(ACCOUNT))

    def _last_day(self, feeds: dict[str, DataFrame]) -> dt.date | None:
        return latest_day(feeds["decision"], feeds["letter"])

    def table(self) -> DataFrame:
        """The overdue decisions as they stand, in the columns of `overdue_letters`."""
        return overdue(super().table(), self._records().agg(F.max("last_day")).scalar())


# -- taking stored feeds file by file ------------------------------------------------------------

def feed_files(spark: SparkSession, folder: str, name: str) -> dict[str, str]:
    """Data files of a feed by path, each as its path, size and time of change in one text."""
    jvm = spark.sparkContext._jvm
    top = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    listed = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(top, True)
    found = {}
    while listed.hasNext():
        status = listed.next()
        path = status.getPath()
        if not path.getName().startswith(("_", ".")):
            found[path.toString()] = f"{path.toString()} {status.getLen()} {status.getModificationTime()}"
    return found


def _listed(spark: SparkSession, files: dict[str, dict[str, str]]) -> DataFrame:
    return spark.createDataFrame([(f,) for own in files.values() for f in own.values()], "file string")


def store_for(
    spark: SparkSession, root: str, files: dict[str, dict[str, str]], kind: type[MonitorStore] = MonitorStore
) -> MonitorStore:
    """The store under `root` to go on with, or a new one.

    A store is of use only while every file it has taken is still there unchanged; otherwise its
    rows can't be told from withdrawn ones, and a new store starts from all files.
    """
    jvm = spark.sparkContext._jvm
    top = jvm.org.apache.hadoop.fs.Path(root)
    fs = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(top) if fs.exists(top) else ():
        store = kind(spark, status.getPath().toString())
        if store.applied_files().join(_listed(spark, files), "file", "left_anti").isEmpty():
            return store
    return kind(spark, f"{root}/{uuid.uuid4().hex}")
