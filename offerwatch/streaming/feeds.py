"""Reading a feed as a stream and running a stream to the end of the available files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from offerwatch.sources.schemas import SCHEMAS


#: Files of any age are read: a feed may deliver a file long after newer ones.
ANY_AGE = "36500d"
#: Feed bytes per micro-batch, so that the number of batches follows the data and not its files.
BATCH_BYTES = 64 << 30
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_feed(spark: SparkSession, folder: str, name: str, file_filter: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed `name` as a stream of the Parquet files in `folder`, oldest first.

    `file_filter` is a glob on file names (for example ``'call_record.parquet'`` when several
    feeds share one folder). Each micro-batch takes new files up to BATCH_BYTES, or up to
    `max_files_per_trigger` of them.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.parquet(folder)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in this block keep their state in RocksDB; the session's own choice returns after it."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
