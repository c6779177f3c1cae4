"""Call-feed streams: daily call volume, daily distinct responders, hourly finalised counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerwatch.operators.keys import KEY
from offerwatch.streaming.feeds import run_to_end, state_on_disk

HOURLY_SCHEMA = "hour_start timestamp_ntz, hour_end timestamp_ntz, calls bigint"
HOURLY_COLUMNS = ("hour_start", "hour_end", "calls")


def _replace_table(path: str):
    """foreachBatch sink that replaces the table at `path` with the batch (complete output)."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def daily_call_volume_stream(calls: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep per-day call counts (repeats included) at `table_path` from a call stream.

    The state is one counter per day. Late rows update their own day; none is dropped.
    """
    counts = calls.groupBy("call_date").agg(F.count(KEY).alias("number_calls"))
    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_replace_table(table_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def daily_responders_stream(calls: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep per-day distinct callers at `table_path` from a call stream.

    Each (day, caller) pair is kept once in the deduplication state, then pairs are counted per
    day, so a caller repeated across micro-batches counts once per day and late rows still count
    for their own day. The state holds the distinct pairs seen, in RocksDB, so that it may outgrow
    the executors' memory.
    """
    pairs = calls.select("call_date", KEY).dropDuplicates(["call_date", KEY])
    counts = pairs.groupBy("call_date").agg(F.count(KEY).alias("number_calls"))
    with state_on_disk(calls.sparkSession):
        query = (
            counts.writeStream.outputMode("complete")
            .foreachBatch(_replace_table(table_path))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        run_to_end(query)


def hourly_calls_watermarked(calls: DataFrame, table_path: str, checkpoint: str,
                             lateness: str = "2 hours") -> None:
    """Append finalised hourly call counts to `table_path`.

    An hour is written once the watermark (latest call time seen minus `lateness`) passes its
    end; rows for hours already finalised are dropped as too late. Calls without a time are
    left out. The Parquet sink logs its commits in the checkpoint, so replays never duplicate.

    Call times are stored without a zone; watermarks need zoned times, so they are taken as UTC,
    which has no clock changes, and the hour bounds are written back without a zone.
    """
    at = F.col("call_ts")
    second = F.extract(F.lit("SECOND"), at)
    event = F.make_timestamp(F.year(at), F.month(at), F.day(at), F.hour(at), F.minute(at), second, F.lit("UTC"))

    def clock(ts: str) -> Column:
        since = F.make_dt_interval(secs=F.unix_seconds(ts).cast("decimal(18,6)"))
        return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + since

    hourly = (
        calls.where(F.col("call_ts").isNotNull())
        .withColumn("event_ts", event)
        .withWatermark("event_ts", lateness)
        .groupBy(F.window("event_ts", "1 hour"))
        .agg(F.count("*").alias("calls"))
        .select(
            clock("window.start").alias("hour_start"),
            clock("window.end").alias("hour_end"),
            "calls",
        )
    )
    query = (
        hourly.writeStream.outputMode("append")
        .format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
