"""Streams and the incremental monitor store: restarts, replays and batch splits.

Feeds are copied into scratch folders in chunks, in stored order, so a stream sees several
files arrive; a stopped stream is simulated by running it before the last chunk exists.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from offerwatch.operators import decisions, overdue, response
from offerwatch.plans import jobs
from offerwatch.plans.incremental import LetterExceptionStore, MonitorStore
from offerwatch.sources import read_table
from offerwatch.sources.schemas import SCHEMAS
from offerwatch.streaming import calls as stream_calls
from offerwatch.streaming import decisions as stream_decisions
from offerwatch.streaming import feeds
from offerwatch.streaming.monitor import monitor_upsert_stream
from tests.compare import diff


def write_chunks(src: str, dest: str, parts: int) -> list[str]:
    """Split the Parquet table `src` into `parts` files under `dest`, keeping row order."""
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{dest}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def add_chunk(src: str, dest: str, parts: int, index: int) -> None:
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    pq.write_table(table.slice(index * step, step), f"{dest}/part-{index:03d}.parquet")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_stream_daily_responders_survives_a_stop(spark, folder, scratch_dir):
    src = f"{folder}/call_record.parquet"
    feed = f"{scratch_dir}/calls"
    os.makedirs(feed)
    for i in range(2):
        add_chunk(src, feed, 3, i)
    table, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    stream_calls.daily_responders_stream(feeds.stream_feed(spark, feed, "call_record"), table, ckpt)
    seen = spark.read.parquet(feed)
    assert not diff(spark.read.parquet(table).collect(), response.daily_responders(seen).collect())
    add_chunk(src, feed, 3, 2)
    stream_calls.daily_responders_stream(feeds.stream_feed(spark, feed, "call_record"), table, ckpt)
    whole = read_table(spark, folder, "call_record")
    assert not diff(spark.read.parquet(table).collect(), response.daily_responders(whole).collect())
    # A rerun with nothing new leaves the table as it is.
    stream_calls.daily_responders_stream(feeds.stream_feed(spark, feed, "call_record"), table, ckpt)
    assert not diff(spark.read.parquet(table).collect(), response.daily_responders(whole).collect())


def test_stream_daily_call_volume_counts_repeats(spark, folder, scratch_dir):
    feed = f"{scratch_dir}/calls"
    write_chunks(f"{folder}/call_record.parquet", feed, 4)
    table, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    stream_calls.daily_call_volume_stream(feeds.stream_feed(spark, feed, "call_record"), table, ckpt)
    whole = read_table(spark, folder, "call_record")
    assert not diff(spark.read.parquet(table).collect(), response.daily_call_volume(whole).collect())


def test_stream_approval_rates(spark, folder, scratch_dir):
    feed = f"{scratch_dir}/decisions"
    write_chunks(f"{folder}/decision.parquet", feed, 3)
    table, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    stream_decisions.approval_rates_stream(feeds.stream_feed(spark, feed, "decision"), table, ckpt)
    whole = read_table(spark, folder, "decision")
    assert not diff(spark.read.parquet(table).collect(), decisions.approval_decline_rates(whole).collect())


def test_hourly_calls_are_final_and_never_double_counted(spark, data_root, scratch_dir):
    folder = str(data_root / "sf0.001")
    feed = f"{scratch_dir}/calls"
    write_chunks(f"{folder}/call_record.parquet", feed, 3)
    table, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    stream_calls.hourly_calls_watermarked(feeds.stream_feed(spark, feed, "call_record"), table, ckpt)
    stream_calls.hourly_calls_watermarked(feeds.stream_feed(spark, feed, "call_record"), table, ckpt)
    out = spark.read.parquet(table)
    assert out.count() == out.select("hour_start").distinct().count()
    whole = read_table(spark, folder, "call_record").where(F.col("call_ts").isNotNull())
    exact = {
        r["hour_start"]: r["calls"]
        for r in whole.groupBy(F.date_trunc("hour", "call_ts").alias("hour_start")).count()
        .withColumnRenamed("count", "calls").collect()
    }
    # A finalised hour holds at most the calls of that hour: late rows are dropped, never added.
    for r in out.collect():
        assert 0 < r["calls"] <= exact[r["hour_start"]]


def _tables(spark, folder):
    return {n: read_table(spark, folder, n) for n in ("base", "decision", "letter", "change_record")}


def _split(df, parts, salt):
    """`df` cut into `parts` batches by a hash of the whole row."""
    h = F.pmod(F.xxhash64(*df.columns, F.lit(salt)), F.lit(parts))
    return [df.where(h == i) for i in range(parts)]


@pytest.fixture()
def growing(data_root, scratch_dir):
    """A folder of feeds stored as folders of files, to which a test can add files."""
    for name in ("base", "decision", "letter", "change_record", "call_record"):
        write_chunks(f"{data_root}/sf0.001/{name}.parquet", f"{scratch_dir}/feeds/{name}.parquet", 2)
    return f"{scratch_dir}/feeds"


def _late_rows(spark, folder):
    """A new account and a late decision on a known one, both made up for the test."""
    base = pq.read_table(f"{folder}/base.parquet")
    decision = pq.read_table(f"{folder}/decision.parquet").slice(0, 1)
    known = next(a for a in base["acct_num"].to_pylist() if a is not None)
    place = decision.schema.get_field_index("acct_decision_id")
    late = decision.set_column(place, "acct_decision_id", pa.array([known], pa.int64()))
    place = base.schema.get_field_index("acct_num")
    new = base.slice(0, 1).set_column(place, "acct_num", pa.array([77], pa.int64()))
    pq.write_table(late, f"{folder}/decision.parquet/part-late.parquet")
    pq.write_table(new, f"{folder}/base.parquet/part-late.parquet")


@pytest.mark.parametrize("job", ["monitor_incremental_merge", "stream_monitor_upsert"])
def test_monitor_takes_late_rows_and_new_accounts(spark, growing, job):
    run = getattr(jobs, job)
    assert not diff(run(spark, growing).collect(), jobs.campaign_monitor(spark, growing).collect())
    _late_rows(spark, growing)
    expected = jobs.campaign_monitor(spark, growing).collect()
    assert any(r["acct_num"] == 77 for r in expected)
    assert not diff(run(spark, growing).collect(), expected)
    # A file that changed in place can't be merged; the store starts anew.
    pq.write_table(pq.read_table(f"{growing}/base.parquet/part-late.parquet").slice(0, 0),
                   f"{growing}/base.parquet/part-late.parquet")
    assert not diff(run(spark, growing).collect(), jobs.campaign_monitor(spark, growing).collect())


def test_letter_exceptions_are_withdrawn_when_the_letter_comes(spark, growing):
    """Letters arrive after their decisions, in a second run."""
    source = f"{growing}/letter.parquet/part-001.parquet"
    held = pq.read_table(source)
    pq.write_table(held.slice(0, 0), source)
    before = jobs.stream_letter_exceptions(spark, growing).collect()
    assert not diff(before, jobs.letter_exceptions_by_day(spark, growing).collect())
    pq.write_table(held, f"{growing}/letter.parquet/part-late.parquet")
    after = jobs.stream_letter_exceptions(spark, growing).collect()
    assert not diff(after, jobs.letter_exceptions_by_day(spark, growing).collect())
    assert len({r["acct_num"] for r in after if r["reason"] == "missing"}) < len({r["acct_num"] for r in before if r["reason"] == "missing"})


STORES = {
    "monitor_incremental_merge": jobs.campaign_monitor,
    "stream_monitor_upsert": jobs.campaign_monitor,
    "stream_letter_exceptions": jobs.letter_exceptions_by_day,
    "stream_wrong_language_alerts": jobs.wrong_language_letters,
    "stream_overdue_letters": lambda spark, folder: overdue.overdue_letters(*(read_table(spark, folder, n) for n in ("decision", "letter"))),
}


@pytest.mark.parametrize("name", STORES)
def test_rows_count_once_if_files_come_after_a_stop(spark, growing, name, monkeypatch):
    """A run stops after storing its rows; another file comes before the next run."""
    job, batch = getattr(jobs, name), STORES[name]

    def stop(*_):
        raise InterruptedError("stopped for the test")

    monkeypatch.setattr(MonitorStore, "_write_monitor", stop)
    with pytest.raises(Exception, match="stopped for the test"):
        job(spark, growing)
    monkeypatch.undo()
    _late_rows(spark, growing)
    assert not diff(job(spark, growing).collect(), batch(spark, growing).collect())


@pytest.mark.parametrize("name", ["stream_wrong_language_alerts", "stream_overdue_letters"])
def test_alerts_follow_decisions_that_come_after_the_letter(spark, growing, name):
    source = f"{growing}/decision.parquet/part-001.parquet"
    held = pq.read_table(source)
    pq.write_table(held.slice(0, 0), source)
    job, batch = getattr(jobs, name), STORES[name]
    before = job(spark, growing).collect()
    assert not diff(before, batch(spark, growing).collect())
    pq.write_table(held, f"{growing}/decision.parquet/part-late.parquet")
    after = job(spark, growing).collect()
    assert len(after) > len(before) and not diff(after, batch(spark, growing).collect())


def test_monitor_of_empty_feeds_is_empty(spark, data_root, scratch_dir):
    for name in ("base", "decision", "letter", "change_record"):
        table = pq.read_table(f"{data_root}/sf0.001/{name}.parquet").slice(0, 0)
        pq.write_table(table, f"{scratch_dir}/{name}.parquet")
    assert jobs.monitor_incremental_merge(spark, scratch_dir).collect() == []


def test_streams_read_files_older_than_those_seen(spark, growing):
    """Files keep arriving with old timestamps; none may be skipped."""
    jobs.stream_daily_call_volume(spark, growing).collect()
    source = f"{growing}/call_record.parquet/part-000.parquet"
    late = f"{growing}/call_record.parquet/part-late.parquet"
    pq.write_table(pq.read_table(source), late)
    old = os.path.getmtime(source) - 10 * 86400
    os.utime(late, (old, old))
    got = jobs.stream_daily_call_volume(spark, growing).collect()
    assert not diff(got, jobs.daily_call_volume(spark, growing).collect())


def test_late_arrivals_over_a_clock_change(spark):
    """A call in the hour that a spring clock change skips, received a day and 15 minutes later."""
    calls = spark.sql(
        "SELECT 1L AS acct_num, DATE'2026-03-08' AS call_date, TIMESTAMP_NTZ'2026-03-08 02:30:00' AS call_ts, "
        "TIMESTAMP_NTZ'2026-03-09 02:45:00.5' AS received_at"
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/Toronto"):
            spark.conf.set("spark.sql.session.timeZone", name)
            row = response.late_call_arrivals(calls).first()
            assert (row["late_calls"], row["max_delay_seconds"]) == (1, 87300)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_hourly_calls_drop_late_rows_and_keep_hours_apart(spark, scratch_dir):
    """Two calls around a skipped hour, one much later, then one that comes too late; all made up for the test."""
    feed, table, progress = (f"{scratch_dir}/{n}" for n in ("calls", "out", "progress"))
    template = "SELECT 1L AS acct_num, NULL AS call_date, TIMESTAMP_NTZ'{}' AS call_ts, NULL AS received_at, NULL AS channel, NULL AS notes"
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
    try:
        for times in (["2026-03-08 02:30:00", "2026-03-08 03:30:00", "2026-03-09 12:00:00"], ["2026-03-08 03:40:00", "2026-03-10 12:00:00"]):
            rows = spark.sql(" UNION ALL ".join(template.format(t) for t in times))
            types = {f.name: f.dataType for f in SCHEMAS["call_record"].fields}
            rows.select(*[F.col(n).cast(t).alias(n) for n, t in types.items()]).coalesce(1).write.mode("append").parquet(feed)
            stream_calls.hourly_calls_watermarked(feeds.stream_feed(spark, feed, "call_record"), table, progress)
        got = {(str(r["hour_start"]), r["calls"]) for r in spark.read.parquet(table).collect()}
        assert got == {("2026-03-08 02:00:00", 1), ("2026-03-08 03:00:00", 1), ("2026-03-09 12:00:00", 1)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_stored_feeds_are_never_sent_whole_to_every_executor(spark, folder, scratch_dir):
    store = LetterExceptionStore(spark, scratch_dir, buckets=2)
    store.apply_batch("a", {feed: read_table(spark, folder, feed) for feed in ("base", "decision", "letter")})
    plan = store._monitor_for([0, 1], ["a"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
