"""Maintaining the campaign monitor from streams of decision, letter and change rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from offerwatch.plans.incremental import MonitorStore, tag_feed, untag
from offerwatch.streaming.feeds import run_to_end


def monitor_upsert_stream(streams: dict[str, DataFrame], store: MonitorStore, checkpoint: str) -> None:
    """Merge every micro-batch of the unioned feed streams into `store` by account.

    The three streams become one query, so however their files interleave, each micro-batch is
    applied as one batch (id ``s<n>``). A replayed micro-batch carries the same id and is
    skipped by the store.
    """
    tagged = None
    for name, stream in streams.items():
        t = tag_feed(name, stream)
        tagged = t if tagged is None else tagged.unionByName(t)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            store.apply_batch(f"s{batch_id:08d}", {feed: untag(batch, feed) for feed in streams})
        finally:
            batch.unpersist()

    query = (
        tagged.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
