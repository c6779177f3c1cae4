"""Decision-feed stream: running approval and decline rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerwatch.functions.rules import APPROVED, DECLINED
from offerwatch.streaming.feeds import run_to_end


def approval_rates_stream(decisions: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep the one-row approval and decline rates at `table_path` from a decision stream.

    The state is three running counts; rates are recomputed from them after every batch.
    """
    status = F.col("decision_status")
    totals = decisions.agg(
        F.sum(F.when(status == APPROVED, 1).otherwise(0)).alias("approved"),
        F.sum(F.when(status == DECLINED, 1).otherwise(0)).alias("declined"),
        F.count("acct_decision_id").alias("rows"),
    )

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.select(
            F.try_divide(F.col("approved"), F.col("rows")).alias("approval_rate"),
            F.try_divide(F.col("declined"), F.col("rows")).alias("decline_rate"),
        ).write.mode("overwrite").parquet(table_path)

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
