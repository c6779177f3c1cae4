"""Writing result tables. A rerun replaces a table in place, so there is none to read until it has finished."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from offerwatch.config import fresh_checkpoint_dir


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write `df` as Parquet at `path`, replacing what was there, and return it read back.

    Spark's commit protocol publishes the files only when every task has succeeded, so a job
    that loses executors mid-way retries tasks and never leaves a partial table behind. A job that
    stops altogether leaves no table until the next run. Reading the result back also cuts the
    lineage: later steps start from the written files.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def scratch_table(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """`df` written to a new folder of the shared checkpoint dir and read back, for steps that read it often.

    The folder is made here and goes when the block ends, so results must be written by then.
    """
    spark = df.sparkSession
    path = fresh_checkpoint_dir(spark, purpose)
    try:
        yield write_table(df, path)
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
