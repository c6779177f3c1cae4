"""What the text operators share: reading tables, cutting lineage, and per-worker caches."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerwatch.config import checkpoint_root, fresh_checkpoint_dir
from offerwatch.functions import ship_with_tasks
from offerwatch.sources.tables import table_path

ship_with_tasks(__name__)

#: White space that separates words: blank and the ASCII controls from tab to carriage return.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of `folder`."""
    return spark.read.parquet(table_path(folder, name))


def cut_lineage(df: DataFrame) -> DataFrame:
    """`df` stored in the session's shared checkpoint folder, so later steps restart from there.

    The folder is the one named by ``spark.checkpoint.dir``. Only a session without one gets a
    folder beside its results. Spark removes the files itself when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession, "lineage"))
    return df.checkpoint()


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, which is computed once even where `body` uses it in a nested lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """`text` with A to Z in lower case and every other character as it was."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def per_worker(key: str, build: Callable[[], object]) -> object:
    """The object `build` makes, made once in each Python worker and kept for its later tasks."""
    kept = sys.modules.setdefault("_offerwatch_worker", types.ModuleType("_offerwatch_worker"))
    if not hasattr(kept, key):
        setattr(kept, key, build())
    return getattr(kept, key)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written as a compressed table in the session's shared checkpoint folder, and read again.

    Later steps read only the columns they use, and restart from there if executors are lost.
    """
    path = fresh_checkpoint_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
