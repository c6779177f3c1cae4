"""Where jobs put the tables they write and the data they checkpoint.

Both locations come from the Spark session, so a cluster names shared storage once in its
configuration and every job follows it:

* results go under ``offerwatch.output.dir`` if set, else under ``spark.sql.warehouse.dir``;
* intermediate data (lineage cuts, stream checkpoints, merge state) go under
  ``spark.checkpoint.dir``; a session that names none keeps them beside the results, under
  ``<output dir>/offerwatch/_checkpoints``, which is shared storage whenever the output is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "offerwatch.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def output_root(spark: SparkSession, *parts: str) -> str:
    """Folder for result tables: the session's output dir, else its warehouse dir."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None) or spark.conf.get("spark.sql.warehouse.dir")
    return _join(root, "offerwatch", *parts)


def checkpoint_root(spark: SparkSession, *parts: str) -> str:
    """Folder under the session's shared checkpoint dir, else under the output folder."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        return output_root(spark, "_checkpoints", *parts)
    return _join(root, "offerwatch", *parts)


def fresh_checkpoint_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the checkpoint dir, unique to this call."""
    return checkpoint_root(spark, purpose, uuid.uuid4().hex)
