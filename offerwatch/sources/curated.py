"""Curating the raw feeds: validated, unchanged copies plus a report of what was read.

The audit counts raw repeats and NULLs, so curation changes nothing: it fails the load when a
declared column is missing or has another type, writes every row as read, and reports rows
read and written, rows with a NULL key, and repeated rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerwatch.operators.quality import short_value
from offerwatch.plans.writing import write_table
from offerwatch.sources.schemas import SCHEMAS, TABLE_NAMES
from offerwatch.sources.tables import read_table


def load_stats(name: str, df: DataFrame) -> DataFrame:
    """One row: rows, rows with a NULL key (first column) and rows beyond the first copy of
    each group of identical rows (NULLs equal).

    Identical rows are found by grouping on every column, long texts by their digests; the partial
    aggregate folds copies map-side before the shuffle.
    """
    key = df.columns[0]
    groups = df.groupBy(*[short_value(df, c).alias(c) for c in df.columns]).agg(F.count("*").alias("_n"))
    return groups.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("null_key_rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeat_rows"),
    )


def load_campaign_tables(spark: SparkSession, folder: str, curated_dir: str) -> DataFrame:
    """Read the five feeds of `folder` with their declared schemas and write curated copies.

    Each feed goes to `<curated_dir>/<table>`, replacing the previous copy, so a rerun on the
    same input leaves the same tables. The load report goes to `<curated_dir>/_load_report`
    after all five tables are written, and is returned. All feeds are checked before the first
    copy is replaced.
    """
    reports = []
    feeds = {name: read_table(spark, folder, name) for name in TABLE_NAMES}
    for name, raw in feeds.items():
        written = write_table(raw, f"{curated_dir.rstrip('/')}/{name}")
        rows_written = written.count()
        reports.append(
            load_stats(name, raw).select(
                "table_name",
                "rows_read",
                F.lit(rows_written).cast("bigint").alias("rows_written"),
                "null_key_rows",
                "repeat_rows",
            )
        )
    report = reduce(DataFrame.unionByName, reports)
    return write_table(report.coalesce(1), f"{curated_dir.rstrip('/')}/_load_report")


def _load_report_sql() -> str:
    parts = []
    for name in TABLE_NAMES:
        cols = ", ".join(f.name for f in SCHEMAS[name].fields)
        key = SCHEMAS[name].fields[0].name
        parts.append(
            f"SELECT '{name}' AS table_name, count(*) AS rows_read, count(*) AS rows_written, "
            f"count(*) - count({key}) AS null_key_rows, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {name})) AS repeat_rows "
            f"FROM {name}"
        )
    return "\nUNION ALL\n".join(parts)


# The load report stated in SQL: raw counts per table, repeats being rows beyond the first of
# each group of identical rows.
LOAD_REPORT_SQL = _load_report_sql()
