"""The campaign audit run: the five audit questions over the feeds, each result kept as a table.

Layout under the run folder::

    run_date=<date>/attempt=<id>/<result_name>/   one Parquet table per result
    run_date=<date>/manifest/                      result_name, result_rows, attempt, path

An attempt writes all seven results, then the manifest. The manifest is the commit point:
readers find a date's results through it, so a run that stops half-way has no manifest and a
rerun for the same date replaces the date's results when its manifest is written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerwatch.operators import decisions, letters, limits, monitor, response
from offerwatch.plans.writing import write_table
from offerwatch.sources import CampaignTables, load_tables


def audit_results(t: CampaignTables) -> dict[str, DataFrame]:
    """The seven results of the audit run, by name."""
    return {
        "daily_responders": response.daily_responders(t.call_record),
        "decision_share": decisions.decision_share(t.decision),
        "approval_decline_rates": decisions.approval_decline_rates(t.decision),
        "limit_mismatch_amounts": limits.limit_mismatch_amounts(t.base, t.decision, t.change_record),
        "letter_sent_or_missing": letters.letter_sent_or_missing(t.base, t.decision, t.letter),
        "wrong_language_letters": letters.wrong_language_letters(t.base, t.decision, t.letter),
        "campaign_monitor": monitor.campaign_monitor(t.base, t.decision, t.letter, t.change_record),
    }


def run_folder(runs_dir: str, run_date: dt.date) -> str:
    return f"{runs_dir.rstrip('/')}/run_date={run_date.isoformat()}"


def campaign_audit_run(spark: SparkSession, folder: str, runs_dir: str,
                       run_date: dt.date | None = None) -> DataFrame:
    """Run the audit over the feeds in `folder` and return the run manifest."""
    run_date = run_date or dt.date.today()
    tables = load_tables(spark, folder)
    attempt = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    root = run_folder(runs_dir, run_date)
    entries = []
    for name, df in audit_results(tables).items():
        path = f"{root}/attempt={attempt}/{name}"
        written = write_table(df, path)
        entries.append((name, written.count(), attempt, path))
    manifest = spark.createDataFrame(
        entries, "result_name string, result_rows bigint, attempt string, path string"
    )
    write_table(manifest.coalesce(1), f"{root}/manifest")
    return spark.read.parquet(f"{root}/manifest").select("result_name", "result_rows")


def read_audit_result(spark: SparkSession, runs_dir: str, run_date: dt.date, name: str) -> DataFrame:
    """A committed result of the run of `run_date`, as its manifest names it."""
    manifest = spark.read.parquet(f"{run_folder(runs_dir, run_date)}/manifest")
    path = manifest.where(F.col("result_name") == name).select("path").first()
    if path is None:
        raise KeyError(f"no committed result {name!r} for {run_date}")
    return spark.read.parquet(path[0])
