"""Loading curated tables and the audit run: what is written, what is reported, reruns."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from offerwatch.plans import audit_run
from offerwatch.sources import curated, read_table
from offerwatch.sources.schemas import SCHEMAS, TABLE_NAMES
from offerwatch.sources.tables import SchemaMismatch
from tests.compare import diff


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_load_report_counts_raw_rows(spark, data_root, sample, scratch_dir):
    folder = str(data_root / sample)
    report = {r["table_name"]: r for r in curated.load_campaign_tables(spark, folder, scratch_dir).collect()}
    assert sorted(report) == sorted(TABLE_NAMES)
    con = duckdb.connect()
    for name in TABLE_NAMES:
        src = f"read_parquet('{folder}/{name}.parquet')"
        cols = ", ".join(f.name for f in SCHEMAS[name].fields)
        total, null_key = con.execute(
            f"SELECT count(*), count(*) FILTER (WHERE {SCHEMAS[name].fields[0].name} IS NULL) FROM {src}"
        ).fetchone()
        groups = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {src})").fetchone()[0]
        r = report[name]
        assert (r["rows_read"], r["rows_written"], r["null_key_rows"], r["repeat_rows"]) == (
            total, total, null_key, total - groups)
        # The curated copy holds exactly the rows read.
        assert not diff(spark.read.parquet(f"{scratch_dir}/{name}").collect(),
                        read_table(spark, folder, name).collect())
    again = curated.load_campaign_tables(spark, folder, scratch_dir).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, report.values()))


def test_load_fails_on_a_column_of_another_type(spark, data_root, scratch_dir):
    folder = f"{scratch_dir}/feeds"
    for name in TABLE_NAMES:
        df = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        if name == "decision":
            # Deliberately corrupted for the test: the decision date stored as text.
            df = df.withColumn("decision_date", F.col("decision_date").cast("string"))
        df.write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(SchemaMismatch, match="decision_date"):
        curated.load_campaign_tables(spark, folder, f"{scratch_dir}/curated")
    assert not os.path.exists(f"{scratch_dir}/curated")  # no feed was replaced before all were checked


def test_audit_run_manifest_and_rerun(spark, data_root, scratch_dir):
    folder = str(data_root / "odd")
    day = dt.date(2026, 3, 31)
    first = {r["result_name"]: r["result_rows"] for r in
             audit_run.campaign_audit_run(spark, folder, scratch_dir, day).collect()}
    assert len(first) == 7
    tables = audit_run.audit_results(audit_run.load_tables(spark, folder))
    for name, df in tables.items():
        kept = audit_run.read_audit_result(spark, scratch_dir, day, name)
        assert first[name] == kept.count()
        assert not diff(kept.collect(), df.collect())
    second = {r["result_name"]: r["result_rows"] for r in
              audit_run.campaign_audit_run(spark, folder, scratch_dir, day).collect()}
    assert second == first
