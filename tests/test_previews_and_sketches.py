"""Previews are rows of their table; sketches stay within their error bounds."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from offerwatch.operators import limits, preview, sketches
from offerwatch.sources import read_table
from offerwatch.sources.schemas import TABLE_NAMES


@pytest.mark.parametrize("name", TABLE_NAMES)
def test_preview_is_a_part_of_the_table(spark, data_root, name):
    table = read_table(spark, str(data_root / "odd"), name)
    seen = preview.preview(table)
    assert seen.columns == table.columns
    found = Counter(seen.collect())
    assert sum(found.values()) == min(20, table.count())
    assert not found - Counter(table.collect())
    assert preview.preview(table.limit(3)).count() == 3


def test_sketched_responders_are_close(spark, data_root):
    calls = read_table(spark, str(data_root / "sf0.01"), "call_record")
    exact = {r[0]: r[1] for r in calls.groupBy("call_date").agg(F.count_distinct("acct_num")).collect()}
    for day, found in sketches.approx_daily_responders(calls).collect():
        assert abs(found - exact[day]) <= max(1, 0.05 * exact[day])
    total = calls.agg(F.count_distinct("acct_num")).first()[0]
    assert abs(sketches.approx_total_responders(calls).first()[0] - total) <= 0.05 * total


def test_sketched_top_callers_include_the_busiest(spark, data_root):
    calls = read_table(spark, str(data_root / "sf0.01"), "call_record").where("acct_num IS NOT NULL")
    busiest = calls.groupBy("acct_num").count().orderBy(F.desc("count")).first()
    first = sketches.approx_top_callers(calls).orderBy("rank").first()
    assert first["acct_num"] == busiest["acct_num"]
    assert abs(first["approx_calls"] - busiest["count"]) <= 0.01 * calls.count()


def test_sketched_quantiles_have_the_right_rank(spark, data_root):
    tables = [read_table(spark, str(data_root / "sf0.01"), n) for n in ("base", "decision", "change_record")]
    gaps = sorted(float(r["mismatch"]) for r in limits.limit_mismatch_amounts(*tables).collect())
    for share, value in sketches.approx_mismatch_quantiles(*tables).collect():
        below, up_to = sum(g < value for g in gaps), sum(g <= value for g in gaps)
        assert below - 2 <= share * len(gaps) <= up_to + 2
