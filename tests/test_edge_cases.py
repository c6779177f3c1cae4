"""Every audit check on a hand-made ten-account campaign, against results worked out by hand."""

from collections import Counter
from fractions import Fraction

import pytest

from offerwatch.operators import decisions, funnel, limits, quality, response
from offerwatch.sources import load_tables
from tests.fixtures import d, edge_tables


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - float(b)) < 1e-12)


def test_daily_call_volume_counts_repeat_calls(t):
    got = as_map(response.daily_call_volume(t.call_record), "call_date", "number_calls")
    assert got == {d(3, 1): 3, d(3, 2): 1, d(3, 3): 0, None: 1}


def test_daily_responders_counts_people(t):
    got = as_map(response.daily_responders(t.call_record), "call_date", "number_calls")
    assert got == {d(3, 1): 2, d(3, 2): 1, d(3, 3): 0, None: 1}


def test_campaign_population(t):
    assert response.campaign_population(t.base).collect()[0][0] == 10


def test_daily_response_rate(t):
    got = as_map(response.daily_response_rate(t.call_record, t.base), "call_date", "response_rate")
    assert got == {d(3, 1): 0.2, d(3, 2): 0.1, d(3, 3): 0.0, None: 0.1}


def test_decision_share_keeps_repeats_in_denominator(t):
    rows = {r.status: (r.number, r.rate) for r in decisions.decision_share(t.decision).collect()}
    assert rows["AP"][0] == 6 and close(rows["AP"][1], Fraction(6, 11))
    assert rows["DL"][0] == 3 and close(rows["DL"][1], Fraction(3, 11))
    assert rows[None] == (1, None)


def test_decision_share_of_base(t):
    rows = {r.status: (r.number, r.rate) for r in decisions.decision_share_of_base(t.decision, t.base).collect()}
    assert rows == {"AP": (6, 0.6), "DL": (3, 0.3), None: (1, None)}


def test_decision_coverage(t):
    rows = {r.decision_status: (r.number, r.rate) for r in decisions.decision_coverage(t.base, t.decision).collect()}
    assert rows == {"AP": (5, 1.0), "DL": (3, 1.0), None: (1, 0.5)}


def test_approval_decline_rates(t):
    r = decisions.approval_decline_rates(t.decision).collect()[0]
    assert close(r.approval_rate, Fraction(6, 11)) and close(r.decline_rate, Fraction(4, 11))


def test_rates_are_null_on_empty_input(t):
    empty = t.decision.limit(0)
    r = decisions.approval_decline_rates(empty).collect()
    assert len(r) == 1 and r[0].approval_rate is None and r[0].decline_rate is None
    assert response.campaign_population(t.base.limit(0)).collect()[0][0] == 0


def test_limit_mismatches(t):
    rows = {(r.acct_num, float(r.should_up_to), float(r.set_limit))
            for r in limits.limit_mismatches(t.base, t.decision, t.change_record).collect()}
    assert rows == {(2, 1500.0, 1400.0), (9, 1500.0, 1600.0)}


def test_limit_mismatch_amounts_signed(t):
    rows = {r.acct_num: float(r.mismatch)
            for r in limits.limit_mismatch_amounts(t.base, t.decision, t.change_record).collect()}
    assert rows == {2: 100.0, 9: -100.0}


def test_unapplied_limit_changes(t):
    rows = limits.unapplied_limit_changes(t.base, t.decision, t.change_record).collect()
    assert [(r.acct_num, float(r.should_up_to)) for r in rows] == [(3, 1500.0)]


def test_undecided_accounts(t):
    got = sorted(r.acct_num for r in decisions.undecided_accounts(t.base, t.decision).collect())
    assert got == [6, 8]


def _flags(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.acct_num, Counter())[(r.mismatch_flag, r.missing_letter_flag, r.wrong_letter_flag)] += 1
    return out


def test_kpi_summary(t):
    r = funnel.campaign_kpi_summary(t.base, t.call_record, t.decision, t.change_record, t.letter).collect()[0]
    assert r.total_population == 10
    assert r.responders == 3 and close(r.response_rate, 0.3)
    assert r.mismatched_accounts == 2 and r.unapplied_accounts == 1
    assert r.missing_letter_accounts == 1 and r.wrong_language_accounts == 3


def test_quality_report_groups_each_column_alone(t):
    report = quality.table_quality_report({"letter": t.letter, "none": t.letter.limit(0)})
    assert "Expand" not in report._jdf.queryExecution().executedPlan().toString()
    rows = report.where("table_name = 'none'").collect()
    assert len(rows) == len(t.letter.columns)
    assert all((r["rows"], r["nulls"], r["distinct_values"]) == (0, 0, 0) for r in rows)
