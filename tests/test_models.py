"""Propensity models and smoothed cell rates, checked by held-out quality and by brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from offerwatch.functions.special import digamma, lgamma, trigamma
from offerwatch.operators import propensity, smoothing
from offerwatch.plans import jobs
from offerwatch.sources import read_table
from tests.compare import diff, duckdb_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def quality(scored, labelled):
    joined = scored.join(labelled, "acct_num")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    means = joined.agg(F.avg("score").alias("s"), F.avg("label").alias("l")).first()
    return auc, means["s"], means["l"]


def test_special_functions_match_known_values():
    x = np.array([0.05, 0.5, 1.0, 3.7, 12.0, 250.0, 1e6])
    assert np.allclose(lgamma(x), [math.lgamma(v) for v in x], rtol=1e-12, atol=1e-10)
    assert abs(digamma(np.array([1.0]))[0] + 0.5772156649015329) < 1e-12
    assert abs(trigamma(np.array([1.0]))[0] - math.pi ** 2 / 6) < 1e-12
    h = 1e-6
    for v in (0.3, 2.0, 40.0):
        num = (math.lgamma(v + h) - math.lgamma(v - h)) / (2 * h)
        assert abs(digamma(np.array([v]))[0] - num) < 1e-6


def test_response_propensity_holds_out_well(spark, folder):
    base, calls = read_table(spark, folder, "base"), read_table(spark, folder, "call_record")
    labelled = propensity.response_training_set(base, calls)
    train, test = labelled.randomSplit([0.7, 0.3], seed=7)
    model = propensity.propensity_pipeline().fit(train)
    auc, mean_score, share = quality(propensity.score(model, test.drop("label")), test.select("acct_num", "label"))
    assert auc >= 0.65
    assert abs(mean_score - share) <= 0.03


def test_model_says_when_the_solver_did_not_converge(spark, data_root):
    tables = [read_table(spark, str(data_root / "sf0.001"), n) for n in ("base", "call_record")]
    with pytest.raises(smoothing.NotConverged):
        propensity.fit(propensity.response_training_set(*tables), propensity.propensity_pipeline(max_iter=2))


def test_response_propensity_scores_cover_every_account(spark, folder):
    scores = jobs.response_propensity_scores(spark, folder)
    base = read_table(spark, folder, "base")
    accounts = base.where(F.col("acct_num").isNotNull()).select("acct_num").distinct()
    assert scores.count() == accounts.count() == scores.select("acct_num").distinct().count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    labelled = propensity.response_training_set(base, read_table(spark, folder, "call_record"))
    auc, mean_score, share = quality(scores, labelled.select("acct_num", "label"))
    assert auc >= 0.65 and abs(mean_score - share) <= 0.03


def test_approval_propensity_population_and_quality(spark, folder):
    scores = jobs.approval_propensity_scores(spark, folder)
    base, decision = read_table(spark, folder, "base"), read_table(spark, folder, "decision")
    labelled = propensity.approval_training_set(base, decision).select("acct_num", "label")
    assert scores.count() == labelled.count() == scores.select("acct_num").distinct().count()
    auc, mean_score, share = quality(scores, labelled)
    assert auc >= 0.68 and abs(mean_score - share) <= 0.03


def test_offer_uplift_is_the_score_difference(spark, data_root):
    folder = str(data_root / "odd")
    out = jobs.offer_response_uplift(spark, folder)
    rows = out.collect()
    assert len(rows) == len({r["acct_num"] for r in rows})
    for r in rows:
        assert 0 <= r["score_at_offer"] <= 1 and 0 <= r["score_at_larger_offer"] <= 1
        if r["offer_amount"] is None:
            assert r["uplift"] is None
        else:
            assert abs(r["uplift"] - (r["score_at_larger_offer"] - r["score_at_offer"])) < 1e-12
            assert r["larger_offer_amount"] > r["offer_amount"]


def _loglik(cells, a, b):
    total = 0.0
    for n, k in cells:
        if n:
            total += (math.lgamma(k + a) - math.lgamma(a) + math.lgamma(n - k + b) - math.lgamma(b)
                      - math.lgamma(n + a + b) + math.lgamma(a + b))
    return total


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_smoothing_finds_the_likelihood_maximum(spark, data_root, sample):
    folder = str(data_root / sample)
    base, calls = read_table(spark, folder, "base"), read_table(spark, folder, "call_record")
    cells = smoothing.response_cells(base, calls)
    pairs = [(r["tried"], r["hits"]) for r in cells.collect()]
    prior = smoothing.fit_beta_binomial(cells)
    assert prior is not None
    a, b = prior
    best = _loglik(pairs, a, b)
    # No point on a grid around the fit does better.
    for fa in (0.8, 0.95, 1.0, 1.05, 1.25):
        for fb in (0.8, 0.95, 1.0, 1.05, 1.25):
            assert _loglik(pairs, a * fa, b * fb) <= best + 1e-7
    out = jobs.segment_province_response_smoothing(spark, folder).collect()
    mean = a / (a + b)
    for r in out:
        if r["accounts"]:
            assert r["raw_rate"] == r["responders"] / r["accounts"]
            lo, hi = sorted((r["raw_rate"], mean))
            assert lo - 1e-12 <= r["smoothed_rate"] <= hi + 1e-12
        else:
            assert r["raw_rate"] is None


def test_smoothing_without_spread_falls_back_to_pooled_rate(spark):
    # Made-up cells whose rates are identical: no finite maximiser exists.
    assert smoothing.fit_beta_binomial(_cells(spark, [(100, 50), (200, 100), (400, 200)])) is None
    # All or nothing in every cell: the likelihood rises toward a + b = 0.
    assert smoothing.fit_beta_binomial(_cells(spark, [(5, 5), (7, 0), (0, 0)])) is None
    assert smoothing.fit_beta_binomial(_cells(spark, [])) is None


def _cells(spark, rows):
    return spark.createDataFrame(rows, "tried bigint, hits bigint").coalesce(1)


def test_smoothing_sees_small_spread_in_very_large_cells(spark):
    """Made-up cells of a billion accounts whose rates differ by a few binomial standard deviations."""
    n = 10**9
    off = [-3, -2, -1, 0, 1, 2, 3]
    prior = smoothing.fit_beta_binomial(_cells(spark, [(n, n // 2 + round(k * 0.5 * n**0.5)) for k in off]))
    # Rates vary by 4 binomial variances, so the prior's own variance is 3 of them.
    assert prior is not None and abs(sum(prior) / (n / 3) - 1) < 0.01
    within = [(n, n // 2 + round(0.5 * k * 0.5 * n**0.5 / 2)) for k in off]
    assert smoothing.fit_beta_binomial(_cells(spark, within)) is None


def test_smoothing_says_when_the_fit_did_not_converge(spark):
    cells = _cells(spark, [(10, 1), (2000, 900), (30, 29), (5, 0)])
    assert smoothing.fit_beta_binomial(cells) is not None
    with pytest.raises(smoothing.NotConverged):
        smoothing.fit_beta_binomial(cells, max_steps=1)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_approval_rates_lie_between_raw_and_expected(spark, data_root, sample):
    folder = str(data_root / sample)
    rows = jobs.approval_rate_by_segment_province(spark, folder).collect()
    _, exact = duckdb_rows(folder, APPROVAL_CELLS_SQL)
    assert not diff([r[:5] for r in rows], exact)
    assert len({r["expected_rate"] for r in rows}) == 1
    for r in rows:
        low, high = sorted((r["raw_rate"], r["expected_rate"]))
        assert low - 1e-12 <= r["smoothed_rate"] <= high + 1e-12


APPROVAL_CELLS_SQL = """
WITH member AS (SELECT DISTINCT segment, province, acct_num FROM base),
outcome AS (
    SELECT acct_decision_id AS acct_num, bool_or(decision_status = 'AP') AS approved
    FROM decision WHERE decision_status IN ('AP', 'DL') GROUP BY ALL
)
SELECT segment, province, count(*) AS decided, count(*) FILTER (WHERE approved) AS approved,
       count(*) FILTER (WHERE approved) / count(*) AS raw_rate
FROM member JOIN outcome USING (acct_num) GROUP BY ALL
"""


def test_offer_uplift_finds_a_planted_effect(spark):
    """Made-up accounts that respond the more often the larger their offer, from 10% to 70%."""
    ids = spark.range(8000)
    offer = (F.pmod(F.xxhash64("id"), F.lit(13)) + 2) * 250
    base = ids.select(
        F.col("id").alias("acct_num"),
        F.lit(10000).cast("decimal(18,2)").alias("credit_limit"),
        offer.cast("decimal(18,2)").alias("offer_amount"),
        F.lit("MASS").alias("segment"),
        F.lit("ON").alias("province"),
        F.lit("2020-01-01").cast("date").alias("open_date"),
    )
    chance = 0.1 + 0.6 * (F.col("offer_amount").cast("double") - 500) / 3000
    lucky = F.pmod(F.xxhash64("acct_num", F.lit(5)), F.lit(1000)) / 1000.0
    calls = base.where(lucky < chance).select("acct_num")
    found = propensity.offer_uplift(propensity.fit(propensity.response_training_set(base, calls)), base)
    inner = found.where(F.col("offer_amount").between(750, 2750))
    # 500 more raise the chance by a tenth.
    assert 0.06 < inner.agg(F.avg("uplift")).first()[0] < 0.14
