"""Rates per segment and province, shrunk toward the campaign-wide rate.

A cell with 3 accounts and 2 responders reads as a 67% response; next to cells of thousands
that is noise. Empirical-Bayes smoothing treats each cell's true rate as drawn from one Beta(a, b)
and reports the posterior mean (hits + a) / (tried + a + b): large cells keep their own rate,
small ones move toward a / (a + b).

a and b maximise the beta-binomial likelihood of all cells. The fit is Newton's method on
(log a, log b); each step is one Spark aggregation of the likelihood, its gradient and its
Hessian over the cell table, computed per partition with numpy, so only two parameters and six
sums ever reach the driver, however many cells there are. When the cells vary no more than
binomial noise explains, or are all-or-nothing throughout, no finite maximiser exists; the
smoothed rate is then the pooled rate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerwatch.config import fresh_checkpoint_dir
from offerwatch.functions import ship_with_tasks
from offerwatch.functions.rules import APPROVED, KNOWN_STATUSES
from offerwatch.functions.special import digamma, lgamma, trigamma
from offerwatch.operators.keys import KEY, accounts, decisions
from offerwatch.plans.writing import write_table

CELL = ("segment", "province")
_SUMS = ("ll", "ga", "gb", "haa", "hbb", "hab")
_SUMS_SCHEMA = ", ".join(f"{s} double" for s in _SUMS)
# Likelihood still to gain, in natural logs, below which a fit has arrived; and the most that
# rounding in very large cells may leave open.
_SETTLED = 1e-10
_ROUNDING = 1e-5

ship_with_tasks(__name__)


class NotConverged(RuntimeError):
    """The likelihood fit stopped short of its maximum."""


def rate_cells(base: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per (segment, province) as stored, NULL a value of its own: accounts tried, and hits among them.

    `outcomes` has one row per account, with ``tried`` and ``hit`` as 1 or NULL. An account
    listed in several cells counts once in each.
    """
    members = base.select(*CELL, KEY).distinct()
    # A NULL account meets no outcome and is not counted, but keeps its cell in the output.
    return (
        members.join(outcomes, KEY, "left")
        .groupBy(*CELL)
        .agg(F.count("tried").cast("bigint").alias("tried"), F.count("hit").cast("bigint").alias("hits"))
    )


def response_cells(base: DataFrame, call_record: DataFrame) -> DataFrame:
    """Cells of all accounts; hits are accounts with any call row."""
    callers = accounts(call_record).withColumn("hit", F.lit(1))
    return rate_cells(base, accounts(base).join(callers, KEY, "left").withColumn("tried", F.lit(1)))


def approval_cells(base: DataFrame, decision: DataFrame) -> DataFrame:
    """Cells of approved or declined accounts; hits are accounts with an approval."""
    outcomes = (
        decisions(decision, "decision_status")
        .where(F.col("decision_status").isin(*KNOWN_STATUSES))
        .groupBy(KEY)
        .agg(F.lit(1).alias("tried"), F.max(F.when(F.col("decision_status") == APPROVED, 1)).alias("hit"))
    )
    return rate_cells(base, outcomes).where(F.col("tried") > 0)


def _partial_sums(a: float, b: float):
    """A mapInPandas function summing the log-likelihood and its derivatives in a and b."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(len(_SUMS))
        for batch in batches:
            n = batch["tried"].to_numpy(dtype=float)
            k = batch["hits"].to_numpy(dtype=float)
            keep = n > 0
            n, k = n[keep], k[keep]
            if not len(n):
                continue
            m = n - k
            ab = np.full_like(n, a + b)
            ll = (lgamma(k + a) - lgamma(np.full_like(n, a)) + lgamma(m + b) - lgamma(np.full_like(n, b))
                  - lgamma(n + a + b) + lgamma(ab))
            common = digamma(ab) - digamma(n + a + b)
            ga = digamma(k + a) - digamma(np.full_like(n, a)) + common
            gb = digamma(m + b) - digamma(np.full_like(n, b)) + common
            hab = trigamma(ab) - trigamma(n + a + b)
            haa = trigamma(k + a) - trigamma(np.full_like(n, a)) + hab
            hbb = trigamma(m + b) - trigamma(np.full_like(n, b)) + hab
            totals += [ll.sum(), ga.sum(), gb.sum(), haa.sum(), hbb.sum(), hab.sum()]
        yield pd.DataFrame([totals], columns=list(_SUMS))

    return run


def _sums(cells: DataFrame, a: float, b: float) -> dict[str, float]:
    row = cells.mapInPandas(_partial_sums(a, b), _SUMS_SCHEMA).agg(
        *[F.sum(s).alias(s) for s in _SUMS]
    ).first()
    return {s: float(row[s] or 0.0) for s in _SUMS}


def _spread(cells: DataFrame) -> dict[str, float] | None:
    """How much the rates of the cells differ, or None if they are all-or-nothing throughout.

    `excess` is what the squared deviations from the pooled rate exceed binomial noise by; the
    likelihood rises from its binomial limit (a + b without bound) exactly if that is positive.
    `weight` is a first guess at a + b.
    """
    n, k = F.col("tried").cast("double"), F.col("hits").cast("double")
    cells = cells.where("tried > 0")
    totals = cells.agg(F.sum(n), F.sum(k), F.count(F.when((k > 0) & (k < n), 1)), F.max(n)).first()
    if not totals[2]:  # the likelihood rises toward a + b = 0
        return None
    tried, hits, _, largest = totals
    p = hits / tried
    square = F.pow(k - n * p, F.lit(2)) / (p * (1 - p))
    row = cells.agg(F.sum(square), F.sum(n * (n - 1)), F.sum(square / n - 1), F.sum(n - 1)).first()
    excess = row[0] - tried
    # Where large cells hide the spread of small ones, each cell counts alike.
    share = excess / row[1] if excess > 0 else row[2] / row[3]
    limit = hits * np.log(p) + (tried - hits) * np.log1p(-p)
    weight = max(1 / share - 1, 0.1) if share > 0 else 2.0
    return {"rate": p, "excess": excess, "weight": weight, "largest": largest, "limit": limit}


def fit_beta_binomial(cells: DataFrame, max_steps: int = 100) -> tuple[float, float] | None:
    """(a, b) maximising the beta-binomial likelihood of `hits` out of `tried`.

    Returns None when no finite maximiser exists. Newton steps in (log a, log b) are halved until
    the likelihood rises; where the Hessian is not negative definite a gradient step is taken
    instead. Raises `NotConverged` if `max_steps` steps don't reach the maximum.
    """
    seen = _spread(cells)
    if seen is None:
        return None
    at = np.log([seen["rate"] * seen["weight"], (1 - seen["rate"]) * seen["weight"]])
    cur, left = _sums(cells, *np.exp(at)), np.inf
    for _ in range(max_steps):
        a, b = np.exp(at)
        if seen["excess"] <= 0 and a + b > 1000 * seen["largest"]:
            return None  # from here on the likelihood only climbs toward its limit
        grad = np.array([a * cur["ga"], b * cur["gb"]])
        hess = np.array([
            [a * a * cur["haa"] + a * cur["ga"], a * b * cur["hab"]],
            [a * b * cur["hab"], b * b * cur["hbb"] + b * cur["gb"]],
        ])
        if np.all(np.linalg.eigvalsh(hess) < 0):
            step = -np.linalg.solve(hess, grad)
            left = float(grad @ step) / 2
        else:
            step, left = grad / (np.linalg.norm(grad) or 1.0), np.inf
        step = np.clip(step, -5.0, 5.0)
        if left < _SETTLED:
            at = at + step
            break
        for _ in range(20):
            new = _sums(cells, *np.exp(at + step))
            if new["ll"] > cur["ll"]:
                break
            step = step / 2
        else:
            break  # no better point that rounding lets us see
        at, cur = at + step, new
    if not left < _ROUNDING:
        raise NotConverged(f"beta-binomial fit stopped {left:.3g} short of the maximum")
    if seen["excess"] <= 0 and cur["ll"] <= seen["limit"] + 1e-12 * abs(seen["limit"]):
        return None  # a local maximum at best, below the limit
    a, b = np.exp(at)
    return float(a), float(b)


def _smoothed(cells: DataFrame) -> tuple[DataFrame, Column, Column]:
    """The cells, stored, with the smoothed rate of each and the rate expected of a new one."""
    # The fit reads the cells once per likelihood evaluation; writing them first cuts the
    # lineage, so a lost executor never sends the feeds through the join again.
    cells = write_table(cells, fresh_checkpoint_dir(cells.sparkSession, "rate_cells"))
    prior = fit_beta_binomial(cells)
    if prior is None:
        totals = cells.agg(F.sum("hits").alias("k"), F.sum("tried").alias("n")).first()
        pooled = F.lit(totals["k"] / totals["n"] if totals["n"] else None).cast("double")
        return cells, pooled, pooled
    a, b = prior
    return cells, (F.col("hits") + F.lit(a)) / (F.col("tried") + F.lit(a + b)), F.lit(a / (a + b))


def _raw_rate() -> Column:
    return F.try_divide(F.col("hits").cast("double"), F.col("tried").cast("double"))


def smoothed_response_rates(base: DataFrame, call_record: DataFrame) -> DataFrame:
    """Per cell: accounts, responders, the raw rate and the rate shrunk toward the prior mean."""
    cells, smoothed, _ = _smoothed(response_cells(base, call_record))
    return cells.select(
        *CELL,
        F.col("tried").alias("accounts"),
        F.col("hits").alias("responders"),
        _raw_rate().alias("raw_rate"),
        smoothed.alias("smoothed_rate"),
    )


def smoothed_approval_rates(base: DataFrame, decision: DataFrame) -> DataFrame:
    """Per cell with decisions: accounts decided and approved, raw, smoothed and expected rate.

    The further a smoothed rate lies from the expected one, the more its cell stands out.
    """
    cells, smoothed, expected = _smoothed(approval_cells(base, decision))
    return cells.select(
        *CELL,
        F.col("tried").alias("decided"),
        F.col("hits").alias("approved"),
        _raw_rate().alias("raw_rate"),
        smoothed.alias("smoothed_rate"),
        expected.alias("expected_rate"),
    )
