"""Whether the offer steps of the offer test were drawn fairly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerwatch.functions import ship_with_tasks
from offerwatch.operators.keys import KEY

ship_with_tasks(__name__)

#: Draws for each attribute. The share of 4,000 draws strays from the true one by 0.03 once in 10,000 times.
DRAWS = 4000
SEED = 2024

ATTRIBUTES = {
    "segment": F.col,
    "province": F.col,
    "credit_limit": lambda name: F.col(name).cast("string"),
    "open_year": lambda name: F.year("open_date").cast("string"),
}


def chi_squared(counts: np.ndarray) -> np.ndarray:
    """Pearson's statistic of tables of values (last but one axis) against steps (last axis)."""
    rows, steps, total = counts.sum(-1, keepdims=True), counts.sum(-2, keepdims=True), counts.sum((-2, -1), keepdims=True)
    expected = rows * steps / total
    return ((counts - expected) ** 2 / expected).sum((-2, -1))


def dealt_anew(values: np.ndarray, steps: np.ndarray, draws: int = DRAWS, seed: int = SEED) -> np.ndarray:
    """Tables that arise when all steps are dealt anew, given how many accounts each value and step has.

    Dealing out a shuffled pack gives the first value's accounts a hypergeometric number of each
    step, the second value's one of what is left, and so on. No account has to be touched.
    """
    random, left = np.random.default_rng(seed), np.tile(steps, (draws, 1))
    tables = np.zeros((draws, len(values), len(steps)), np.int64)
    for v, wanted in enumerate(values[:-1]):
        still = np.full(draws, wanted)
        for s in range(len(steps)):
            others = left[:, s + 1 :].sum(1)
            tables[:, v, s] = random.hypergeometric(left[:, s], others, still) if s + 1 < len(steps) else still
            still = still - tables[:, v, s]
        left -= tables[:, v]
    tables[:, -1] = left
    return tables


def offer_assignment_balance(base: DataFrame, offer_assignment: DataFrame) -> DataFrame:
    """Per attribute known before the draw, how far the offer steps depend on it, and by what chance.

    ``p_value`` is the share of deals of the same steps to the same accounts that depend on the
    attribute at least as much: small values speak against a fair draw. Accounts with several steps,
    or several values of the attribute, are left out for it. Spark counts accounts per value and
    step; only these counts, a few values by a few steps, meet in one task per attribute.
    """

    def single(rows: DataFrame, value: str) -> DataFrame:
        found = rows.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min(value).alias(value), F.max(value).alias("other"))
        return found.where(F.col(value) == F.col("other")).drop("other")

    steps = single(offer_assignment, "offer_step")
    named = [F.struct(F.lit(name).alias("attribute"), text(name).alias("value")) for name, text in ATTRIBUTES.items()]
    known = base.where(F.col(KEY).isNotNull()).select(KEY, F.inline(F.array(*named)))
    one = known.groupBy(KEY, "attribute").agg(F.min("value").alias("value"), F.max("value").alias("other"))
    counts = one.where(F.col("value") == F.col("other")).join(steps, KEY).groupBy("attribute", "value", "offer_step").count()

    def judged(rows: pd.DataFrame) -> pd.DataFrame:
        table = rows.pivot_table(index="value", columns="offer_step", values="count", fill_value=0).sort_index().to_numpy().astype(np.int64)
        statistic, p_value = 0.0, 1.0
        if min(table.shape) > 1:
            statistic = float(chi_squared(table))
            drawn = chi_squared(dealt_anew(table.sum(1), table.sum(0)))
            p_value = float((drawn >= statistic * (1 - 1e-9)).mean())
        return pd.DataFrame({"attribute": [rows["attribute"][0]], "accounts": [table.sum()], "statistic": [statistic], "p_value": [p_value]})

    found = counts.groupBy("attribute").applyInPandas(judged, "attribute string, accounts long, statistic double, p_value double")
    every = base.sparkSession.createDataFrame([(name,) for name in ATTRIBUTES], "attribute string")
    return every.join(found, "attribute", "left").fillna({"accounts": 0, "statistic": 0.0, "p_value": 1.0})
