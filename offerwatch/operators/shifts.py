"""Dates on which a province's approval rate shifted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerwatch.functions import ship_with_tasks
from offerwatch.functions.rules import APPROVED, DECLINED
from offerwatch.operators.keys import KEY, decisions

ship_with_tasks(__name__)

#: What a further period must gain in log-likelihood.
PENALTY = 10.0


def _log_likelihood(approved: np.ndarray, decided: np.ndarray) -> np.ndarray:
    """Of decisions at their own observed rate; a rate of 0 or 1 is certain."""
    declined = decided - approved
    with np.errstate(divide="ignore", invalid="ignore"):
        a = np.where(approved > 0, approved * np.log(approved / decided), 0.0)
        return a + np.where(declined > 0, declined * np.log(declined / decided), 0.0)


def best_periods(approved: np.ndarray, decided: np.ndarray, penalty: float = PENALTY) -> list[tuple[int, int]]:
    """The split of days into periods with the greatest log-likelihood less `penalty` per further one.

    Takes the counts of each day in order; returns first and last day of each period. The best split
    up to a day extends the best one up to some earlier day by one period.
    """
    a, n = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (approved, decided))
    best, start = np.zeros(len(a)), np.zeros(len(a), int)
    for day in range(1, len(a)):
        scores = best[:day] + _log_likelihood(a[day] - a[:day], n[day] - n[:day]) - penalty
        start[day] = np.argmax(scores)
        best[day] = scores[start[day]]
    periods, day = [], len(a) - 1
    while day:
        periods.append((int(start[day]), day - 1))
        day = start[day]
    return periods[::-1]


def approval_rate_shifts(base: DataFrame, decision: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Successive periods of one approval rate each, per province.

    Spark counts the decisions of each province and day; only these counts, a row per day, meet in
    one task per province. Repeated rows count once.
    """
    counted = F.col(KEY).isNotNull() & F.col("decision_date").isNotNull() & F.col("decision_status").isin(APPROVED, DECLINED)
    made = decisions(decision, "decision_date", "decision_status").where(counted).distinct()
    lives = base.select(KEY, "province").dropna().distinct()
    approved = F.count_if(F.col("decision_status") == APPROVED)
    days = made.join(lives, KEY).groupBy("province", "decision_date").agg(F.count("*").alias("decided"), approved.alias("approved"))

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("decision_date", ignore_index=True)
        approved, decided = rows["approved"].to_numpy(), rows["decided"].to_numpy()
        periods = [
            (rows["province"][i], rows["decision_date"][i], rows["decision_date"][j], decided[i : j + 1].sum(), approved[i : j + 1].sum())
            for i, j in best_periods(approved, decided, penalty)
        ]
        return pd.DataFrame(periods, columns=["province", "period_start", "period_end", "decided", "approved"])

    schema = "province string, period_start date, period_end date, decided long, approved long"
    periods = days.groupBy("province").applyInPandas(split, schema)
    return periods.withColumn("approval_rate", F.col("approved") / F.col("decided"))
