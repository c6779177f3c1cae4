"""Propensity models over the campaign population, fitted with Spark ML.

Every model sees only base attributes (limit, offer, segment, province, account age), so
it can score any account before it responds or is decided. Features are derived inside the
fitted pipeline from the raw base columns: a scored table needs nothing but base rows, and a
what-if (a different offer) is just a different `offer_amount` fed to the same pipeline.

Training is a distributed logistic regression (L-BFGS over tree aggregates), so its cost grows
with the rows but no step gathers them in one place. Logistic regression with an intercept
also keeps the mean score equal to the observed rate on the data it was fitted to, which is
what a campaign planner sums when forecasting responses.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    QuantileDiscretizer,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerwatch.operators.keys import KEY, accounts, decisions
from offerwatch.operators.smoothing import NotConverged

LABEL = "label"
SCORE = "score"

# Columns derived from the raw base columns; NULLs become 0 with an indicator beside them.
_DERIVE = """
SELECT *,
       COALESCE(CAST(credit_limit AS DOUBLE), 0D) AS f_limit,
       COALESCE(CAST(offer_amount AS DOUBLE), 0D) AS f_offer,
       COALESCE(CAST(offer_amount AS DOUBLE) / NULLIF(CAST(credit_limit AS DOUBLE), 0D), 0D)
           AS f_offer_share,
       COALESCE(CAST(year(open_date) AS DOUBLE) + dayofyear(open_date) / 366D, 0D) AS f_opened,
       CAST(credit_limit IS NULL AS DOUBLE) AS f_limit_missing,
       CAST(offer_amount IS NULL AS DOUBLE) AS f_offer_missing,
       CAST(open_date IS NULL AS DOUBLE) AS f_opened_missing,
       COALESCE(upper(trim(segment)), '?') AS f_segment,
       COALESCE(upper(trim(province)), '?') AS f_province
FROM __THIS__
"""

_NUMERIC = ("f_limit", "f_offer", "f_offer_share", "f_opened",
            "f_limit_missing", "f_offer_missing", "f_opened_missing")
_CATEGORICAL = ("f_segment", "f_province")
_BANDED = ("f_limit", "f_offer", "f_offer_share", "f_opened")


def base_accounts(base: DataFrame) -> DataFrame:
    """One base row per distinct non-NULL account.

    An account stored several times keeps the smallest of its rows (compared column by
    column), so the choice is the same on every run and every recomputed task.
    """
    cols = [c for c in base.columns if c != KEY]
    return (
        base.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.min(F.struct(*cols)).alias("row"))
        .select(KEY, "row.*")
    )


def propensity_pipeline(bands: int = 8, reg: float = 1e-4, max_iter: int = 200) -> Pipeline:
    """Feature derivation, banding and one-hot coding, then a logistic regression.

    Numeric columns enter both as values and as quantile bands (`bands` each), so the model can
    follow a response that rises and then falls with the offer size. Each solver iteration is
    one pass over the data; the solver stops once the loss changes by less than a part in 10^5.
    """
    # Multi-column stages: all categories are indexed in one pass, all bands cut in another.
    indexer = StringIndexer(inputCols=list(_CATEGORICAL), outputCols=[f"{c}_ix" for c in _CATEGORICAL],
                            handleInvalid="keep")
    bander = QuantileDiscretizer(inputCols=list(_BANDED), outputCols=[f"{c}_band" for c in _BANDED],
                                 numBuckets=bands, handleInvalid="keep", relativeError=0.001)
    coded = [f"{c}_ix" for c in _CATEGORICAL] + [f"{c}_band" for c in _BANDED]
    encoder = OneHotEncoder(inputCols=coded, outputCols=[f"{c}_vec" for c in coded], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*_NUMERIC, *[f"{c}_vec" for c in coded]], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol=LABEL, regParam=reg, maxIter=max_iter, tol=1e-5)
    return Pipeline(stages=[SQLTransformer(statement=_DERIVE), indexer, bander, encoder, assembler, model])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """`rows` (base columns) with `score`, the modelled probability of the positive label."""
    scored = model.transform(rows)
    return scored.select(KEY, vector_to_array("probability")[1].alias(SCORE))


def fit(training: DataFrame, pipeline: Pipeline | None = None) -> PipelineModel:
    """The pipeline fitted to labelled rows; raises `NotConverged` if its solver ran out of steps.

    The pipeline scans its input once per stage and once per solver iteration, so `training`
    should be a stored table (`offerwatch.plans.writing.scratch_table`).
    """
    training = training.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = (pipeline or propensity_pipeline()).fit(training)
    finally:
        training.unpersist()
    solved = model.stages[-1]
    if solved.summary.totalIterations >= solved.getMaxIter():
        raise NotConverged(f"no settled model after {solved.getMaxIter()} iterations")
    return model


def response_training_set(base: DataFrame, call_record: DataFrame) -> DataFrame:
    """Distinct base accounts with `label` 1 when the account has any call row, else 0."""
    callers = accounts(call_record).withColumn("called", F.lit(1.0))
    return (
        base_accounts(base)
        .join(callers, KEY, "left")
        .select(*base.columns, F.coalesce("called", F.lit(0.0)).alias(LABEL))
    )


def approval_training_set(base: DataFrame, decision: DataFrame) -> DataFrame:
    """Distinct base accounts decided 'AP' or 'DL', with `label` 1 when any of those is 'AP'."""
    outcomes = (
        decisions(decision, "decision_status")
        .where(F.col("decision_status").isin("AP", "DL") & F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.max((F.col("decision_status") == "AP").cast("double")).alias(LABEL))
    )
    return base_accounts(base).join(outcomes, KEY, "inner").select(*base.columns, LABEL)


def offer_uplift(model: PipelineModel, rows: DataFrame, increase: float = 500.0) -> DataFrame:
    """Per row of `rows` (`base_accounts`): response score at its offer and at the offer raised by `increase`.

    The uplift is the difference. It reads what the fitted model says about offer size among
    otherwise similar accounts, so it is only as causal as the offers were assigned at random
    within segment, province and limit. Accounts without an offer get no uplift.

    Both scores come from one pass: the rows are scored, their offer is raised, and the same
    pipeline scores them again, with no join between the two.
    """
    money = rows.schema["offer_amount"].dataType
    at_offer = model.transform(rows).select(
        *rows.columns, F.col("offer_amount").alias("offered"), vector_to_array("probability")[1].alias("score_at_offer")
    )
    raised = at_offer.withColumn("offer_amount", (F.col("offer_amount") + F.lit(increase)).cast(money))
    return model.transform(raised).select(
        KEY,
        F.col("offered").alias("offer_amount"),
        F.col("offer_amount").alias("larger_offer_amount"),
        "score_at_offer",
        vector_to_array("probability")[1].alias("score_at_larger_offer"),
        F.when(
            F.col("offered").isNotNull(), vector_to_array("probability")[1] - F.col("score_at_offer")
        ).alias("uplift"),
    )
