"""Each case's risk of dying, from what is known at diagnosis."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.runtime import checkpoint_dir

OLDEST_AGE = 112
AGE_BENDS = (0, 40, 60, 80)
# Strength of the pull towards no effect, in cases; it matters less the more cases there are.
PRIOR_CASES = 5.0
GROUPS = ("sex", "department", "contagion_source")
LEAST_RISK = 1e-6


def _described(cases: DataFrame) -> DataFrame:
    """``cases`` with the model's numbers; an implausible age counts as missing."""
    known = F.when(F.col("age").between(0, OLDEST_AGE), F.col("age"))
    slopes = {f"_over_{bend}": F.coalesce(F.greatest(known - bend, F.lit(0)) / 10.0, F.lit(0.0))
              for bend in AGE_BENDS}
    return cases.withColumns(slopes | {"_no_age": known.isNull().cast("double")})


def fit_death_risk(cases: DataFrame) -> PipelineModel:
    """A logistic model of ``is_deceased``: slopes that change with age, and one effect per group value.

    Cases that look the same to the model are one row with a weight, so what
    the learner iterates over stays small however many cases there are.
    """
    checkpoint_dir(cases.sparkSession)
    alike = cases.groupBy(F.when(F.col("age").between(0, OLDEST_AGE), F.col("age")).alias("age"), *GROUPS,
                          F.col("is_deceased").cast("double").alias("label")) \
        .agg(F.count(F.lit(1)).cast("double").alias("weight")).checkpoint()
    n_cases = alike.agg(F.sum("weight")).first()[0] or 1.0
    numbers = [f"{c}_number" for c in GROUPS]
    effects = [f"{c}_effect" for c in GROUPS]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(GROUPS), outputCols=numbers, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=numbers, outputCols=effects, handleInvalid="keep"),
        VectorAssembler(inputCols=[*[f"_over_{b}" for b in AGE_BENDS], "_no_age", *effects],
                        outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=PRIOR_CASES / n_cases, standardization=False,
                           maxIter=100),
    ]).fit(_described(alike))


def death_risk(model: PipelineModel, cases: DataFrame) -> DataFrame:
    """``cases`` with ``risk``, the estimated probability of dying, above 0 and below 1."""
    chance = vector_to_array("probability")[1]
    return model.transform(_described(cases)).select(
        *cases.columns, F.least(F.greatest(chance, F.lit(LEAST_RISK)), F.lit(1 - LEAST_RISK)).alias("risk"))
