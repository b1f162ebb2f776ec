"""Predicting what a treatment will bring from earlier ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellmetrics.operators.common import clean_value, require_columns
from wellmetrics.sources.storage import saved

FEATURES = 1024
#: With fewer jobs there is no model.
LEAST_JOBS = 100
PENALTIES = (0.01, 0.1, 1.0)
#: The largest predicted change, as a power of e either way; keeps odd inputs from giving absurd rates.
LARGEST_CHANGE = 3.0
_LARGEST_LOG = 700.0


def _log(value: Column) -> Column:
    return F.when(value.isNotNull(), F.log1p(F.greatest(value, F.lit(0.0))))


def _described(jobs: DataFrame, before: str, measures: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """The jobs with what is known of them: measures on a log scale, and labels without case and outer blanks."""
    require_columns(jobs, [before, *measures, *labels])
    known = {f"x_{m}": F.coalesce(_log(clean_value(jobs, m)), F.lit(0.0)) for m in (before, *measures)}
    known |= {f"x_{c}": F.lower(F.trim(F.coalesce(F.col(c), F.lit("")))) for c in labels}
    return jobs.withColumns(known)


def learn_outcomes(jobs: DataFrame, before: str, after: str, measures: Sequence[str], labels: Sequence[str]) -> PipelineModel | None:
    """A model of how ``after`` follows from ``before``, numeric ``measures`` and text ``labels``; None with fewer than ``LEAST_JOBS`` that have both rates.

    It is linear in the logarithm of the change, and its penalty is the one of ``PENALTIES`` that does best on a fifth of these jobs. Labels are hashed, so it has the same size for any number of
    leases, companies or formations, and it can be saved and loaded like every pipeline model.
    """
    known = _described(jobs, before, measures, labels)
    known = known.withColumn("change", _log(clean_value(jobs, after)) - _log(clean_value(jobs, before))).where("change is not null")
    if known.limit(LEAST_JOBS).count() < LEAST_JOBS:
        return None
    hasher = FeatureHasher(inputCols=[f"x_{c}" for c in (before, *measures, *labels)], outputCol="features", numFeatures=FEATURES)
    linear = LinearRegression(labelCol="change", predictionCol="predicted_change", solver="l-bfgs")
    error = RegressionEvaluator(labelCol="change", predictionCol="predicted_change", metricName="mae")
    penalties = ParamGridBuilder().addGrid(linear.regParam, PENALTIES).build()
    search = TrainValidationSplit(estimator=linear, estimatorParamMaps=penalties, evaluator=error, trainRatio=0.8, seed=1)
    fit = search.fit(saved(hasher.transform(known).select("features", "change"))).bestModel
    return PipelineModel([hasher, fit])


def predict_outcomes(model: PipelineModel | None, jobs: DataFrame, before: str, measures: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """``jobs`` with the ``predicted`` rate after treatment. Without a model, the rate is expected to stay as it is."""
    if model is None:
        return jobs.withColumn("predicted", clean_value(jobs, before))
    change = F.greatest(F.least("predicted_change", F.lit(LARGEST_CHANGE)), F.lit(-LARGEST_CHANGE))
    predicted = F.expm1(F.least(_log(clean_value(jobs, before)) + change, F.lit(_LARGEST_LOG)))
    found = model.transform(_described(jobs, before, measures, labels)).withColumn("predicted", F.greatest(predicted, F.lit(0.0)))
    return found.select(*jobs.columns, "predicted")
