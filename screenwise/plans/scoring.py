"""Scoring batch or streaming tables with a saved model, a rule, or a Python object.

Scoring is row by row: any subset of rows scores the same, a batch and a stream
score the same, and the model's own feature order is used whatever the input
column order. A model is loaded once, before a stream starts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenwise.indicators import INDICATORS, RISK_THRESHOLD, RISK_WEIGHTS, risk_sql
from screenwise.plans.models import assembler, feature_order


def rule_model(threshold: float = RISK_THRESHOLD, features: Sequence[str] = INDICATORS) -> PipelineModel:
    """The fixed risk rule as a model: prediction 1.0 when the risk score reaches
    ``threshold``, else 0.0. It saves, loads and scores like a fitted model and
    runs entirely in SQL expressions."""
    rule = SQLTransformer(
        statement=f"SELECT *, CAST(({risk_sql()}) >= {threshold} AS DOUBLE) AS prediction FROM __THIS__"
    )
    return PipelineModel(stages=[assembler(features), rule])


def save_model(model: PipelineModel, path: str) -> None:
    """Save a model with its feature order, replacing any model at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, df: DataFrame, prediction_type: str = "double") -> DataFrame:
    """``df``'s columns plus ``prediction``; works on batch and streaming frames.

    Intermediate model columns (features, raw scores, probabilities) are dropped.
    """
    out = model.transform(df)
    return out.select(*[F.col(f"`{c}`") for c in df.columns], F.col("prediction").cast(prediction_type).alias("prediction"))


def python_model_udf(make_model: Callable[[], object], batch_size: int = 4096):
    """A vectorised UDF scoring a 2-D float array with ``make_model().predict``.

    ``make_model`` builds the model object once per Python worker; batches of
    rows arrive through Arrow, never one row at a time.
    """

    # Ship the model factory's code with the UDF, so workers need not have this
    # library installed to rebuild the model object.
    import sys

    from pyspark import cloudpickle

    for name in {make_model.__module__, __name__}:
        module = sys.modules.get(name)
        if module is not None and name != "__main__":
            cloudpickle.register_pickle_by_value(module)

    def make_predict_fn():
        model = make_model()

        def predict(inputs: np.ndarray) -> np.ndarray:
            return np.asarray(model.predict(inputs), dtype=np.float32).reshape(-1)

        return predict

    return predict_batch_udf(make_predict_fn, return_type=T.FloatType(), batch_size=batch_size, input_tensor_shapes=[[len(INDICATORS)]])


def score_with_python_model(
    df: DataFrame, make_model: Callable[[], object], features: Sequence[str] = INDICATORS
) -> DataFrame:
    """``df`` plus a 32-bit float ``prediction`` from a single-process model object."""
    udf = python_model_udf(make_model)
    vec = F.array(*[F.col(f).cast("float") for f in features])
    return df.withColumn("prediction", udf(vec))


class LinearRule:
    """A model object scoring ``x . w >= threshold`` as 1.0, else 0.0."""

    def __init__(self, weights: Sequence[float], threshold: float):
        self.w = np.asarray(weights, dtype=np.float64)
        self.threshold = float(threshold)

    def predict(self, x: np.ndarray) -> np.ndarray:
        return (np.asarray(x, dtype=np.float64) @ self.w >= self.threshold).astype(np.float32)


def risk_rule_object() -> LinearRule:
    """The fixed risk rule as a Python model object."""
    return LinearRule([RISK_WEIGHTS.get(name, 0) for name in INDICATORS], RISK_THRESHOLD)
