"""Class-weighted binary classifiers as MLlib pipelines.

Every fitted model is a ``PipelineModel`` whose first stage is a
``VectorAssembler`` over the indicators in their fixed order, so a saved model
carries its feature order and scores any table by column name.

Families and their parameters (the search grid of each is in :data:`GRIDS`):

* ``logistic_regression``: L2 logistic regression minimising
  ``0.5 |beta|^2 + C sum_i w_i logloss_i`` (intercept not penalised), which in
  MLlib's averaged form is ``regParam = 1 / (C sum_i w_i)`` without
  standardisation. Balanced class weights.
* ``random_forest``: gini forest with bootstrap samples, ``floor(sqrt(d))``
  features per split, balanced class weights. Unlimited depth maps to MLlib's
  deepest tree (30); a minimum of ``s`` rows to split maps to at least
  ``max(1, s // 2)`` rows per child.
* ``boosted_trees``: gradient-boosted trees, positive rows weighted by the
  negative-to-positive ratio of the rows fitted.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.indicators import INDICATORS

# Families in the order they are searched; the earlier family wins a tie.
FAMILY_ORDER = ("logistic_regression", "random_forest")
OPTIONAL_FAMILIES = ("boosted_trees",)

# Search grids, parameter names sorted alphabetically, the last varying fastest.
GRIDS: dict[str, dict[str, list[Any]]] = {
    "logistic_regression": {"C": [0.1, 1.0, 10.0]},
    "random_forest": {"max_depth": [10, 20, None], "min_samples_split": [2, 5], "n_estimators": [100, 200]},
    "boosted_trees": {"learning_rate": [0.01, 0.1], "max_depth": [3, 6], "n_estimators": [100, 200]},
}

MAX_TREE_DEPTH = 30
DEFAULT_SEED = 7

# Rows per partition of fitting data. Iterative learners run one job per
# iteration or tree level, so small inputs are packed into few partitions and
# large ones are spread at this size.
ROWS_PER_PARTITION = 25_000

# Boosted trees run hundreds of jobs with little work a row, and every task
# reports some kilobytes to the driver, so their partitions hold more rows.
BOOSTED_ROWS_PER_PARTITION = 100_000


def fit_partitions(n_rows: int, family: str | None = None) -> int:
    """Partitions for fitting ``n_rows``: a function of the row count and family only,
    so a seeded learner sees the same partitioning whatever the input layout."""
    size = BOOSTED_ROWS_PER_PARTITION if family == "boosted_trees" else ROWS_PER_PARTITION
    return max(1, -(-n_rows // size))


def grid_candidates(family: str) -> list[dict[str, Any]]:
    """Every parameter combination of a family's grid, in grid order."""
    grid = GRIDS[family]
    names = sorted(grid)
    combos: list[dict[str, Any]] = [{}]
    for name in names:
        combos = [dict(c, **{name: v}) for c in combos for v in grid[name]]
    return combos


def assembler(features: Sequence[str] = INDICATORS) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def _stable_order(df: DataFrame, key_cols: Sequence[str] | None, partitions: int) -> DataFrame:
    """Fix partitioning and row order so a seeded tree learner is reproducible."""
    if not key_cols:
        return df.repartition(partitions)
    return df.repartition(partitions, *key_cols).sortWithinPartitions(*key_cols)


def tree_depth(max_depth: int | None) -> int:
    """The depth MLlib is given: none means unlimited, which is its deepest tree."""
    return MAX_TREE_DEPTH if max_depth is None else min(int(max_depth), MAX_TREE_DEPTH)


def estimator(family: str, params: Mapping[str, Any], n_rows: int, features: Sequence[str], seed: int):
    d = len(features)
    if family == "logistic_regression":
        c = float(params.get("C", 1.0))
        return LogisticRegression(
            featuresCol="features",
            labelCol="label",
            weightCol="weight",
            regParam=1.0 / (c * max(n_rows, 1)),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=int(params.get("max_iter", 500)),
            tol=1e-10,
        )
    if family == "random_forest":
        return RandomForestClassifier(
            featuresCol="features",
            labelCol="label",
            weightCol="weight",
            numTrees=int(params.get("n_estimators", 100)),
            maxDepth=tree_depth(params.get("max_depth")),
            minInstancesPerNode=max(1, int(params.get("min_samples_split", 2)) // 2),
            featureSubsetStrategy=str(int(math.floor(math.sqrt(d)))),
            impurity="gini",
            bootstrap=True,
            maxBins=128,
            maxMemoryInMB=1024,
            cacheNodeIds=True,
            seed=seed,
        )
    if family == "boosted_trees":
        return GBTClassifier(
            featuresCol="features",
            labelCol="label",
            weightCol="weight",
            maxIter=int(params.get("n_estimators", 100)),
            stepSize=float(params.get("learning_rate", 0.1)),
            maxDepth=int(params.get("max_depth", 3)),
            maxBins=128,
            seed=seed,
        )
    raise ValueError(f"unknown model family {family!r}")


def class_weight_column(counts: Mapping[float, int], family: str) -> tuple[Any, int]:
    """The weight column for a fit and the number of rows, from class counts.

    Balanced weights ``n / (K n_c)`` for logistic regression and forests; for
    boosted trees, positives weigh negatives/positives and negatives 1.
    """
    n = sum(counts.values())
    if family == "boosted_trees":
        neg, pos = counts.get(0.0, 0), counts.get(1.0, 0)
        weights = {c: (neg / pos if (c == 1.0 and pos) else 1.0) for c in counts}
    else:
        weights = {c: n / (len(counts) * k) for c, k in counts.items()}
    expr = F.lit(None).cast("double")
    for c, w in weights.items():
        expr = F.when(F.col("label") == F.lit(c), F.lit(float(w))).otherwise(expr)
    return expr, n


@dataclass
class Prepared:
    """Rows ready to fit one kind of model on, stored once for all its fits."""

    stored: DataFrame
    n_rows: int
    features: Sequence[str]

    def fit(self, family: str, params: Mapping[str, Any], seed: int = DEFAULT_SEED) -> PipelineModel:
        model = estimator(family, params, self.n_rows, self.features, seed).fit(self.stored)
        return PipelineModel(stages=[assembler(self.features), model])

    def release(self) -> None:
        self.stored.unpersist()


def prepare(
    rows: DataFrame,
    family: str,
    features: Sequence[str] = INDICATORS,
    label: str = "label",
    key_cols: Sequence[str] | None = None,
) -> Prepared:
    """Weigh and assemble ``rows`` for fits of one family, with weights computed from these rows.

    ``rows`` needs the feature columns and a 0/1 ``label``; ``key_cols`` fix
    the row order for seeded tree learners. Class counts come from one small
    aggregate; the rows are partitioned by their number.
    """
    extra = [k for k in (key_cols or []) if k not in features and k not in (label, "label")]
    data = rows.select(*features, F.col(label).cast("double").alias("label"), *extra)
    is_class = [F.count_if(F.col("label") == c).alias(f"n{c}") for c in (0, 1)]
    found = data.agg(*is_class, F.count(F.lit(1)).alias("n")).first()
    if found.n != found.n0 + found.n1:
        raise ValueError("labels must be 0 or 1")
    counts = {c: n for c, n in ((0.0, found.n0), (1.0, found.n1)) if n}
    weight, n_rows = class_weight_column(counts, family)
    prepared = assembler(features).transform(data.withColumn("weight", weight))
    ordered = _stable_order(prepared, key_cols, fit_partitions(n_rows, family))
    return Prepared(ordered.select("features", "label", "weight").persist(StorageLevel.MEMORY_AND_DISK), n_rows, features)


def fit(
    rows: DataFrame,
    family: str,
    params: Mapping[str, Any],
    features: Sequence[str] = INDICATORS,
    label: str = "label",
    key_cols: Sequence[str] | None = None,
    seed: int = DEFAULT_SEED,
) -> PipelineModel:
    """Fit one model on ``rows``; see :func:`prepare`."""
    prepared = prepare(rows, family, features, label, key_cols)
    try:
        return prepared.fit(family, params, seed)
    finally:
        prepared.release()


def first_rounds(model: PipelineModel, rounds: int) -> PipelineModel:
    """Boosted trees as they were after their first ``rounds``: each round only adds a tree."""
    *before, boosted = model.stages
    java, gateway = boosted._java_obj, SparkSession.active().sparkContext._gateway
    trees, weights = java.trees(), java.treeWeights()
    tree_type = gateway.jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel
    kept = gateway.new_array(tree_type, min(rounds, len(trees)))
    shares = gateway.new_array(gateway.jvm.double, len(kept))
    for i in range(len(kept)):
        kept[i], shares[i] = trees[i], weights[i]
    shorter = gateway.jvm.org.apache.spark.ml.classification.GBTClassificationModel(java.uid(), kept, shares)
    return PipelineModel(stages=[*before, GBTClassificationModel(java.copyValues(shorter, java.extractParamMap()))])


def predict(model: PipelineModel, df: DataFrame, probability: bool = False) -> DataFrame:
    """``df`` plus ``prediction`` (double); optionally ``probability`` of class 1."""
    out = model.transform(df)
    extra = [F.col("prediction").cast("double").alias("prediction")]
    if probability and "probability" in out.columns:
        from pyspark.ml.functions import vector_to_array

        extra.append(vector_to_array(F.col("probability")).getItem(1).alias("probability"))
    return out.select(*[F.col(c) for c in df.columns], *extra)


def feature_order(model: PipelineModel) -> list[str]:
    """The feature columns a saved model reads, in vector order."""
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            return list(stage.getInputCols())
    raise ValueError("model has no feature assembler")


def logistic_terms(model: PipelineModel) -> list[tuple[str, int, float]]:
    """(term, position, coefficient) of a fitted logistic regression, intercept first."""
    lr = model.stages[-1]
    names = feature_order(model)
    out = [("intercept", 0, float(lr.intercept))]
    out += [(n, i + 1, float(c)) for i, (n, c) in enumerate(zip(names, lr.coefficients.toArray()))]
    return out


def params_text(params: Mapping[str, Any]) -> str:
    """Parameters as sorted ``name=value`` text; unlimited depth is ``None``."""
    return ", ".join(f"{k}={params[k]}" for k in sorted(params))
