"""Find how few questions a screening form needs, by dropping the least useful one at a time.

Each step refits the class-weighted logistic regression without each of the questions that are
left, and drops the one without which the training loss is least. These fits differ only in the
questions they use, so all of them take their Newton steps together: one pass over the rows
adds up the loss, slope and curvature of every fit. The driver gets these sums, whose number
depends on the number of questions only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.indicators import INDICATORS
from screenwise.plans import models as md
from screenwise.plans.model_jobs import train_and_held_rows

# A fit ends when the next Newton step would change its loss by less than this share.
PRECISION = 1e-12
# A step that raises the loss by more than this share is halved; less is rounding.
ROUNDING = 1e-10


def _summed(rows: DataFrame, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``values`` of blocks of rows, always equally many, added up over all rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = values(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": pa.array(np.arange(len(total))), "value": pa.array(total)})

    sums = rows.mapInArrow(add, "i bigint, value double").groupBy("i").agg(F.sum("value").alias("value"))
    return sums.toArrow().sort_by("i")["value"].to_numpy()


def _objective(rows: DataFrame, points: np.ndarray, c: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Loss, slope and curvature at each point (intercept, then coefficients); rows end in label and weight."""
    models, terms = points.shape

    def values(block: np.ndarray) -> np.ndarray:
        x, y, w = np.column_stack([np.ones(len(block)), block[:, :-2]]), block[:, -2:-1], block[:, -1:]
        linear = x @ points.T
        p = np.exp(-np.logaddexp(0, -linear))
        loss = (w * (np.logaddexp(0, linear) - y * linear)).sum(axis=0)
        curves = [x.T @ (x * v[:, None]) for v in (w * p * (1 - p)).T]
        return np.concatenate([loss, ((w * (p - y)).T @ x).ravel(), np.ravel(curves)])

    loss, slope, curve = np.split(c * _summed(rows, values), [models, models * (1 + terms)])
    penalised = np.arange(terms) > 0  # all but the intercept
    beta = points * penalised
    return (
        loss + 0.5 * (beta**2).sum(axis=1),
        slope.reshape(models, terms) + beta,
        curve.reshape(models, terms, terms) + np.diag(penalised.astype(float)),
    )


def least_losses(rows: DataFrame, starts: np.ndarray, used: np.ndarray, c: float) -> tuple[np.ndarray, np.ndarray]:
    """The least loss of each fit and where it is. ``used`` tells the terms of each fit; others start, and stay, at 0."""
    points, steps, least = starts.copy(), np.zeros_like(starts), np.full(len(starts), np.inf)
    open_fits = list(range(len(starts)))
    while open_fits:
        going_on = []
        for k, loss, slope, curve in zip(open_fits, *_objective(rows, (points + steps)[open_fits], c)):
            if not loss <= least[k] * (1 + ROUNDING):
                steps[k] /= 2
                going_on.append(k)
                continue
            points[k], least[k], on = points[k] + steps[k], loss, used[k]
            steps[k] = 0
            steps[k, on] = -np.linalg.solve(curve[np.ix_(on, on)], slope[on])
            if -slope @ steps[k] > PRECISION * loss:
                going_on.append(k)
            else:
                points[k] += steps[k]
        open_fits = going_on
    return least, points


def drop_questions(train: DataFrame, held: DataFrame, features: Sequence[str] = INDICATORS, c: float = 1.0) -> DataFrame:
    """For each number of questions, all down to one: the question just dropped, the loss, and class-1 F1 on ``held``.

    Both tables need the features and a 0/1 ``label``. Of equal losses the earlier feature
    goes. Held rows have no say in what is dropped; without any of class 1 the F1 is 0.
    """
    counts = {float(r.label): r["count"] for r in train.where("label in (0, 1)").groupBy("label").count().collect()}
    if len(counts) < 2:
        raise ValueError("training rows of both classes are needed")
    weight, n_rows = md.class_weight_column(counts, "logistic_regression")
    columns = [F.col(name).cast("double").alias(name) for name in [*features, "label"]]
    rows = train.select(*columns).withColumn("weight", weight)
    rows = rows.repartition(md.fit_partitions(n_rows)).persist(StorageLevel.MEMORY_AND_DISK)

    used = np.ones(len(features) + 1, bool)
    losses, points = least_losses(rows, np.zeros((1, len(used))), used[None], c)
    steps = [(None, losses[0], points[0])]
    while used.sum() > 2:
        candidates = np.flatnonzero(used)[1:]
        without = used & (np.arange(len(used)) != candidates[:, None])
        losses, points = least_losses(rows, steps[-1][2] * without, without, c)
        best = int(np.argmin(losses))
        used = without[best]
        steps.append((features[candidates[best] - 1], losses[best], points[best]))
    rows.unpersist()

    models = np.array([point for _, _, point in steps])

    def outcomes(block: np.ndarray) -> np.ndarray:
        found, true = models[:, 0] + block[:, :-1] @ models[:, 1:].T > 0, block[:, -1:] == 1
        return np.concatenate([(found & true).sum(axis=0), (found != true).sum(axis=0)]).astype(float)

    sums = _summed(held.select(*columns), outcomes)
    hits, misses = np.split(sums if len(sums) else np.zeros(2 * len(steps)), 2)
    f1 = 2 * hits / np.maximum(2 * hits + misses, 1)
    table = [(len(features) - i, dropped, float(loss), float(f1[i])) for i, (dropped, loss, _) in enumerate(steps)]
    return train.sparkSession.createDataFrame(table, "questions int, dropped string, loss double, f1 double")


def shorten_questionnaire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the survey's model fares with ever fewer of its questions."""
    return drop_questions(*train_and_held_rows(spark, tables_dir))
