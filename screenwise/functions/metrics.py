"""Class-1 F1, confusion counts and class weights as plain aggregates.

The F1 here is that of class 1 only, ``2TP / (2TP + FP + FN)``, and 0 when the
denominator is 0. MLlib's evaluator ``"f1"`` is a weighted mean over both classes
and is a different metric, so it is not used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def f1_from_counts(tp: Column, fp: Column, fn: Column) -> Column:
    den = 2 * tp + fp + fn
    return F.when(den == 0, F.lit(0.0)).otherwise((2 * tp).cast("double") / den.cast("double"))


def confusion_aggs(label: Column, prediction: Column) -> list[Column]:
    """tp, fp, fn, tn as bigint aggregates of a 0/1 label and prediction."""
    y = label == 1
    p = prediction == 1
    return [
        F.count_if(y & p).cast("bigint").alias("tp"),
        F.count_if(~y & p).cast("bigint").alias("fp"),
        F.count_if(y & ~p).cast("bigint").alias("fn"),
        F.count_if(~y & ~p).cast("bigint").alias("tn"),
    ]


def confusion(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """Confusion counts and class-1 F1, per group of ``by`` (or overall)."""
    grouped = df.groupBy(*by) if by else df.groupBy()
    out = grouped.agg(*confusion_aggs(F.col(label), F.col(prediction)))
    return out.withColumn("f1", f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")))


def class_f1(df: DataFrame, label: str, prediction: str) -> float:
    """Class-1 F1 of a scored DataFrame, as a Python float (one small aggregate)."""
    row = confusion(df, label, prediction).select("f1").first()
    return float(row.f1) if row is not None else 0.0


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class: ``rows`` and ``weight = n / (K * rows)``, so weights sum to n."""
    from pyspark.sql import Window

    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    every = Window.partitionBy()
    return counts.select(
        label,
        "rows",
        (
            F.sum("rows").over(every).cast("double")
            / (F.count(F.lit(1)).over(every) * F.col("rows")).cast("double")
        ).alias("weight"),
    )


def with_balanced_weights(df: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    """Attach balanced class weights of ``df``'s own rows as ``weight_col``.

    The weight table has one row per class, so it is broadcast.
    """
    w = balanced_weights(df, label).select(label, F.col("weight").alias(weight_col))
    return df.join(F.broadcast(w), label)


def negative_positive_ratio(df: DataFrame, label: str) -> DataFrame:
    """One row: negatives, positives and their ratio (null without positives)."""
    return df.agg(
        F.count_if(F.col(label) == 0).cast("bigint").alias("negatives"),
        F.count_if(F.col(label) == 1).cast("bigint").alias("positives"),
    ).withColumn(
        "ratio",
        F.when(F.col("positives") == 0, F.lit(None).cast("double")).otherwise(
            F.col("negatives").cast("double") / F.col("positives").cast("double")
        ),
    )


def ratio_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class: weight negatives/positives for label 1 and 1 for label 0."""
    from pyspark.sql import Window

    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_rows"))
    every = Window.partitionBy()
    neg = F.sum(F.when(F.col(label) == 0, F.col("_rows")).otherwise(0)).over(every)
    pos = F.sum(F.when(F.col(label) == 1, F.col("_rows")).otherwise(0)).over(every)
    return counts.select(
        label,
        F.when((F.col(label) == 1) & (pos > 0), neg.cast("double") / pos.cast("double")).otherwise(F.lit(1.0)).alias("weight"),
    )
