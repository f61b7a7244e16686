import pytest
from pyspark.sql import functions as F

from screenwise.functions.metrics import balanced_weights, confusion, negative_positive_ratio, ratio_weights


def test_balanced_weights(spark):
    df = spark.createDataFrame([(0,)] * 16 + [(1,)] * 4, "label int")
    got = {r.label: (r.rows, r.weight) for r in balanced_weights(df, "label").collect()}
    assert got == {0: (16, 0.625), 1: (4, 2.5)}
    assert sum(r * w for r, w in got.values()) == 20


def test_negative_positive_ratio(spark):
    df = spark.createDataFrame([(0,)] * 16 + [(1,)] * 4, "label int")
    r = negative_positive_ratio(df, "label").first()
    assert (r.negatives, r.positives, r.ratio) == (16, 4, 4.0)
    w = {r.label: r.weight for r in ratio_weights(df, "label").collect()}
    assert w == {0: 1.0, 1: 4.0}
    none = negative_positive_ratio(spark.createDataFrame([(0,)], "label int"), "label").first()
    assert none.ratio is None


def test_class_one_f1(spark):
    rows = [(1, 1)] * 2 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 15
    r = confusion(spark.createDataFrame(rows, "y int, p int"), "y", "p").first()
    assert (r.tp, r.fp, r.fn, r.tn) == (2, 1, 2, 15)
    assert r.f1 == pytest.approx(4 / 7)


def test_f1_is_zero_without_positives(spark):
    r = confusion(spark.createDataFrame([(0, 0)] * 5, "y int, p int"), "y", "p").first()
    assert r.f1 == 0.0
