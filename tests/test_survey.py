import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenwise.indicators import INDICATORS, LABEL, RAW_LABEL
from screenwise.operators import survey as sv
from screenwise.plans import survey_jobs as sj
from screenwise.sources.tables import SURVEY_SCHEMA, FeatureSpec, read_csv_table, write_csv_table

SPEC = [FeatureSpec(n, i + 1, "x", 0.0, 40.0 if n == "BMI" else 1.0) for i, n in enumerate(INDICATORS)]


def row(rid, label, **over):
    vals = {n: 0.0 for n in INDICATORS}
    vals["BMI"] = 20.0
    vals.update(over)
    return (rid, label, *[vals[n] for n in INDICATORS])


def test_clean_and_first_reasons(spark):
    # Made-up answer sheets, each exercising one rule.
    rows = [
        row(1, 0.0),
        row(1, 0.0),  # exact repeat counts once
        row(2, 2.0),  # label not 0/1
        row(3, None),  # null label
        row(4, 1.0, HighChol=None, BMI=99.0),  # missing wins over range
        row(5, 1.0, BMI=float("nan")),
        row(6, 1.0, BMI=41.0),
        row(7, 1.0, BMI=20.5),
        row(8, 0.0),
        row(8, 0.0, Smoker=1.0),  # two valid rows: ambiguous
        row(9, 1.0),
        row(9, 1.0, BMI=99.0),  # one valid row left: kept
    ]
    df = spark.createDataFrame(rows, SURVEY_SCHEMA)
    clean, rejects = sv.clean_and_rejects(df, SPEC)
    assert sorted(r.resp_id for r in clean.collect()) == [1, 9]
    got = sorted((r.resp_id, r.reason, r.feature) for r in rejects.collect())
    assert got == [
        (2, "label", None),
        (3, "label", None),
        (4, "missing", "HighChol"),
        (5, "missing", "BMI"),
        (6, "range", "BMI"),
        (7, "range", "BMI"),
        (8, "ambiguous", None),
        (8, "ambiguous", None),
        (9, "range", "BMI"),
    ]


def test_quality_report_matches_brute_force(spark):
    rows = [row(1, 0.0), row(1, 0.0), row(2, 1.0, BMI=None), row(3, 1.0, BMI=float("nan")), row(3, 1.0, BMI=50.0), row(4, 2.0)]
    df = spark.createDataFrame(rows, SURVEY_SCHEMA)
    rep = {r.column: r for r in sv.quality_report(df, SPEC).collect()}
    bmi = [r[3 + 2] for r in rows]
    assert rep["BMI"].rows == 6
    assert rep["BMI"].nulls == 1
    assert rep["BMI"].nans == 1
    assert rep["BMI"].out_of_range == 1
    assert rep["BMI"].distinct_values == len({("nan" if isinstance(x, float) and math.isnan(x) else x) for x in bmi if x is not None})
    assert rep[RAW_LABEL].out_of_range == 1
    assert rep["__rows__"].repeated_rows == 1
    assert rep["__rows__"].repeated_ids == 1


def test_projection_keeps_order_and_nulls(spark):
    df = spark.createDataFrame([row(1, 1.0, HighBP=None)], SURVEY_SCHEMA)
    out = sv.feature_label_projection(df, list(reversed(SPEC))).first()
    assert out.DiabetesBinary == 1.0
    assert out.features[0] is None and len(out.features) == 21 and out.features[3] == 20.0


def test_prepared_sets_are_read_back_by_name(spark, scratch):
    """The written sets hold every labelled row once; the online one has no label, and header order does not matter."""
    rows = [(i, float(i % 2), *[float((i + k) % 7) for k in range(len(INDICATORS))]) for i in range(40)]
    sj.prepare_sets(spark.createDataFrame(rows, SURVEY_SCHEMA), scratch).collect()
    features = T.StructType([f for f in SURVEY_SCHEMA.fields if f.name in INDICATORS])
    labelled = T.StructType([T.StructField(LABEL, T.DoubleType()), *features])
    online = spark.read.option("header", True).csv(scratch + "/online")
    assert online.columns == list(INDICATORS)
    offline, online = read_csv_table(spark, scratch + "/offline", labelled), read_csv_table(spark, scratch + "/online", features)
    assert offline.columns == [LABEL, *INDICATORS] and (offline.count(), online.count()) == (32, 8)
    back = [tuple(r) for r in offline.drop(LABEL).collect()] + [tuple(r) for r in online.collect()]
    assert sorted(back) == sorted(r[2:] for r in rows)

    write_csv_table(offline.select(*reversed(offline.columns)), scratch + "/turned")
    turned = read_csv_table(spark, scratch + "/turned", labelled)
    assert sorted(map(tuple, turned.collect())) == sorted(map(tuple, offline.collect()))
