"""Outcomes, rescoring and exports on records made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from screenwise.indicators import INDICATORS
from screenwise.plans import outcome_jobs, results_jobs
from screenwise.plans.scoring import load_model, rule_model
from screenwise.sources.tables import RECORD_SCHEMA

FOLLOWUPS = "followup_id long, topic string, kafka_partition int, kafka_offset long, outcome_date date, outcome int"


def payload(bmi):
    return ("{" + ",".join(f'"{n}": {bmi if n == "BMI" else 1}' for n in INDICATORS) + "}").encode()


def record(offset, day, bmi, key=b"site-1"):
    return ("t", 0, offset, dt.datetime(2026, 3, day, 12), key, payload(bmi))


def test_each_message_has_its_last_outcome(spark):
    records = [
        record(1, 1, 20),
        record(1, 1, 20),  # a copy
        record(2, 1, 21),
        record(3, 2, 22),
        record(4, 2, 22),  # the message before, sent again
        record(5, 2, 90),
        record(6, 3, 23, None),
        record(7, 3, 23, b"site-2"),  # the same answers from somewhere else
        ("t", 0, 8, dt.datetime(2026, 3, 3), b"site-1", b"junk"),
    ]
    date = lambda day: dt.date(2026, 4, day)
    entries = [
        (1, 1, date(1), 1),
        (2, 2, date(5), 1),
        (9, 2, date(4), 0),  # a later number for an earlier day changes nothing
        (3, 3, date(1), 0),
        (4, 4, date(1), 1),  # a correction on the same day, under the other position
        (5, 5, date(1), 1),
        (6, 5, date(2), None),  # withdrawn
        (7, 6, date(1), 0),
        (7, 6, date(1), 0),
        (8, 99, date(1), 1),  # of no stored message
    ]
    followups = spark.createDataFrame([(i, "t", 0, offset, day, outcome) for i, offset, day, outcome in entries], FOLLOWUPS)
    found = outcome_jobs.messages_with_outcomes(spark.createDataFrame(records, RECORD_SCHEMA), followups)
    assert {r.kafka_offset: r.outcome for r in found.collect()} == {1: 1, 2: 1, 3: 1, 5: None, 6: 0, 7: None}

    scored = found.withColumn("prediction", (F.col("kafka_offset") != 2).cast("double"))
    days = {r.day.day: r.asDict() for r in outcome_jobs.accuracy_by_day(scored).collect()}
    assert (days[1]["messages"], days[1]["known"], days[1]["accuracy"], days[1]["f1"]) == (2, 2, 0.5, pytest.approx(2 / 3))
    assert (days[2]["messages"], days[2]["known"], days[2]["accuracy"]) == (2, 1, 1.0)
    assert (days[3]["messages"], days[3]["known"], days[3]["accuracy"], days[3]["f1"]) == (2, 1, 0.0, 0.0)
    nothing = outcome_jobs.accuracy_by_day(scored.withColumn("outcome", F.lit(None).cast("int")))
    assert {(r.known, r.accuracy, r.f1) for r in nothing.collect()} == {(0, None, None)}


def labelled(spark, rule):
    """Forty messages a day for ten days, labelled by a rule over day and number."""
    rows = [("t", 0, d * 40 + i, dt.datetime(2026, 3, d, 1), *[float(i % 2 if n == "HighBP" else 1) for n in INDICATORS], rule(d, i)) for d in range(1, 11) for i in range(40)]
    names = ["topic", "kafka_partition", "kafka_offset", "msg_ts", *INDICATORS, "label"]
    return spark.createDataFrame(rows, names)


def test_the_newest_days_decide_between_models(spark, scratch):
    path = os.path.join(scratch, "model")
    rows = labelled(spark, lambda d, i: i % 2)
    found = {r.model: r for r in outcome_jobs.retrain(rule_model(999), 5, rows, path).collect()}
    assert (found["retrained"].fit_rows, found["retrained"].held_rows, found["retrained"].f1, found["retrained"].chosen) == (120, 280, 1.0, True)
    assert (found["current"].fit_rows, found["current"].f1, found["current"].chosen) == (5, 0.0, False)
    better = load_model(path)
    # A model as good as the new one stays.
    assert {r.model: r.chosen for r in outcome_jobs.retrain(better, 5, rows, path).collect()} == {"current": True, "retrained": False}


def test_held_messages_take_no_part_in_the_fit(spark, scratch):
    path = os.path.join(scratch, "model")
    turned = labelled(spark, lambda d, i: i % 2 if d <= 3 else 1 - i % 2)  # the held days say the opposite
    found = {r.model: r.f1 for r in outcome_jobs.retrain(rule_model(0), 5, turned, path).collect()}
    assert found == {"current": pytest.approx(2 / 3), "retrained": 0.0}


def test_nothing_is_saved_without_both_outcomes(spark, scratch):
    path = os.path.join(scratch, "model")
    for rows in (labelled(spark, lambda d, i: int(d > 3)), labelled(spark, lambda d, i: 1), labelled(spark, lambda d, i: 1).limit(0)):
        with pytest.raises(ValueError, match="both kinds"):
            outcome_jobs.retrain(rule_model(), 5, rows, path)
    assert not os.path.exists(path)


def files(path):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_rescoring_replaces_only_later_days(spark, scratch):
    path = os.path.join(scratch, "scores")
    records = spark.createDataFrame([record(i, 1 + i % 5, 60 + i) for i in range(20)] * 2, RECORD_SCHEMA)
    results_jobs.write_scores_by_day(records, rule_model(0), "old", path)
    before = files(path)
    read = lambda: sorted(tuple(r) for r in spark.read.schema(results_jobs.RESULTS).parquet(path).select("day", "kafka_offset", "model", "prediction").collect())
    results_jobs.rescore_from(records, rule_model(999), "new", path, dt.date(2026, 3, 4))
    once = read()
    assert once == sorted((dt.date(2026, 3, 1 + i % 5), i, *(("new", 0.0) if i % 5 >= 3 else ("old", 1.0))) for i in range(20))
    kept = {name: time for name, time in before.items() if any(f"day=2026-03-0{d}" in name for d in (1, 2, 3))}
    assert len(kept) >= 3 and kept.items() <= files(path).items()
    results_jobs.rescore_from(records, rule_model(999), "new", path, dt.date(2026, 3, 4))
    results_jobs.rescore_from(records, rule_model(0), "later", path, dt.date(2026, 3, 6))
    assert read() == once


def test_exports_are_written_back_with_the_returned_predictions(spark, tiny, scratch):
    found = results_jobs.score_csv_exports(spark, tiny, scratch).collect()
    written = os.path.join(scratch, "scored")
    for name in {r.file_name for r in found}:
        table = spark.read.option("header", True).csv(os.path.join(written, f"file_name={name}"))
        assert table.columns == [*INDICATORS, "prediction"]
        as_text = lambda p: None if p is None else str(p)
        assert sorted(map(str, (r.prediction for r in table.collect()))) == sorted(str(as_text(r.prediction)) for r in found if r.file_name == name)
    assert os.path.isdir(os.path.join(scratch, "rejects"))


def test_incomplete_rows_get_no_prediction(spark):
    rows = spark.createDataFrame([(1, *[1.0] * 21), (2, None, *[1.0] * 20), (3, *[1.0] * 20, float("nan"))], ["line_no", *INDICATORS])
    scored = results_jobs.score_complete_rows(rows, rule_model(0)).collect()
    assert {r.line_no: r.prediction for r in scored} == {1: 1.0, 2: None, 3: None}
    assert {r.line_no: r.HighBP for r in scored} == {1: 1.0, 2: None, 3: 1.0}


def test_calibrated_risks_add_up(spark, tiny):
    """Over the rows they were calibrated on, risks add up to the outcomes and never fall as the score rises."""
    from screenwise.plans.model_jobs import survey_model, survey_rows_held_back
    from pyspark.ml.regression import IsotonicRegression

    live = results_jobs.calibrated_live_risk(spark, tiny).collect()
    assert live and all(0 <= r.risk <= 1 for r in live)
    model, _ = survey_model(spark, tiny)
    held = results_jobs.with_linear_score(model, survey_rows_held_back(spark, tiny).select("label", *INDICATORS)).select("linear_score", F.col("label").cast("double"))
    curve = IsotonicRegression(featuresCol="linear_score", labelCol="label").fit(held)
    risks = sorted((r.linear_score, r.prediction, r.label) for r in curve.transform(held).collect())
    assert sum(r[1] for r in risks) == pytest.approx(sum(r[2] for r in risks))
    assert all(a[1] <= b[1] + 1e-12 for a, b in zip(risks, risks[1:]))
