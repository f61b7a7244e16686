"""Outcomes learned after screening: how good live predictions were, and a model refitted on them.

Follow-up entries name a message by its topic position. An entry may correct or withdraw an
earlier one, and a message that a producer sent twice has entries under either position. The
outcome of a message is that of the last entry, by date and then entry number, under any of
its positions; a last entry without outcome withdraws it.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.functions.messages import with_decoded
from screenwise.functions.metrics import class_f1, confusion_aggs, f1_from_counts
from screenwise.indicators import INDICATORS
from screenwise.operators.survey import materialized, out_of_range
from screenwise.operators.topic_stats import POSITION
from screenwise.plans import models as md
from screenwise.plans.model_jobs import survey_model
from screenwise.plans.scoring import save_model, score
from screenwise.sources.tables import load_feature_spec, new_run_dir, read_records, read_table

HELD_DAYS = 7


def messages_with_outcomes(records: DataFrame, followups: DataFrame) -> DataFrame:
    """One row per scorable message: its first position, msg_ts, the indicators and ``outcome``.

    Records of one topic partition with an equal key and payload are one message sent again.
    ``outcome`` is null while unknown and when withdrawn. Payloads are decoded where they are
    read; what is shuffled is their digest and the indicators.
    """
    last = F.max(F.struct("outcome_date", "followup_id", "outcome"))
    entries = followups.groupBy(*POSITION).agg(last.alias("_entry"))
    decoded = with_decoded(records, "msg_value").where("valid").withColumn("_digest", F.sha2("msg_value", 256))
    known = decoded.select(*POSITION, "msg_ts", "msg_key", "_digest", *INDICATORS).join(entries, POSITION, "left")
    sent = known.groupBy("topic", "kafka_partition", "msg_key", "_digest").agg(
        F.min(F.struct("kafka_offset", "msg_ts")).alias("_first"),
        F.max("_entry").alias("_entry"),
        *[F.any_value(c).alias(c) for c in INDICATORS],
    )
    return sent.select(
        "topic", "kafka_partition", "_first.kafka_offset", "_first.msg_ts", *INDICATORS, F.col("_entry.outcome").alias("outcome")
    )


def accuracy_by_day(scored: DataFrame) -> DataFrame:
    """Per day of msg_ts: messages, those with a known outcome, and how their predictions compare with it.

    ``accuracy`` is null on days without known outcomes.
    """
    known = F.col("outcome").isNotNull()
    counts = scored.groupBy(F.to_date("msg_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(known).cast("bigint").alias("known"),
        *confusion_aggs(F.col("outcome"), F.col("prediction")),
    )
    right = F.col("tp") + F.col("tn")
    return counts.withColumn("accuracy", F.try_divide(right, F.col("known"))).withColumn(
        "f1", F.when(F.col("known") > 0, f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")))
    )


def live_prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the survey-trained model's predictions of live messages match the outcomes, by day."""
    model, _ = survey_model(spark, tables_dir)
    messages = messages_with_outcomes(read_records(spark, tables_dir), read_table(spark, tables_dir, "health_followups"))
    return accuracy_by_day(score(model, messages))


def _any(flags: list[Column]) -> Column:
    return reduce(Column.__or__, flags)


def retrain(current, current_rows: int, labelled: DataFrame, model_path: str, held_days: int = HELD_DAYS) -> DataFrame:
    """Fit a model on messages with known outcomes, compare it with ``current`` on the newest days and save the better one.

    ``labelled`` has topic position, msg_ts, the indicators and a 0/1 ``label``. The last
    ``held_days`` calendar days are held back from the fit; on a tie ``current`` stays.
    Fails, saving nothing, when the rows to fit on lack one of the labels.
    """
    spark = labelled.sparkSession
    day = F.to_date("msg_ts")
    newest = F.lit(labelled.agg(F.max(day).alias("day")).first().day).cast("date")
    held, train = labelled.where(day > F.date_sub(newest, held_days)), labelled.where(day <= F.date_sub(newest, held_days))
    labels = train.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("ones")).first()
    if not 0 < labels.ones < labels.rows:
        raise ValueError("the messages to train on need outcomes of both kinds")
    models = {"current": current, "retrained": md.fit(train, "logistic_regression", {"C": 1.0}, key_cols=POSITION)}
    held_rows = held.count()
    f1 = {name: class_f1(score(model, held), "label", "prediction") for name, model in models.items()}
    chosen = "retrained" if f1["retrained"] > f1["current"] else "current"
    save_model(models[chosen], model_path)
    fit_rows = {"current": current_rows, "retrained": labels.rows}
    return spark.createDataFrame(
        [(name, fit_rows[name], held_rows, f1[name], name == chosen) for name in models],
        "model string, fit_rows bigint, held_rows bigint, f1 double, chosen boolean",
    )


def retrain_on_live_outcomes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare the survey's model with one refitted on live messages; the better one is saved under ``out_dir``."""
    out_dir = out_dir or new_run_dir(spark, "retrain")
    spec = load_feature_spec(spark, tables_dir)
    messages = messages_with_outcomes(read_records(spark, tables_dir), read_table(spark, tables_dir, "health_followups"))
    outside = _any([out_of_range(F.col(s.feature).cast("double"), s.min_value, s.max_value) for s in spec])
    labelled = materialized(messages.where(F.col("outcome").isNotNull() & ~outside).withColumnRenamed("outcome", "label"), "live-outcomes")
    current, rows = survey_model(spark, tables_dir)
    return retrain(current, rows.count(), labelled, os.path.join(out_dir, "model"))
