"""Results kept as tables: live scores by day, scored CSV exports and calibrated risks."""

from __future__ import annotations

import datetime
import os

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.functions.messages import all_finite, with_decoded
from screenwise.indicators import INDICATORS
from screenwise.operators.survey import materialized
from screenwise.operators.topic_stats import POSITION, records_once
from screenwise.plans.csv_jobs import parsed_exports
from screenwise.plans.model_jobs import survey_model, survey_rows_held_back
from screenwise.plans.scoring import rule_model, score
from screenwise.sources.tables import new_run_dir, read_records

RESULTS = "day date, topic string, kafka_partition int, kafka_offset bigint, model string, prediction float"

# The day from which the refitted model's scores replace the earlier ones, unless another is given.
CHANGE_DAY = datetime.date(2026, 3, 16)


def valid_records(records: DataFrame) -> DataFrame:
    """Position, msg_ts and indicators of the records fit for scoring, exact repeats once."""
    decoded = with_decoded(records, "msg_value").where("valid")
    return records_once(decoded.select(*POSITION, "msg_ts", *INDICATORS))


# ---------------------------------------------------------------- scores by day


def write_scores_by_day(records: DataFrame, model: PipelineModel, name: str, path: str) -> None:
    """Score records and put them in the results table, in place of what it held for their days.

    Days without records here keep their files. Rows are dealt by day and position, so a
    busy day is written by several tasks and a quiet one by one.
    """
    scored = score(model, valid_records(records), "float").withColumn("day", F.to_date("msg_ts"))
    rows = scored.select("day", *POSITION, F.lit(name).alias("model"), "prediction").repartitionByRange("day", *POSITION)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def rescore_from(records: DataFrame, model: PipelineModel, name: str, path: str, first_day: datetime.date) -> None:
    """Replace the scores of all days from ``first_day`` on."""
    write_scores_by_day(records.where(F.col("msg_ts") >= F.lit(first_day).cast("timestamp_ntz")), model, name, path)


def rescore_history_after_model_change(
    spark: SparkSession, tables_dir: str, first_day: datetime.date = CHANGE_DAY, out_dir: str | None = None
) -> DataFrame:
    """Score all stored messages with the fixed rule, then those from ``first_day`` on with the survey's model."""
    path = os.path.join(out_dir or new_run_dir(spark, "scores-by-day"), "scores")
    records = read_records(spark, tables_dir)
    write_scores_by_day(records, rule_model(), "rule", path)
    rescore_from(records, survey_model(spark, tables_dir)[0], "logistic", path, first_day)
    return spark.read.schema(RESULTS).parquet(path).select("day", *POSITION, "model", "prediction")


# ---------------------------------------------------------------- CSV exports


def score_complete_rows(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a 32-bit ``prediction``, null where an indicator is null or not finite."""
    complete = all_finite([F.col(c) for c in INDICATORS])
    given = rows.withColumn("_given", F.struct(*INDICATORS)).withColumn("_complete", complete)
    filled = given.withColumns({c: F.when(F.col("_complete"), F.col(c)).otherwise(0.0) for c in INDICATORS})
    scored = score(model, filled, "float")
    prediction = F.when(F.col("_complete"), F.col("prediction")).alias("prediction")
    return scored.select(*[F.col(f"_given.{c}").alias(c) if c in INDICATORS else c for c in rows.columns], prediction)


def score_csv_exports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict for everyone listed in CSV exports and write each export back with predictions.

    ``<out_dir>/scored`` has one folder of CSV files per export, its name in the folder's,
    written by a single job; ``<out_dir>/rejects`` has the lines that do not parse.
    """
    out_dir = out_dir or new_run_dir(spark, "score-csv")
    rows, rejects = parsed_exports(spark, tables_dir)
    rejects.write.mode("overwrite").parquet(os.path.join(out_dir, "rejects"))
    model, _ = survey_model(spark, tables_dir)
    scored = materialized(score_complete_rows(rows, model).select("file_name", "line_no", *INDICATORS, "prediction"), "scored-exports")
    # Sorted by file and line, a large export is written by several tasks and a small one by one.
    dealt = scored.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no").drop("line_no")
    dealt.write.mode("overwrite").option("header", True).partitionBy("file_name").csv(os.path.join(out_dir, "scored"))
    return scored.select("file_name", "line_no", "prediction")


# ---------------------------------------------------------------- calibrated risk


def with_linear_score(model: PipelineModel, rows: DataFrame, name: str = "linear_score") -> DataFrame:
    """Add the model's linear score, whose sign decides the prediction."""
    raw = vector_to_array(F.col("rawPrediction"))[1]
    return model.transform(rows).select(*rows.columns, raw.alias(name))


def calibrated_live_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of people with a score like theirs who had the outcome, for everyone screened live.

    Class weights push the model's own probabilities up. Here its linear score is mapped to
    the outcomes of survey rows it was not fitted on, by the best function that never falls.
    """
    model, _ = survey_model(spark, tables_dir)
    held = with_linear_score(model, survey_rows_held_back(spark, tables_dir).select("label", *INDICATORS))
    held = materialized(held.select("linear_score", F.col("label").cast("double")), "calibration-rows")
    if not held.take(1):
        raise ValueError("no survey rows are left to calibrate with")
    curve = IsotonicRegression(featuresCol="linear_score", labelCol="label", predictionCol="risk").fit(held)
    live = valid_records(read_records(spark, tables_dir)).select(*POSITION, *INDICATORS)
    return curve.transform(with_linear_score(model, live)).select(*POSITION, "risk")
