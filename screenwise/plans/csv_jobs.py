"""Jobs over raw CSV export lines: ingestion, rejects, header audit and preparation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.indicators import INDICATORS, LABEL, RAW_LABEL
from screenwise.operators import survey as sv
from screenwise.operators.split import stratified_split
from screenwise.plans import survey_jobs as sj
from screenwise.sources import csv_exports as cx
from screenwise.sources.tables import new_run_dir, read_table, write_csv_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "survey_csv_lines").select("file_name", "line_no", "line")


def parsed_exports(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the good export lines, and the lines that do not parse."""
    return cx.parse_exports(_lines(spark, tables_dir))


def ingest_survey_csv_exports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed survey rows of the good export lines; bad lines are written to a rejects folder."""
    out_dir = out_dir or new_run_dir(spark, "ingest-csv")
    rows, rejects = parsed_exports(spark, tables_dir)
    rejects.write.mode("overwrite").parquet(os.path.join(out_dir, "rejects"))
    return rows


def survey_csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, rejects = cx.parse_exports(_lines(spark, tables_dir))
    return rejects


def survey_csv_header_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cx.header_audit(_lines(spark, tables_dir))


def prepare_sets_from_csv_exports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Offline/online split of the parsed export rows with label 0 or 1, each line
    its own row; writes both sets and returns rows per (side, label).

    The parsed rows are stored first, as the split reads them several times."""
    out_dir = out_dir or new_run_dir(spark, "prepare-csv")
    rows, _ = cx.parse_exports(_lines(spark, tables_dir))
    labelled = rows.where(sv.label_is_valid(F.col(RAW_LABEL))).withColumn("label", F.col(RAW_LABEL).cast("bigint"))
    parsed = sv.materialized(labelled, "parsed-csv")
    sides = stratified_split(parsed, "label", ["file_name", "line_no"], sj.HELD_FRACTION, sj.SIDE_SEED)
    stored = os.path.join(out_dir, "_sides")
    sides.write.mode("overwrite").parquet(stored)
    sides = spark.read.parquet(stored)
    offline = sv.rename_label(sides.where(F.col("side") == "offline")).select(LABEL, *INDICATORS)
    write_csv_table(offline, os.path.join(out_dir, "offline"))
    write_csv_table(sides.where(F.col("side") == "online").select(*INDICATORS), os.path.join(out_dir, "online"))
    return sides.groupBy("side", "label").agg(F.count(F.lit(1)).alias("rows"))
