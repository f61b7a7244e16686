"""Survey preparation jobs: cleaning, profiles, exact stratified splits.

Every job takes ``(spark, tables_dir)`` and reads the tables it needs from that
folder; jobs that must leave files behind write them to a fresh run folder
under the session's checkpoint root (or a folder the caller passes).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.indicators import INDICATORS, LABEL, RAW_LABEL, SURVEY_KEY
from screenwise.operators import survey as sv
from screenwise.operators.split import (
    expand_copies,
    split_with_copies,
    stratified_folds,
    stratified_sample,
    stratified_split,
)
from screenwise.sources.tables import (
    load_feature_spec,
    new_run_dir,
    read_survey,
    read_table,
    write_csv_table,
)

# Default seeds of the three seeded steps; each split uses its own.
SIDE_SEED = 17
TRAIN_TEST_SEED = 29
FOLD_SEED = 43
HELD_FRACTION = 0.2
FOLDS = 2


def clean_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trainable survey: one valid row per respondent (see :func:`sv.clean_and_rejects`)."""
    spec = load_feature_spec(spark, tables_dir)
    clean, _ = sv.clean_and_rejects(read_survey(spark, tables_dir), spec)
    return clean


def survey_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct survey rows that cannot be trained on, with the first reason."""
    spec = load_feature_spec(spark, tables_dir)
    _, rejects = sv.clean_and_rejects(read_survey(spark, tables_dir), spec)
    return rejects


def clean_survey_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean table and its rejects as parquet; return the clean table read back."""
    out_dir = out_dir or new_run_dir(spark, "clean-survey")
    spec = load_feature_spec(spark, tables_dir)
    clean, rejects = sv.clean_and_rejects(read_survey(spark, tables_dir), spec)
    clean.write.mode("overwrite").parquet(os.path.join(out_dir, "clean"))
    rejects.write.mode("overwrite").parquet(os.path.join(out_dir, "rejects"))
    return spark.read.parquet(os.path.join(out_dir, "clean"))


def clean_survey_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey_rejects(spark, tables_dir)


def survey_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = load_feature_spec(spark, tables_dir)
    return sv.quality_report(read_survey(spark, tables_dir), spec)


def indicator_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.value_histogram(read_survey(spark, tables_dir), list(INDICATORS) + [RAW_LABEL])


def feature_label_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = load_feature_spec(spark, tables_dir)
    return sv.feature_label_projection(read_survey(spark, tables_dir), spec)


def feature_vector_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = load_feature_spec(spark, tables_dir)
    return sv.feature_positions(clean_survey(spark, tables_dir), spec)


# ---------------------------------------------------------------- splits


def labelled(clean: DataFrame) -> DataFrame:
    return clean.withColumn("label", F.col(RAW_LABEL).cast("int"))


@dataclass
class Assignments:
    """Where each keyed row went in the side split, the train/test split and the folds.

    Each step is a stored table of key, label and place, and the next step is built on it:
    the wide rows are neither read nor shuffled for a split.
    """

    sides: DataFrame
    train_test: DataFrame
    key: str

    @staticmethod
    def of(rows: DataFrame, key: str, fraction: float = HELD_FRACTION) -> "Assignments":
        sides = stratified_split(rows.select(key, "label"), "label", [key], fraction, SIDE_SEED)
        sides = sv.materialized(sides, "sides")
        offline = sides.where(F.col("side") == "offline").drop("side")
        tt = stratified_split(offline, "label", [key], fraction, TRAIN_TEST_SEED, kept="train", held="test")
        return Assignments(sides, sv.materialized(tt, "train-test"), key)

    def folds(self, k: int = FOLDS, seed: int = FOLD_SEED) -> DataFrame:
        train = self.train_test.where(F.col("side") == "train").drop("side")
        return stratified_folds(train, "label", [self.key], k, seed)


def survey_assignments(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Assignments]:
    """The labelled clean survey and where its rows go."""
    clean = labelled(clean_survey(spark, tables_dir))
    return clean, Assignments.of(clean, SURVEY_KEY)


def side_assignment(
    spark: SparkSession, tables_dir: str, fraction: float = HELD_FRACTION, seed: int = SIDE_SEED
) -> DataFrame:
    """Clean rows with ``side`` offline/online; all survey columns kept."""
    return stratified_split(labelled(clean_survey(spark, tables_dir)), "label", [SURVEY_KEY], fraction, seed)


def train_test_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline clean rows with ``side`` train/test; all survey columns kept."""
    clean, assigned = survey_assignments(spark, tables_dir)
    return clean.join(assigned.train_test, [SURVEY_KEY, "label"])


def fold_assignment(spark: SparkSession, tables_dir: str, k: int = FOLDS, seed: int = FOLD_SEED) -> DataFrame:
    """Train rows with ``fold`` in 0..k-1; all survey columns kept."""
    clean, assigned = survey_assignments(spark, tables_dir)
    return clean.join(sv.materialized(assigned.folds(k, seed), "folds"), [SURVEY_KEY, "label"])


def stratified_side_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return side_assignment(spark, tables_dir).select(SURVEY_KEY, "label", "side")


def stratified_train_test_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey_assignments(spark, tables_dir)[1].train_test.select(SURVEY_KEY, "label", "side")


def stratified_fold_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey_assignments(spark, tables_dir)[1].folds().select(SURVEY_KEY, "label", "fold")


def split_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (side, label) after the side split, the train/test split and the folds."""
    _, assigned = survey_assignments(spark, tables_dir)
    folds = assigned.folds().select(F.concat(F.lit("fold"), F.col("fold").cast("string")).alias("side"), "label")
    parts = assigned.sides.select("side", "label").unionByName(assigned.train_test.select("side", "label")).unionByName(folds)
    return parts.groupBy("side", "label").agg(F.count(F.lit(1)).alias("rows"))


def stratified_sample_by_outcome(
    spark: SparkSession, tables_dir: str, per_class: int = 1000, seed: int = SIDE_SEED
) -> DataFrame:
    sample = stratified_sample(labelled(clean_survey(spark, tables_dir)), "label", [SURVEY_KEY], per_class, seed)
    return sample.select(SURVEY_KEY, RAW_LABEL)


def multiclass_stratified_split(spark: SparkSession, tables_dir: str, seed: int = SIDE_SEED) -> DataFrame:
    """Per class of the embeddings table: total, kept and held under the quota rule."""
    emb = read_table(spark, tables_dir, "embeddings").select("vec_id", "label").where(F.col("label").isNotNull())
    sides = stratified_split(emb, "label", ["vec_id"], HELD_FRACTION, seed, kept="kept", held="held")
    return sides.groupBy("label").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("side") == "kept").cast("bigint").alias("kept"),
        F.count_if(F.col("side") == "held").cast("bigint").alias("held"),
    )


def imbalanced_label_split(
    spark: SparkSession, tables_dir: str, flag: str = "toxic", seed: int = SIDE_SEED
) -> DataFrame:
    """Documents split 80/20 stratified by a rare 0/1 flag of the labels table."""
    if flag not in ("toxic", "quality"):
        raise ValueError("flag must be toxic or quality")
    labels = read_table(spark, tables_dir, "labels").where(F.col(flag).isNotNull())
    rows = labels.select("doc_id", F.col(flag).cast("int").alias("label"))
    return stratified_split(rows, "label", ["doc_id"], HELD_FRACTION, seed).select("doc_id", "label", "side")


# ---------------------------------------------------------------- prepare


def eligible_survey(survey: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose label is 0 or 1, and the rest (rejects)."""
    ok = sv.label_is_valid(F.col(RAW_LABEL))
    return survey.where(ok), survey.where(~ok | F.col(RAW_LABEL).isNull())


def prepare_sets(
    survey: DataFrame, out_dir: str, fraction: float = HELD_FRACTION, seed: int = SIDE_SEED
) -> DataFrame:
    """Split labelled rows into offline (label renamed, then indicators) and online
    (indicators only) CSV sets plus a parquet rejects set; return counts per side.

    Repeated rows stay, each occurrence being one row. The split works on
    distinct rows with copy counts, and the counted rows are written to a scratch
    table so the writes and the counts reuse one computation.
    """
    spark = survey.sparkSession
    eligible, rejects = eligible_survey(survey)
    rows = eligible.withColumn("_label", F.col(RAW_LABEL).cast("bigint"))
    counted = split_with_copies(rows, "_label", fraction, seed)
    counted_path = os.path.join(out_dir, "_split")
    counted.write.mode("overwrite").parquet(counted_path)
    counted = spark.read.parquet(counted_path)
    base = counted.drop("_label")
    keep_cols = [c for c in base.columns if c not in ("_kept", "_held")]
    offline = expand_copies(base.select(*keep_cols, "_kept"), "_kept")
    online = expand_copies(base.select(*keep_cols, "_held"), "_held")
    write_csv_table(sv.rename_label(offline).select(LABEL, *INDICATORS), os.path.join(out_dir, "offline"))
    write_csv_table(online.select(*INDICATORS), os.path.join(out_dir, "online"))
    rejects.write.mode("overwrite").parquet(os.path.join(out_dir, "rejects"))
    counts = counted.groupBy("_label").agg(F.sum("_kept").alias("offline"), F.sum("_held").alias("online"))
    return counts.select(
        F.col("_label").alias("label"),
        F.inline(
            F.array(
                F.struct(F.lit("offline").alias("side"), F.col("offline").cast("bigint").alias("rows")),
                F.struct(F.lit("online").alias("side"), F.col("online").cast("bigint").alias("rows")),
            )
        ),
    ).select("side", "label", "rows")


def prepare_offline_online_sets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "prepare")
    return prepare_sets(read_survey(spark, tables_dir), out_dir)


def health_view_split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact per-class sizes of offline/online and train/test on the health view."""
    from screenwise.plans.health_view import read_health_view

    assigned = Assignments.of(labelled(read_health_view(spark, tables_dir)), "row_id")
    both = assigned.sides.select("side", "label").unionByName(assigned.train_test.select("side", "label"))
    return both.groupBy("side", "label").agg(F.count(F.lit(1)).alias("rows"))
