"""Profiles of the clean survey and checks of fixed threshold rules.

Threshold rules (the risk score, BMI) stand in for fitted models where a result
must be exactly checkable: their confusion counts, cross-validated F1 and the
selection of a best rule follow the same rules as the model search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenwise.functions.metrics import (
    balanced_weights,
    confusion,
    confusion_aggs,
    f1_from_counts,
    negative_positive_ratio as ratio_of,
)
from screenwise.functions.messages import all_finite
from screenwise.indicators import INDICATORS, RAW_LABEL, SURVEY_KEY, risk_score, RISK_THRESHOLD
from screenwise.operators.survey import out_of_range, stack_columns
from screenwise.plans import survey_jobs as sj
from screenwise.sources.tables import load_feature_spec, read_table

# Rule grid: (family, candidate, column or score, threshold), in grid order.
RULE_GRID = (
    [("risk", i, t) for i, t in enumerate([70, 75, 80, 85, 90])]
    + [("bmi", i, t) for i, t in enumerate([25, 30, 35])]
)
RULE_FAMILIES = ("risk", "bmi")


def _rule_value(family: str) -> Column:
    return risk_score() if family == "risk" else F.col("BMI")


def _held(key: str = SURVEY_KEY) -> Column:
    """The fixed held partition: key divisible by 5."""
    return F.pmod(F.col(key), F.lit(5)) == 0


def rule_confusion_and_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = sj.clean_survey(spark, tables_dir)
    scored = clean.select(
        F.when(_held(), F.lit("held")).otherwise(F.lit("kept")).alias("side"),
        F.col(RAW_LABEL).alias("label"),
        (risk_score() >= RISK_THRESHOLD).cast("int").alias("prediction"),
    )
    per_side = scored.groupBy("side").agg(*confusion_aggs(F.col("label"), F.col("prediction")))
    everything = per_side.groupBy().agg(
        F.lit("all").alias("side"), *[F.sum(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")]
    )
    both = per_side.unionByName(everything)
    return both.withColumn("f1", f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")))


def all_ones_baseline_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    sides = sj.side_assignment(spark, tables_dir).select(SURVEY_KEY, "label", "side")
    tt = sj.train_test_assignment(spark, tables_dir).select(SURVEY_KEY, F.col("side").alias("_tt"))
    joined = sides.join(tt, SURVEY_KEY, "left").select(
        "label", F.when(F.col("side") == "online", F.lit("online")).otherwise(F.col("_tt")).alias("side")
    )
    agg = joined.groupBy("side").agg(
        F.count_if(F.col("label") == 1).cast("bigint").alias("positives"), F.count(F.lit(1)).alias("rows")
    )
    return agg.withColumn(
        "f1",
        F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(
            2.0 * F.col("positives") / (F.col("positives") + F.col("rows"))
        ),
    )


def _candidate_predictions(rows: DataFrame, *group: Column) -> DataFrame:
    """One row per (input row, rule candidate) with its prediction.

    The expansion is narrow and the grouping that follows combines map-side,
    so the aggregate stays small enough for whole-stage code generation.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(family).alias("family"),
                F.lit(cand).alias("candidate"),
                F.lit(float(t)).alias("threshold"),
                (_rule_value(family) >= t).alias("p"),
            )
            for family, cand, t in RULE_GRID
        ]
    )
    return rows.select(*group, (F.col(RAW_LABEL) == 1).alias("y"), F.inline(entries))


def _rule_f1(df: DataFrame, by: list[str]) -> DataFrame:
    y, p = F.col("y"), F.col("p")
    counts = df.groupBy(*by).agg(
        F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"), F.count_if(y & ~p).alias("fn")
    )
    return counts.withColumn("f1", f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn"))).drop("tp", "fp", "fn")


def _fold_f1_table(rows: DataFrame, fold: Column) -> DataFrame:
    """Class-1 F1 of every rule candidate per fold, from one pass over the rows."""
    return _rule_f1(_candidate_predictions(rows, fold.alias("fold")), ["fold", "family", "candidate", "threshold"])


def cv_f1_of_rule_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = sj.clean_survey(spark, tables_dir).where(~_held())
    per_fold = _fold_f1_table(clean, F.pmod(F.col(SURVEY_KEY), F.lit(2)))
    return per_fold.groupBy("family", "candidate", "threshold").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("fold", "f1"))), lambda s: s["f1"]).alias("fold_f1"),
        F.avg("f1").alias("mean_f1"),
    )


def best_candidate_per_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    grid = cv_f1_of_rule_grid(spark, tables_dir)
    w = Window.partitionBy("family").orderBy(F.desc("mean_f1"), F.asc("candidate"))
    return grid.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("family", "candidate", "threshold", "mean_f1")


def family_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best rule per family scored on the held rows; one family chosen.

    Fails when no family scores above zero.
    """
    best = best_candidate_per_family(spark, tables_dir)
    held = sj.clean_survey(spark, tables_dir).where(_held())
    test = _rule_f1(_candidate_predictions(held), ["family", "candidate"]).select(
        F.col("family").alias("_family"), F.col("candidate").alias("_candidate"), F.col("f1").alias("test_f1")
    )
    joined = best.join(
        F.broadcast(test), (best["family"] == test["_family"]) & (best["candidate"] == test["_candidate"])
    ).select(
        "family",
        "candidate",
        "threshold",
        F.col("mean_f1").alias("cv_f1"),
        "test_f1",
        F.when(F.col("family") == "risk", 0).otherwise(1).alias("_order"),
    )
    rank = Window.orderBy(F.desc("test_f1"), F.asc("_order"))
    top = F.first(F.struct("test_f1", "family")).over(rank.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    out = joined.withColumn("_top", top).withColumn(
        "chosen", (F.col("family") == F.col("_top.family")) & (F.col("_top.test_f1") > 0)
    )
    guard = F.when(F.col("_top.test_f1") > 0, F.lit(True)).otherwise(
        F.raise_error(F.lit("no family scores above zero on the held rows"))
    )
    return out.where(guard).select("family", "candidate", "threshold", "cv_f1", "test_f1", "chosen")


def risk_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 at every integer risk threshold between the least
    and greatest risk present, from a histogram of (risk, label)."""
    clean = sj.clean_survey(spark, tables_dir)
    hist = clean.groupBy(risk_score().cast("int").alias("t")).agg(
        F.count_if(F.col(RAW_LABEL) == 1).alias("_pos"), F.count_if(F.col(RAW_LABEL) != 1).alias("_neg")
    )
    bounds = hist.agg(F.min("t").alias("_lo"), F.max("t").alias("_hi"))
    ts = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("t"))
    full = ts.join(hist, "t", "left").fillna(0, ["_pos", "_neg"])
    from_top = Window.orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy()
    swept = (
        full.withColumn("tp", F.sum("_pos").over(from_top).cast("bigint"))
        .withColumn("fp", F.sum("_neg").over(from_top).cast("bigint"))
        .withColumn("fn", (F.sum("_pos").over(every) - F.col("tp")).cast("bigint"))
    )
    return swept.select(
        F.col("t").cast("int").alias("t"),
        "tp",
        "fp",
        "fn",
        F.when(F.col("tp") + F.col("fp") == 0, F.lit(None)).otherwise(F.col("tp") / (F.col("tp") + F.col("fp"))).cast("double").alias("precision"),
        F.when(F.col("tp") + F.col("fn") == 0, F.lit(None)).otherwise(F.col("tp") / (F.col("tp") + F.col("fn"))).cast("double").alias("recall"),
        f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"),
    )


# ---------------------------------------------------------------- weights


def balanced_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = sj.train_test_assignment(spark, tables_dir).where(F.col("side") == "train")
    return balanced_weights(train, "label")


def negative_positive_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = sj.train_test_assignment(spark, tables_dir).where(F.col("side") == "train")
    return ratio_of(train, "label")


def shared_label_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced weights and the 0/1 ratio of each flag of the labels table."""
    labels = read_table(spark, tables_dir, "labels")
    parts = []
    every = Window.partitionBy()
    for flag in ("quality", "toxic"):
        counts = (
            labels.where(F.col(flag).isNotNull())
            .groupBy(F.col(flag).cast("int").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        n = F.sum("rows").over(every)
        k = F.count(F.lit(1)).over(every)
        neg = F.sum(F.when(F.col("value") == 0, F.col("rows")).otherwise(0)).over(every)
        pos = F.sum(F.when(F.col("value") == 1, F.col("rows")).otherwise(0)).over(every)
        parts.append(
            counts.select(
                F.lit(flag).alias("flag"),
                "value",
                "rows",
                (n.cast("double") / (k * F.col("rows")).cast("double")).alias("weight"),
                F.when(pos == 0, F.lit(None)).otherwise(neg.cast("double") / pos.cast("double")).cast("double").alias("ratio"),
            )
        )
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- profiles


def _clean_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = sj.clean_survey(spark, tables_dir)
    return stack_columns(clean.select(F.col(RAW_LABEL).cast("int").alias("label"), *INDICATORS), INDICATORS)


def indicator_means_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean_long(spark, tables_dir).groupBy("feature", "label").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev")
    )


def outcome_rate_by_indicator_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        _clean_long(spark, tables_dir)
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).cast("bigint").alias("positives"))
        .withColumn("rate", F.col("positives") / F.col("rows"))
    )


def indicator_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of variables.

    MLlib computes the whole matrix in one distributed pass (a Gramian over
    assembled vectors); the d x d result is small and fixed by the schema.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    names = list(INDICATORS) + [RAW_LABEL]
    clean = sj.clean_survey(spark, tables_dir)
    vectors = VectorAssembler(inputCols=names, outputCol="_v").transform(clean.select(*names)).select("_v")
    matrix = Correlation.corr(vectors, "_v", "pearson").first()[0].toArray()
    rows = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if i != j:
                v = float(matrix[i, j])
                rows.append((a, b, None if v != v else max(-1.0, min(1.0, v))))
    return spark.createDataFrame(rows, "a string, b string, corr double")


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def _quantiles(long: DataFrame, source: str) -> DataFrame:
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = long.where(F.col("value").isNotNull()).groupBy("feature").agg(
        F.percentile_approx("value", qs, 10000).alias("_v")
    )
    return agg.select(
        F.lit(source).alias("source"),
        "feature",
        F.inline(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))),
    ).select("source", "feature", F.col("q").cast("double").alias("q"), F.col("value").cast("double").alias("value"))


def approx_indicator_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from screenwise.plans.message_jobs import valid_messages

    survey = stack_columns(sj.clean_survey(spark, tables_dir).select(*INDICATORS), INDICATORS)
    msgs = stack_columns(
        valid_messages(spark, tables_dir).select(*[F.col(c).cast("double").alias(c) for c in INDICATORS]), INDICATORS
    )
    return _quantiles(survey, "survey").unionByName(_quantiles(msgs, "messages"))


def survey_stream_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    from screenwise.plans.message_jobs import valid_messages

    spec = load_feature_spec(spark, tables_dir)
    survey = stack_columns(sj.clean_survey(spark, tables_dir).select(*INDICATORS), INDICATORS).groupBy("feature").agg(
        F.avg("value").alias("survey_mean"), F.stddev_samp("value").alias("survey_sd")
    )
    in_range = F.lit(True)
    for s in spec:
        in_range = in_range & ~out_of_range(F.col(s.feature).cast("double"), s.min_value, s.max_value)
    msgs = valid_messages(spark, tables_dir).where(in_range)
    stream = stack_columns(msgs.select(*[F.col(c).cast("double").alias(c) for c in INDICATORS]), INDICATORS).groupBy(
        "feature"
    ).agg(F.avg("value").alias("stream_mean"))
    return survey.join(stream, "feature", "left").select(
        "feature",
        "survey_mean",
        "stream_mean",
        "survey_sd",
        F.when(F.col("survey_sd") == 0, F.lit(None))
        .otherwise((F.col("stream_mean") - F.col("survey_mean")) / F.col("survey_sd"))
        .alias("shift"),
    )
