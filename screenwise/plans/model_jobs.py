"""Model fitting, cross-validated search, selection, persistence and scoring jobs.

Searches run a short loop on the driver over candidates and folds; every fit
and every score is a distributed MLlib or DataFrame job, and only scalar
metrics return to the driver. Class weights and the logistic penalty depend on
the rows fitted, so they are recomputed for every fit.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenwise.functions.messages import all_finite
from screenwise.functions.metrics import class_f1, confusion
from screenwise.indicators import INDICATORS, LABEL, RAW_LABEL, SURVEY_KEY
from screenwise.operators.split import stratified_folds, stratified_split, with_occurrence_key
from screenwise.plans import models as md
from screenwise.plans import survey_jobs as sj
from screenwise.plans.forest_cuts import f1_of_smaller
from screenwise.plans.scoring import (
    load_model,
    risk_rule_object,
    rule_model,
    save_model,
    score,
)
from screenwise.sources.tables import new_run_dir, read_csv_table, read_table

FOLD_FAMILIES = md.FAMILY_ORDER


def _held(key: str = SURVEY_KEY):
    return F.pmod(F.col(key), F.lit(5)) == 0


def train_and_held_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The clean survey with a 0/1 ``label``: rows to fit on, and every fifth respondent held back."""
    clean = sj.labelled(sj.clean_survey(spark, tables_dir))
    return clean.where(~_held()), clean.where(_held())


# ---------------------------------------------------------------- single fits


def survey_model(spark: SparkSession, tables_dir: str, c: float = 1.0) -> tuple[PipelineModel, DataFrame]:
    """The class-weighted logistic regression of the survey, and the rows it was fitted on."""
    train, _ = train_and_held_rows(spark, tables_dir)
    return md.fit(train, "logistic_regression", {"C": c}, key_cols=[SURVEY_KEY]), train


def survey_rows_held_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The survey rows that :func:`survey_model` does not see."""
    return train_and_held_rows(spark, tables_dir)[1]


def fit_weighted_logistic_regression(spark: SparkSession, tables_dir: str, c: float = 1.0) -> DataFrame:
    model, _ = survey_model(spark, tables_dir, c)
    schema = "term string, position int, coefficient double"
    return spark.createDataFrame(md.logistic_terms(model), schema)


def fit_weighted_random_forest(
    spark: SparkSession, tables_dir: str, trees: int = 100, depth: int | None = 10, min_split: int = 2
) -> DataFrame:
    train, held = train_and_held_rows(spark, tables_dir)
    params = {"n_estimators": trees, "max_depth": depth, "min_samples_split": min_split}
    model = md.fit(train, "random_forest", params, key_cols=[SURVEY_KEY])
    out = md.predict(model, held.select(SURVEY_KEY, "label", *INDICATORS), probability=True)
    return out.select(SURVEY_KEY, "label", "prediction", "probability")


def fit_boosted_trees(
    spark: SparkSession, tables_dir: str, learning_rate: float = 0.1, rounds: int = 100, depth: int = 3
) -> DataFrame:
    train, held = train_and_held_rows(spark, tables_dir)
    params = {"learning_rate": learning_rate, "n_estimators": rounds, "max_depth": depth}
    model = md.fit(train, "boosted_trees", params, key_cols=[SURVEY_KEY])
    return md.predict(model, held.select(SURVEY_KEY, "label", *INDICATORS)).select(SURVEY_KEY, "label", "prediction")


def logistic_coefficient_stability(spark: SparkSession, tables_dir: str, groups: int = 5) -> DataFrame:
    clean = sj.labelled(sj.clean_survey(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    for g in range(groups):
        part = clean.where(F.pmod(F.col(SURVEY_KEY), F.lit(groups)) == g)
        model = md.fit(part, "logistic_regression", {"C": 1.0}, key_cols=[SURVEY_KEY])
        rows += [(g, term, coef) for term, _, coef in md.logistic_terms(model)]
    clean.unpersist()
    return spark.createDataFrame(rows, "g int, term string, coefficient double")


# ---------------------------------------------------------------- search


# Fits of a search run concurrently from this many driver threads; each fit is
# still a distributed job, the threads only overlap their scheduling.
SEARCH_THREADS = 8


# Parameters whose smaller values need no fit of their own: fewer rounds, fewer trees and
# a smaller depth are all found in the largest fit.
SHARED_PARAMETERS = {"boosted_trees": ("n_estimators",), "random_forest": ("max_depth", "n_estimators")}


def _shared_fits(family: str, candidates: Sequence[Mapping[str, Any]]) -> list[tuple[Mapping[str, Any], list[int]]]:
    """The fits a search needs: parameters, and the candidates they serve.

    Candidates that differ in :data:`SHARED_PARAMETERS` only are one fit of the largest values.
    """
    fits: dict[str, tuple[dict[str, Any], list[int]]] = {}
    for i, params in enumerate(candidates):
        shared = [k for k in SHARED_PARAMETERS.get(family, ()) if k in params]
        largest, served = fits.setdefault(md.params_text({k: v for k, v in params.items() if k not in shared}), (dict(params), []))
        for k in shared:
            largest[k] = None if None in (largest[k], params[k]) else max(largest[k], params[k])
        served.append(i)
    return list(fits.values())


def cross_validate(
    folded: DataFrame,
    family: str,
    candidates: Sequence[Mapping[str, Any]],
    k: int,
    key_cols: Sequence[str],
    threads: int = SEARCH_THREADS,
) -> list[list[float]]:
    """Class-1 F1 of every candidate on every fold, fitting on the other folds.

    Each fold's rows are weighed, assembled and stored once for all candidates.
    """
    from concurrent.futures import ThreadPoolExecutor

    prepared = [md.prepare(folded.where(F.col("fold") != f), family, key_cols=key_cols) for f in range(k)]
    scores = [[0.0] * k for _ in candidates]

    def one(task: tuple[Mapping[str, Any], list[int], int]) -> None:
        params, served, f = task
        model = prepared[f].fit(family, params)
        left_out = folded.where(F.col("fold") == f).select("label", *INDICATORS)
        if family == "random_forest" and len(served) > 1:
            sizes = [(candidates[i]["n_estimators"], md.tree_depth(candidates[i]["max_depth"])) for i in served]
            for i, f1 in zip(served, f1_of_smaller(model, left_out, sizes)):
                scores[i][f] = f1
            return
        for i in served:
            shorter = family == "boosted_trees" and candidates[i]["n_estimators"] < params["n_estimators"]
            candidate = md.first_rounds(model, candidates[i]["n_estimators"]) if shorter else model
            scores[i][f] = class_f1(md.predict(candidate, left_out), "label", "prediction")

    tasks = [(params, served, f) for params, served in _shared_fits(family, candidates) for f in range(k)]
    try:
        with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
            list(pool.map(one, tasks))
    finally:
        for fold in prepared:
            fold.release()
    return scores


def best_index(means: Sequence[float]) -> int:
    """Index of the highest mean, the earliest on ties."""
    best = 0
    for i, m in enumerate(means):
        if m > means[best]:
            best = i
    return best


def grid_search(
    train_folded: DataFrame, family: str, k: int = sj.FOLDS, key_cols: Sequence[str] = (SURVEY_KEY,)
) -> tuple[list[dict[str, Any]], list[list[float]], int, PipelineModel]:
    """Cross-validated search over a family's grid, then a refit of the best on all rows."""
    candidates = md.grid_candidates(family)
    folded = train_folded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scores = cross_validate(folded, family, candidates, k, list(key_cols))
        means = [sum(s) / len(s) for s in scores]
        best = best_index(means)
        model = md.fit(folded, family, candidates[best], key_cols=list(key_cols))
    finally:
        folded.unpersist()
    return candidates, scores, best, model


def _search_frame(spark: SparkSession, family: str, candidates, scores, best: int) -> DataFrame:
    means = [sum(s) / len(s) for s in scores]
    if family == "logistic_regression":
        rows = [(i, float(c["C"]), s, m, i == best) for i, (c, s, m) in enumerate(zip(candidates, scores, means))]
        return spark.createDataFrame(rows, "candidate int, C double, fold_f1 array<double>, mean_f1 double, best boolean")
    if family == "random_forest":
        rows = [
            (i, c["max_depth"], c["min_samples_split"], c["n_estimators"], m, i == best)
            for i, (c, m) in enumerate(zip(candidates, means))
        ]
        return spark.createDataFrame(
            rows, "candidate int, max_depth int, min_samples_split int, n_estimators int, mean_f1 double, best boolean"
        )
    rows = [
        (i, float(c["learning_rate"]), c["max_depth"], c["n_estimators"], m, i == best)
        for i, (c, m) in enumerate(zip(candidates, means))
    ]
    return spark.createDataFrame(
        rows, "candidate int, learning_rate double, max_depth int, n_estimators int, mean_f1 double, best boolean"
    )


def _search_job(spark: SparkSession, tables_dir: str, family: str, out_dir: str | None = None) -> DataFrame:
    """Search a family's grid; the best candidate, refitted on all train rows, is saved under ``out_dir``."""
    candidates, scores, best, model = grid_search(sj.fold_assignment(spark, tables_dir), family)
    save_model(model, os.path.join(out_dir or new_run_dir(spark, "search"), "model"))
    return _search_frame(spark, family, candidates, scores, best)


def grid_search_logistic_regression(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _search_job(spark, tables_dir, "logistic_regression", out_dir)


def grid_search_random_forest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _search_job(spark, tables_dir, "random_forest", out_dir)


def grid_search_boosted_trees(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _search_job(spark, tables_dir, "boosted_trees", out_dir)


def all_ones_f1(ones: int, rows: int) -> float:
    """Class-1 F1 of predicting 1 for every row."""
    return 2.0 * ones / (ones + rows) if rows else 0.0


@dataclass
class FamilyResult:
    """A family's best candidate, refitted on all train rows and scored on the test rows."""

    family: str
    params: Mapping[str, Any]
    cv_f1: float
    test_f1: float
    model: PipelineModel


def compare_families(
    split: DataFrame, families: Sequence[str], k: int, fold_seed: int, key_cols: Sequence[str]
) -> tuple[list[FamilyResult], int, float]:
    """Search every family on the train side of ``split`` and score its best on the test side.

    All families see the same folds and test rows. Also returns the number of test rows and
    the F1 of predicting 1 for all of them.
    """
    split = split.persist(StorageLevel.MEMORY_AND_DISK)
    train, test = (split.where(F.col("side") == side).drop("side") for side in ("train", "test"))
    folded = stratified_folds(train, "label", key_cols, k, fold_seed)
    try:
        sizes = test.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("ones")).first()
        results = []
        for family in families:
            candidates, scores, best, model = grid_search(folded, family, k, key_cols)
            f1 = class_f1(md.predict(model, test.select("label", *INDICATORS)), "label", "prediction")
            results.append(FamilyResult(family, candidates[best], sum(scores[best]) / k, f1, model))
    finally:
        split.unpersist()
    return results, sizes.rows, all_ones_f1(sizes.ones, sizes.rows)


# With fewer test rows, chance decides whether a model beats predicting 1 for everyone.
ENOUGH_TEST_ROWS = 500


def choose_family(test_f1: Sequence[float], test_rows: int, baseline_f1: float) -> int:
    """Index of the greatest test F1, the earliest on ties.

    Fails if every family scores 0, or if none is better than predicting 1 for everyone
    although there are enough test rows to tell.
    """
    best = best_index(test_f1)
    if not test_f1[best] > 0:
        raise RuntimeError("every model family scores 0 on the test rows; no model saved")
    if test_rows >= ENOUGH_TEST_ROWS and test_f1[best] <= baseline_f1:
        raise RuntimeError("no model family beats predicting 1 for every test row; no model saved")
    return best


def holdout_f1_by_family(spark: SparkSession, tables_dir: str, families: Sequence[str] = FOLD_FAMILIES) -> DataFrame:
    split = sj.train_test_assignment(spark, tables_dir)
    results, rows, baseline = compare_families(split, families, sj.FOLDS, sj.FOLD_SEED, [SURVEY_KEY])
    return spark.createDataFrame(
        [(r.family, rows, r.test_f1, baseline) for r in results], "family string, test_rows bigint, f1 double, baseline_f1 double"
    )


def select_best_of_three_families(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tune logistic regression, forests and boosted trees, compare them on the same test rows
    and save the best model under ``out_dir``."""
    split = sj.train_test_assignment(spark, tables_dir)
    families = [*md.FAMILY_ORDER, *md.OPTIONAL_FAMILIES]
    results, rows, baseline = compare_families(split, families, sj.FOLDS, sj.FOLD_SEED, [SURVEY_KEY])
    chosen = choose_family([r.test_f1 for r in results], rows, baseline)
    save_model(results[chosen].model, os.path.join(out_dir or new_run_dir(spark, "select"), "model"))
    return spark.createDataFrame(
        [(r.family, md.params_text(r.params), r.cv_f1, r.test_f1, rows, baseline, i == chosen) for i, r in enumerate(results)],
        "family string, best_params string, cv_f1 double, test_f1 double, test_rows bigint, baseline_f1 double, chosen boolean",
    )


# ---------------------------------------------------------------- selection


def select_best_model(
    offline: DataFrame,
    model_path: str,
    families: Sequence[str] = FOLD_FAMILIES,
    fraction: float = sj.HELD_FRACTION,
    split_seed: int = sj.TRAIN_TEST_SEED,
    fold_seed: int = sj.FOLD_SEED,
    k: int = sj.FOLDS,
    label: str = LABEL,
) -> DataFrame:
    """Tune each family by k-fold stratified cross-validated F1 on a train split
    of ``offline``, score each family's refitted best on the test split, save the
    family with the best test F1 (above 0; the earlier family on ties) and return
    the leaderboard ``family, best_params, cv_f1, holdout_f1, chosen``.

    Rows with a null or non-finite indicator are dropped. Rows may repeat; each
    occurrence is a row, told apart by a copy number. Fails, saving nothing, when
    :func:`choose_family` finds no good family.
    """
    spark = offline.sparkSession
    usable = offline.select(F.col(label).cast("int").alias("label"), *INDICATORS).where(
        all_finite([F.col(c) for c in INDICATORS]) & F.col("label").isin(0, 1)
    )
    keyed = with_occurrence_key(usable, "_copy")
    key_cols = ["label", *INDICATORS, "_copy"]
    split = stratified_split(keyed, "label", key_cols, fraction, split_seed, kept="train", held="test")
    results, rows, baseline = compare_families(split, families, k, fold_seed, key_cols)
    chosen = choose_family([r.test_f1 for r in results], rows, baseline)
    save_model(results[chosen].model, model_path)
    return spark.createDataFrame(
        [(r.family, md.params_text(r.params), r.cv_f1, r.test_f1, i == chosen) for i, r in enumerate(results)],
        "family string, best_params string, cv_f1 double, holdout_f1 double, chosen boolean",
    )


def select_and_save_best_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepare the offline CSV set, read it back, select and save the best model."""
    out_dir = out_dir or new_run_dir(spark, "select")
    sj.prepare_sets(sj.read_survey(spark, tables_dir), out_dir).collect()
    from screenwise.sources.tables import SURVEY_SCHEMA

    offline_schema = T.StructType([T.StructField(LABEL, T.DoubleType())] + [f for f in SURVEY_SCHEMA.fields if f.name in INDICATORS])
    offline = read_csv_table(spark, os.path.join(out_dir, "offline"), offline_schema)
    return select_best_model(offline, os.path.join(out_dir, "model"))


# ---------------------------------------------------------------- scoring


def score_table_with_saved_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the fixed rule as a model, load it, and score the online side."""
    out_dir = out_dir or new_run_dir(spark, "score-table")
    path = os.path.join(out_dir, "model")
    save_model(rule_model(), path)
    model = load_model(path)
    online = sj.side_assignment(spark, tables_dir).where(F.col("side") == "online")
    return score(model, online.select(SURVEY_KEY, *reversed(INDICATORS))).select(SURVEY_KEY, *INDICATORS, "prediction")


def save_and_reload_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "save-reload")
    path = os.path.join(out_dir, "model")
    train, held = train_and_held_rows(spark, tables_dir)
    save_model(rule_model(), path)
    model = md.fit(train, "logistic_regression", {"C": 1.0}, key_cols=[SURVEY_KEY])
    save_model(model, path)
    reloaded = load_model(path)
    if md.feature_order(reloaded) != list(INDICATORS):
        raise RuntimeError("reloaded model lost its feature order")
    rows = held.select(SURVEY_KEY, *INDICATORS)
    before = md.predict(model, rows).select(SURVEY_KEY, F.col("prediction").alias("before"))
    after = md.predict(reloaded, rows).select(SURVEY_KEY, F.col("prediction").alias("after"))
    return before.join(after, SURVEY_KEY)


def score_with_python_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the clean survey with the risk rule given as a Python model object."""
    from screenwise.plans import scoring

    clean = sj.clean_survey(spark, tables_dir)
    return scoring.score_with_python_model(clean, risk_rule_object).select(SURVEY_KEY, "prediction")


def embedding_classifier(spark: SparkSession, tables_dir: str, target_class: int = 0, c: float = 1.0) -> DataFrame:
    """One-versus-rest weighted logistic regression on 64-wide embeddings."""
    from screenwise.functions.metrics import with_balanced_weights
    from pyspark.ml.classification import LogisticRegression

    emb = read_table(spark, tables_dir, "embeddings").where(F.col("embedding").isNotNull() & F.col("label").isNotNull())
    rows = emb.select(
        "vec_id",
        (F.col("label") == target_class).cast("int").alias("target"),
        array_to_vector(F.col("embedding")).alias("features"),
    )
    train = rows.where(~_held("vec_id"))
    held = rows.where(_held("vec_id"))
    weighted = with_balanced_weights(train.withColumn("label", F.col("target").cast("double")), "label")
    n = weighted.count()
    lr = LogisticRegression(
        weightCol="weight", regParam=1.0 / (c * max(n, 1)), standardization=False, maxIter=500, tol=1e-9
    )
    model = lr.fit(weighted)
    return model.transform(held).select("vec_id", "target", F.col("prediction").cast("double"))


def predict_online_diabetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the health view, fit weighted logistic regression (C = 1) on all
    offline rows, and predict the online rows."""
    from screenwise.plans.health_view import read_health_view

    view = sj.labelled(read_health_view(spark, tables_dir))
    sides = stratified_split(view, "label", ["row_id"], sj.HELD_FRACTION, sj.SIDE_SEED).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    offline = sides.where(F.col("side") == "offline")
    online = sides.where(F.col("side") == "online")
    model = md.fit(offline, "logistic_regression", {"C": 1.0}, key_cols=["row_id"])
    return md.predict(model, online.select("row_id", *INDICATORS))
