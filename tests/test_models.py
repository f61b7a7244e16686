import numpy as np
import pytest
from pyspark.sql import functions as F

from screenwise.indicators import INDICATORS, RISK_WEIGHTS
from screenwise.plans import model_jobs as mj
from screenwise.plans import models as md
from screenwise.plans.scoring import (
    load_model,
    risk_rule_object,
    rule_model,
    save_model,
    score,
    score_with_python_model,
)


def synthetic(n=400, seed=0):
    """Made-up indicator rows with a label loosely driven by a few of them."""
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.integers(0, 2, n) if i % 3 else rng.integers(1, 14, n) for i in range(len(INDICATORS))]).astype(float)
    logit = 0.4 * x[:, 0] + 0.15 * x[:, 3] - 0.08 * x[:, 18] * 0 - 1.5
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(float)
    return x, y


def newton_solve(x, y, w, c):
    """Minimise 0.5|beta|^2 + C sum w_i logloss_i with an unpenalised intercept."""
    xa = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(xa.shape[1])
    pen = np.ones(xa.shape[1])
    pen[0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = pen * beta + c * xa.T @ (w * (p - y))
        hess = np.diag(pen) + c * (xa.T * (w * p * (1 - p))) @ xa
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def frame(spark, x, y):
    rows = [(i, float(y[i]), *map(float, x[i])) for i in range(len(y))]
    return spark.createDataFrame(rows, ["resp_id", "label", *INDICATORS])


def test_logistic_matches_newton_solve(spark):
    x, y = synthetic()
    df = frame(spark, x, y)
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    for c in (0.1, 1.0):
        model = md.fit(df, "logistic_regression", {"C": c}, key_cols=["resp_id"])
        got = np.array([coef for _, _, coef in md.logistic_terms(model)])
        want = newton_solve(x, y, w, c)
        assert np.allclose(got, want, rtol=1e-4, atol=1e-6), (got - want)


def test_forest_is_reproducible(spark):
    x, y = synthetic(600, seed=1)
    df = frame(spark, x, y)
    params = {"n_estimators": 20, "max_depth": 5, "min_samples_split": 2}
    m1 = md.fit(df, "random_forest", params, key_cols=["resp_id"])
    m2 = md.fit(df.repartition(5), "random_forest", params, key_cols=["resp_id"])
    p1 = [r.prediction for r in md.predict(m1, df).orderBy("resp_id").collect()]
    p2 = [r.prediction for r in md.predict(m2, df).orderBy("resp_id").collect()]
    assert p1 == p2


def test_the_tasks_of_boosted_trees_report_little_to_the_driver(spark, monkeypatch):
    # 100 rounds of depth 3 are 600 stages; a task's report is about 3,100 bytes.
    partitions = md.fit_partitions(20_000_000, "boosted_trees")
    assert 600 * partitions * 3_100 < 500e6
    assert partitions >= 100  # still spread over many cores
    monkeypatch.setattr(md, "ROWS_PER_PARTITION", 25)
    monkeypatch.setattr(md, "BOOSTED_ROWS_PER_PARTITION", 100)
    df = frame(spark, *synthetic(400, seed=8))
    spread = {f: md.prepare(df, f, key_cols=["resp_id"]).stored.rdd.getNumPartitions() for f in ("random_forest", "boosted_trees")}
    assert spread == {"random_forest": 16, "boosted_trees": 4}


def boosted(rounds, depth=3, rate=0.1):
    return {"learning_rate": rate, "max_depth": depth, "n_estimators": rounds}


def test_the_first_rounds_of_a_long_fit_are_the_short_fit(spark, scratch):
    df = frame(spark, *synthetic(300, seed=4))
    scores = lambda m: [(r.prediction, round(r.probability, 12)) for r in md.predict(m, df, True).orderBy("resp_id").collect()]
    long, short = (md.fit(df, "boosted_trees", boosted(n), key_cols=["resp_id"]) for n in (9, 4))
    cut = md.first_rounds(long, 4)
    assert scores(cut) == scores(short) != scores(long)
    save_model(cut, scratch + "/cut")
    assert scores(load_model(scratch + "/cut")) == scores(short)


def test_a_forest_search_grows_one_forest_for_all_depths_and_numbers_of_trees(spark):
    grid = md.grid_candidates("random_forest")
    assert [(p["max_depth"], p["n_estimators"], len(served)) for p, served in mj._shared_fits("random_forest", grid)] == [(None, 200, 6)] * 2
    df = frame(spark, *synthetic(300, seed=10)).withColumn("fold", (F.col("resp_id") % 2).cast("int"))
    grid = [{"max_depth": d, "min_samples_split": s, "n_estimators": 8} for d in (2, 5) for s in (2, 5)]
    found = mj.cross_validate(df, "random_forest", grid, 2, ["resp_id"])
    for params, scores in zip(grid, found):
        for f in range(2):
            model = md.fit(df.where(F.col("fold") != f), "random_forest", params, key_cols=["resp_id"])
            rows = md.predict(model, df.where(F.col("fold") == f)).select("label", "prediction").toPandas()
            assert scores[f] == pytest.approx(plain_f1(rows.label.to_numpy(), rows.prediction.to_numpy()))


def test_boosted_trees_weigh_positives_by_the_class_ratio(spark):
    x, y = synthetic(300, seed=5)
    weights = {r.label: r.weight for r in md.prepare(frame(spark, x, y), "boosted_trees").stored.select("label", "weight").distinct().collect()}
    assert weights == {0.0: 1.0, 1.0: pytest.approx((y == 0).sum() / y.sum())}


def plain_f1(y, p):
    tp, fp, fn = ((p == a) & (y == b) for a, b in ((1, 1), (1, 0), (0, 1)))
    return 2 * tp.sum() / max(2 * tp.sum() + fp.sum() + fn.sum(), 1)


def test_cross_validation_scores_match_separate_fits(spark):
    x, y = synthetic(300, seed=6)
    df = frame(spark, x, y).withColumn("fold", (F.col("resp_id") % 2).cast("int"))
    fold = np.arange(len(y)) % 2
    found = mj.cross_validate(df, "logistic_regression", [{"C": 0.1}, {"C": 10.0}], 2, ["resp_id"])
    for c, scores in zip((0.1, 10.0), found):
        for f, score_of_fold in enumerate(scores):
            fx, fy = x[fold != f], y[fold != f]
            w = np.where(fy == 1, len(fy) / (2 * fy.sum()), len(fy) / (2 * (len(fy) - fy.sum())))
            beta = newton_solve(fx, fy, w, c)
            predicted = (beta[0] + x[fold == f] @ beta[1:] > 0).astype(float)
            assert score_of_fold == pytest.approx(plain_f1(y[fold == f], predicted))
    grid = [boosted(n, d) for d in (2, 3) for n in (2, 5)]
    found = mj.cross_validate(df, "boosted_trees", grid, 2, ["resp_id"])
    for params, scores in zip(grid, found):
        for f in range(2):
            model = md.fit(df.where(F.col("fold") != f), "boosted_trees", params, key_cols=["resp_id"])
            rows = md.predict(model, df.where(F.col("fold") == f)).select("label", "prediction").toPandas()
            assert scores[f] == pytest.approx(plain_f1(rows.label.to_numpy(), rows.prediction.to_numpy()))


def test_choosing_a_family():
    assert mj.choose_family([0.4, 0.5, 0.5], 1000, 0.2) == 1
    assert mj.choose_family([0.5, 0.5], 1000, 0.2) == 0
    assert mj.choose_family([0.1, 0.15], 40, 0.2) == 1  # too few rows to tell
    with pytest.raises(RuntimeError, match="scores 0"):
        mj.choose_family([0.0, 0.0], 40, 0.2)
    with pytest.raises(RuntimeError, match="predicting 1"):
        mj.choose_family([0.1, 0.2], 1000, 0.2)
    assert mj.all_ones_f1(1, 4) == pytest.approx(plain_f1(np.array([1, 0, 0, 0]), np.ones(4)))
    assert mj.best_index([0.3, 0.7, 0.7]) == 1


def test_three_families_share_their_test_rows(spark, scratch, monkeypatch):
    small = {"logistic_regression": {"C": [1.0]}, "random_forest": {"max_depth": [3], "min_samples_split": [2], "n_estimators": [5]}, "boosted_trees": {"learning_rate": [0.1], "max_depth": [2], "n_estimators": [2, 4]}}
    monkeypatch.setattr(md, "GRIDS", small)
    x, y = synthetic(400, seed=7)
    df = frame(spark, x, y).withColumn("label", F.col("label").cast("int")).withColumn("side", F.when(F.col("resp_id") % 5 == 0, "test").otherwise("train"))
    monkeypatch.setattr(mj.sj, "train_test_assignment", lambda *_: df)
    board = mj.select_best_of_three_families(spark, "", scratch).collect()
    assert [r.family for r in board] == ["logistic_regression", "random_forest", "boosted_trees"]
    assert {(r.test_rows, r.baseline_f1) for r in board} == {(80, mj.all_ones_f1(int(y[::5].sum()), 80))}
    best = max(board, key=lambda r: r.test_f1)
    assert [r.family for r in board if r.chosen] == [best.family]
    rows = md.predict(load_model(scratch + "/model"), df.where("side = 'test'")).select("label", "prediction").toPandas()
    assert plain_f1(rows.label.to_numpy(), rows.prediction.to_numpy()) == pytest.approx(best.test_f1)


def test_saved_model_keeps_feature_order_and_predictions(spark, scratch):
    x, y = synthetic(200, seed=2)
    df = frame(spark, x, y)
    model = md.fit(df, "logistic_regression", {"C": 1.0}, key_cols=["resp_id"])
    path = scratch + "/model"
    save_model(rule_model(), path)
    save_model(model, path)
    back = load_model(path)
    assert md.feature_order(back) == list(INDICATORS)
    before = [r.prediction for r in md.predict(model, df).orderBy("resp_id").collect()]
    after = [r.prediction for r in md.predict(back, df.select(*reversed(df.columns))).orderBy("resp_id").collect()]
    assert before == after


def test_rule_model_python_model_and_formula_agree(spark):
    x, _ = synthetic(300, seed=3)
    df = frame(spark, x, np.zeros(len(x)))
    risk = sum(x[:, INDICATORS.index(k)] * v for k, v in RISK_WEIGHTS.items())
    want = (risk >= 80).astype(float)
    by_rule = [r.prediction for r in score(rule_model(), df).orderBy("resp_id").collect()]
    by_python = [r.prediction for r in score_with_python_model(df, risk_rule_object).orderBy("resp_id").collect()]
    assert by_rule == list(want)
    assert by_python == list(want.astype(np.float32))


def test_grid_order_is_alphabetical_last_fastest():
    grid = md.grid_candidates("random_forest")
    assert len(grid) == 12
    assert grid[0] == {"max_depth": 10, "min_samples_split": 2, "n_estimators": 100}
    assert grid[1] == {"max_depth": 10, "min_samples_split": 2, "n_estimators": 200}
    assert grid[-1] == {"max_depth": None, "min_samples_split": 5, "n_estimators": 200}
