import math
import random
from itertools import combinations

import pytest

from screenwise.plans import models as md
from screenwise.plans.questionnaire import drop_questions

NAMES = ["a", "b", "c", "d"]


def answers(seed, n):
    """Made-up answers: ``a`` tells most about the label, ``c`` nothing, and ``d`` repeats ``b`` with errors."""
    r, rows = random.Random(seed), []
    for _ in range(n):
        a, b, c = r.randrange(2), r.randrange(12, 98), r.randrange(6)
        p = 1 / (1 + math.exp(4.5 - 2 * a - 0.04 * b))
        rows.append((float(a), float(b), float(c), float(b + r.randrange(20)), float(r.random() < p)))
    return rows


def loss(rows, terms, names):
    """The penalised loss of a fitted model, in plain Python."""
    n = {y: sum(r[4] == y for r in rows) for y in (0.0, 1.0)}
    total = 0.5 * sum(c * c for _, i, c in terms if i)
    for r in rows:
        z = sum(c * (r[NAMES.index(t)] if i else 1) for t, i, c in terms)
        total += len(rows) / (2 * n[r[4]]) * (math.log1p(math.exp(-abs(z))) + max(z, 0) - r[4] * z)
    return total


def test_the_least_useful_question_goes_first(spark):
    rows, held = answers(1, 400), answers(2, 200)
    train, held_rows = (spark.createDataFrame(r, [*NAMES, "label"]) for r in (rows, held))
    found = drop_questions(train, held_rows, NAMES).collect()
    assert [r.questions for r in found] == [4, 3, 2, 1] and found[0].dropped is None

    left = set(NAMES)
    for step in found:
        choices = [tuple(NAMES)] if step.dropped is None else [s for s in combinations(NAMES, len(left) - 1) if set(s) <= left]
        fits = {s: md.fit(train, "logistic_regression", {"C": 1.0}, features=s) for s in choices}
        losses = {s: loss(rows, md.logistic_terms(m), s) for s, m in fits.items()}
        best = min(losses, key=losses.get)
        left -= {step.dropped}
        assert left == set(best) and step.loss == pytest.approx(losses[best], rel=1e-7)
        pairs = [(r.label, r.prediction) for r in md.predict(fits[best], held_rows).collect()]
        hits, misses = pairs.count((1, 1)), sum(y != p for y, p in pairs)
        assert step.f1 == pytest.approx(2 * hits / (2 * hits + misses))


def test_odd_tables(spark):
    train = spark.createDataFrame(answers(3, 60), [*NAMES, "label"])
    assert {r.f1 for r in drop_questions(train, train.limit(0), NAMES).collect()} == {0.0}
    with pytest.raises(ValueError, match="both classes"):
        drop_questions(train.where("label = 1"), train, NAMES)
