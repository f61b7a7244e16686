from collections import Counter
from fractions import Fraction
import math

import pytest
from pyspark.sql import functions as F

from screenwise.operators.split import (
    expand_copies,
    split_with_copies,
    stratified_folds,
    stratified_sample,
    stratified_split,
    with_occurrence_key,
)
from screenwise.plans import survey_jobs as sj


def quota_rule(counts, fraction):
    """Brute-force largest-remainder quotas with Python integers."""
    f = Fraction(str(fraction))
    n = sum(counts.values())
    held = math.ceil(n * f)
    keep = n - held
    base = {c: (k * keep) // n for c, k in counts.items()}
    rem = {c: (k * keep) % n for c, k in counts.items()}
    left = keep - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return base


def make_rows(spark, sizes):
    rows = [(i, label) for label, size in sizes.items() for i in range(label * 100000, label * 100000 + size)]
    return spark.createDataFrame(rows, "id bigint, label int")


def test_quotas_are_exact_and_sides_partition_rows(spark):
    sizes = {0: 157, 1: 23, 2: 9}
    df = make_rows(spark, sizes)
    out = stratified_split(df, "label", ["id"], 0.2, seed=5).collect()
    assert len(out) == sum(sizes.values())
    assert len({r.id for r in out}) == len(out)
    kept = Counter(r.label for r in out if r.side == "offline")
    assert dict(kept) == quota_rule(sizes, 0.2)


def test_split_depends_only_on_seed_and_key(spark):
    df = make_rows(spark, {0: 300, 1: 41})
    a = {r.id: r.side for r in stratified_split(df, "label", ["id"], 0.2, seed=9, bits=4).collect()}
    shuffled = df.repartition(7).orderBy(F.rand(3))
    b = {r.id: r.side for r in stratified_split(shuffled, "label", ["id"], 0.2, seed=9, bits=4).collect()}
    assert a == b
    c = {r.id: r.side for r in stratified_split(df, "label", ["id"], 0.2, seed=10, bits=4).collect()}
    assert c != a


def test_bucket_count_does_not_change_assignment(spark):
    df = make_rows(spark, {0: 200, 1: 50})
    a = {r.id: r.side for r in stratified_split(df, "label", ["id"], 0.2, seed=2, bits=2).collect()}
    b = {r.id: r.side for r in stratified_split(df, "label", ["id"], 0.2, seed=2, bits=16).collect()}
    assert a == b


def test_single_row_class_is_an_error(spark):
    df = make_rows(spark, {0: 20, 1: 1})
    with pytest.raises(Exception, match="single row"):
        stratified_split(df, "label", ["id"], 0.2, seed=1).collect()


def test_folds_are_balanced_larger_first(spark):
    sizes = {0: 11, 1: 6}
    df = make_rows(spark, sizes)
    out = stratified_folds(df, "label", ["id"], k=3, seed=4).collect()
    for label, n in sizes.items():
        per_fold = Counter(r.fold for r in out if r.label == label)
        expected = [len(range(j, n, 3)) for j in range(3)]
        assert [per_fold[j] for j in range(3)] == expected


def test_sample_takes_min_of_quota_and_class(spark):
    df = make_rows(spark, {0: 50, 1: 7})
    out = stratified_sample(df, "label", ["id"], per_class=10, seed=3).collect()
    assert Counter(r.label for r in out) == {0: 10, 1: 7}


def test_copies_split_like_expanded_rows(spark):
    # Made-up rows with heavy exact repeats, one group far larger than the chunk size.
    rows = [(1, 0)] * 9000 + [(2, 0)] * 3 + [(3, 1)] * 40 + [(4, 1)] + [(5, 0)] * 17
    df = spark.createDataFrame(rows, "v int, label int")
    counted = split_with_copies(df, "label", 0.2, seed=8).collect()
    kept = Counter()
    for r in counted:
        kept[r.label] += r._kept
        assert r._kept + r._held == Counter(rows)[(r.v, r.label)]
    assert dict(kept) == quota_rule(Counter(label for _, label in rows), 0.2)
    expanded = expand_copies(spark.createDataFrame(counted).select("v", "label", "_kept"), "_kept").collect()
    assert len(expanded) == sum(kept.values())


def test_occurrence_key_numbers_every_copy(spark):
    rows = [(1,)] * 5000 + [(2,)] * 2 + [(None,)]
    out = with_occurrence_key(spark.createDataFrame(rows, "v int"), "copy").collect()
    assert len(out) == len(rows)
    assert len({(r.v, r.copy) for r in out}) == len(rows)
    assert sorted(r.copy for r in out if r.v == 1) == list(range(1, 5001))


def test_health_view_counts_match_fixture(spark, tiny):
    got = {(r.side, r.label): r.rows for r in sj.health_view_split_counts(spark, tiny).collect()}
    assert got == {
        ("offline", 0): 1028, ("offline", 1): 172,
        ("online", 0): 257, ("online", 1): 43,
        ("train", 0): 822, ("train", 1): 138,
        ("test", 0): 206, ("test", 1): 34,
    }
