"""Exact, seed-reproducible stratified splits, folds and samples.

Sizes follow the largest-remainder rule: with n rows, ``n_held = ceil(f n)``
and ``n_keep = n - n_held``; class c keeps ``floor(n_c n_keep / n)`` rows and the
leftover kept places go to the classes with the largest remainders, ties to the
smaller label. Arithmetic is exact (decimal, never floating point).

Which rows are kept is decided by a seeded 64-bit hash of the row key: within a
class, rows are ranked by ``(hash, key)`` and the first ``quota`` are kept. The
rank is computed without a window over a whole class (which would put every row
of a class in one task): rows are bucketed by the top bits of the hash, bucket
sizes are counted (a small table of classes x buckets), running bucket offsets
are joined back, and rows are numbered within their bucket only. Buckets are
uniform in size because the hash is, so the sort is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows are ranked in this many ranges of their hash: 2 ** DEFAULT_BUCKET_BITS a class.
DEFAULT_BUCKET_BITS = 12

_DEC = "decimal(38,0)"


def exact_fraction(fraction: float | str | Fraction) -> Fraction:
    """A held fraction as an exact rational, e.g. 0.2 -> 1/5."""
    f = Fraction(str(fraction)) if not isinstance(fraction, Fraction) else fraction
    if not 0 < f < 1:
        raise ValueError(f"held fraction must lie strictly between 0 and 1, got {fraction}")
    return f


def seeded_hash(seed: int, key_cols: Sequence[str]) -> Column:
    """A 64-bit hash of the key, different for every seed."""
    return F.xxhash64(F.lit(int(seed)).cast("bigint"), *[F.col(c) for c in key_cols])


def seeded_positions(
    df: DataFrame,
    label: str,
    key_cols: Sequence[str],
    seed: int,
    weight: str | None = None,
    bits: int = DEFAULT_BUCKET_BITS,
) -> tuple[DataFrame, DataFrame]:
    """Running position of every row within its class, in seeded hash order.

    Returns ``(rows, totals)``. ``rows`` is ``df`` plus ``_end``, the inclusive
    running sum of weights (1 per row by default) within the class, and ``_w``.
    ``totals`` is one row per class with ``_nc``, the class weight total.
    Rows with equal keys are adjacent; their order among themselves is arbitrary,
    which cannot matter because they are identical in the key.
    """
    if not 1 <= bits <= 30:
        raise ValueError("bucket bits must be between 1 and 30")
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    tagged = (
        df.withColumn("_h", seeded_hash(seed, key_cols))
        .withColumn("_b", F.shiftright(F.col("_h"), 64 - bits))
        .withColumn("_w", w)
    )
    per_bucket = tagged.groupBy(label, "_b").agg(F.sum("_w").alias("_bw"))
    running = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = per_bucket.select(label, "_b", (F.sum("_bw").over(running) - F.col("_bw")).alias("_start"))
    totals = per_bucket.groupBy(label).agg(F.sum("_bw").alias("_nc"))
    within = (
        Window.partitionBy(label, "_b")
        .orderBy("_h", *key_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = (
        tagged.join(offsets, [label, "_b"])
        .withColumn("_end", F.col("_start") + F.sum("_w").over(within))
        .drop("_h", "_b", "_start")
    )
    return rows, totals


def class_quotas(totals: DataFrame, label: str, fraction: float | str | Fraction) -> DataFrame:
    """Kept rows per class under the largest-remainder rule.

    ``totals`` has one row per class with ``_nc``. Returns ``label, _nc, _keep``.
    A class with one row, or a side with fewer rows than there are classes, is
    an error raised when the quotas are evaluated.
    """
    f = exact_fraction(fraction)
    num, den = f.numerator, f.denominator
    every = Window.partitionBy()
    by_remainder = Window.orderBy(F.desc("_rem"), F.asc(label))
    q = (
        totals.withColumn("_n", F.sum("_nc").over(every))
        .withColumn("_classes", F.count(F.lit(1)).over(every))
        .withColumn("_held_total", F.expr(f"(cast(_n as {_DEC}) * {num} + {den - 1}) div {den}"))
        .withColumn("_keep_total", F.col("_n") - F.col("_held_total"))
        .withColumn("_prod", F.col("_nc").cast(_DEC) * F.col("_keep_total").cast(_DEC))
        .withColumn("_base", F.expr("_prod div _n"))
        .withColumn("_rem", F.expr(f"_prod - cast(_base as {_DEC}) * _n"))
        .withColumn("_left", F.col("_keep_total") - F.sum("_base").over(every))
        .withColumn("_order", F.row_number().over(by_remainder))
        .withColumn(
            "_keep",
            F.when(
                F.col("_nc") < 2,
                F.raise_error(F.concat(F.lit("class "), F.col(label).cast("string"), F.lit(" has a single row"))),
            )
            .when(
                (F.col("_keep_total") < F.col("_classes")) | (F.col("_held_total") < F.col("_classes")),
                F.raise_error(F.lit("a side of the split would have fewer rows than there are classes")),
            )
            .otherwise(F.col("_base") + F.when(F.col("_order") <= F.col("_left"), 1).otherwise(0))
            .cast("bigint"),
        )
    )
    return q.select(label, "_nc", "_keep")


def _with_quota(rows: DataFrame, totals: DataFrame, label: str, fraction) -> DataFrame:
    quotas = class_quotas(totals, label, fraction).select(label, "_keep")
    return rows.join(quotas, label)


def stratified_split(
    df: DataFrame,
    label: str,
    key_cols: Sequence[str],
    fraction: float | str = 0.2,
    seed: int = 0,
    kept: str = "offline",
    held: str = "online",
    side_col: str = "side",
    bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Add ``side_col``: ``kept`` for the quota of each class, ``held`` for the rest.

    The key must identify rows (duplicated keys are ranked arbitrarily among
    themselves); use :func:`split_counts_with_copies` for tables with repeats.
    """
    rows, totals = seeded_positions(df, label, key_cols, seed, bits=bits)
    return (
        _with_quota(rows, totals, label, fraction)
        .withColumn(side_col, F.when(F.col("_end") <= F.col("_keep"), F.lit(kept)).otherwise(F.lit(held)))
        .drop("_end", "_w", "_keep")
    )


def stratified_folds(
    df: DataFrame,
    label: str,
    key_cols: Sequence[str],
    k: int = 2,
    seed: int = 0,
    fold_col: str = "fold",
    bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Add ``fold_col`` in 0..k-1: the r-th row of a class in seeded order goes to
    fold (r - 1) mod k, so fold sizes per class differ by at most one, larger first."""
    if k < 2:
        raise ValueError("k must be at least 2")
    rows, totals = seeded_positions(df, label, key_cols, seed, bits=bits)
    checked = totals.select(
        label,
        F.when(F.col("_nc") < k, F.raise_error(F.lit(f"a class has fewer rows than the {k} folds")))
        .otherwise(F.lit(0))
        .alias("_ok"),
    )
    return (
        rows.join(checked, label)
        .withColumn(fold_col, ((F.col("_end") - 1) % k).cast("int") + F.col("_ok"))
        .drop("_end", "_w", "_ok")
    )


def stratified_sample(
    df: DataFrame, label: str, key_cols: Sequence[str], per_class: int, seed: int = 0, bits: int = DEFAULT_BUCKET_BITS
) -> DataFrame:
    """Exactly ``min(per_class, class size)`` rows of every class, chosen by seed and key."""
    rows, _ = seeded_positions(df, label, key_cols, seed, bits=bits)
    return rows.where(F.col("_end") <= F.lit(int(per_class))).drop("_end", "_w")


def split_with_copies(
    df: DataFrame,
    label: str,
    fraction: float | str = 0.2,
    seed: int = 0,
    bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Stratified split of a table whose rows may repeat exactly.

    Every occurrence of a row is one row of the split. Identical rows are first
    grouped with a copy count, so a huge group of copies is one row before any
    shuffle; each distinct row then takes a range of positions in its class and
    returns ``_kept`` and ``_held`` copy counts. Expand with :func:`expand_copies`.
    """
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    rows, totals = seeded_positions(grouped, label, cols, seed, weight="_copies", bits=bits)
    start = F.col("_end") - F.col("_w")
    kept = F.least(F.greatest(F.col("_keep") - start, F.lit(0)), F.col("_w"))
    return (
        _with_quota(rows, totals, label, fraction)
        .withColumn("_kept", kept.cast("bigint"))
        .withColumn("_held", (F.col("_w") - F.col("_kept")).cast("bigint"))
        .drop("_end", "_w", "_keep", "_copies")
    )


# Copies per generated chunk when expanding a counted row back into rows.
EXPAND_CHUNK = 4096


def expand_copies(df: DataFrame, count_col: str, index_col: str | None = None) -> DataFrame:
    """Repeat each row ``count_col`` times, dropping the count.

    With ``index_col``, each copy gets its number 1..count there, so the copies
    become distinguishable rows. Rows are cut into chunks of copies that are dealt out
    before they are expanded, so one very frequent row never lands in a single task.
    """
    n = F.col(count_col)
    chunks = F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / EXPAND_CHUNK).cast("bigint"))
    dealt = df.where(n > 0).withColumn("_chunk", F.explode(chunks)).repartition("_chunk", *df.columns)
    first = F.col("_chunk") * EXPAND_CHUNK + 1
    last = F.least(n, F.col("_chunk") * EXPAND_CHUNK + EXPAND_CHUNK)
    out = dealt.withColumn("_i", F.explode(F.sequence(first, last))).drop("_chunk", count_col)
    return out.withColumnRenamed("_i", index_col) if index_col else out.drop("_i")


def with_occurrence_key(df: DataFrame, index_col: str = "_copy") -> DataFrame:
    """Give rows that may repeat exactly a unique key: their content plus a copy number.

    Copies are counted by a grouping (combined map-side) and numbered by
    :func:`expand_copies`, so a very large group of copies is never numbered by
    one task. Returns ``df``'s columns plus ``index_col``.
    """
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return expand_copies(grouped, "_copies", index_col)
