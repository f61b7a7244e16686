"""Cleaning and profiling of the labelled survey table.

A survey row is usable for training when its label is 0 or 1 and every
indicator is a whole number inside the range of its feature spec. Exact repeated
rows count once, and a respondent whose valid rows still disagree is ambiguous
and dropped whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.indicators import INDICATORS, LABEL, RAW_LABEL, SURVEY_KEY
from screenwise.sources.tables import FeatureSpec

LABEL_VALUES = (0.0, 1.0)


def _first_failing(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first feature whose failure condition is true, else null.

    Built from one array of flags and ``array_position`` rather than a chain of
    CASE branches, which keeps the expression flat for the optimizer.
    """
    names = F.array(*[F.lit(name) for name, _ in checks])
    flags = F.array(*[F.coalesce(bad, F.lit(False)) for _, bad in checks])
    idx = F.array_position(flags, True)
    return F.when(idx > 0, F.element_at(names, idx.cast("int")))


def is_missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def out_of_range(c: Column, lo: float, hi: float) -> Column:
    """A non-missing value that is not whole or lies outside [lo, hi]."""
    return (c != F.floor(c)) | (c < F.lit(lo)) | (c > F.lit(hi))


def label_is_valid(c: Column) -> Column:
    return F.coalesce(c.isin(*LABEL_VALUES), F.lit(False))


def with_reject_reason(df: DataFrame, spec: Sequence[FeatureSpec]) -> DataFrame:
    """Add ``reason`` ('label', 'missing', 'range' or null) and the first failing ``feature``."""
    ordered = sorted(spec, key=lambda s: s.position)
    missing = _first_failing([(s.feature, is_missing(F.col(s.feature))) for s in ordered])
    ranged = _first_failing(
        [(s.feature, out_of_range(F.col(s.feature), s.min_value, s.max_value)) for s in ordered]
    )
    checked = df.withColumn("_label_ok", label_is_valid(F.col(RAW_LABEL))).withColumn(
        "_failed", F.coalesce(missing, ranged)
    ).withColumn("_missing", missing.isNotNull())
    return checked.withColumn(
        "reason",
        F.when(~F.col("_label_ok"), F.lit("label"))
        .when(F.col("_missing"), F.lit("missing"))
        .when(F.col("_failed").isNotNull(), F.lit("range")),
    ).withColumn(
        "feature", F.when(F.col("_label_ok"), F.col("_failed"))
    ).drop("_label_ok", "_failed", "_missing")


def checked_distinct(survey: DataFrame, spec: Sequence[FeatureSpec]) -> DataFrame:
    """Distinct survey rows with their ``reason`` and ``feature`` (null when usable).

    The reason is a function of the row, so it is computed before the distinct;
    map-side partial aggregation collapses even a very large group of copies.
    """
    cols = survey.columns
    return with_reject_reason(survey, spec).select(*cols, "reason", "feature").distinct()


def materialized(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as a parquet table under the session's checkpoint folder and
    continue from the stored copy.

    Used where a wide row check feeds several branches: the rows are computed
    once, the branches read the stored columns, and the optimizer plans them over
    a plain scan rather than over the check expressions. On a cluster the folder
    is shared storage, so the copy survives the loss of any executor.
    """
    from screenwise.sources.tables import new_run_dir

    path = new_run_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def clean_and_rejects(survey: DataFrame, spec: Sequence[FeatureSpec]) -> tuple[DataFrame, DataFrame]:
    """Split distinct survey rows into the trainable table and the rejects.

    Returns ``(clean, rejects)``: ``clean`` has the survey's columns with one row
    per respondent; ``rejects`` has ``resp_id, reason, feature`` per rejected
    distinct row. A respondent is kept when exactly one distinct row passes the
    checks; that is found by one grouping on the key (count and any row), which
    combines map-side even for a key holding a large share of the rows.
    """
    cols = survey.columns
    checked = materialized(checked_distinct(survey, spec), "checked-survey")
    passing = checked.where(F.col("reason").isNull())
    per_key = passing.groupBy(SURVEY_KEY).agg(
        F.count(F.lit(1)).alias("_rows"), F.any_value(F.struct(*[c for c in cols if c != SURVEY_KEY])).alias("_row")
    )
    clean = per_key.where(F.col("_rows") == 1).select(SURVEY_KEY, "_row.*").select(*cols)
    ambiguous_ids = per_key.where(F.col("_rows") > 1).select(SURVEY_KEY)
    early = checked.where(F.col("reason").isNotNull()).select(SURVEY_KEY, "reason", "feature")
    late = passing.join(ambiguous_ids, SURVEY_KEY, "left_semi").select(
        SURVEY_KEY, F.lit("ambiguous").alias("reason"), F.lit(None).cast("string").alias("feature")
    )
    return clean, early.unionByName(late)


def stack_columns(df: DataFrame, names: Sequence[str], name_col: str = "feature", value_col: str = "value") -> DataFrame:
    """Unpivot the named columns into (name, value) rows, one per cell; other
    columns are kept on every row."""
    ids = [c for c in df.columns if c not in names]
    return df.unpivot(ids, list(names), name_col, value_col)


def quality_report(survey: DataFrame, spec: Sequence[FeatureSpec]) -> DataFrame:
    """Per column: nulls, NaN cells, out-of-range cells and distinct values; plus a
    ``__rows__`` row with repeated rows and repeated respondent ids.

    Cells are unpivoted and grouped by (column, value) first, which partial
    aggregation collapses to a few rows per column before any shuffle.
    """
    ranges = {s.feature: (s.min_value, s.max_value) for s in spec}
    ranges[RAW_LABEL] = (0.0, 1.0)
    names = [RAW_LABEL] + [s.feature for s in sorted(spec, key=lambda s: s.position)]
    per_value = stack_columns(survey.select(*names), names, "column", "value").groupBy("column", "value").count()
    lo = F.lit(None).cast("double")
    hi = F.lit(None).cast("double")
    for name, (a, b) in ranges.items():
        lo = F.when(F.col("column") == name, F.lit(a)).otherwise(lo)
        hi = F.when(F.col("column") == name, F.lit(b)).otherwise(hi)
    v = F.col("value")
    valued = v.isNotNull() & ~F.isnan(v)
    bad = valued & ((v != F.floor(v)) | (v < lo) | (v > hi))
    per_column = per_value.groupBy("column").agg(
        F.sum("count").alias("rows"),
        F.sum(F.when(v.isNull(), F.col("count")).otherwise(0)).alias("nulls"),
        F.sum(F.when(v.isNotNull() & F.isnan(v), F.col("count")).otherwise(0)).alias("nans"),
        F.sum(F.when(bad, F.col("count")).otherwise(0)).alias("out_of_range"),
        F.count(F.when(v.isNotNull(), F.lit(1))).alias("distinct_values"),
    )
    columns = per_column.select(
        "column",
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        F.col("nans").cast("bigint"),
        F.col("out_of_range").cast("bigint"),
        F.col("distinct_values").cast("bigint"),
        F.lit(None).cast("bigint").alias("repeated_rows"),
        F.lit(None).cast("bigint").alias("repeated_ids"),
    )
    distinct = survey.groupBy(*survey.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = distinct.groupBy(SURVEY_KEY).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(F.col("_copies") - 1).alias("_repeats")
    )
    summary = per_id.agg(
        F.coalesce(F.sum("_repeats"), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("_rows") > 1).cast("bigint").alias("repeated_ids"),
    ).select(
        F.lit("__rows__").alias("column"),
        F.lit(None).cast("bigint").alias("rows"),
        F.lit(None).cast("bigint").alias("nulls"),
        F.lit(None).cast("bigint").alias("nans"),
        F.lit(None).cast("bigint").alias("out_of_range"),
        F.lit(None).cast("bigint").alias("distinct_values"),
        "repeated_rows",
        "repeated_ids",
    )
    return columns.unionByName(summary)


def value_histogram(survey: DataFrame, names: Sequence[str]) -> DataFrame:
    """Exact count of each value of each named column, null and NaN as their own values."""
    return (
        stack_columns(survey.select(*names), names)
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def rename_label(df: DataFrame, old: str = RAW_LABEL, new: str = LABEL) -> DataFrame:
    """Rename the label; renaming a column that is absent does nothing."""
    return df.withColumnsRenamed({old: new}) if old in df.columns else df


def feature_label_projection(survey: DataFrame, spec: Sequence[FeatureSpec], key: str = SURVEY_KEY) -> DataFrame:
    """Key, renamed label and an array of the indicators in spec position order.

    The key is never part of the features; nulls stay null inside the array.
    """
    ordered = [s.feature for s in sorted(spec, key=lambda s: s.position) if s.feature != key]
    renamed = rename_label(survey)
    return renamed.select(
        F.col(key), F.col(LABEL), F.array(*[F.col(f).cast("double") for f in ordered]).alias("features")
    )


def feature_positions(clean: DataFrame, spec: Sequence[FeatureSpec], key: str = SURVEY_KEY) -> DataFrame:
    """One row per (key, position) with the indicator name and its value."""
    ordered = sorted(spec, key=lambda s: s.position)
    entries = F.array(
        *[
            F.struct(F.lit(s.position).alias("position"), F.lit(s.feature).alias("feature"), F.col(s.feature).cast("double").alias("value"))
            for s in ordered
        ]
    )
    return clean.select(key, F.inline(entries))


__all__ = [
    "INDICATORS",
    "clean_and_rejects",
    "feature_label_projection",
    "feature_positions",
    "quality_report",
    "rename_label",
    "value_histogram",
    "with_reject_reason",
]
