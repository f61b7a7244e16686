"""Parsing CSV export files that arrive as text lines, binding columns by header name.

Each file's first line is its header. Lines are cleaned of a leading byte-order
mark and a trailing carriage return; cells are split on commas outside double
quotes, trimmed, and stripped of one pair of surrounding quotes. The header of
each file is joined to its lines by file name, so files with different column
orders bind the same names to the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.indicators import INDICATORS, LABEL, RAW_LABEL

# Header names accepted for the label column.
LABEL_NAMES = (RAW_LABEL, LABEL)
EXPECTED = (RAW_LABEL, *INDICATORS)

# Stands for a comma inside quotes while a line is split; no text line holds it.
_QUOTED_COMMA = "\x00"
_BLANK = r"^\s+|\s+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def clean_line(line: Column) -> Column:
    """Without a leading byte-order mark or a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def trim(text: Column) -> Column:
    """Without white space of any kind at either end."""
    return F.regexp_replace(text, _BLANK, "")


def cells(line: Column) -> Column:
    """Cells of a cleaned line: split outside quotes, trimmed, one pair of
    surrounding quotes removed (and the inside trimmed)."""
    quoted = F.transform(
        F.split(line, '"'), lambda part, i: F.when(i % 2 == 1, F.translate(part, ",", _QUOTED_COMMA)).otherwise(part)
    )

    def clean(cell: Column) -> Column:
        cell = trim(F.translate(cell, _QUOTED_COMMA, ","))
        pair = (F.length(cell) > 1) & cell.startswith('"') & cell.endswith('"')
        return F.when(pair, trim(F.substring(cell, F.lit(2), F.length(cell) - 2))).otherwise(cell)

    return F.transform(F.split(F.array_join(quoted, '"'), ","), clean)


def header_names(line: Column) -> Column:
    return F.transform(F.split(line, ","), trim)


def with_lines_cleaned(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_line", clean_line(F.col("line")))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its cleaned header line and names."""
    first = with_lines_cleaned(lines.where(F.col("line_no") == 1))
    return first.select("file_name", F.col("_line").alias("_header"), header_names(F.col("_line")).alias("_names"))


def classified_lines(lines: DataFrame) -> DataFrame:
    """Data lines (not headers, blank or comment lines) with their header and cells.

    Adds ``_status`` ('skip' or 'data'), ``_names``, ``_cells``.
    """
    cleaned = with_lines_cleaned(lines)
    joined = cleaned.join(headers(lines), "file_name", "left")
    skip = (
        (F.col("line_no") == 1)
        | (trim(F.col("_line")) == "")
        | F.col("_line").startswith("#")
        | (F.col("_line") == F.col("_header"))
    )
    return joined.withColumn("_status", F.when(skip, F.lit("skip")).otherwise(F.lit("data"))).withColumn(
        "_cells", cells(F.col("_line"))
    )


def is_number(c: Column) -> Column:
    return c.rlike(_NUMBER)


def with_line_verdict(classified: DataFrame) -> DataFrame:
    """``reason`` ('cells', 'token' or null) and ``cell`` (1-based first bad cell) of data lines."""
    n_cells = F.size("_cells")
    n_names = F.size("_names")
    bad_flags = F.transform(F.col("_cells"), lambda c: (c != "") & ~is_number(c))
    first_bad = F.array_position(bad_flags, True)
    return classified.withColumn(
        "reason",
        F.when((n_cells != n_names) | (n_cells != len(EXPECTED)), F.lit("cells")).when(first_bad > 0, F.lit("token")),
    ).withColumn("cell", F.when(F.col("reason") == "token", first_bad.cast("int")))


def bound_value(name_options: tuple[str, ...]) -> Column:
    """Value of the column whose header name is one of ``name_options``, as double.

    Null where the line has no such cell or it is no number: a filter on the value
    may be evaluated before the one that sets such lines aside.
    """
    idx = F.lit(0)
    for name in reversed(name_options):
        pos = F.array_position(F.col("_names"), name)
        idx = F.when(pos > 0, pos).otherwise(idx)
    cell = F.when(idx > 0, F.try_element_at(F.col("_cells"), idx.cast("int")))
    return F.when(cell != "", cell.try_cast("double"))


def parse_exports(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)``: typed survey rows of good data lines, and bad lines
    with the first reason (``cells`` or ``token``) and the bad cell."""
    verdict = with_line_verdict(classified_lines(lines).where(F.col("_status") == "data"))
    good = verdict.where(F.col("reason").isNull())
    rows = good.select(
        "file_name",
        "line_no",
        bound_value(LABEL_NAMES).alias(RAW_LABEL),
        *[bound_value((name,)).alias(name) for name in INDICATORS],
    )
    rejects = verdict.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "cell")
    return rows, rejects


def header_audit(lines: DataFrame) -> DataFrame:
    """Per file: accepted label name, whether the header is in indicator order,
    counts of missing and unknown names, and the number of data lines."""
    h = headers(lines)
    names = F.col("_names")
    label = F.coalesce(*[F.when(F.array_contains(names, n), F.lit(n)) for n in LABEL_NAMES])
    expected_all = F.array(*[F.lit(n) for n in (*LABEL_NAMES, *INDICATORS)])
    missing_ind = F.size(F.array_except(F.array(*[F.lit(n) for n in INDICATORS]), names))
    missing = missing_ind + F.when(label.isNull(), 1).otherwise(0)
    unknown = F.size(F.filter(names, lambda n: ~F.array_contains(expected_all, n)))
    in_order = label.isNotNull() & (names == F.concat(F.array(label), F.array(*[F.lit(n) for n in INDICATORS])))
    counted = (
        with_lines_cleaned(lines.where(F.col("line_no") > 1))
        .where((trim(F.col("_line")) != "") & ~F.col("_line").startswith("#"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("data_lines"))
    )
    return h.join(counted, "file_name", "left").select(
        "file_name",
        label.alias("label_name"),
        F.coalesce(in_order, F.lit(False)).alias("in_order"),
        missing.cast("int").alias("missing"),
        unknown.cast("int").alias("unknown"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
    )
