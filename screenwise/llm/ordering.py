"""The next row in a global order, without sorting the whole table in one task.

Rows are dealt to ranges of the order column whose bounds are values of the
data. Each range also gets a copy of the row that opens the following one, so a
window inside the range sees every successor.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bounds(df: DataFrame, order: str, ranges: int) -> list[int]:
    """At most ``ranges`` values of the column, its minimum among them, splitting it evenly."""
    at = [i / ranges for i in range(ranges)]
    row = df.agg(F.min(order).alias("least"), F.percentile_approx(order, at, 20 * ranges).alias("cuts")).first()
    return sorted({row.least, *row.cuts}) if row.least is not None else []


def _range_of(value: Column, bounds: list[int]) -> Column:
    """Index of the last bound that is not above the value, by binary search."""
    array = F.array(*map(F.lit, bounds)) if len(bounds) < 100 else F.expr(f"array({','.join(f'{b}L' for b in bounds)})")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(max(1, math.ceil(math.log2(len(bounds) + 1)))))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when(
            (low + step < len(bounds)) & (F.get(array, low + step) <= value), low + step
        ).otherwise(low),
    )


def with_next(df: DataFrame, order: str, tie: str, value: str, name: str) -> DataFrame:
    """Add ``value`` of the row that follows in ascending ``order`` (ties by ``tie``) as ``name``.

    ``order`` is a whole number. After the last row comes the first; a single row
    follows itself. A row with a null ``order`` has no successor and gets null.
    """
    ranges = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = _bounds(df, order, ranges)
    if not bounds:
        return df.withColumn(name, F.lit(None).cast(df.schema[value].dataType))
    columns = df.columns
    rows = df.select(F.struct("*").alias("row"), F.col(order).alias("o"), F.col(tie).alias("t"))
    rows = rows.withColumn("r", F.when(F.col("o").isNotNull(), _range_of(F.col("o"), bounds)))
    unplaced = -1 - F.pmod(F.xxhash64("t"), F.lit(ranges))  # null orders are spread out, and get no successor
    own = F.struct(F.coalesce(F.col("r").cast("bigint"), unplaced).alias("range"), F.lit(False).alias("guest"))
    opens = F.col("o") == F.get(F.expr(f"array({','.join(f'{b}L' for b in bounds)})"), F.col("r"))
    before = F.struct(F.pmod(F.col("r") - 1, F.lit(len(bounds))).cast("bigint").alias("range"), F.lit(True).alias("guest"))
    dealt = rows.select("row", "o", "t", F.explode(F.when(opens, F.array(own, before)).otherwise(F.array(own))).alias("d"))
    window = Window.partitionBy("d.range").orderBy("d.guest", "o", "t")
    following = F.when(F.col("o").isNotNull(), F.lead(f"row.{value}").over(window))
    found = dealt.withColumn("following", following).where(~F.col("d.guest"))
    return found.select(*[F.col(f"row.{c}").alias(c) for c in columns], F.col("following").alias(name))
