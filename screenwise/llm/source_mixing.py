"""Repeat or thin out documents so that sources reach target shares of the corpus.

Each source gets a repetition rate: its target characters over its own. How
often a document appears is drawn from a Poisson distribution with that mean, by
inverting the distribution at a number hashed from the seed and the document. A
rerun, a retried task and another partitioning therefore draw the same counts,
and equal rows draw equal counts. A null source is a source of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.llm.text import broadcast_if_small, stored, text_id
from screenwise.sources.tables import read_table

# Shares are proportional to size ** SMOOTHING: below 1, small sources gain.
SMOOTHING = 0.7

# A larger mean is the sum of several draws with means of at most this.
DRAW_MEAN = 64.0


def smoothed_weights(docs: DataFrame, source: str = "source", text: str = "text", smoothing: float = SMOOTHING) -> DataFrame:
    """Target weight of each source: its characters to the power ``smoothing``."""
    size = F.sum(F.coalesce(F.length(text), F.lit(0)))
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(size, F.lit(smoothing)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, growth: float = 1.0) -> DataFrame:
    """Mean copies per document: (source, rate).

    ``sizes`` has (source, chars), ``weights`` (source, weight). Sources without a
    weight get rate 0. ``growth`` is the size of the result relative to the input.
    """
    both = sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
    both = both.select("s.source", "chars", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    total = both.agg(F.sum("chars").alias("chars"), F.sum(F.when(F.col("chars") > 0, F.col("weight"))).alias("weight")).first()
    scale = growth * (total.chars or 0) / (total.weight or 1.0)
    return both.select("source", F.when(F.col("chars") > 0, F.col("weight") * scale / F.col("chars")).otherwise(0.0).alias("rate"))


def _cumulative(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson distribution, as far as doubles can tell from 1."""
    last = F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), F.array(first).alias("upto"))
    return F.aggregate(
        F.sequence(F.lit(1), last),
        start,
        lambda a, k: F.struct(
            (a["p"] * mean / k).alias("p"),
            F.concat(a["upto"], F.array(F.element_at(a["upto"], -1) + a["p"] * mean / k)).alias("upto"),
        ),
        lambda a: a["upto"],
    )


def _uniform(*of: Column) -> Column:
    """A number in [0, 1) hashed from the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) * F.lit(2.0**-53)


def mix(
    docs: DataFrame,
    weights: DataFrame,
    seed: int = 17,
    growth: float = 1.0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """The documents repeated to the target weights, in a global random order.

    All columns are kept. Null or empty texts count no characters towards their
    source but are repeated like its other documents; a source without any
    characters is left out.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.coalesce(F.length(text), F.lit(0))).alias("chars"))
    draws = F.greatest(F.ceil(F.col("rate") / DRAW_MEAN), F.lit(1)).cast("int")
    rates = repetition_rates(stored(sizes, "source-sizes"), weights, growth).where("rate > 0")
    rates = stored(rates.select("source", draws.alias("draws"), _cumulative(F.col("rate") / draws).alias("upto")), "source-rates")
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).alias("key"), F.xxhash64(F.col(doc_id), text_id(F.col(text))).alias("h"))
    joined = rows.join(broadcast_if_small(rates), F.col("key").eqNullSafe(F.col("source")))
    one = lambda j: F.size(F.filter("upto", lambda c: c <= _uniform(F.lit(seed), F.col("h"), j)))
    copies = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda n, j: n + one(j))
    repeated = joined.select("doc", "h", copies.alias("copies")).where("copies > 0")
    repeated = repeated.select("doc", "h", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    placed = repeated.select("doc", F.xxhash64(F.lit(seed + 1), "h", "copy").alias("place"))
    return placed.repartition("place").sortWithinPartitions("place").select("doc.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed so that small sources gain and large ones lose some of their share."""
    docs = read_table(spark, tables_dir, "documents")
    return mix(docs, stored(smoothed_weights(docs), "source-weights"))
