"""SimHash fingerprints of texts, and the search for fingerprints a few bits apart.

Every run of five words (all words of a shorter text) is a term. Its 64-bit hash
votes for or against each bit with the weight of its occurrences; the majority
decides. Texts that share most of their terms therefore agree in most bits, and
unrelated texts in about half. A text without words has the fingerprint 0.

The votes are counted as sums over exploded terms: each sum holds the counts of
two bits in the halves of one 64-bit number, so 32 sums cover all bits.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.llm.text import words

TERM_WORDS = 5
BITS = 64
PAIR = (1 << 32) | 1


def terms(tokens: Column) -> Column:
    """Hashes of all runs of five words; of the whole text if it has fewer, but any."""
    last = F.greatest(F.size(tokens) - TERM_WORDS, F.lit(0))
    runs = F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(tokens, i, TERM_WORDS)))
    return F.when(F.size(tokens) > 0, runs).otherwise(F.array().cast("array<bigint>"))


def _decide() -> Column:
    """The fingerprint from the sums v0 to v31 and the number of votes n."""
    half = lambda votes: F.when(2 * votes > F.col("n"), F.lit(1).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    low = [F.shiftleft(half(F.col(f"v{k}").bitwiseAND(0xFFFFFFFF)), k) for k in range(32)]
    high = [F.shiftleft(half(F.shiftrightunsigned(f"v{k}", 32)), k + 32) for k in range(32)]
    return reduce(Column.bitwiseOR, low + high)


def fingerprint(texts: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The keys of each row and, as ``<column>_fingerprint``, the fingerprint of each text column.

    Rows are kept apart even where their keys are equal or null. Keys should be
    narrow: they travel with the votes.
    """
    rows = texts.select(F.struct(*keys).alias("key"), F.monotonically_increasing_id().alias("row"), *columns)
    tokens = rows.select(
        "key", "row", F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).alias("text")) for i, c in enumerate(columns)])).alias("t")
    ).select("key", "row", "t.i", words(F.col("t.text")).alias("tokens"))
    votes = tokens.select("key", "row", "i", F.explode_outer(terms(F.col("tokens"))).alias("h"))
    sums = [F.sum(F.shiftrightunsigned("h", k).bitwiseAND(PAIR)).alias(f"v{k}") for k in range(32)]
    counted = votes.groupBy("row", "i", "key").agg(F.count("h").alias("n"), *sums).na.fill(0)
    prints = counted.select("row", "key", "i", _decide().alias("f"))
    each = [F.max(F.when(F.col("i") == i, F.col("f"))).alias(f"{c}_fingerprint") for i, c in enumerate(columns)]
    return prints.groupBy("row", "key").agg(*each).select("key.*", *[f"{c}_fingerprint" for c in columns])


def likeness(a: Column, b: Column) -> Column:
    """Share of the bits in which two fingerprints agree."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 6, column: str = "fingerprint") -> DataFrame:
    """All (query, found, distance) of distinct fingerprints at most ``radius`` bits apart.

    The bits are cut into ``blocks``. Up to ``radius`` flipped bits leave at least
    ``blocks - radius`` blocks alone, so each choice of that many blocks gives a
    table keyed by their bits, and every match agrees in one of the tables.
    """
    if not 0 <= radius < blocks:
        raise ValueError("radius must be below the number of blocks")
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = []
    for kept in combinations(range(blocks), blocks - radius):
        mask = sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in kept)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)

    def tables(df: DataFrame, name: str) -> DataFrame:
        distinct = df.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()
        keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col(name).bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
        return distinct.select(name, F.explode(keys).alias("k"))

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("found")))
    return (
        tables(queries, "query")
        .join(tables(prints, "found"), "k")
        .where(distance <= radius)
        .select("query", "found", distance.alias("distance"))
        .distinct()
    )
