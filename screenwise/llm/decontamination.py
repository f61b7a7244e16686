"""Find and remove benchmark passages that leaked into training documents.

A benchmark item is cut into windows of ten consecutive words (an item of
fewer words is one window). The set of distinct windows is broadcast when its
counted size allows it and joined by a shuffle otherwise; each document's own
windows are looked up in it. The lookup compares the words themselves, so every
hit is verified. Documents with equal ids, null ids or equal texts are handled
row by row; a null text has no words and is never contaminated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.llm.text import broadcast_if_small, stored, text_id, words
from screenwise.sources.tables import read_table

WINDOW_WORDS = 10

# A word with the separators behind it, and the separators before the first word.
WORD_PIECE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
LEADING = r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"


def _windows(tokens: Column, length: int) -> Column:
    """Every run of ``length`` words as array<struct<start, length, window>>."""
    return F.when(
        F.size(tokens) >= length,
        F.transform(
            F.sequence(F.lit(0), F.size(tokens) - length),
            lambda i: F.struct(
                i.alias("start"),
                F.lit(length).alias("length"),
                F.array_join(F.slice(tokens, i + 1, length), " ").alias("window"),
            ),
        ),
    )


def benchmark_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """One row per distinct window: its text, its length and the items that hold it."""
    tokens = items.select(F.col(item_id).cast("string").alias("item"), words(F.col(text)).alias("tokens"))
    short = F.array(
        F.struct(F.lit(0).alias("start"), F.size("tokens").alias("length"), F.array_join("tokens", " ").alias("window"))
    )
    return (
        tokens.where(F.size("tokens") > 0)
        .select("item", F.explode(F.coalesce(_windows(F.col("tokens"), WINDOW_WORDS), short)).alias("w"))
        .groupBy("w.window", "w.length")
        .agg(F.collect_set("item").alias("items"))
    )


def find_passages(docs: DataFrame, items: DataFrame, key: str | Column, text: str = "text") -> DataFrame:
    """One row per document row: key, n_words, spans (start and length in words), items.

    ``items`` lists, sorted, the benchmark items with a window in the document.
    """
    known = stored(benchmark_windows(items), "benchmark-windows")
    lengths = [r.length for r in known.select("length").distinct().collect()]  # at most WINDOW_WORDS values
    nothing = F.array(
        F.struct(F.lit(-1).alias("start"), F.lit(0).alias("length"), F.lit(None).cast("string").alias("window"))
    )
    key = F.col(key) if isinstance(key, str) else key
    tokens = docs.select(key.alias("key"), F.monotonically_increasing_id().alias("row"), words(F.col(text)).alias("tokens"))
    looked_up = F.concat(nothing, *[F.coalesce(_windows(F.col("tokens"), n), F.array()) for n in sorted(lengths)])
    hits = (
        tokens.select("key", "row", F.size("tokens").cast("long").alias("n_words"), F.explode(looked_up).alias("w"))
        .select("key", "row", "n_words", "w.start", "w.length", "w.window")
        .join(broadcast_if_small(known.select("window", "items")), "window", "left")
        .where((F.col("start") < 0) | F.col("items").isNotNull())
    )
    return hits.groupBy("row", "key", "n_words").agg(
        F.array_sort(F.collect_list(F.when(F.col("start") >= 0, F.struct("start", "length")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    ).drop("row")


def words_in_spans(spans: Column) -> Column:
    """How many words lie in at least one of the sorted spans."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        spans,
        start,
        lambda a, s: F.struct(
            F.greatest(a["upto"], s["start"] + s["length"]).alias("upto"),
            (a["n"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(a["upto"], s["start"]))).alias("n"),
        ),
        lambda a: a["n"],
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents, all columns kept, without those that hold a benchmark window."""
    hit = find_passages(docs, items, text_id(F.col(text)), text).where(F.size("spans") > 0)
    hit = stored(hit.select("key").distinct(), "contaminated-texts")
    rows = docs.select(F.struct("*").alias("doc"), text_id(F.col(text)).alias("key"))
    return rows.join(broadcast_if_small(hit), "key", "left_anti").select("doc.*")


def cut_passages(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every word of a benchmark window cut out of ``text``.

    A cut word takes the separators behind it along; all other text stays as it is.
    """
    hit = find_passages(docs, items, text_id(F.col(text)), text).where(F.size("spans") > 0)
    hit = stored(hit.groupBy("key").agg(F.first("spans").alias("spans")), "contaminated-spans")
    rows = docs.select(F.struct("*").alias("doc"), text_id(F.col(text)).alias("key"))
    body = F.col(f"doc.{text}")
    inside = lambda i: F.exists("spans", lambda s: (i >= s["start"]) & (i < s["start"] + s["length"]))
    left = F.filter(F.regexp_extract_all(body, F.lit(WORD_PIECE), F.lit(0)), lambda piece, i: ~inside(i))
    cut = F.concat(F.regexp_extract(body, LEADING, 0), F.array_join(left, ""))
    joined = rows.join(broadcast_if_small(hit), "key", "left")
    return joined.select(F.col("doc").withField(text, F.when(F.col("spans").isNull(), body).otherwise(cut)).alias("doc")).select("doc.*")


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items found."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_passages(docs, read_table(spark, tables_dir, "benchmark"), "doc_id")
    n_hit = words_in_spans(F.col("spans"))
    return found.select(
        F.col("key").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
