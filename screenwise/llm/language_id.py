"""Language identification with a sparse linear model on character n-grams.

Runs of one to three letters are hashed into slots and weighted by TF-IDF. A
multinomial logistic regression is trained with follow-the-regularised-leader, whose
L1 part keeps most weights at zero and whose L2 part keeps the rest small. A
temperature fitted on rows set aside turns its scores into probabilities.

Document frequencies cover all training rows. The regression itself is fitted on at
most ``SAMPLE_PER_LANGUAGE`` whole texts of each language, chosen by hash. Every text
is scored whole; null texts and those without letters are ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenwise.llm.text import broadcast_if_small, stored
from screenwise.sources.tables import read_table

SLOT_BITS = 15
SAMPLE_PER_LANGUAGE = 1000
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def slots(text: str) -> np.ndarray:
    """Hashed slots of all runs of one to three characters; whatever is no letter in ASCII counts as a space."""
    code = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    code = np.where((code < 128) & ((code < 97) | (code > 122)), np.uint32(32), code)
    shift = np.uint32(32 - SLOT_BITS)
    one = code * np.uint32(0x9E3779B1)
    two = one[:-1] ^ (code[1:] * np.uint32(0x85EBCA77))
    three = two[:-1] ^ (code[2:] * np.uint32(0xC2B2AE3D))
    return np.concatenate([(n * np.uint32(0x27D4EB2F)) >> shift for n in (one, two + np.uint32(1), three + np.uint32(2))])


def _tfidf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = np.bincount(slots(text), minlength=1 << SLOT_BITS)
    at = np.flatnonzero(counts)
    values = np.log1p(counts[at]) * idf[at]
    return at, values / np.linalg.norm(values)


def _probabilities(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, text: str) -> np.ndarray:
        at, values = _tfidf(text, self.idf)
        return values @ self.weights[at]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        p = _probabilities(self.scores(text) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen, n = np.zeros(1 << SLOT_BITS, np.int64), 0
    for batch in batches:
        for text in batch.text:
            seen[np.unique(slots(text))] += 1
            n += 1
    if n:
        yield pd.DataFrame({"seen": [np.append(seen, n)]})


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, alpha: float = 1.0, l1: float = 1e-3, l2: float = 1e-3, passes: int = 4
) -> np.ndarray:
    """Weights (slots, classes) after ``passes`` over the rows in a fixed random order."""
    z = np.zeros((1 << SLOT_BITS, classes))
    n = np.zeros_like(z)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(3)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            w = weights(z[at], n[at])
            error = _probabilities(values @ w)
            error[labels[i]] -= 1
            gradient = values[:, None] * error
            more = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(more) - np.sqrt(n[at])) / alpha * w
            n[at] = more
    return weights(z, n)


def _calibrated(model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> float:
    """The temperature with the least log loss on the given rows."""
    if not rows:
        return 1.0
    scores = np.array([values @ model.weights[at] for at, values in rows])
    loss = lambda t: -np.log(_probabilities(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.05, 5, 60), key=loss))


def _sample(rows: DataFrame, per_language: int) -> DataFrame:
    """At most ``per_language`` different texts of each language, those with the least hashes.

    Only texts whose hash is low enough for their language are shuffled: about twice as
    many as are taken, however large the language or a group of copies in it is.
    """
    place = F.shiftrightunsigned(F.xxhash64("text"), 11) * F.lit(2.0**-53)
    placed = rows.withColumn("place", place)
    sizes = stored(placed.groupBy("lang").agg(F.approx_count_distinct("place").alias("texts")), "language-sizes")
    low = placed.join(broadcast_if_small(sizes), "lang").where(F.col("place") * F.col("texts") < 2 * per_language + 50)
    first = Window.partitionBy("lang").orderBy("place")
    different = low.dropDuplicates(["lang", "place"])
    return different.withColumn("k", F.row_number().over(first)).where(F.col("k") <= per_language).select("lang", "text")


def train(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on the labelled rows; rows without text, letters or language are skipped."""
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text is not null and text <> ''")
    seen = rows.select("text").mapInPandas(_document_frequencies, "seen array<bigint>").select(F.posexplode("seen").alias("slot", "n"))
    counts = np.zeros((1 << SLOT_BITS) + 1)
    for slot, n in seen.groupBy("slot").agg(F.sum("n")).collect():
        counts[slot] = n
    idf = np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1
    sample = _sample(rows, per_language).toPandas()
    sample = sample[np.array([has_letter(t) for t in sample.text], bool)]
    languages = sorted(set(sample.lang))
    labels = np.array([languages.index(x) for x in sample.lang], int)
    features = [_tfidf(t, idf) for t in sample.text]
    aside = np.arange(len(features)) % 5 == 4
    fitted = [f for f, out in zip(features, aside) if not out]
    model = LanguageModel(languages, idf, fit_ftrl(fitted, labels[~aside], len(languages)).astype(np.float32))
    model.temperature = _calibrated(model, [f for f, out in zip(features, aside) if out], labels[aside])
    return model


def identify(model: LanguageModel, text: Column) -> Column:
    """struct<lang, score> of a text column."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def keep_known_languages(docs: DataFrame, model: LanguageModel, min_score: float = 0.5, text: str = "text") -> DataFrame:
    """The documents, all columns kept, whose language is recognised with at least ``min_score``."""
    rows = docs.select(F.struct("*").alias("doc"), identify(model, F.col(text)).alias("found"))
    return rows.where((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= min_score)).select("doc.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
