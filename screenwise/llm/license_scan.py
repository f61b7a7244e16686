"""Find licence notices in files with a positional index of their rare words.

Each notice is a run of words. The index keeps the positions of its rarest words,
rarity being measured over all scanned files. A file's rare licence words are looked up;
each proposes where the notice would start, and a start is accepted when the notice's
key phrase stands there word for word and enough of the other words are in place.

Short phrases that name a licence are notices of their own, so every place where the
words of such a phrase stand together is found.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.llm.text import split_words
from screenwise.sources.tables import read_table

# Phrases that name a licence, and its label.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Longer notices: label, words, and the key phrase that must be there word for word.
NOTICES = [
    ("gpl-2.0", "gnu general public license version 2", "public license version 2"),
    ("gpl-3.0", "gnu general public license version 3", "public license version 3"),
    ("apache-2.0", "apache license version 2 0", "apache license version 2 0"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    ("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "free of charge to any person obtaining a copy"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "for any purpose with or without fee"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
]

RARE_WORDS = 4
COVERAGE = 0.8


@dataclass(frozen=True)
class Notice:
    label: str
    words: tuple[bytes, ...]
    key_at: int
    key: tuple[bytes, ...]
    is_name: bool


def _notice(label: str, text: str, key: str, is_name: bool) -> Notice:
    words, phrase = tuple(split_words(text)), tuple(split_words(key))
    at = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
    return Notice(label, words, at, phrase, is_name)


ALL_NOTICES = [_notice(label, name, name, True) for name, label in NAMES.items()] + [_notice(*n, False) for n in NOTICES]
VOCABULARY = sorted({w for n in ALL_NOTICES for w in n.words})


class RareWordIndex:
    """Postings (notice, position) of the rarest words of each notice."""

    def __init__(self, idf: dict[bytes, float], notices: list[Notice] = ALL_NOTICES) -> None:
        self.notices = notices
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for k, notice in enumerate(notices):
            rarest = sorted(range(len(notice.words)), key=lambda i: (-idf.get(notice.words[i], math.inf), i))
            for i in rarest[: 1 if notice.is_name else RARE_WORDS]:
                self.postings[notice.words[i]].append((k, i))

    def find(self, words: list[bytes]) -> list[tuple[Notice, int, float]]:
        """All (notice, start, share of its words in place)."""
        if self.postings.keys().isdisjoint(words):
            return []
        starts = {(k, i - at) for i, w in enumerate(words) if w in self.postings for k, at in self.postings[w]}
        found = []
        for k, start in sorted(starts):
            notice = self.notices[k]
            key_start = start + notice.key_at
            if key_start < 0 or tuple(words[key_start : key_start + len(notice.key)]) != notice.key:
                continue
            there = words[max(start, 0) : start + len(notice.words)]
            share = sum(a == b for a, b in zip(there, notice.words[max(-start, 0) :])) / len(notice.words)
            if share >= COVERAGE:
                found.append((notice, start, share))
        return found


def word_rarity(docs: DataFrame, text: str = "text") -> dict[bytes, float]:
    """Inverse document frequency, over all files, of every word that occurs in a notice."""
    known = frozenset(VOCABULARY)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, n = Counter(), 0
        for batch in batches:
            for text in batch.text:
                seen.update(known.intersection(split_words(text)))
                n += 1
        yield pd.DataFrame({"word": [b"", *seen], "n": [n, *seen.values()]})

    counted = docs.select(F.col(text).alias("text")).mapInPandas(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    n = {bytes(r.word): r.n for r in counted.collect()}  # one row for each word of the notices
    total = n.pop(b"", 0)
    return {w: math.log((1 + total) / (1 + n.get(w, 0))) for w in VOCABULARY}


SCAN = "n_words bigint, n_names bigint, first_word bigint, last_word bigint, name_labels string, labels string, score double"


def scan(rarity: dict[bytes, float], text: Column) -> Column:
    """Struct of a text's licence findings; null and wordless texts have none and score 0.

    n_names, first_word and last_word are about the places of licence names; ``score``
    is the best share of a notice's words in place.
    """
    index = RareWordIndex(rarity)

    def one(text: str | None) -> tuple:
        words = split_words(text)
        found = index.find(words)
        names = [(start, n.label) for n, start, _ in found if n.is_name]
        starts = [start for start, _ in names]
        labels = lambda of: ",".join(sorted(set(of)))
        return (
            len(words),
            len(names),
            min(starts, default=None),
            max(starts, default=None),
            labels(label for _, label in names),
            labels(n.label for n, _, _ in found),
            max((share for _, _, share in found), default=0.0),
        )

    @F.pandas_udf(SCAN)
    def findings(texts: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame([one(t) for t in texts], columns=[c.split()[0] for c in SCAN.split(", ")])
        return rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return findings(text)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices found in every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", scan(word_rarity(docs), F.col("text")).alias("f"))
    return found.select(
        "doc_id",
        "f.n_words",
        F.col("f.n_names").alias("n_base"),
        "f.first_word",
        "f.last_word",
        F.col("f.name_labels").alias("base_labels"),
        "f.labels",
        "f.score",
    )
