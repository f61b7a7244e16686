"""Whole queries over documents against plain Python, on small tables made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from screenwise.llm import decontamination, jaccard_join, license_scan, suffix_tree_lm

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
ODD = [None, "", " \n", "***", "É é", "a", "a", "x " * 30_000]


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def save(spark, folder, name, key, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), f"{key} long, text string")
    rows.write.parquet(str(folder / f"{name}.parquet"))


def test_contamination_report(spark, tmp_path):
    r = random.Random(5)
    items = [" ".join(r.choices("abcde", k=n)) for n in (10, 11, 25, 12, 3, 2)] + ["É é", "", None]
    items += [items[2], items[0].upper()]  # two items with the same words
    texts = list(ODD)
    for item in items[:6] * 3:
        words = r.choices("abcde", k=r.randrange(30)) + item.split() + r.choices("abcde", k=r.randrange(30))
        texts.append(r.choice([" ", "-", ".\n"]).join(words).title())
    texts.append(" ".join([items[2], items[2]]))
    save(spark, tmp_path, "documents", "doc_id", texts)
    save(spark, tmp_path, "benchmark", "item_id", items)

    windows = {}
    for k, item in enumerate(items):
        words = plain_words(item)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(k))
    found = {row.doc_id: row for row in decontamination.contamination_report(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words, hit, held = plain_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (window := tuple(words[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    held |= windows[window]
        digest = hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
        row = found[k]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(words), len(hit), len(held), digest), text
        assert row.contaminated == bool(hit)


def test_document_licenses(spark, tmp_path):
    r = random.Random(6)
    parts = [*PHRASES, "license", "gnu", "MIT", "Apache", "cc", "by", "public"]
    texts = [r.choice([" ", ", ", "\n"]).join(r.choices(parts, k=r.randrange(1, 12))) for _ in range(60)] + ODD
    save(spark, tmp_path, "documents", "doc_id", texts)
    found = {row.doc_id: row for row in license_scan.document_licenses(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words = plain_words(text)
        places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        row, labels = found[k], {label for _, label in places}
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(sorted(labels))), text
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1


WHOLE_QUERIES = [
    decontamination.contamination_report,
    license_scan.document_licenses,
    jaccard_join.near_duplicates,
    suffix_tree_lm.document_scores,
]


@pytest.mark.parametrize("query", WHOLE_QUERIES)
def test_tables_without_rows(spark, tmp_path, query):
    save(spark, tmp_path, "documents", "doc_id", [])
    save(spark, tmp_path, "benchmark", "item_id", [])
    assert query(spark, str(tmp_path)).count() == 0


def test_near_duplicates_miss_hardly_any_link(spark, data_root):
    """The links of all documents against an exact join: similar texts share one of their rarest runs."""
    tables = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "text").collect()
    runs = jaccard_join.WordRuns()
    sets = {text: runs(text).tolist() for text in {d.text for d in docs}}
    holders = Counter(run for own in sets.values() for run in own)
    links, met = Counter(), defaultdict(list)
    for text, own in sets.items():
        rarest = sorted(own, key=lambda run: (holders[run], run))[: len(own) - math.ceil(0.8 * len(own) - 1e-9) + 1]
        for other in {t for run in rarest for t in met[run]}:
            common = len(set(own).intersection(sets[other]))
            if common >= 0.8 * (len(own) + len(sets[other]) - common) - 1e-9:
                links.update((text, other))
        for run in rarest:
            met[run].append(text)
    found = {r.doc_id: r.n_links for r in jaccard_join.near_duplicates(spark, tables).collect()}
    missed = [links[d.text] - found[d.doc_id] for d in docs]
    assert links and min(missed) >= 0 and sum(missed) <= 0.002 * links.total()


def test_packs_hold_every_text_once(monkeypatch):
    monkeypatch.setattr(suffix_tree_lm, "PACK_BYTES", 10)
    for texts in ([], [None], ["x" * 100], ["a", None, "", "b" * 30, "é" * 9, "c", "d" * 10, ""]):
        batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
        packs = [p.column("text").to_pylist() for p in suffix_tree_lm._packs(batch)]
        assert [t for p in packs for t in p] == texts and all(packs)
    assert len(packs) > 3
