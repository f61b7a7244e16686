"""Score texts with a probabilistic suffix tree over bytes.

A text is the sequence of its lower-cased (A-Z) words with a space between them and an
end mark. The tree keeps a context of up to five bytes when it is frequent enough and
its next-byte distribution diverges from that of the context without its oldest byte.
Distributions are smoothed with the one below, down to single bytes, so that every text
has a probability. A text is scored from the longest kept context at each byte.
A repeated word may also be drawn whole, with its share of all words. Each word's
probability blends the two; spelling has the weight of the words seen once.

Tree and words grow with the texts and stay in tables. Texts are dealt into chunks, and each
chunk is scored with the entries for the byte runs and words it holds, which it gets by a join.

Counts of bytes and of words cover all training texts. Null texts count as empty: they
consist of the end mark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.llm.text import stored, utf8
from screenwise.sources.tables import read_table

DEPTH = 5
# A context must occur this often.
LEAST_COUNT = 16
# Nats by which the text gets shorter, over all its occurrences, if a context is kept.
LEAST_GAIN = 20.0
# Weight of the shorter context's distribution, in occurrences.
SMOOTHING = 4.0

END = 10  # a line feed, which no word holds
# Texts that are scored together; larger chunks repeat fewer runs and words.
CHUNK_BYTES = 32 << 20
# Texts are packed together, and compressed, up to this size.
PACK_BYTES = 4 << 20
# The part of the tree that is built at once: contexts of up to two bytes, at most 256 ** 3 numbers.
TOP = 2


def word_list(text: str | None) -> list[bytes]:
    """Lower-cased words, split at white space in ASCII."""
    return utf8(text).lower().split()


def _joined(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All texts, given as words, as bytes, each behind DEPTH end marks, and where each begins."""
    lead = bytes([END]) * DEPTH
    parts = [lead + b" ".join(words) + bytes([END]) for words in texts]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0] + [len(p) for p in parts])


def _lead(starts: np.ndarray) -> np.ndarray:
    """Where the end marks before the texts are."""
    return (starts[:-1, None] + np.arange(DEPTH)).ravel()


def _run_keys(raw: np.ndarray) -> np.ndarray:
    """Each byte from the one at DEPTH on, with the DEPTH bytes before it, as a number."""
    run = np.zeros(len(raw) - DEPTH, np.int64)
    for i in range(DEPTH + 1):
        run = (run << 8) | raw[i : i + len(run)]
    return run


def _word_keys(texts: list[list[bytes]]) -> np.ndarray:
    """A hash of each word, below zero, where no run is."""
    words = np.array([w for words in texts for w in words], object)
    return pd.util.hash_array(words).view(np.int64) | np.int64(-(2**63))


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key = np.concatenate(keys)
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    return key[first], np.add.reduceat(np.concatenate(counts)[order], first)


def _packs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about PACK_BYTES of text."""
    size = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(size + 1) // PACK_BYTES)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)


def _packed(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


CHUNKS = "chunk bigint, texts binary, key bigint, n bigint"


def _in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs of texts and how many of each are for training, then each run and word of the chunk with its count in those."""
    chunk, size, keys, counts = TaskContext.get().partitionId() << 32, 0, [], []

    def rows(length: int, **columns: pa.Array) -> pa.RecordBatch:
        kinds = {"texts": pa.binary(), "key": pa.int64(), "n": pa.int64()}
        columns = {name: columns[name].cast(kind) if name in columns else pa.nulls(length, kind) for name, kind in kinds.items()}
        return pa.RecordBatch.from_pydict({"chunk": pa.array(np.full(length, chunk))} | columns)

    def gathered() -> Iterator[pa.RecordBatch]:
        key, n = _merge(keys, counts)
        for at in range(0, len(key), 100_000):
            part = key[at : at + 100_000]
            yield rows(len(part), key=pa.array(part), n=pa.array(n[at : at + 100_000]))

    for batch in batches:
        for part in _packs(batch):
            split = [[], []]
            for text, held_out in zip(part.column("text").to_pylist(), part.column("held_out").to_pylist()):
                split[held_out].append(word_list(text))
            yield rows(1, texts=pa.array([_packed(part)]), n=pa.array([len(split[0])]))
            for training, texts in zip((1, 0), split):
                if texts:
                    raw, starts = _joined(texts)
                    inside = np.ones(len(raw), bool)
                    inside[_lead(starts)] = False
                    key, n = np.unique(np.concatenate((_run_keys(raw)[inside[DEPTH:]], _word_keys(texts))), return_counts=True)
                    keys.append(key)
                    counts.append(n * training)
                    size += len(raw)
            if len(keys) > 16:
                merged = _merge(keys, counts)
                keys, counts = [merged[0]], [merged[1]]
            if size >= CHUNK_BYTES:
                yield from gathered()
                chunk, size, keys, counts = chunk + 1, 0, [], []
    if keys:
        yield from gathered()


def _deepen(run: np.ndarray, n: np.ndarray, depths: range, p: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability and plain share of each run's last byte behind contexts of the last of the depths.

    ``p`` and ``share`` are those of the depth before. All runs with the same context of the first depth must be there.
    """
    for depth in depths:
        end, first, of = np.unique(run & ((1 << 8 * (depth + 1)) - 1), return_index=True, return_inverse=True)
        seen = np.bincount(of, n, len(end))
        context = np.unique(end >> 8, return_inverse=True)[1]
        total = np.bincount(context, seen)
        own = seen / np.maximum(total[context], 1)
        gain = np.bincount(context, seen * np.log(np.where(seen > 0, own, 1) / np.where(seen > 0, share[first], 1)))
        kept = (total >= LEAST_COUNT) & (gain >= LEAST_GAIN)
        smoothed = (seen + SMOOTHING * p[first]) / (total[context] + SMOOTHING)
        p, share = np.where(kept[context], smoothed, p[first])[of], own[of]
    return p, share


def run_scores(runs: DataFrame) -> DataFrame:
    """(key, value): log10 probability of the last byte of each run, from (key, n) with the training count of each."""
    top = (1 << 8 * (TOP + 1)) - 1
    ends = runs.groupBy(F.col("key").bitwiseAND(top).alias("key")).agg(F.sum("n").alias("n")).toArrow().sort_by("key")
    key, n = ends["key"].to_numpy(), ends["n"].to_numpy()
    single = np.bincount(key & 255, n, 256)
    p, share = (single + 0.5) / (single.sum() + 128), single / max(single.sum(), 1)
    shared = runs.sparkSession.sparkContext.broadcast((key, *_deepen(key, n, range(1, TOP + 1), p[key & 255], share[key & 255])))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = list(batches)
        if rows:
            run, n = (np.concatenate([r[c].to_numpy() for r in rows]) for c in ("key", "n"))
            ends, p, share = shared.value
            at = np.searchsorted(ends, run & top)
            p, _ = _deepen(run, n, range(TOP + 1, DEPTH + 1), p[at], share[at])
            for i in range(0, len(run), 100_000):
                yield pd.DataFrame({"key": run[i : i + 100_000], "value": np.log10(p[i : i + 100_000])})

    # Runs that share the newest bytes of their contexts meet in one task, which then has all longer contexts too.
    return runs.repartition(F.shiftright("key", 8).bitwiseAND(top)).mapInPandas(score, "key bigint, value double")


def _blend(texts: list[list[bytes]], raw: np.ndarray, starts: np.ndarray, found: np.ndarray, whole: np.ndarray, spelling: float) -> np.ndarray:
    """log10 probability of each text, given as words and joined, from that of each byte.

    ``whole`` has, for all words in order, the probability of drawing the word and the
    mark behind it at once; ``spelling`` is that of spelling a word instead.
    """
    marks = (raw == END) | (raw == 32)
    marks[_lead(starts)] = False
    end = np.flatnonzero(marks) + 1  # of each word with the mark behind it; an empty text is one mark
    found = np.concatenate(([0.0], np.cumsum(found)))
    spelt = found[end] - found[np.concatenate(([0], end[:-1]))]
    words = np.array([max(len(t), 1) for t in texts])
    drawn = np.zeros(len(end))
    drawn[np.repeat([bool(t) for t in texts], words)] = whole
    score = np.where(drawn > 0, np.log10(np.maximum(drawn + spelling * 10.0**spelt, 1e-300)), spelt + np.log10(spelling))
    return np.add.reduceat(score, np.cumsum(words) - words)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document by the suffix tree and by single words with add-half smoothing.

    One fifth of the documents, chosen by a checksum of their id, is held out of training.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    chunks = stored(docs.mapInArrow(_in_chunks, CHUNKS), "text-chunks", "zstd")
    texts = chunks.where("key is null").select("chunk", "texts", "n")
    keys = chunks.where("key is not null")

    counts = stored(keys.groupBy("key").agg(F.sum("n").alias("n")), "run-and-word-counts", "zstd")
    words = counts.where("key < 0")
    ends = texts.agg(F.sum("n")).first()[0] or 0
    sums = words.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("v"), F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("drawn")).first()
    train_tokens, distinct, drawn = (sums.n or 0) + ends, sums.v + (ends > 0), sums.drawn or 0
    last = ends / max(train_tokens, 1)
    spelling = 1 - drawn / (sums.n + 1) if drawn else 1.0
    per_token = float(np.log10(train_tokens + 0.5 * (distinct + 1)))

    def score(texts: pa.Table, entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("key")
        key, value = entries["key"].to_numpy(), entries["value"].to_numpy()
        parts = []
        for pack in texts["texts"]:
            part = pa.ipc.open_stream(pack.as_buffer()).read_all()
            split = [word_list(t) for t in part["text"].to_pylist()]
            raw, starts = _joined(split)
            found = np.zeros(len(raw))
            inside = np.ones(len(raw), bool)
            inside[_lead(starts)] = False
            found[inside] = value[np.searchsorted(key, _run_keys(raw)[inside[DEPTH:]])]
            seen = value[np.searchsorted(key, _word_keys(split))]
            size = np.array([len(words) for words in split])
            text = np.repeat(np.arange(len(split)), size)
            mark = np.full(len(seen), 1 - last)
            mark[np.cumsum(size)[size > 0] - 1] = last
            whole = np.where(seen > 1, seen, 0) * (1 - spelling) / max(drawn, 1) * mark
            base = np.bincount(text, np.log10(seen + 0.5), len(split)) + np.log10(ends + 0.5) - (size + 1) * per_token
            columns = {
                "doc_id": part["doc_id"],
                "held_out": part["held_out"],
                "n_tokens": size + 1,
                "n_known": np.bincount(text, seen > 0, len(split)).astype(np.int64) + int(ends > 0),
                "train_tokens": np.full(len(split), train_tokens),
                "base_score": base,
                "score": _blend(split, raw, starts, found, whole, spelling),
            }
            parts.append(pa.table(columns))
        return pa.concat_tables(parts)

    values = run_scores(counts.where("key >= 0")).unionByName(words.select("key", F.col("n").cast("double").alias("value")))
    entries = keys.select(F.col("chunk").alias("of_chunk"), "key").join(values, "key").select("of_chunk", "key", "value")
    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return texts.select("chunk", "texts").groupBy("chunk").cogroup(entries.groupBy("of_chunk")).applyInArrow(score, schema)
