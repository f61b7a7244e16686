"""Join documents whose sets of five-word runs have a Jaccard similarity of 0.8 or more.

Equal texts are one text from the start. An LSH forest brings texts together: each of its
trees orders the texts by a label, a row of MinHash bytes, so that texts with a common prefix
stand side by side. Prefixes are shortened from the full label until the texts that met are all
joined, or down to the length at which a pair at the threshold meets in some tree with the
target recall. Texts that meet are joined only if their whole signatures agree about as often
as those of similar texts do, so pages that share no more than a template stay apart. Within
the groups that are left every pair is compared exactly, on the sets themselves.

Crowded prefixes and large groups are compared in blocks, so that no task holds more than two
blocks of them. Pairs are counted where they are compared and never become rows.

Texts without words are linked to nothing; a null or wordless document is a class of
its own. Fewer than five words make one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.llm.components import connected_components
from screenwise.llm.text import WORD_BYTES, broadcast_if_small, stored, text_id, utf8
from screenwise.sources.tables import read_table

RUN_WORDS = 5
THRESHOLD = 0.8
TREES = 24
DEPTH = 8
RECALL = 0.999
BLOCK_TEXTS = 1000
# Texts behind one prefix that are compared at once, by their signatures.
SUBTREE_TEXTS = 4000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_PRIME = 0x100000001B3


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordRuns:
    """Turns texts into sorted arrays of 64-bit hashes of their word runs."""

    def __init__(self) -> None:
        self._powers = self._inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._powers) < n:
            n = 2 * n
            inverse = pow(_PRIME, -1, 1 << 64)
            steps = np.full(n, _PRIME, np.uint64), np.full(n, inverse, np.uint64)
            steps[0][0] = steps[1][0] = 1
            self._powers, self._inverse = (np.multiply.accumulate(s) for s in steps)

    def __call__(self, text: str | None) -> np.ndarray:
        raw = np.frombuffer(b" " + utf8(text).translate(WORD_BYTES) + b" ", np.uint8)
        edges = np.flatnonzero(np.diff((raw != 32).view(np.int8)))
        start, end = edges[::2] + 1, edges[1::2] + 1
        if not len(start):
            return np.empty(0, np.uint64)
        self._grow(len(raw))
        sums = np.cumsum(raw * self._powers[: len(raw)], dtype=np.uint64)
        word = _mixed((sums[end - 1] - sums[start - 1]) * self._inverse[start])
        k = min(RUN_WORDS, len(word))
        run = np.zeros(len(word) - k + 1, np.uint64)
        for i in range(k):
            run = run * _MIX + word[i : i + len(run)]
        return np.unique(_mixed(run))


def prefix_length(trees: int = TREES, depth: int = DEPTH, threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """The longest common prefix at which a pair at the threshold meets in some tree with the target recall."""
    for length in range(depth, 0, -1):
        if 1 - (1 - threshold**length) ** trees >= recall:
            return length
    raise ValueError("more trees are needed for this recall")


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The labels of each text in all trees, one after the other; null if it has no words."""
    rng = np.random.default_rng(5)
    factors = rng.integers(0, 2**64, (TREES * DEPTH, 1), np.uint64) | np.uint64(1)
    terms = rng.integers(0, 2**64, (TREES * DEPTH, 1), np.uint64)
    runs = WordRuns()

    def signature(text: str | None) -> bytes | None:
        found = runs(text)
        if not len(found):
            return None
        least = np.full(TREES * DEPTH, 2**64 - 1, np.uint64)
        for i in range(0, len(found), 4096):
            np.minimum(least, (found[i : i + 4096] * factors + terms).min(axis=1), out=least)
        return (_mixed(least) >> np.uint64(56)).astype(np.uint8).tobytes()

    for batch in batches:
        yield pd.DataFrame({"id": batch.id, "signature": [signature(t) for t in batch.text]})


def _join_subtree(labels: np.ndarray, signatures: np.ndarray, shortest: int, least_equal: float) -> np.ndarray:
    """A root for each text of a subtree, given in the order of the labels.

    Longer prefixes come first, and texts joined there are not compared again.
    """
    root = np.arange(len(labels))
    common = np.cumprod(labels[1:] == labels[:-1], axis=1).sum(axis=1)
    for length in range(DEPTH, shortest - 1, -1):
        edges = np.concatenate(([0], np.flatnonzero(common < length) + 1, [len(labels)]))
        for start, end in zip(edges[:-1], edges[1:]):
            waiting = np.arange(start, end)
            while len(waiting) and (root[waiting] != root[waiting[0]]).any():
                first = root[waiting[0]]
                reached = list(waiting[root[waiting] == first])
                waiting = waiting[root[waiting] != first]
                while reached and len(waiting):
                    equal = np.count_nonzero(signatures[waiting] == signatures[reached.pop()], axis=1)
                    similar = np.isin(root[waiting], root[waiting[equal >= least_equal]])
                    reached.extend(waiting[similar])
                    root[np.isin(root, root[waiting[similar]])] = first
                    waiting = waiting[~similar]
        if (root == root[0]).all():
            break
    return root


def _join_subtrees(shortest: int, least_equal: float):
    """(a, b) for texts joined in a subtree, from rows ordered by subtree and label."""

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        subtree, ids = rows.subtree.to_numpy(), rows.id.to_numpy()
        labels = np.frombuffer(b"".join(rows.label), np.uint8).reshape(-1, DEPTH)
        signatures = np.frombuffer(b"".join(rows.signature), np.uint8).reshape(-1, TREES * DEPTH)
        edges = np.concatenate(([0], np.flatnonzero(subtree[1:] != subtree[:-1]) + 1, [len(rows)]))
        root = np.arange(len(rows))
        for start, end in zip(edges[:-1], edges[1:]):
            if end - start > 1:
                root[start:end] = start + _join_subtree(labels[start:end], signatures[start:end], shortest, least_equal)
        linked = np.flatnonzero(root != np.arange(len(rows)))
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = []  # the last subtree may go on in the next batch
        for batch in batches:
            if batch.empty:
                continue
            last = batch.subtree.iloc[-1]
            if rest and rest[-1].subtree.iloc[-1] == last and batch.subtree.iloc[0] == last:
                rest.append(batch)
                continue
            rows = pd.concat([*rest, batch], ignore_index=True)
            yield joined(rows[rows.subtree != last])
            rest = [rows[rows.subtree == last]]
        if rest:
            yield joined(pd.concat(rest, ignore_index=True))

    return run


def _block_pairs(size: Column, block_texts: int) -> tuple[Column, Column]:
    """The block of a row in a group of the given size, and all pairs of blocks that it is compared in."""
    blocks = F.ceil(size / block_texts).cast("int")
    block = F.pmod(F.xxhash64("id"), blocks).cast("int")
    pair = lambda other: F.struct(F.least(block, other).alias("low"), F.greatest(block, other).alias("high"))
    return block, F.transform(F.sequence(F.lit(0), blocks - 1), pair)


def proposed_links(signatures: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(a, b): texts joined in some tree of the forest, from a stored table of (id, signature)."""
    shortest = prefix_length(threshold=threshold)
    minima = TREES * DEPTH
    # Four standard deviations below what a pair at the threshold shows on average.
    least_equal = minima * threshold - 4 * (minima * threshold * (1 - threshold)) ** 0.5
    label = lambda tree: F.substring("signature", tree * DEPTH + 1, DEPTH)
    trees = signatures.select("id", F.posexplode(F.array(*[label(t) for t in range(TREES)])).alias("tree", "label"))
    places = trees.select("id", "tree", F.xxhash64("tree", F.substring("label", 1, shortest)).alias("prefix"))
    shared = places.groupBy("prefix").agg(F.count("id").alias("size")).where("size > 1")
    met = stored(places.join(stored(shared, "shared-prefixes"), "prefix"), "texts-behind-prefixes")
    pairs = _block_pairs(F.col("size"), SUBTREE_TEXTS)[1]
    dealt = met.join(signatures, "id").select(
        "id", "signature", F.substring(F.col("signature"), F.col("tree") * DEPTH + 1, F.lit(DEPTH)).alias("label"), "prefix", F.explode(pairs).alias("pair")
    )
    dealt = dealt.select(F.xxhash64("prefix", "pair").alias("subtree"), "label", "id", "signature")
    ordered = dealt.repartition("subtree").sortWithinPartitions("subtree", "label")
    return ordered.mapInPandas(_join_subtrees(shortest, least_equal), "a binary, b binary")


def _run_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    runs = WordRuns()
    for batch in batches:
        yield pd.DataFrame({"id": batch.id, "group": batch.group, "size": batch["size"], "runs": [runs(t).tobytes() for t in batch.text]})


def _compare(pair: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Compare the texts of two blocks (or of one with itself): links per text and a root among them."""
    sets = [np.frombuffer(r, np.uint64) for r in pair.runs]
    block = pair.block.to_numpy()
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort((pair.id.to_numpy(), sizes))
    sets, block, sizes = [sets[i] for i in order], block[order], sizes[order]
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate(([0], np.cumsum(sizes)))
    marked = np.zeros(numbers.max() + 1, np.int32)
    links, root = np.zeros(len(sets), np.int64), np.arange(len(sets))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    alone = block.min() == block.max()
    for i in range(len(sets) - 1):
        upto = np.searchsorted(sizes, sizes[i] / threshold, "right")  # a larger set cannot be similar enough
        if upto <= i + 1:
            continue
        own = numbers[starts[i] : starts[i + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[numbers[starts[i + 1] : starts[upto]]], starts[i + 1 : upto] - starts[i + 1])
        marked[own] = 0
        similar = common >= threshold * (sizes[i] + sizes[i + 1 : upto] - common) - 1e-9
        if not alone:
            similar &= block[i + 1 : upto] != block[i]
        for j in np.flatnonzero(similar) + i + 1:
            links[i] += 1
            links[j] += 1
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
    ids = pair.id.to_numpy()[order]
    linked = np.flatnonzero(links)
    return pd.DataFrame({"id": ids[linked], "root": ids[[find(i) for i in linked]], "links": links[linked]})


def similar_texts(docs: DataFrame, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """(id, root, links) of every text that is similar to a different one.

    ``id`` and ``root`` are text identities; texts connected by links have one root.
    """
    texts = docs.select(text_id(F.col(text)).alias("id"), F.col(text).alias("text"))
    signatures = texts.mapInPandas(_signatures, "id binary, signature binary")
    signatures = stored(signatures.where("signature is not null").dropDuplicates(["id"]), "text-signatures")
    proposed = proposed_links(signatures, threshold)
    groups = stored(connected_components(proposed).select(F.col("node").alias("id"), F.col("root").alias("group")), "proposed-groups")
    sized = stored(groups.join(groups.groupBy("group").agg(F.count("id").alias("size")), "group"), "proposed-members")

    members = texts.join(broadcast_if_small(sized), "id").dropDuplicates(["id"])
    block, pairs = _block_pairs(F.col("size"), BLOCK_TEXTS)
    dealt = members.mapInPandas(_run_sets, "id binary, group binary, size bigint, runs binary").select(
        "id", "group", "runs", block.alias("block"), F.explode(pairs).alias("pair")
    )
    found = dealt.groupBy("group", "pair").applyInPandas(lambda pair: _compare(pair, threshold), "id binary, root binary, links bigint")
    found = stored(found, "similar-texts")
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    return counted.join(roots, F.col("id") == F.col("node")).select("id", "root", "links")


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document row: doc_id, text_id, class_id, n_links, n_copies.

    ``class_id`` is the least doc_id of the documents linked directly or through
    others, ``n_links`` counts the different texts similar to this one and
    ``n_copies`` the rows with this very text. Null or wordless documents get their own doc_id.
    """
    similar = stored(similar_texts(docs, text, threshold), "similar-classes")
    has_words = F.coalesce(F.col(text).rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"), F.lit(False))
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_id(F.col(text)).alias("text_id"), has_words.alias("has_words"))
    rows = stored(rows, "document-texts")
    copies = rows.where("has_words").groupBy("text_id").agg(F.min("doc_id").alias("least"), F.count("*").alias("n_copies"))
    known = copies.join(similar, F.col("text_id") == F.col("id"), "left").select(
        "text_id", "least", "n_copies", F.coalesce("root", "text_id").alias("root"), F.coalesce("links", F.lit(0)).alias("n_links")
    )
    known = stored(known, "text-classes")
    classes = known.groupBy("root").agg(F.min("least").alias("class_id"))
    known = known.where("n_copies > 1 or n_links > 0").join(classes, "root").select("text_id", "class_id", "n_links", "n_copies")
    return rows.join(broadcast_if_small(stored(known, "copied-texts")), "text_id", "left").select(
        "doc_id",
        "text_id",
        F.when(F.col("has_words"), F.coalesce("class_id", "doc_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies"),
    )


def keep_one_of_each_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents, all columns kept, with one document of each near-duplicate class: the one with the least id.

    A document with a null id or without words is always kept.
    """
    classes = stored(near_duplicate_classes(docs, doc_id, text, threshold), "near-duplicates")
    key = ["doc_id", "text_id"]
    named = classes.where("doc_id is not null")
    chosen = named.where("doc_id = class_id").groupBy("class_id").agg(F.min("text_id").alias("chosen"), F.count("*").alias("n"))
    # Rows to leave out, and chosen documents that stand in the table more than once.
    repeated = chosen.where("n > 1")
    extra = named.where("doc_id <> class_id").select(*key, F.lit(False).alias("once"))
    twice = named.where("doc_id = class_id").join(repeated, "class_id").select(*key, (F.col("text_id") == F.col("chosen")).alias("once"))
    marked = stored(extra.union(twice).groupBy(*key).agg(F.max("once").alias("once")), "repeated-documents")
    rows = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("doc_id"), text_id(F.col(text)).alias("text_id"))
    small = broadcast_if_small(marked)
    single = rows.join(small, key, "left_anti").select("doc")
    first = rows.join(broadcast_if_small(stored(marked.where("once"), "kept-once")), key).dropDuplicates(key).select("doc")
    return single.union(first).select("doc.*")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links to different texts."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents")).drop("text_id")
