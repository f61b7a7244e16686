"""Token counts that follow edits without encoding a document again.

A byte-pair tokenizer first cuts a text into pre-tokens and encodes each on its own. A
document's tree keeps, for every few pre-tokens, their characters and tokens, with sums
above them. An edit re-encodes from shortly before the change up to the first old boundary
behind it, and updates the sums on the way to the root. Counts after any edits equal
those of the edited text encoded from scratch.

Null texts count as empty and have no tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_PIECES = 16
CACHED_PIECES = 300_000

# A pre-token can depend on this many characters behind it.
LOOKAHEAD = 2

TREE = "struct<chars:array<int>,tokens:array<int>>"


class PieceCounter:
    """Number of tokens of a pre-token, remembered for frequent ones."""

    def __init__(self, ranks: bytes) -> None:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=PRE_TOKEN, mergeable_ranks=table, special_tokens={})
        self.count: Callable[[str], int] = lru_cache(CACHED_PIECES)(lambda piece: len(encoding.encode_ordinary(piece)))
        self.pattern = regex.compile(PRE_TOKEN)


class TokenTree:
    """Sums of characters and tokens over the leaves of one document; node i has children 2i and 2i+1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray) -> None:
        self.chars, self.tokens = chars, tokens
        self.leaves = len(chars) // 2

    @classmethod
    def of(cls, text: str, counter: PieceCounter) -> TokenTree:
        pieces = counter.pattern.findall(text)
        starts = np.arange(0, max(len(pieces), 1), LEAF_PIECES)
        size = 1 << max(len(starts) - 1, 0).bit_length()
        sums = []
        for value in (len, counter.count):
            nodes = np.zeros(2 * size, np.int32)
            if pieces:
                nodes[size : size + len(starts)] = np.add.reduceat(np.fromiter(map(value, pieces), np.int32, len(pieces)), starts)
            level = size
            while level > 1:
                nodes[level // 2 : level] = nodes[level : 2 * level : 2] + nodes[level + 1 : 2 * level : 2]
                level //= 2
            sums.append(nodes)
        return cls(*sums)

    @property
    def total(self) -> int:
        return int(self.tokens[1])

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and the leaf's first character."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if char >= start + self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node - self.leaves, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.leaves
        for sums, change in ((self.chars, chars - self.chars[node]), (self.tokens, tokens - self.tokens[node])):
            at = node
            while at and change:
                sums[at] += change
                at //= 2

    def edit(self, text: str, start: int, end: int, new: str, counter: PieceCounter) -> tuple[str, int]:
        """Replace text[start:end]; returns the new text and how many characters were encoded again."""
        leaf, begin = self.leaf_at(max(start - LOOKAHEAD, 0))
        edited, moved = text[:start] + new + text[end:], len(new) - (end - start)
        after, bound = leaf + 1, begin + self._chars_in(leaf)  # the old boundary before leaf ``after``
        while bound < end:
            bound, after = bound + self._chars_in(after), after + 1
        tokens = 0
        for piece in counter.pattern.finditer(edited, begin):
            tokens += counter.count(piece.group())
            upto = piece.end() - moved
            while bound < upto:
                bound, after = bound + self._chars_in(after), after + 1
            if bound == upto:
                break
        for covered in range(leaf + 1, after):
            self.put(covered, 0, 0)
        self.put(leaf, bound + moved - begin, tokens)
        return edited, bound + moved - begin

    def _chars_in(self, leaf: int) -> int:
        return int(self.chars[leaf + self.leaves])


def _ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


@lru_cache(4)
def _counter(ranks: bytes) -> PieceCounter:
    """One counter for each rank file in a Python worker."""
    return PieceCounter(ranks)


def _share(ranks_path: str):
    return SparkSession.active().sparkContext.broadcast(_ranks(ranks_path))


def count_tokens(text: Column, ranks_path: str) -> Column:
    """struct<n_tokens, tree> of a text column; the tree is what ``recount_tokens`` takes."""
    ranks = _share(ranks_path)

    @F.pandas_udf(f"n_tokens bigint, tree {TREE}")
    def count(texts: pd.Series) -> pd.DataFrame:
        trees = [TokenTree.of(t or "", _counter(ranks.value)) for t in texts]
        stored = pd.DataFrame({"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]})
        return pd.DataFrame({"n_tokens": [t.total for t in trees], "tree": stored.to_dict("records")})

    return count(text)


def recount_tokens(text: Column, tree: Column, edits: Column, ranks_path: str) -> Column:
    """struct<text, n_tokens, recounted_chars, tree> after edits array<struct<start, end, new>>.

    Edits name characters of the given text and must not overlap; null means none.
    """
    ranks = _share(ranks_path)

    @F.pandas_udf(f"text string, n_tokens bigint, recounted_chars bigint, tree {TREE}")
    def recount(texts: pd.Series, trees: pd.DataFrame, edits: pd.Series) -> pd.DataFrame:
        rows = []
        for text, chars, tokens, changes in zip(texts, trees.chars, trees.tokens, edits):
            if changes is None or not len(changes):
                rows.append((text, int(tokens[1]), 0, {"chars": chars, "tokens": tokens}))
                continue
            kept, text, again = TokenTree(np.array(chars), np.array(tokens)), text or "", 0
            for change in sorted(changes, key=lambda c: (c["start"], c["end"]), reverse=True):
                text, n = kept.edit(text, change["start"], change["end"], change["new"] or "", _counter(ranks.value))
                again += n
            rows.append((text, kept.total, again, {"chars": kept.chars, "tokens": kept.tokens}))
        return pd.DataFrame(rows, columns=["text", "n_tokens", "recounted_chars", "tree"])

    return recount(text, tree, edits)
