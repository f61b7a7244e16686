"""Byte-level byte-pair encoding as a tree of joins, and decoding back to bytes.

A tokenizer cuts a text into pre-tokens and merges the bytes of each on its own, the pair
with the lowest rank first. Here a pre-token is encoded in halves. Two encodings are joined
by encoding a few tokens around their boundary again; that window grows until it no longer
touches what lies outside.

The join is exact. Tokens are the encoding of their bytes if, and only if, each two
neighbours are the encoding of theirs: the first merge across a boundary between two tokens
would also be made if only these two were there. So it is enough to check the neighbours
at the boundary, or at both ends of the window. Long pre-tokens, such as scripts without
spaces or encoded data, thus take time in proportion to their length.

Null texts count as empty and have no tokens. Encodings are packed as little-endian
unsigned 32-bit numbers, the form in which training data is stored.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.llm.text import utf8
from screenwise.sources.tables import read_table

# The split pattern that belongs to the rank files, with alternatives grouped so that the search never goes back.
PRE_TOKEN = r"""'(?:s|t|re|ve|m|ll|d)| ?(?:\p{L}++|\p{N}++|[^\s\p{L}\p{N}]++)|\s+(?!\S)|\s+"""

# Byte runs up to this length are merged directly.
LEAF_BYTES = 32
# Longer runs need a heap to find the next pair in time.
DIRECT_BYTES = 500
# Tokens on each side of a boundary that are encoded again at first.
WINDOW = 2

CACHED_PIECES = 400_000
CACHED_PAIRS = 100_000

# Tokens that are decoded at once, below the tree.
LEAF_TOKENS = 4096


class BytePairs:
    """Encodes and decodes with the ranks of a vocabulary file."""

    def __init__(self, ranks: bytes) -> None:
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.bytes_of = {rank: token for token, rank in self.ranks.items()}
        self.pack = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        self.pieces = regex.compile(PRE_TOKEN)
        self.packed = lru_cache(CACHED_PIECES)(self._packed)
        self.stay_apart = lru_cache(CACHED_PAIRS)(self._stay_apart)

    def merge(self, raw: bytes) -> list[bytes]:
        """The tokens of a run of bytes, by merging the pair with the lowest rank, the first on ties."""
        if len(raw) > DIRECT_BYTES:
            return self._merge_long(raw)
        rank, none = self.ranks.get, len(self.ranks)
        cuts = list(range(len(raw) + 1))
        ranks = [rank(raw[i : i + 2], none) for i in range(len(raw) - 1)]  # of each part with the next
        ranks.append(none)
        while (least := min(ranks)) < none:
            at = ranks.index(least)
            del cuts[at + 1], ranks[at]
            if at + 2 < len(cuts):
                ranks[at] = rank(raw[cuts[at] : cuts[at + 2]], none)
            if at:
                ranks[at - 1] = rank(raw[cuts[at - 1] : cuts[at + 1]], none)
        return [raw[a:b] for a, b in zip(cuts, cuts[1:])]

    def _merge_long(self, raw: bytes) -> list[bytes]:
        """The same with a heap of pairs, for windows that have grown long, as in runs of one character."""
        end = list(range(1, len(raw) + 1)) + [0]  # of the part that begins at each byte; 0 inside parts
        start = [-1] + list(range(len(raw)))  # of the part that ends at each byte
        pair = lambda i: (self.ranks.get(raw[i : end[end[i]]], -1), i, end[end[i]])
        waiting = [p for p in map(pair, range(len(raw) - 1)) if p[0] >= 0]
        heapify(waiting)
        while waiting:
            _, at, upto = heappop(waiting)
            middle = end[at]
            if not middle or middle == len(raw) or end[middle] != upto:
                continue  # one of the two parts has changed since
            end[at], end[middle], start[upto] = upto, 0, at
            for i in (start[at], at):
                if i >= 0 and end[i] < len(raw) and (p := pair(i))[0] >= 0:
                    heappush(waiting, p)
        found, at = [], 0
        while at < len(raw):
            found.append(raw[at : end[at]])
            at = end[at]
        return found

    def _stay_apart(self, a: bytes, b: bytes) -> bool:
        """Whether two tokens next to each other are the encoding of their bytes."""
        return self.merge(a + b) == [a, b]

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The encoding of the bytes of two encodings."""
        if not left or not right or self.stay_apart(left[-1], right[0]):
            return left + right
        size = WINDOW
        while True:
            before, after = left[:-size], right[size:]
            window = self.merge(b"".join(left[-size:] + right[:size]))
            if (not before or self.stay_apart(before[-1], window[0])) and (not after or self.stay_apart(window[-1], after[0])):
                return before + window + after
            size *= 4

    def tokens(self, raw: bytes) -> list[bytes]:
        """The tokens of a run of bytes of any length."""
        if len(raw) <= LEAF_BYTES:
            return self.merge(raw)
        half = len(raw) // 2
        return self.join(self.tokens(raw[:half]), self.tokens(raw[half:]))

    def _packed(self, piece: str) -> bytes:
        raw = utf8(piece)
        return self.pack.get(raw) or b"".join(map(self.pack.__getitem__, self.tokens(raw)))

    def encode(self, text: str | None) -> bytes:
        """Packed token numbers of a text; no token reaches over the end of a pre-token."""
        return b"".join(map(self.packed, self.pieces.findall(text or "")))

    def decode(self, packed: bytes) -> bytes:
        """The bytes of packed token numbers, put together in a tree."""
        ids = np.frombuffer(packed, "<u4").tolist()
        parts = [b"".join(map(self.bytes_of.__getitem__, ids[i : i + LEAF_TOKENS])) for i in range(0, len(ids), LEAF_TOKENS)]
        while len(parts) > 1:
            parts = [b"".join(parts[i : i + 2]) for i in range(0, len(parts), 2)]
        return parts[0] if parts else b""


@lru_cache(2)
def _vocabulary(ranks: bytes) -> BytePairs:
    """One for each vocabulary file in a Python worker."""
    return BytePairs(ranks)


class Tokenizer:
    """Encodes and decodes columns with a vocabulary file that the driver can read."""

    def __init__(self, ranks_path: str) -> None:
        with open(ranks_path, "rb") as file:
            self._ranks = SparkSession.active().sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Packed token numbers of a text column."""
        ranks = self._ranks

        @F.pandas_udf("binary")
        def encoded(texts: pd.Series) -> pd.Series:
            return texts.map(_vocabulary(ranks.value).encode).astype(object)

        return encoded(text)

    def decode(self, tokens: Column) -> Column:
        """The bytes that packed token numbers stand for; null for null."""
        ranks = self._ranks

        @F.pandas_udf("binary")
        def decoded(packed: pd.Series) -> pd.Series:
            return packed.map(_vocabulary(ranks.value).decode, na_action="ignore").astype(object)

        return decoded(tokens)


def encoded_documents(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Number and digest of the tokens of every document, and of the text decoded from them."""
    tokenizer = Tokenizer(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", tokenizer.encode(F.col("text")).alias("tokens"))
    return docs.select("doc_id", "tokens", tokenizer.decode(F.col("tokens")).alias("decoded")).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
