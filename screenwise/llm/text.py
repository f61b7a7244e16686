"""Words, text identities and stored intermediate tables shared by the corpus operators.

A word is a run of digits, ASCII letters and characters beyond ASCII, with
A-Z lower-cased and nothing else changed. The same rule exists twice: as a
column expression and, for code that runs in Python workers, on bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.sources.tables import new_run_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Everything below U+0080 that ends a word, once A-Z are lower-cased.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The same rule for UTF-8 bytes: separators become spaces, A-Z become a-z.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

# A table of at most this many narrow rows (ids, hashes, short strings) may be broadcast.
BROADCAST_ROWS = 500_000


def words(text: Column) -> Column:
    """The words of a text in order; null and wordless texts give an empty array."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def utf8(text: str | None) -> bytes:
    return text.encode("utf-8", "surrogatepass") if text else b""


def split_words(text: str | None) -> list[bytes]:
    """``words`` for one Python string, as UTF-8 bytes."""
    return utf8(text).translate(WORD_BYTES).split()


def text_id(text: Column) -> Column:
    """A 16-byte identity of a text; equal texts share it, null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Cuts the lineage: what follows survives lost executors without redoing
    the work, and repeated uses read the same rows. ``compression`` is the
    session's own unless given; "zstd" suits tables about as large as the texts.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(narrow: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of a stored narrow table only when its counted rows allow it.

    Beyond ``max_rows`` the join is left to Spark, which shuffles both sides.
    """
    return F.broadcast(narrow) if narrow.count() <= max_rows else narrow
