"""Reading embedding columns as whole-number matrices inside tasks.

An embedding table is read by all passes of an operator in the same way: vectors that are
null or hold null or non-finite entries are left out, and so are those of another length
than most. Entries become whole numbers, which makes sums and distances exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each entry is multiplied by this and rounded down.
SCALE = 1024

# Larger entries count as this many units, so that squares and sums of them fit 64 bits.
LARGEST = 1 << 28


def common_width(vectors: DataFrame, column: str) -> int:
    """The most frequent length of a vector, the greater on ties; 0 for a table without vectors."""
    sizes = vectors.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("width")).count()
    row = sizes.orderBy(F.desc("count"), F.desc("width")).first()
    return row.width if row else 0


def whole_numbers(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of an Arrow list column are usable, and their entries as a matrix of 64-bit whole numbers."""
    sizes = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes == width)
    entries = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
    entries = entries.astype(np.float64).reshape(len(rows), width)
    usable = np.isfinite(entries).all(axis=1)
    units = np.floor(entries[usable] * SCALE).clip(-LARGEST, LARGEST)
    return rows[usable], units.astype(np.int64)
