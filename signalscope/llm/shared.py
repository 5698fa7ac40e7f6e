"""Helpers the corpus operators share: staged tables and vectorised text hashing.

The hashing helpers work on the UTF-8 bytes of an Arrow string column, so a task never
makes a Python object per word.  They take a column in slices of about ``SLICE_BYTES``,
whatever the number or length of its texts, which bounds a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalscope.session import new_job_dir

SLICE_BYTES = 1 << 20
SLICE_ROWS = 512
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared state folder and read back.

    Later steps then read files that every executor sees, so a lost executor costs
    its running tasks only, and nothing upstream runs twice.  The shuffle files of the
    write go as soon as it ends, not at some later garbage collection.
    """
    path = new_job_dir(spark, job)
    before = spark.conf.get(RELEASE_SHUFFLES, "false")
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def row_key(text: str = "text", doc_id: str = "doc_id"):
    """A key that two rows share only if their id and text are the same."""
    return F.xxhash64(F.col(doc_id), F.coalesce(F.col(text), F.lit("")), F.col(text).isNull())


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and each row's offsets in them (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]] if len(at) else raw[:0], at - at[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes and at most ``rows`` rows (one row at least)."""
    start, n = 0, len(offsets) - 1
    while start < n:
        stop = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        stop = min(max(stop, start + 1), start + rows, n)
        yield start, stop
        start = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so it adds no collisions)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class RollingHash:
    """64-bit hashes of any byte ranges of a buffer from one running sum.

    Byte b at position i adds R[b] * P**i (modulo 2**64); a range's sum times P**-start
    does not depend on where the range lies.
    """

    BASE = 0x9E3779B97F4A7C15 | 5
    _powers = np.ones((2, 1), np.uint64)

    def __init__(self, data: np.ndarray, seed: int = 1):
        if self._powers.shape[1] < len(data):
            powers = np.empty((2, 1 << int(len(data)).bit_length()), np.uint64)
            powers[0], powers[1] = self.BASE, pow(self.BASE, -1, 1 << 64)
            powers[:, 0] = 1
            RollingHash._powers = np.cumprod(powers, axis=1)
        self.up, self.down = self._powers
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * seed))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * self.up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.down[start])


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes marked in ``inside`` (256 flags), and the
    position of each row's first run among them; runs never cross rows."""
    flag = np.zeros(len(data) + 2, bool)
    flag[1:-1] = inside[data]
    begins = flag[1:-1] & ~flag[:-2]
    ends = flag[1:-1] & ~flag[2:]
    edges = offsets[1:-1]
    inner = edges[(edges > 0) & (edges < len(data))]
    begins[inner] |= flag[1:-1][inner]
    ends[inner - 1] |= flag[1:-1][inner - 1]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, stop, np.searchsorted(start, offsets)


def ascii_lower() -> np.ndarray:
    """Byte table that lower-cases A-Z and keeps every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table
