"""Reading the stored tables and broadcasting small dimensions safely."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``{root}/{name}.parquet``.

    Column pruning and filter pushdown happen in the scan, so callers select only
    what they need right after reading.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def broadcast_if_small(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """``(df with a broadcast hint, True)`` when it has at most ``max_rows`` rows,
    else ``(df, False)`` so that the caller takes its shuffle-join path.

    The rows are counted once (up to ``max_rows + 1``), so only a proven-small table
    is ever broadcast.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df), True
    return df, False


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only when the table is proven small; otherwise leave the join
    to a shuffle (adaptive execution may still broadcast it from run-time sizes)."""
    return broadcast_if_small(df, max_rows)[0]


def broadcast_text(df: DataFrame, column: str, max_bytes: int = 32 << 20) -> DataFrame:
    """Hint a broadcast only when the text in ``column``, with some room for each row, is
    measured to fit ``max_bytes``."""
    size = df.agg(F.sum(F.octet_length(column) + 32)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def only_keys(df: DataFrame, keys: DataFrame, column: str, most_literals: int = 1000) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among ``keys``.

    A few keys become literals, by which the scan skips files and row groups; more of them
    are joined.
    """
    distinct = keys.select(column).distinct()
    few = [r[0] for r in distinct.limit(most_literals + 1).collect()]
    return df.filter(F.col(column).isin(few)) if len(few) <= most_literals else df.join(distinct, column, "left_semi")


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``{root}/{name}.parquet`` read as a stream of its files.

    A table stored as a folder of files streams that folder; a table stored as one
    file streams the root folder filtered to that file name.  The schema is taken
    from the table itself.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[5:] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
