"""Removal of long repeated passages with sharded suffix arrays.

A byte goes when a string of ``LENGTH`` bytes covers it that also starts anywhere else,
in the same document or another.  Texts are never gathered whole; instead

1. every start of a string is assigned to the place inside the string whose ``GRAM``
   bytes have the smallest hash.  Equal strings get equal places, so they meet under that
   hash.  Neighbouring starts mostly share a place and travel as one segment;
2. segments that are equal as a whole are repeated as a whole;
3. among the other segments of a hash that several have, the suffix arrays of bounded
   shards (induced sorting, then the common prefixes by position) show which starts are
   repeated.  A hash with more than ``SHARD_SEGMENTS`` different segments, such as the edge
   of a passage that very many documents quote, is settled by counting the hashes of its
   strings, which no single task has to gather.

Null texts count as empty.  Texts shorter than LENGTH keep all their bytes.  Of rows that
repeat whole, each is a copy of the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalscope.llm.shared import RollingHash, slices, staged, utf8
from signalscope.llm.suffix_array import common_prefix_reaches, suffix_array
from signalscope.sources.tables import broadcast_if_small

LENGTH = 400
GRAM = 200
SHARD_SEGMENTS = 1000
SHARD_BYTES = 1 << 20
BROADCAST_KEYS = 1_000_000  # of 16 bytes

_SEGMENTS = "key binary, place long, content long, low long, high long"


def smallest_places(h: np.ndarray, width: int) -> np.ndarray:
    """The position of the smallest value in each window of ``width`` (leftmost of ties)."""
    position = np.arange(len(h), dtype=np.uint64)
    packed = (h >> np.uint64(24) << np.uint64(24)) | (position & np.uint64(0xFFFFFF))
    blocks = -(-len(h) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(h)] = packed
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, 1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].ravel()
    n = len(h) - width + 1
    best = np.minimum(behind[:n], ahead[width - 1:width - 1 + n])
    start = np.arange(n)
    return start + ((best & np.uint64(0xFFFFFF)).astype(np.int64) - start) % (1 << 24)


def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text) to each text's segments: starts low to high - 1 belong to one place."""
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        for first, last in slices(offsets):
            at = offsets[first:last + 1] - offsets[first]
            raw = data[offsets[first]:offsets[last]]
            if len(raw) < LENGTH:
                continue
            rolling = RollingHash(raw)
            gram = np.arange(len(raw) - GRAM + 1)
            h = rolling.of(gram, gram + GRAM)
            place = smallest_places(h, LENGTH - GRAM + 1)
            row = np.repeat(np.arange(last - first), np.diff(at))[:len(place)]
            whole = np.arange(len(place)) + LENGTH <= at[row + 1]
            opens = np.flatnonzero(whole & np.append(True, (place[1:] != place[:-1]) | (row[1:] != row[:-1])))
            ends = np.flatnonzero(whole & np.append((place[1:] != place[:-1]) | (row[1:] != row[:-1]) | ~whole[1:], True)) + 1
            if len(opens):
                row, low = row[opens], at[row[opens]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + row)), pa.array(h[place[opens]].view(np.int64)),
                     pa.array(rolling.of(opens, ends + LENGTH - 1).view(np.int64)), pa.array(opens - low), pa.array(ends - low)],
                    ["key", "place", "content", "low", "high"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, segments of it) to the segments with their bytes."""
    for batch in batches:
        out = []
        for text, parts in zip(batch.column(0), batch.column(1).to_pylist()):
            data = text.as_py().encode("utf-8", "surrogatepass")
            out += [(p["key"], p["place"], p["content"], p["low"], p["n"], data[p["low"]:p["high"] + LENGTH - 1]) for p in parts]
        if out:
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                                             ["key", "place", "content", "low", "n", "bytes"])


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _repeated_starts(table: pa.Table) -> pa.Table:
    """One shard of segments to the (key, low, high) ranges of repeated starts."""
    data, offsets = utf8(table.column("bytes"))
    parts = len(offsets) - 1
    text = np.zeros(len(data) + parts, np.uint8)  # a zero after each segment
    moved = np.arange(len(data)) + np.repeat(np.arange(parts), np.diff(offsets))
    text[moved] = data + np.uint8(1)
    begin = offsets[:-1] + np.arange(parts)
    order = suffix_array(text, LENGTH)
    own = np.zeros(len(text), bool)
    for b, e in zip(begin, begin + np.diff(offsets) - LENGTH + 1):
        own[b:e] = True
    repeated = common_prefix_reaches(text, order[own[order]], LENGTH, RollingHash(text))
    low, high = _runs(repeated & own)
    at = np.searchsorted(begin, low, "right") - 1
    shift = np.asarray(table.column("low"))[at] - begin[at]
    return pa.table({"key": table.column("key").take(pa.array(at)), "low": pa.array(low + shift), "high": pa.array(high + shift)})


def _string_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every string of LENGTH bytes in each segment."""
    for batch in batches:
        data, offsets = utf8(batch.column(3))
        rolling = RollingHash(data)
        out = [rolling.of(np.arange(a, b - LENGTH + 1), np.arange(a + LENGTH, b + 1)).view(np.int64)
               for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(out, pa.list_(pa.int64()))], ["key", "place", "low", "hashes"])


def _without(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """What is left of each text (its bytes) without the strings that start in its ranges."""
    removed, spans, kept = [], [], []
    for text, starts in zip(texts, ranges):
        if not text.is_valid:
            removed.append(None), spans.append(None), kept.append(None)
            continue
        data = np.frombuffer(text.as_buffer(), np.uint8)
        gone = np.zeros(len(data) + 1, np.int64)
        for r in starts.as_py():
            gone[r["low"]] += 1
            gone[r["high"] + LENGTH - 1] -= 1
        gone = np.cumsum(gone[:-1]) > 0
        removed.append(int(gone.sum())), spans.append(len(_runs(gone)[0])), kept.append(data[~gone].tobytes())
    return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                      ["n_removed", "n_spans", "kept"])


def repeated_ranges(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """(key, low, high): starts of repeated strings in the distinct ``texts`` (key, n
    copies, text)."""
    found = staged(spark, texts.select("key", "text").mapInArrow(segments, _SEGMENTS), "segments")
    kinds = found.groupBy("place", "content").agg(F.count("*").alias("n"), F.min(F.struct("key", "low", "high")).alias("one"))
    kinds = staged(spark, kinds, "kinds")
    places = kinds.groupBy("place").agg(F.count("*").alias("kinds"), F.min("n").alias("fewest")).where("kinds > 1 and fewest = 1")
    full = found.join(kinds.where("n > 1").select("place", "content"), ["place", "content"]).select("key", "low", "high")

    open_ = kinds.join(places, "place").select("kinds", "one.key", F.struct(
        "one.key", "place", "content", "one.low", "one.high", "n").alias("part"))
    by_text = open_.groupBy("key").agg(F.collect_list("part").alias("parts"))  # bounded by the text's length
    cut = (texts.select("key", "text").join(by_text, "key").select("text", "parts").mapInArrow(
        _cut, "key binary, place long, content long, low long, n long, bytes binary"))
    cut = staged(spark, cut.join(places.select("place", "kinds"), "place"), "cut")
    small = cut.where(F.col("kinds") <= SHARD_SEGMENTS)
    size = small.agg(F.sum(F.length("bytes"))).first()[0] or 0
    shards = int(size // SHARD_BYTES) + 1
    inside = (small.withColumn("shard", F.pmod(F.xxhash64("place"), F.lit(shards))).repartition(shards, "shard").groupBy("shard")
              .applyInArrow(_repeated_starts, "key binary, low long, high long"))
    strings = (cut.where(F.col("kinds") > SHARD_SEGMENTS).select("key", "place", "low", "bytes")
               .mapInArrow(_string_hashes, "key binary, place long, low long, hashes array<long>")
               .select("key", "place", "low", F.posexplode("hashes").alias("i", "hash")))
    often = strings.groupBy("place", "hash").agg(F.count("*").alias("n")).where("n > 1")
    counted = (strings.join(often, ["place", "hash"])
               .select("key", (F.col("low") + F.col("i")).alias("low"), (F.col("low") + F.col("i") + 1).alias("high")))
    return full.union(inside).union(counted)


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the kept bytes of every row.

    Whole copies are settled by their number alone: all their strings are repeated.  Only
    texts that lose a part are handed to Python, so the others take no memory there.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.substring(F.unhex(F.sha2("text", 256)), 1, 16))
    long_ = docs.where(F.octet_length("text") >= LENGTH)
    copies = staged(spark, long_.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "copies")
    copies, small = broadcast_if_small(copies, BROADCAST_KEYS)  # else the joins shuffle the texts
    once = long_.join(copies, "key", "left_anti")
    one_each = long_.join(copies, "key").dropDuplicates(["key"])
    texts = once.select("key", "text").union(one_each.select("key", "text"))
    ranges = (repeated_ranges(spark, texts).groupBy("key").agg(F.collect_list(F.struct("low", "high")).alias("ranges")))
    copied = copies.withColumn("copied", F.lit(True)).hint("broadcast") if small else copies.withColumn("copied", F.lit(True))
    without = F.arrow_udf(_without, "n_removed long, n_spans long, kept binary")
    data, partly = F.col("text").cast("binary"), F.col("copied").isNull() & F.col("ranges").isNotNull()
    return (docs.join(copied, "key", "left").join(ranges, "key", "left")
            .select("doc_id", data.alias("data"), "copied", without(F.when(partly, data), F.when(partly, F.col("ranges"))).alias("cut"))
            .select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"),
                    F.when(F.col("copied"), F.octet_length("data")).otherwise(F.coalesce("cut.n_removed", F.lit(0))).cast("long").alias("n_removed"),
                    F.when(F.col("copied"), 1).otherwise(F.coalesce("cut.n_spans", F.lit(0))).cast("long").alias("n_spans"),
                    F.when(F.col("copied"), F.lit(b"")).otherwise(F.coalesce("cut.kept", "data")).alias("kept"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "kept"))
