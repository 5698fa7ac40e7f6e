"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed left to right into the shortest phrases not met before in it (LZ78).
Texts that would compress well together share phrases, so the likeness of two texts is
read off minimum-hash signatures of their phrase sets: hashes are dealt into ``BINS``
bins and each bin keeps its smallest.

``fingerprint_edits`` also fingerprints each text with its second half replaced by the
opening of the next document by id, which shows how a fingerprint reacts to an edit.

Null texts count as empty; two empty texts are fully alike, an empty and a full one not
at all.  Rows with one id follow each other in the order of their texts, null ids come
first, and the last document is followed by the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 128
EMPTY = 0xFFFF


def parse(data: bytes, start: int, seen: set[bytes], begun: int) -> tuple[list[bytes], int]:
    """New phrases of ``data`` from ``begun`` on, given the phrases ``seen`` so far, and
    where the unfinished last phrase begins.  Bytes before ``start`` are known to
    continue a phrase already seen."""
    fresh, i, j, n = [], begun, max(start, begun) + 1, len(data)
    add, keep = seen.add, fresh.append
    while j <= n:
        phrase = data[i:j]
        if phrase not in seen:
            add(phrase)
            keep(phrase)
            i = j
        j += 1
    return fresh, i


def signature(phrases: list[bytes]) -> np.ndarray:
    """The smallest hash of each bin (EMPTY: no phrase fell into it)."""
    out = np.full(BINS, EMPTY, np.uint16)
    if phrases:
        h = np.fromiter(map(crc32, phrases), np.uint32, len(phrases)) * np.uint32(0x9E3779B1)
        np.minimum.at(out, h >> np.uint32(25), (h >> np.uint32(8) & np.uint32(0xFFFF)).astype(np.uint16))
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal bins among those that either text fills."""
    filled = (a != EMPTY) | (b != EMPTY)
    return float((a == b)[filled].mean()) if filled.any() else 1.0


def as_text(signature_: np.ndarray) -> str:
    return signature_.astype(">u2").tobytes().hex()


class Parsed:
    """A text, its signature, and what its first half leaves for a new second half."""

    def __init__(self, text: str):
        self.text, self.half = text, len(text) - len(text) // 2
        self.head = text[:self.half].encode("utf-8", "surrogatepass")
        data = self.head + text[self.half:].encode("utf-8", "surrogatepass")
        seen: set[bytes] = set()
        first, self.begun = parse(self.head, 0, seen, 0)
        self.first, self.opening = first, signature(first)
        rest, begun = parse(data, len(self.head), seen, self.begun)
        self.signature = np.minimum(self.opening, signature([*rest, data[begun:]] if begun < len(data) else rest))

    def edited(self, following: str) -> tuple[str, np.ndarray]:
        """The text with its second half replaced, and its signature."""
        tail = following[:len(self.text) - self.half]
        data = self.head + tail.encode("utf-8", "surrogatepass")
        rest, begun = parse(data, len(self.head), set(self.first), self.begun)
        return self.text[:self.half] + tail, np.minimum(
            self.opening, signature([*rest, data[begun:]] if begun < len(data) else rest))


def _in_order(docs: DataFrame, parts: int) -> DataFrame:
    """Documents in ranges of ids, each range followed by the first row of the next.

    Range bounds are ids of the table, so only ``parts`` ids reach the planner.
    """
    first = F.lit(-(1 << 63))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", first).alias("at"))
    steps = [i / parts for i in range(1, parts)] or [0.5]
    low, cuts = docs.agg(F.min("at"), F.percentile_approx("at", steps, 100 * parts)).first()
    if low is None:
        return docs.select(F.lit(0).alias("range"), F.lit(False).alias("ahead"), "at", "doc_id", "text")
    bounds = np.array(sorted({low, *(cuts if parts > 1 else [])}), np.int64)

    @F.pandas_udf("array<int>")
    def ranges(at: pd.Series) -> pd.Series:
        """The range of an id and, for an id that opens one, the range before it."""
        own = np.searchsorted(bounds, at.to_numpy(), "right") - 1
        opens = bounds[own] == at.to_numpy()
        return pd.Series([[k, (k - 1) % len(bounds)] if o else [k] for k, o in zip(own.tolist(), opens)])

    return (docs.select("*", F.posexplode(ranges("at")).alias("ahead", "range"))
            .select("range", (F.col("ahead") == 1).alias("ahead"), "at", "doc_id", "text")
            .repartition("range").sortWithinPartitions("range", "ahead", "at", "text"))


def fingerprint_edits(docs: DataFrame, parts: int) -> DataFrame:
    """Fingerprints of ``text`` and of its edited form, and their likeness, by document.

    ``parts`` is the number of id ranges to work on; texts are shuffled once.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            out = []
            for part, ahead, doc_id, text in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3)), batch.column(4)):
                if before and before[0] == part and before[1]:
                    continue  # further rows of the id that opens the next range
                now = Parsed(text.as_py())
                if before and before[0] == part:
                    _, _, key, was = before
                    text_, changed = was.edited(now.text)
                    out.append((key, len(was.text), sha256(text_.encode("utf-8", "surrogatepass")).hexdigest(),
                                as_text(was.signature), as_text(changed), likeness(was.signature, changed),
                                likeness(was.signature, now.signature)))
                before = part, ahead, doc_id, now
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) if i else pa.array(c, pa.int64())
                                                  for i, c in enumerate(zip(*out))], names)

    return _in_order(docs, parts).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")
