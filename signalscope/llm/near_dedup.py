"""Near-duplicate documents by fast similarity sketching, banding and exact checks.

1. A document's set holds its distinct runs of five words (fewer words: the whole text),
   as 64-bit hashes.  Documents with the same set form one class; the steps below see a
   class once, however many copies it has.
2. Sketching deals the hashes into ``COORDINATES`` bins, round after round, and a bin
   keeps the smallest value of the first round that reached it.  From round COORDINATES
   on, round r sends everything to bin r - COORDINATES, so that every bin fills; texts of
   ordinary length are done after two or three rounds.
3. Classes that agree on a band of the sketch are candidates.  Bands are narrower for lower
   thresholds, so that two sets at the threshold share none with a probability of less
   than one in a million.
4. Instead of all pairs of a band's classes, each is first compared with the most central
   one, and linked classes become one component.  Only pairs across components can add
   anything; where few members lie outside the largest component, those are compared with
   all others.  Large groups of looser likeness, which pivots leave open, are compared in
   blocks of bounded size that return links only.
5. Links are confirmed on the full sets.

Null texts and texts without words have an empty set and link with nothing.  Rows that
share an id are judged by their texts and report the smallest id of their component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalscope.llm.components import connected
from signalscope.llm.shared import RollingHash, ascii_lower, mix, row_key, slices, staged, utf8, words

RUN = 5
COORDINATES = 120
BLOCK = 400
FEW = 16

_WORD = np.ones(256, bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False
_FACTORS = mix(np.arange(1, RUN + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes."""
    data, offsets = utf8(column)
    for first, last in slices(offsets):
        at = offsets[first:last + 1]
        raw = ascii_lower()[data[at[0]:at[-1]]]
        start, stop, rows = words(raw, at - at[0], _WORD)
        h = np.concatenate([RollingHash(raw).of(start, stop), np.zeros(RUN, np.uint64)])
        runs = sum((h[i:len(h) - RUN + i] * _FACTORS[i] for i in range(1, RUN)), h[:-RUN] * _FACTORS[0])
        runs = mix(runs)
        for a, b in zip(rows[:-1], rows[1:]):
            if b - a >= RUN:
                yield np.unique(runs[a:b - RUN + 1])
            elif b > a:
                yield mix((h[a:b] * _FACTORS[:b - a]).sum(keepdims=True))
            else:
                yield runs[:0]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set of hashes."""
    out = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    done, at_once = 0, max(2, 256 // len(shingles))
    while done < 2 * COORDINATES:
        rounds = np.arange(done, min(done + at_once, 2 * COORDINATES), dtype=np.uint64)
        h = mix(shingles[None] + mix(rounds + np.uint64(1))[:, None])
        bins = np.where(rounds[:, None] < COORDINATES, h % np.uint64(COORDINATES), rounds[:, None] - np.uint64(COORDINATES)
                        ).astype(np.int64)
        np.minimum.at(out, bins.ravel(), (rounds[:, None] << np.uint64(48) | h >> np.uint64(16)).ravel())
        done += len(rounds)
        if out.max() != np.iinfo(np.uint64).max:
            break
    return out


def band_width(percent: int) -> int:
    """How many coordinates a band has at a threshold."""
    missed = {width: (1 - (percent / 100) ** width) ** (COORDINATES // width) for width in (5, 4, 3, 2)}
    return next((width for width, p in missed.items() if p < 1e-6), 1)


def bands(coordinates: np.ndarray, width: int) -> np.ndarray:
    """One key for each band of a sketch."""
    rows = coordinates.reshape(-1, width)
    key = np.arange(1, len(rows) + 1, dtype=np.uint64)
    for i in range(width):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return key.view(np.int64)


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, node, keys = [], [], []
            for s in shingle_sets(batch.column(2)):
                size.append(len(s))
                if len(s):
                    node.append(np.array([mix(s).sum(), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum()]).tobytes())
                    keys.append(bands(sketch(s), width))
                else:
                    node.append(None)
                    keys.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(size, pa.int64()), pa.array(node, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "row", "n_shingles", "node", "bands"])
    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(shingle_sets(batch.column(2)), shingle_sets(batch.column(3)))
            shared = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in pairs]
            keep = pa.array([100 * both >= percent * (total - both) for both, total in shared], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["u", "v"]).filter(keep)
    return run


def _open_bands(members: DataFrame) -> DataFrame:
    """Bands whose members are not one component yet: (band, main, others), the largest
    component and how many members lie outside it."""
    return (members.groupBy("band", "root").agg(F.count("*").alias("n"))
            .groupBy("band").agg(F.max(F.struct("n", "root")).alias("top"), F.sum("n").alias("n"), F.count("*").alias("roots"))
            .where("roots > 1").select("band", F.col("top.root").alias("main"), (F.col("n") - F.col("top.n")).alias("others")))


def _across(members: DataFrame, open_: DataFrame) -> DataFrame:
    """Pairs of a band's members in different components.  One of a pair lies outside the
    main component, so a band with one large component gives few pairs."""
    outside = members.join(open_, "band").where("root <> main").drop("main", "others")
    a = outside.select("band", *[F.col(c).alias(f"a_{c}") for c in members.columns if c != "band"])
    b = members.select("band", *[F.col(c).alias(f"b_{c}") for c in members.columns if c != "band"])
    return (a.join(b, "band").where("a_root <> b_root")
            .select(F.col("a_node").alias("u"), F.col("b_node").alias("v")))


def _by_pivots(members: DataFrame, pivots: int, few: int) -> DataFrame:
    """Pairs of each open band: its ``pivots`` most central members with the others, or
    all pairs across components if at most ``few`` members lie outside the main one."""
    open_ = _open_bands(members)
    rank = F.row_number().over(Window.partitionBy("band").orderBy(F.desc("central"), "node"))
    wide = open_.where(F.col("others") > few).select("band")
    heads = (members.join(wide, "band").withColumn("rank", rank).where(F.col("rank") <= pivots)
             .select("band", F.col("node").alias("v"), F.col("root").alias("head")))
    near = members.join(heads, "band").where("root <> head").select(F.col("node").alias("u"), "v")
    return near.union(_across(members, open_.where(F.col("others") <= few)))


def _links_within(percent: int):
    """Links between the components in a bounded block of texts, from one matrix product."""
    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_pylist()
        sets = list(shingle_sets(table.column("text")))
        size = np.array([len(s) for s in sets])
        row = np.repeat(np.arange(len(sets)), size)
        _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = seen > 1
        row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        both = np.zeros((len(sets), len(sets)), np.float32)
        for low in range(0, int(shared.sum()), 4096):
            a, b = np.searchsorted(column, [low, low + 4096])
            has = np.zeros((len(sets), 4096), np.float32)
            has[row[a:b], column[a:b] - low] = 1
            both += has @ has.T
        either = size[:, None] + size[None] - both
        _, root = np.unique(np.array(table.column("root").to_pylist(), object), return_inverse=True)
        u, v = np.nonzero(np.triu((100 * both >= percent * either) & (root[:, None] != root), 1))
        return pa.table({"u": pa.array([nodes[i] for i in u], pa.binary()), "v": pa.array([nodes[i] for i in v], pa.binary())})
    return run


def _in_blocks(texts: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links inside large groups of looser likeness, which pivots have not joined.

    A group holds the members of all bands with the same most central member, so whoever
    shares a band shares a group.  It is cut into blocks, and every two blocks meet in one
    task, which returns links only.
    """
    by_band = Window.partitionBy("band").orderBy(F.desc("central"), "node")
    heads = (members.withColumn("rank", F.row_number().over(by_band)).where("rank = 1")
             .select("band", F.col("node").alias("head")))
    named = members.select("band", "node", "root").join(heads, "band").select("node", "root", "head").distinct()
    blocks = named.groupBy("head").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 0")
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (named.join(blocks, "head").withColumn("mine", mine)
             .select("head", "node", "root", "mine", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("head", "node", "root", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j")))
    return (dealt.join(texts.select("node", "text"), "node").groupBy("head", "i", "j")
            .applyInArrow(_links_within(percent), "u binary, v binary").distinct())


def link(spark: SparkSession, members: DataFrame, texts: DataFrame, percent: int) -> DataFrame | None:
    """(node, root) of the classes that have links, from (band, node, central) and
    (node, central, text); None without any link.

    Bands with few members outside their main component are settled by the second pass;
    the last one settles all others, whatever its pivots have left of them.
    """
    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
        return (pairs.join(texts.select(F.col("node").alias("u"), F.col("text").alias("a")), "u")
                .join(texts.select(F.col("node").alias("v"), F.col("text").alias("b")), "v")
                .select("u", "v", "a", "b").mapInArrow(_confirm(percent), "u binary, v binary"))

    links, roots, wide = None, None, None
    labels = members.select("node", F.col("node").alias("root")).distinct()
    for pivots, few in ((1, 1), (8, FEW), (0, FEW)):
        current = staged(spark, members.join(labels, "node", "left").select(
            "band", "node", "central", F.coalesce("root", "node").alias("root")), "bands")
        if pivots:
            found = confirmed(_by_pivots(current, pivots, few))
            wide = _open_bands(current).where(F.col("others") > few).select("band")
        else:
            open_ = _open_bands(current).join(wide, "band", "left_semi")
            large = current.join(open_.where(F.col("others") > few), "band", "left_semi")
            found = confirmed(_across(current, open_.where(F.col("others") <= few))).union(_in_blocks(texts, large, percent))
        found = staged(spark, found, "found")
        if found.isEmpty():
            continue
        links = connected(spark, found if links is None else links.union(found))
        labels = roots = links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 85) -> DataFrame:
    """doc_id, row (key of id and text), n_shingles, component_id and kept for every row.

    Linked are documents whose sets have ``100 * intersection >= percent * union``.
    """
    docs = docs.select("doc_id", row_key().alias("row"), "text")
    rows = staged(spark, docs.mapInArrow(
        _describe(band_width(percent)), "doc_id long, row long, n_shingles long, node binary, bands array<long>"), "sketches")
    classes = rows.where("node is not null").groupBy("node").agg(F.min(F.struct("row", "bands")).alias("r"))
    banded = classes.select("node", "r.row", F.explode("r.bands").alias("band"))
    busy = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = staged(spark, banded.join(busy, "band"), "bands")
    wanted = members.groupBy("node", "row").agg(F.sum("n").alias("central"))
    texts = staged(spark, docs.where("text is not null").join(wanted, "row").dropDuplicates(["node"])
                   .select("node", "central", "text"), "texts")
    members = members.join(wanted.select("node", "central"), "node").select("band", "node", "central")

    roots = link(spark, members, texts, percent)
    if roots is not None:
        rows = rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    else:
        rows = rows.withColumn("root", F.col("node"))
    rows = rows.select("doc_id", "row", "n_shingles", "root")
    least = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return (rows.join(least, "root", "left")
            .select("doc_id", "row", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
