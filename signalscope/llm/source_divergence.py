r"""How the sources of a language differ in their words.

Every task points at the word starts of its texts and sorts the pointers, not the words, with
a multikey quicksort: by eight bytes first, equal ones by the next eight.  Equal runs are the
occurrences of a term; their length and the rows they point at give its count and document
frequency for each source.  Spark adds these up, keeps each language's terms that stand in
enough documents, and compares the smoothed shares of

* every source with every other source of the language (part ``pair``), and
* every source with its language, term by term (part ``term``, the first ``TOP`` ranks).

Terms are runs of A-Z, a-z and characters beyond ASCII, with A-Z in lower case.  A null text,
language or source counts as ''.  Each row is a document, repeated rows too.  A source without
terms still takes part in the pairs; in a language without kept terms all pairs have value 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalscope.llm.shared import ascii_lower, slices, staged, utf8, words

LEAST_DOCUMENTS = 10
TOP = 10
SHARES = 1_000_000_000
SLICE_BYTES = 4 << 20
MATRIX_CELLS = 1 << 18

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_MASKS = np.array([(1 << 64) - (1 << (64 - 8 * n)) if n else 0 for n in range(9)], np.uint64)


def equal_runs(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pointers to the words data[start:stop] in the order of the words, and whether a pointer
    is the first of a run of equal words.  Words hold no zero bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))

    def key(pointers: np.ndarray, depth: int) -> np.ndarray:
        at = np.minimum(start[pointers] + depth, stop[pointers])
        return eight[at].astype(np.uint64) & _MASKS[np.minimum(stop[pointers] - at, 8)]

    k = key(np.arange(len(start)), 0)
    order = np.argsort(k)
    k = k[order]
    opens = np.append(True, k[1:] != k[:-1])[:len(k)]
    at, depth = np.arange(len(order)), 0
    while len(at):
        run = np.cumsum(opens[at])
        go_on = ((k & np.uint64(255)) != 0) & (np.bincount(run)[run] > 1)  # neither at its end nor alone
        at, run, depth = at[go_on], run[go_on], depth + 8
        k = key(order[at], depth)
        sort = np.lexsort((k, run))
        order[at], k = order[at][sort], k[sort]
        opens[at[1:]] |= (k[1:] != k[:-1]) & (run[1:] == run[:-1])
    return order, opens


def _tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, lang, source) to the count and document frequency of each term in each group of
    lang and source; a null term stands for the group itself."""
    for batch in batches:
        lang, source = batch.column(1).dictionary_encode(), batch.column(2).dictionary_encode()
        width = max(len(source.dictionary), 1)
        both, code = np.unique(lang.indices.to_numpy() * width + source.indices.to_numpy(), return_inverse=True)
        groups = lang.dictionary.take(pa.array(both // width)), source.dictionary.take(pa.array(both % width))
        data, offsets = utf8(batch.column(0))
        yield _rows(groups, np.arange(len(both)), pa.nulls(len(both), pa.string()), 0, 0)
        for first, last in slices(offsets, SLICE_BYTES, 1 << 20):
            text = ascii_lower()[data[offsets[first]:offsets[last]]]
            start, stop, begin = words(text, offsets[first:last + 1] - offsets[first], _LETTER)
            if not len(start):
                continue
            order, opens = equal_runs(text, start, stop)
            n = last - first
            by_group = np.argsort(code[first:last], kind="stable")  # number the rows so that groups stay together
            number = np.empty(n, np.int64)
            number[by_group] = np.arange(n)
            row = np.repeat(number, np.diff(begin))
            pairs = np.sort((np.cumsum(opens) - 1) * n + row[order])  # term and row
            term, group = pairs // n, code[first:last][by_group][pairs % n]
            edge = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (group[1:] != group[:-1])))
            documents = np.add.reduceat(np.append(True, pairs[1:] != pairs[:-1]).astype(np.int64), edge)
            one = order[opens]
            length = stop[one] - start[one]
            ends = np.append(0, np.cumsum(length))
            letters = text[np.repeat(start[one] - ends[:-1], length) + np.arange(ends[-1])]
            terms = pa.Array.from_buffers(pa.large_string(), len(one), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
            yield _rows(groups, group[edge], terms.take(pa.array(term[edge])).cast(pa.string()),
                        np.diff(np.append(edge, len(pairs))), documents)


def _rows(groups: tuple[pa.Array, pa.Array], which: np.ndarray, terms: pa.Array, n, documents) -> pa.RecordBatch:
    which = pa.array(which)
    long_ = lambda x: pa.array(np.broadcast_to(np.asarray(x, np.int64), len(which)))
    return pa.RecordBatch.from_arrays([groups[0].take(which), groups[1].take(which), terms, long_(n), long_(documents)],
                                      ["lang", "source", "term", "n", "documents"])


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n and documents: how often each group has a term, in how many
    documents; one row with a null term for each group."""
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    return (docs.select(text("text").alias("text"), text("lang").alias("lang"), text("source").alias("source"))
            .mapInArrow(_tallies, "lang string, source string, term string, n long, documents long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def _share(n: str, total: str, kept: str):
    """The smoothed share of a count, in billionths, rounded down, plus 1."""
    return F.expr(f"if({kept} = 0, 1, 1 + cast({SHARES} * cast({n} + 2 as decimal(28,0)) as decimal(38,0)) div ({total} + 2 * {kept}))")


def _apart(p, q) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _pairs(table: pa.Table) -> pa.Table:
    """One shard of a language's terms to the summed difference of each pair of sources.

    Rows have source, term and p; those with a null term give each source's share p of a term
    that it lacks.
    """
    none = pc.is_null(table["term"])
    lacking = table.filter(none)
    names = lacking["source"].combine_chunks()
    given = table.filter(pc.invert(none))
    terms = given["term"].combine_chunks().dictionary_encode()
    p = np.repeat(lacking["p"].to_numpy()[:, None], len(terms.dictionary), 1)
    p[pc.index_in(given["source"].combine_chunks(), names).to_numpy(), terms.indices.to_numpy()] = given["p"].to_numpy()
    out = [_apart(p[i], p).sum(1) for i in range(len(p))]
    i, j = np.nonzero(~np.eye(len(p), dtype=bool))
    lang = pa.repeat(table["lang"][0], len(i))
    return pa.table({"lang": lang, "source": names.take(pa.array(i)), "item": names.take(pa.array(j)),
                     "value": pa.array(np.array(out, np.int64).reshape(len(p), len(p))[i, j])})


def divergence(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """lang, source, part, item, value and rank."""
    counts = staged(spark, term_counts(docs), "terms")
    known = (counts.where("term is not null").groupBy("lang", "term")
             .agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
             .where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"))
    kept = staged(spark, counts.drop("documents").join(known, ["lang", "term"]), "kept")

    per_lang = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    per_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = {"terms": 0, "lang_total": 0, "total": 0}
    groups = (counts.where("term is null").select("lang", "source").join(per_source, ["lang", "source"], "left")
              .join(per_lang, "lang", "left").fillna(zero)
              .withColumn("sources", F.count("*").over(Window.partitionBy("lang")))
              .withColumn("shards", F.expr(f"1 + terms * sources div greatest({MATRIX_CELLS}, sources * sources)")))
    groups = staged(spark, groups, "groups")

    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "shards", _share("n", "total", "terms").alias("p"), _share("lang_n", "lang_total", "terms").alias("q"))
    lacking = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), _share("0", "total", "terms").alias("p"),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"))
    sharded = shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), "shards").alias("shard")).union(lacking)
    pair = (sharded.groupBy("lang", "shard").applyInArrow(_pairs, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    term = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))

    def ranked(part: str, rows: DataFrame) -> DataFrame:
        return rows.withColumn("rank", rank).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")

    return ranked("pair", pair).union(ranked("term", term).where(F.col("rank") <= TOP))
