"""Toxicity scores from a small convolutional text classifier trained in numpy.

A word is the sum of two hashed embeddings: the whole word and its opening letters, so
inflected forms share what they have learned.  Filters of several widths slide over a
text's words, and the ``TOP`` largest responses of each filter, wherever they occur,
feed a logistic output.  One remark quoted in passing and a text full of abuse therefore
differ.  A threshold for each language, found on training rows the weights never saw,
is moved to a score of 0.5; the language is read from the text itself.

Every labelled text is learned from.  Tasks train copies of the classifier on their own
texts, and after each pass the copies are averaged, weighted by their number of texts.

Null and empty texts have no words and get the score of a text in which no filter
responds.  Repeated rows are scored alike.  Labels other than 0 and 1 are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalscope.llm.language_id import LanguageModel, ngram_features, text_hash
from signalscope.llm.shared import RollingHash, ascii_lower, slices, staged, utf8, words

VOCABULARY = 1 << 15
SIZE = 12
WIDTHS = (1, 2, 3)
FILTERS = 12
TOP = 3
PREFIX_BYTES = 5

_INSIDE = np.zeros(256, bool)
_INSIDE[48:58] = _INSIDE[65:91] = _INSIDE[97:123] = _INSIDE[128:] = True


def word_ids(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, word ids (n x 2), first word of each row) by slice."""
    data, offsets = utf8(column)
    for first, last in slices(offsets):
        at = offsets[first:last + 1]
        raw = ascii_lower()[data[at[0]:at[-1]]]
        start, stop, rows = words(raw, at - at[0], _INSIDE)
        rolling = RollingHash(raw)
        ids = np.stack([rolling.of(start, stop) % np.uint64(VOCABULARY // 2),
                        rolling.of(start, np.minimum(stop, start + PREFIX_BYTES)) % np.uint64(VOCABULARY // 2)
                        + np.uint64(VOCABULARY // 2)], 1).astype(np.int64)
        yield first, last, ids, rows


PASSES = 5
PER_TASK = 8000  # texts that make a task of their own worth while
BLOCK = 16384  # weights that are averaged together


@dataclass
class TextCnn:
    """Embeddings, filters (one matrix for each place of each width), their offsets and
    the output weights."""

    embedding: np.ndarray
    filters: np.ndarray
    offset: np.ndarray
    output: np.ndarray

    places = [(k, j) for k, width in enumerate(WIDTHS) for j in range(width)]

    @classmethod
    def start(cls, seed: int = 3) -> TextCnn:
        rng = np.random.default_rng(seed)
        return cls((rng.normal(0, 0.1, (VOCABULARY, SIZE))).astype(np.float32),
                   rng.normal(0, 0.3, (sum(WIDTHS), SIZE, FILTERS)).astype(np.float32),
                   np.zeros(len(WIDTHS) * FILTERS, np.float32),
                   np.append(rng.uniform(0.05, 0.2, len(WIDTHS) * FILTERS * TOP), -1).astype(np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.offset, self.output]

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([p.ravel() for p in self.parts()])

    def with_weights(self, flat: np.ndarray) -> TextCnn:
        """A classifier of this shape with weights as ``flat`` gives them."""
        ends = np.cumsum([p.size for p in self.parts()])
        return TextCnn(*[w.reshape(p.shape).copy() for w, p in zip(np.split(flat, ends[:-1]), self.parts())])

    def responses(self, ids: np.ndarray) -> np.ndarray:
        """Each filter's response at each word; a text's end counts as silence."""
        vectors = self.embedding[ids[:, 0]] + self.embedding[ids[:, 1]]
        out = np.tile(self.offset, (len(ids), 1))
        for place, (k, j) in enumerate(self.places):
            if len(ids) > j:
                out[:len(ids) - j, k * FILTERS:(k + 1) * FILTERS] += vectors[j:] @ self.filters[place]
        return out

    def pooled(self, ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The TOP largest positive responses of each filter by row, and their words
        (-1: none)."""
        n, width = len(rows) - 1, len(WIDTHS) * FILTERS
        values, where = np.zeros((n, TOP, width), np.float32), np.full((n, TOP, width), -1)
        out = self.responses(ids)
        full = np.flatnonzero(np.diff(rows) > 0)
        for i in full:
            own = out[rows[i]:rows[i + 1]]
            for t in range(min(TOP, len(own))):
                best = own.argmax(0)
                top = own[best, np.arange(width)]
                good = top > 0
                values[i, t, good], where[i, t, good] = top[good], best[good] + rows[i]
                own[best, np.arange(width)] = -np.inf
        return values, where

    def logit(self, ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.pooled(ids, rows)[0].reshape(len(rows) - 1, -1) @ self.output[:-1] + self.output[-1]


def train(start: TextCnn, batches: Iterable[tuple[list[np.ndarray], np.ndarray]], toxic_share: float,
          rate: float = 0.01, seed: int = 5) -> TextCnn:
    """Adam on batches of texts (word ids and labels), each gone through once in small steps;
    the gradient flows through the pooled words only."""
    model, rng = start.with_weights(start.flat()), np.random.default_rng(seed)
    parts = model.parts()
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    step = 0
    for texts, labels in batches:
        weight = np.where(labels == 1, 0.5 / max(toxic_share, 1e-6), 0.5 / max(1 - toxic_share, 1e-6))
        order = rng.permutation(len(texts))
        for begin in range(0, len(order), 32):
            batch = order[begin:begin + 32]
            ids = np.concatenate([texts[i] for i in batch])
            rows = np.concatenate([[0], np.cumsum([len(texts[i]) for i in batch])])
            values, where = model.pooled(ids, rows)
            flat = values.reshape(len(batch), -1)
            score = 1 / (1 + np.exp(-np.clip(flat @ model.output[:-1] + model.output[-1], -30, 30)))
            error = ((score - labels[batch]) * weight[batch] / len(batch)).astype(np.float32)
            slope = [np.zeros_like(p) for p in parts]
            slope[3][:-1], slope[3][-1] = flat.T @ error, error.sum()
            back = (error[:, None] * model.output[None, :-1]).reshape(values.shape)
            row, top, unit = np.nonzero(where >= 0)
            pull, at = back[row, top, unit], where[row, top, unit]
            np.add.at(slope[2], unit, pull)
            for place, (k, j) in enumerate(model.places):
                mine = (unit // FILTERS == k) & (at + j < len(ids))
                g, u, w = pull[mine], unit[mine] % FILTERS, at[mine] + j
                vectors = model.embedding[ids[w, 0]] + model.embedding[ids[w, 1]]
                np.add.at(slope[1][place].T, u, g[:, None] * vectors)
                to_words = g[:, None] * model.filters[place].T[u]
                np.add.at(slope[0], ids[w, 0], to_words)
                np.add.at(slope[0], ids[w, 1], to_words)
            step += 1
            for p, g, m, v in zip(parts, slope, first, second):
                m *= 0.9
                m += 0.1 * g
                v *= 0.999
                v += 0.001 * g * g
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-7)
    return model


@dataclass
class ToxicityModel:
    cnn: TextCnn
    languages: LanguageModel
    thresholds: np.ndarray


def best_threshold(logits: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """The cut with the best F1, in the middle of the widest gap that reaches it; each logit
    stands for so many ``texts``, of which some are ``toxic``."""
    order = np.argsort(-logits)
    hit = np.cumsum(toxic[order])
    f1 = 2 * hit / (np.cumsum(texts[order]) + toxic.sum())
    below = np.append(logits[order][1:], logits[order][-1] - 2)
    best = np.flatnonzero(f1 >= f1.max() - 1e-9)
    at = best[np.argmax((logits[order] - below)[best])]
    return float((logits[order][at] + below[at]) / 2)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of every different labelled text, once for each of its labels.

    ``docs`` and ``labels`` meet by id, with hashes in place of the texts; only then are the
    texts of the ids that are left looked up.
    """
    keys = docs.where("text is not null").select("doc_id", text_hash().alias("hash"))
    keys = (keys.join(labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id")
            .groupBy("hash", "toxic").agg(F.min("doc_id").alias("doc_id")))
    return docs.select("doc_id", "text").join(keys.select("doc_id", "toxic"), "doc_id").select("text", "toxic")


def encoded_texts(labelled: DataFrame, languages: LanguageModel) -> DataFrame:
    """(key, toxic, ids, tongue): word ids and predicted language of each different text."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (first, last, ids, rows), (_, _, x, _) in zip(word_ids(batch.column(2)), ngram_features(batch.column(2))):
                packed = [ids[rows[i]:rows[i + 1]].astype(np.uint16).tobytes() for i in range(len(rows) - 1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], batch.column(1)[first:last], pa.array(packed, pa.binary()),
                     pa.array(languages.decode(x)[0].astype(np.int32))], ["key", "toxic", "ids", "tongue"])

    rows = (labelled.where("toxic in (0, 1) and text is not null")
            .select(text_hash().alias("key"), F.col("toxic").cast("int").alias("toxic"), "text"))
    return rows.mapInArrow(encode, "key long, toxic int, ids binary, tongue int").dropDuplicates(["key", "toxic"])


def _unpacked(batch: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
    """Word ids and labels of a batch of (ids, toxic)."""
    texts = [np.frombuffer(ids.as_buffer(), np.uint16).reshape(-1, 2) for ids in batch.column(0)]
    return texts, batch.column(1).to_numpy(zero_copy_only=False)


def averaged_pass(rows: DataFrame, start: TextCnn, toxic_share: float, passes: int = 1) -> TextCnn:
    """Train a copy of ``start`` in each task on its (ids, toxic) and average the copies."""
    schema = "place int, texts long, weights binary"

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0

        def counted() -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
            nonlocal seen
            for batch in batches:
                seen += len(batch)
                yield _unpacked(batch)

        flat = train(start, counted() if passes == 1 else list(counted()) * passes, toxic_share).flat()
        if seen:
            blocks = [flat[i:i + BLOCK].tobytes() for i in range(0, len(flat), BLOCK)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(blocks)), pa.int32()), pa.array([seen] * len(blocks), pa.int64()),
                 pa.array(blocks, pa.binary())], ["place", "texts", "weights"])

    def average(table: pa.Table) -> pa.Table:
        texts = table["texts"].to_numpy()
        total = sum(n * np.frombuffer(w.as_buffer(), np.float32).astype(float) for n, w in zip(texts, table["weights"]))
        return pa.table({"place": table["place"][:1], "texts": pa.array([texts.sum()], pa.int64()),
                         "weights": pa.array([(total / texts.sum()).astype(np.float32).tobytes()], pa.binary())})

    got = rows.select("ids", "toxic").mapInArrow(learn, schema).groupBy("place").applyInArrow(average, schema).collect()
    got.sort(key=lambda r: r.place)
    return start.with_weights(np.frombuffer(b"".join(bytes(r.weights) for r in got), np.float32))


def logit_counts(rows: DataFrame, cnn: TextCnn) -> list:
    """(tongue, logit, toxic, texts): how many texts of a language have a logit, to two places
    and at most 30 from 0, and how many of them are toxic."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = [cnn.logit(ids, np.array([0, len(ids)]))[0] for ids in _unpacked(batch)[0]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(2), pa.array(np.clip(np.round(logits, 2), -30, 30).astype(float)), batch.column(1)],
                ["tongue", "logit", "toxic"])

    return (rows.select("ids", "toxic", "tongue").mapInArrow(rate, "tongue int, logit double, toxic int")
            .groupBy("tongue", "logit").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).collect())


def fit(labelled: DataFrame, languages: LanguageModel) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` of every row; copies of a text count once.

    Three quarters of the texts teach the weights and the others the thresholds.  The driver
    receives averaged weights and counts of logits only.
    """
    rows = staged(labelled.sparkSession, encoded_texts(labelled, languages), "labelled")
    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    thresholds = np.zeros(len(languages.languages))
    cnn = TextCnn.start()
    if toxic in (0, n):
        cnn.output[:] = 0
        cnn.output[-1] = 4 if toxic else -4
        return ToxicityModel(cnn, languages, thresholds)
    held = F.pmod("key", F.lit(4)) == 3
    tasks = max(1, n // PER_TASK)
    taught = rows.where(~held).coalesce(tasks)
    for _ in range(1 if tasks == 1 else PASSES):
        cnn = averaged_pass(taught, cnn, toxic / n, PASSES if tasks == 1 else 1)
    got = logit_counts(rows.where(held) if n >= 200 else rows, cnn)
    tongue, logit, hits, texts = (np.array([r[i] for r in got]) for i in range(4))
    overall = best_threshold(logit, hits, texts)
    for k in range(len(thresholds)):
        own = tongue == k
        enough = min(hits[own].sum(), (texts - hits)[own].sum()) >= 20
        thresholds[k] = best_threshold(logit[own], hits[own], texts[own]) if enough else overall
    return ToxicityModel(cnn, languages, thresholds)


def score(docs: DataFrame, model: ToxicityModel, keep: str = "doc_id") -> DataFrame:
    """``keep`` with score (0 to 1) and predicted (1 from a score of 0.5)."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (first, last, ids, rows), (_, _, x, _) in zip(word_ids(batch.column(1)), ngram_features(batch.column(1))):
                logits = model.cnn.logit(ids, rows) - model.thresholds[model.languages.decode(x)[0]]
                value = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(value, pa.float64()), pa.array((value >= 0.5).astype(np.int32))],
                    [keep, "score", "predicted"])

    kind = docs.schema[keep].dataType.simpleString()
    return docs.select(keep, "text").mapInArrow(rate, f"`{keep}` {kind}, score double, predicted int")
