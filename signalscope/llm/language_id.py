"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  One binary classifier per bit, a logistic model
over hashed byte n-grams of the letters, predicts that bit.  A text gets the language
whose codeword has the least loss, each bit weighted by how reliable its classifier was
on held-back training rows; a small lead over the runner-up marks it as ambiguous.

Texts without a letter (null and empty ones too) are ``und`` with score 0.  Rows with
a null language teach nothing.  Repeated rows are predicted alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalscope.llm.shared import ascii_lower, slices, utf8

UNDETERMINED = "und"
BUCKETS = 4096
AMBIGUOUS_BELOW = 0.6

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_FOLD = np.where(_LETTER, ascii_lower(), 32).astype(np.uint8)


@dataclass
class LanguageModel:
    """languages; codewords (languages x bits of +-1); weights (buckets + 1 x bits);
    how much each bit counts in decoding."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest codeword and its share of the likelihood, by row."""
        margins = features @ self.weights[:-1] + self.weights[-1]
        loss = np.logaddexp(0, -margins[:, None, :] * self.codewords[None]) @ self.trust
        likely = np.exp(-(loss - loss.min(1, keepdims=True)))
        return loss.argmin(1), likely.max(1) / likely.sum(1)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """Codewords for ``n`` languages: every split of them for up to five, else random
    splits of which the set with the widest least distance is kept."""
    if n <= 5:
        splits = [s for k in range(n) for s in combinations(range(1, n), k) if len(s) < n]
        code = -np.ones((n, len(splits)))
        for bit, members in enumerate(splits):
            code[[0, *members], bit] = 1
        return code[:, ~np.all(code == 1, axis=0)] if n > 1 else code
    rng, best, width = np.random.default_rng(seed), None, -1
    bits = int(np.ceil(10 * np.log2(n)))
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (n, bits))
        apart = (bits - (code @ code.T)[np.triu_indices(n, 1)].max()) / 2
        if apart > width and not np.any(np.all(code == code[:1], axis=0)):
            best, width = code, apart
    return best


def ngram_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, features, whether the row has a letter) by slice.

    Features are square roots of hashed 1- to 3-byte counts, scaled to length 1.
    """
    data, offsets = utf8(column)
    for first, last in slices(offsets):
        at = offsets[first:last + 1]
        raw = data[at[0]:at[-1]]
        text = np.concatenate([_FOLD[raw], np.full(3, 32, np.uint8)]).astype(np.uint32)
        row = np.repeat(np.arange(last - first, dtype=np.int64) * BUCKETS, np.diff(at))
        counts = np.zeros((last - first) * BUCKETS, np.float32)
        one, n = text[:-3], len(raw)
        keep = ~((one == 32) & (text[1:-2] == 32))  # runs of other characters count once
        for gram, salt in ((one, 1), (one | text[1:-2] << 8, 2), (one | text[1:-2] << 8 | text[2:-1] << 16, 3)):
            bucket = ((gram * np.uint32(2654435761) + np.uint32(salt * 40503)) >> np.uint32(20)).astype(np.int64)
            counts += np.bincount((row + bucket[:n])[keep], minlength=len(counts))
        features = np.sqrt(counts.reshape(last - first, BUCKETS))
        features /= np.maximum(np.sqrt((features ** 2).sum(1, keepdims=True)), 1e-9)
        lettered = np.zeros(last - first, bool)
        plain = np.concatenate([[0], np.cumsum(_LETTER[raw] & (raw < 128))])
        lettered[:] = plain[at[1:] - at[0]] > plain[at[:-1] - at[0]]
        for i in np.flatnonzero(~lettered):
            lettered[i] = any(map(str.isalpha, raw[at[i] - at[0]:at[i + 1] - at[0]].tobytes().decode("utf-8", "replace")))
        yield first, last, features, lettered


def text_hash() -> Column:
    """What decides whether a text is drawn: the same wherever it is stored."""
    return F.xxhash64("text", F.lit(11))


def drawn(hashes: DataFrame, label: str, per_class: int) -> Column:
    """Whether a row with columns ``hash`` and ``label`` is in a sample of about ``per_class``
    of the distinct ``hashes`` of each class (all of a smaller one)."""
    share = F.lit(0.0)
    for value, count in hashes.select("hash", label).distinct().groupBy(label).count().collect():
        share = F.when(F.col(label) == F.lit(value), min(1.0, per_class / count)).otherwise(share)
    return F.pmod("hash", F.lit(1 << 20)) < share * (1 << 20)


def sample_by_class(df: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` different texts of each class; copies of a text count once."""
    hashed = df.withColumn("hash", text_hash())
    return hashed.where(drawn(hashed, label, per_class)).dropDuplicates(["hash", label]).drop("hash")


def fit(labelled: DataFrame, per_language: int = 800, steps: int = 150) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``per_language`` rows a language.

    The driver receives only that sample's feature vectors.
    """
    rows = labelled.where("lang is not null and text is not null").select("text", "lang")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, features, lettered in ngram_features(batch.column(0)):
                packed = [f.astype(np.float16).tobytes() if ok else None for f, ok in zip(features, lettered)]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column(1)[first:last]], ["v", "lang"])

    got = sample_by_class(rows, "lang", per_language).mapInArrow(vectors, "v binary, lang string").where("v is not null").collect()
    got.sort(key=lambda r: (r.lang, bytes(r.v)))
    return _learned([r.lang for r in got], np.frombuffer(b"".join(bytes(r.v) for r in got), np.float16), steps)


def fit_averages(labelled: DataFrame, per_language: int = 16, steps: int = 150) -> LanguageModel:
    """Learn from every row's ``text`` and ``lang``: each language's texts are dealt into
    ``per_language`` groups by hash, and the model is fitted to the groups' mean features.

    The driver receives only those means, however many texts there are.
    """
    rows = (labelled.where("lang is not null and text is not null")
            .select("text", "lang", F.pmod(text_hash(), F.lit(per_language)).cast("int").alias("part")))
    schema = "lang string, part int, sums binary"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            langs, parts = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            for first, _, features, lettered in ngram_features(batch.column(0)):
                for i in np.flatnonzero(lettered):
                    total = sums.setdefault((langs[first + i], parts[first + i]), np.zeros(BUCKETS))
                    total += features[i]
        for (lang, part), total in sums.items():
            yield pa.RecordBatch.from_pylist([{"lang": lang, "part": part, "sums": total.astype(np.float32).tobytes()}],
                                             pa.schema([("lang", pa.string()), ("part", pa.int32()), ("sums", pa.binary())]))

    def merge(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_buffer(), np.float32) for v in table["sums"])
        return table.slice(0, 1).set_column(2, "sums", pa.array([total.tobytes()], pa.binary()))

    got = rows.mapInArrow(add, schema).groupBy("lang", "part").applyInArrow(merge, schema).collect()
    got.sort(key=lambda r: (r.part, r.lang))
    sums = np.frombuffer(b"".join(bytes(r.sums) for r in got), np.float32).reshape(len(got), BUCKETS)
    return _learned([r.lang for r in got], sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9), steps)


def _learned(langs: list[str], features: np.ndarray, steps: int) -> LanguageModel:
    """The model of feature vectors whose languages are ``langs``."""
    languages = sorted(set(langs))
    if not languages:
        return LanguageModel([UNDETERMINED], np.ones((1, 1)), np.zeros((BUCKETS + 1, 1)), np.ones(1))
    x = features.reshape(len(langs), BUCKETS).astype(np.float32)
    y = np.array([languages.index(lang) for lang in langs])
    code = codewords(len(languages))
    target = code[y].astype(np.float32)
    held = np.arange(len(y)) % 5 == 0 if len(y) >= 50 else np.zeros(len(y), bool)
    balance = (1 / np.bincount(y, minlength=len(languages)))[y][:, None].astype(np.float32)
    w, moved = np.zeros((BUCKETS + 1, code.shape[1]), np.float32), 0.0
    xs, ts, bs = x[~held], target[~held], balance[~held] / balance[~held].sum()
    for _ in range(steps):
        margins = xs @ w[:-1] + w[-1]
        pull = -ts / (1 + np.exp(np.clip(ts * margins, -30, 30))) * bs
        slope = np.vstack([xs.T @ pull + 1e-5 * w[:-1], pull.sum(0, keepdims=True)])
        moved = 0.9 * moved - 8.0 * slope
        w += moved
    if held.any():
        right = ((x[held] @ w[:-1] + w[-1]) * target[held] > 0).mean(0)
        odds = np.log(np.clip(right, 0.55, 0.999) / (1 - np.clip(right, 0.55, 0.999)))
        trust = odds / odds.mean()
    else:
        trust = np.ones(code.shape[1])
    return LanguageModel(languages, code, w, trust)


def identify(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with lang_pred, score (0 to 1) and ambiguous."""
    fields = [docs.schema[c] for c in keep]
    sent = keep if "text" in keep else [*keep, "text"]  # a kept text travels once
    text = sent.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for first, last, features, lettered in ngram_features(batch.column(text)):
                best, score = model.decode(features)
                best, score = np.where(lettered, best, len(model.languages)), np.where(lettered, score, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(i)[first:last] for i in range(len(keep))], pa.array(names[best], pa.string()),
                     pa.array(score, pa.float64()), pa.array(lettered & (score < AMBIGUOUS_BELOW))],
                    [*keep, "lang_pred", "score", "ambiguous"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return docs.select(*sent).mapInArrow(predict, f"{schema}, lang_pred string, score double, ambiguous boolean")
