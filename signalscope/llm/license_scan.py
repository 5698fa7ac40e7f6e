"""Licence notices in documents, by the Dice coefficient over word bigrams.

Text and templates are normalised to lower-case words.  A template is compared with
stretches of a document of the template's own size, those that begin at one of its bigrams.
With c bigrams in common, the Dice coefficient with a template of b is at most
2 c / (b + c), so a template is skipped where the document has too few of its bigrams.

Statements of a few words count only in full, since one word or number makes them another
licence.  What lies within the match of a longer template is part of that one.  A document
gets its best match of at least ``least``, and the list of all.  Ties go to the longer
template, then by name.  Null, empty and one-word texts match nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

WHOLE = 10  # a template of fewer bigrams has to be there in full

_WORD = re.compile(r"[^\W_]+")


def bigrams(text: str) -> list[tuple[str, str]]:
    found = _WORD.findall(text.lower())
    return list(zip(found, found[1:]))


class Templates:
    """Templates by number, and the numbers of those that have a bigram."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.names = [name for name, _ in notices]
        self.pairs = [Counter(bigrams(text)) for _, text in notices]
        self.sizes = [p.total() for p in self.pairs]
        self.having = {}
        for i, template in enumerate(self.pairs):
            for pair in template:
                self.having.setdefault(pair, []).append(i)


def _best(pairs: list, own: list[int], template: Counter, size: int) -> tuple[float, int, int]:
    """Dice coefficient, first and last bigram of the likeliest stretch that begins at one
    of the places ``own``."""
    held, common, end, best = Counter(), 0, 0, (0.0, 0, 0)
    for begin in own:
        while end < len(own) and own[end] < begin + size:
            pair = pairs[own[end]]
            common += held[pair] < template[pair]
            held[pair] += 1
            end += 1
        last = own[end - 1]
        best = max(best, (2 * common / (last + 1 - begin + size), -begin, last))
        held[pairs[begin]] -= 1
        common -= held[pairs[begin]] < template[pairs[begin]]
    return best[0], -best[1], best[2]


def matches(text: str, templates: Templates, least: float) -> list[tuple[str, float, int]]:
    """(licence, Dice coefficient, first word) of the licences that ``text`` holds."""
    pairs = bigrams(text)
    places = {}
    for i, pair in enumerate(pairs):
        for t in templates.having.get(pair, ()):
            places.setdefault(t, []).append(i)
    found = []
    for t, own in places.items():
        size = templates.sizes[t]
        needed = 1.0 if size < WHOLE else least
        if len(own) * (2 - needed) < needed * size * (1 - 1e-9):
            continue
        dice, begin, last = _best(pairs, own, templates.pairs[t], size)
        if dice >= needed:
            found.append((size, dice, templates.names[t], begin, last))
    out = {}
    for size, dice, name, begin, last in sorted(found, key=lambda m: (-m[1], -m[0], m[2])):
        inside = any(s > size and b <= begin and last <= e and (b, e) != (begin, last) for s, _, _, b, e in found)
        if not inside:
            out.setdefault(name, (name, dice, begin))
    return list(out.values())


def scan(docs: DataFrame, notices: list[tuple[str, str]], least: float = 0.8) -> DataFrame:
    """doc_id, license and score of the best match (null: none), and ``found``, all matches
    as (license, score, word)."""
    templates = Templates(notices)
    kind = pa.list_(pa.struct([("license", pa.string()), ("score", pa.float64()), ("word", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [matches(t.as_py() or "", templates, least) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0][0] if f else None for f in found], pa.string()),
                 pa.array([f[0][1] if f else None for f in found], pa.float64()),
                 pa.array([[dict(zip(("license", "score", "word"), m)) for m in f] for f in found], kind)],
                ["doc_id", "license", "score", "found"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, license string, score double, "
             "found array<struct<license:string,score:double,word:int>>")
