"""Differences between sources against a plain count of all words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from signalscope.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, rank string, value string"


def plain(rows):
    count, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        sources[lang].add(source)
        count[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = []
    for lang in sources:
        kept = [t for t, n in documents[lang].items() if n >= 10]

        def shares(c):
            n = sum(c[t] for t in kept)
            return {t: 1 + 10 ** 9 * (c[t] + 2) // (n + 2 * len(kept)) for t in kept}

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        whole = shares(sum((count[lang, s] for s in sources[lang]), Counter()))
        p = {s: shares(count[lang, s]) for s in sources[lang]}
        for s in sources[lang]:
            pair = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources[lang] if o != s]
            term = [(-apart(p[s][t], whole[t]), t.encode()) for t in kept if count[lang, s][t] and p[s][t] > whole[t]]
            out += [(lang, s, "pair", o.decode(), -v, i + 1) for i, (v, o) in enumerate(sorted(pair))]
            out += [(lang, s, "term", t.decode(), -v, i + 1) for i, (v, t) in enumerate(sorted(term)[:10])]
    return sorted(out)


def test_sources_match_a_plain_count(spark):
    draw = random.Random(9)
    words = ["Tree", "tree", "house", "éclair", "Éclair", "straightforward", "straightforwardly", "straight", "漢字", "abcdefgh", "abcdefghi"]
    words += ["".join(draw.choices("abc", k=draw.randint(1, 20))) for _ in range(30)]
    rows = []
    for i in range(400):
        source = draw.choice(["s1", "s1", "s2", "s3", None, ""])
        own = words if source != "s1" else words[:20]
        rows.append((draw.choice([" ", "-", "1", "\n"]).join(draw.choices(own, k=draw.randint(0, 40))), draw.choice(["aa", "bb", None]), source))
    rows += [(None, "aa", "silent"), ("", "cc", "s1"), ("rare words only", "cc", "s2"), ("x" * 200_000 + " " + "tree " * 50_000, "aa", "s2")]
    table = spark.createDataFrame([(i % 50, *r, "a", "b") for i, r in enumerate(rows)], SCHEMA).repartition(5)
    found = source_divergence.divergence(spark, table)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain(rows)
    assert source_divergence.divergence(spark, table.limit(0)).count() == 0


def test_equal_words_form_runs():
    draw = random.Random(1)
    words = ["".join(draw.choices("ab", k=draw.randint(1, 26))) for _ in range(3000)] + ["b" * 8, "b" * 16, "b" * 17] * 9
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    order, opens = source_divergence.equal_runs(data, np.append(0, ends[:-1]), ends)
    ordered = [words[i] for i in order]
    assert ordered == sorted(words)
    assert opens.tolist() == [True] + [a != b for a, b in zip(ordered, ordered[1:])]
