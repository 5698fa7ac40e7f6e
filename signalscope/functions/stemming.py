"""Term normalisation for relevance scoring: stop words and the Porter stemmer.

Text is lower-cased, everything but a-z and white space is deleted, the rest is split
on white space (dividing 'cannot', 'gimme', 'gonna', 'gotta', 'lemme' and 'wanna'
as a treebank tokenizer does), stop words and single letters are dropped and each
word is reduced to its Porter stem.  Stemming is a small per-word Python helper: it
runs on the distinct vocabulary only, in an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# The English stop word list of the NLTK corpus, in its published order.
STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "you're", "you've",
    "you'll", "you'd", "your", "yours", "yourself", "yourselves", "he", "him", "his",
    "himself", "she", "she's", "her", "hers", "herself", "it", "it's", "its", "itself",
    "they", "them", "their", "theirs", "themselves", "what", "which", "who", "whom", "this",
    "that", "that'll", "these", "those", "am", "is", "are", "was", "were", "be", "been",
    "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an", "the",
    "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by", "for",
    "with", "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over", "under",
    "again", "further", "then", "once", "here", "there", "when", "where", "why", "how",
    "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can",
    "will", "just", "don", "don't", "should", "should've", "now", "d", "ll", "m", "o", "re",
    "ve", "y", "ain", "aren", "aren't", "couldn", "couldn't", "didn", "didn't", "doesn",
    "doesn't", "hadn", "hadn't", "hasn", "hasn't", "haven", "haven't", "isn", "isn't", "ma",
    "mightn", "mightn't", "mustn", "mustn't", "needn", "needn't", "shan", "shan't",
    "shouldn", "shouldn't", "wasn", "wasn't", "weren", "weren't", "won", "won't", "wouldn",
    "wouldn't",
]

# Words a treebank tokenizer splits in two, as (pattern, replacement).
SPLIT_WORDS = [
    (r"\b(can)(not)\b", "$1 $2"),
    (r"\b(gim)(me)\b", "$1 $2"),
    (r"\b(gon)(na)\b", "$1 $2"),
    (r"\b(got)(ta)\b", "$1 $2"),
    (r"\b(lem)(me)\b", "$1 $2"),
    (r"\b(wan)(na)(?=\s)", "$1 $2"),
]


def clean_words(text) -> Column:
    """Lower-cased a-z words of the text, before stop words are removed."""
    c = F.col(text) if isinstance(text, str) else text
    t = F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), r"(?U)[^a-z\s\x1c-\x1f]", "")
    for pattern, replacement in SPLIT_WORDS:
        t = F.regexp_replace(t, pattern, replacement)
    return F.filter(F.split(t, r"(?U)[\s\x1c-\x1f]+"), lambda w: w != "")


def content_words(text) -> Column:
    """Words that are neither stop words nor single letters."""
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.filter(clean_words(text),
                    lambda w: (F.length(w) > 1) & ~F.array_contains(stop, w))


# --- Porter (1980) ------------------------------------------------------------------

_VOWELS = "aeiou"


def _is_consonant(word: str, i: int) -> bool:
    ch = word[i]
    if ch in _VOWELS:
        return False
    if ch == "y":
        return i == 0 or not _is_consonant(word, i - 1)
    return True


def _collapse(pattern: str) -> str:
    out = []
    for ch in pattern:
        if not out or out[-1] != ch:
            out.append(ch)
    return "".join(out)


def _m(stem: str) -> int:
    pattern = _collapse("".join("c" if _is_consonant(stem, i) else "v" for i in range(len(stem))))
    return pattern.count("vc")


def _has_vowel(stem: str) -> bool:
    return any(not _is_consonant(stem, i) for i in range(len(stem)))


def _double_consonant(word: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and _is_consonant(word, len(word) - 1)


def _cvc(word: str) -> bool:
    if len(word) < 3:
        return False
    return (_is_consonant(word, len(word) - 3) and not _is_consonant(word, len(word) - 2)
            and _is_consonant(word, len(word) - 1) and word[-1] not in "wxy")


def _replace_longest(word: str, rules, min_m: int):
    """Apply the rule with the longest matching suffix, if its stem has m > min_m."""
    for suffix, repl in sorted(rules, key=lambda r: -len(r[0])):
        if word.endswith(suffix):
            stem = word[: len(word) - len(suffix)]
            return stem + repl if _m(stem) > min_m else word
    return word


_STEP2 = [("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
          ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
          ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
          ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
          ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble")]
_STEP3 = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
          ("ful", ""), ("ness", "")]
_STEP4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
          "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize"]


def porter_stem(word: str) -> str:
    """The Porter stem of a lower-case word (words of one or two letters are kept)."""
    if len(word) <= 2:
        return word
    w = word
    # step 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # step 1b
    second = False
    if w.endswith("eed"):
        if _m(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed") and _has_vowel(w[:-2]):
        w, second = w[:-2], True
    elif w.endswith("ing") and _has_vowel(w[:-3]):
        w, second = w[:-3], True
    if second:
        if w.endswith(("at", "bl", "iz")):
            w += "e"
        elif _double_consonant(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif _m(w) == 1 and _cvc(w):
            w += "e"
    # step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # steps 2 and 3
    w = _replace_longest(w, _STEP2, 0)
    w = _replace_longest(w, _STEP3, 0)
    # step 4
    for suffix in sorted(_STEP4, key=len, reverse=True):
        if w.endswith(suffix):
            stem = w[: len(w) - len(suffix)]
            if _m(stem) > 1 and (suffix != "ion" or stem.endswith(("s", "t"))):
                w = stem
            break
    # step 5a
    if w.endswith("e"):
        stem = w[:-1]
        if _m(stem) > 1 or (_m(stem) == 1 and not _cvc(stem)):
            w = stem
    # step 5b
    if _m(w) > 1 and _double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w


@pandas_udf(StringType())
def porter_stem_udf(words: pd.Series) -> pd.Series:
    """Vectorised wrapper of ``porter_stem`` for a column of distinct words."""
    return words.map(lambda w: porter_stem(w) if isinstance(w, str) else w)
