"""Word counts and the Flesch-Kincaid grade as Column expressions.

Counting rules:

* a word is a maximal run of characters that are not white space (Unicode white
  space plus the separators U+001C..U+001F), as ``str.split()`` sees it;
* for the grade, only words holding a letter or digit count (W);
* sentences are the pieces of the text between '.', '!' and '?' that hold at least
  three such words; S = max(1, their number);
* a word's syllables are the runs of a, e, i, o, u, y in its lower-cased ASCII
  letters, less one when those letters end in 'e' after a letter other than a, e,
  i, o, u and l, and at least 1; Y is the total;
* grade = 0.39 * W / S + 11.8 * Y / W - 15.59, and 0.0 without words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = r"(?U)[^\s\x1c-\x1f]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_count(text) -> Column:
    """Number of white-space separated tokens; 0 for null or empty text."""
    return F.coalesce(F.regexp_count(_col(text), F.lit(TOKEN)), F.lit(0)).cast("bigint")


# A white-space separated token holding a letter or digit (a word, for the grade).
WORD = r"(?U)[^\s\x1c-\x1f]*[\p{L}\p{Nd}][^\s\x1c-\x1f]*"

# A letter-token whose 'e' is silent although it has another vowel run before it:
# it ends in 'e' after a consonant other than 'l' (y counting as a consonant there),
# and some vowel comes earlier, outside the final run.
_SILENT_E_AFTER_VOWEL = (r"\b[a-z]*[aeiouy](?:[a-z]*[b-df-hj-kmnp-tv-xz]e"
                         r"|[b-df-hj-np-tv-xz]+[aeiouy]*ye)\b")


def _letter_tokens(text) -> Column:
    """Each word reduced to its lower-cased ASCII letters, one space between words."""
    letters = F.regexp_replace(F.lower(F.coalesce(_col(text), F.lit(""))),
                               r"(?U)[^a-z\s\x1c-\x1f]", "")
    return F.regexp_replace(letters, "[^a-z]+", " ")


def syllable_total(text) -> Column:
    """Sum over words of max(1, vowel runs - silent e), from three regex counts.

    A word with no ASCII vowel counts 1.  A word with vowels counts its vowel runs,
    less one when its 'e' is silent and another vowel run precedes it (a silent 'e'
    that is the only run still counts 1).  So the total is
    ``vowel runs - silent e after a vowel + words without a vowel``, which equals
    evaluating every word but runs as whole-text regex counts.
    """
    letters = _letter_tokens(text)
    runs = F.regexp_count(letters, F.lit("[aeiouy]+"))
    silent = F.regexp_count(letters, F.lit(_SILENT_E_AFTER_VOWEL))
    with_vowel = F.regexp_count(letters, F.lit("[aeiouy][a-z]*"))
    words = F.regexp_count(F.coalesce(_col(text), F.lit("")), F.lit(WORD))
    return runs - silent + (words - with_vowel)


def reading_grade(text) -> Column:
    """Flesch-Kincaid grade level of the text (see module notes)."""
    body = F.coalesce(_col(text), F.lit(""))
    n_words = F.regexp_count(body, F.lit(WORD))
    sentences = _sentences(body)
    total = syllable_total(text)
    grade = 0.39 * n_words / sentences + 11.8 * total / n_words - 15.59
    return F.when(n_words == 0, F.lit(0.0)).otherwise(grade).cast("double")


def _sentences(body: Column) -> Column:
    pieces = F.split(body, "[.!?]")
    return F.greatest(
        F.size(F.filter(pieces, lambda p: F.regexp_count(p, F.lit(WORD)) >= 3)), F.lit(1))


def with_text_stats(df: DataFrame, text: str, words: str = "word_count",
                    grade: str = "grade") -> DataFrame:
    """Add the word count and reading grade of column ``text``.

    The same as ``word_count`` and ``reading_grade`` but evaluated in stages, so the
    letter-token text and the word count are computed once per row instead of once
    per use inside the grade formula.
    """
    body = "_stats_body"
    staged = (df.withColumn(body, F.coalesce(F.col(text), F.lit("")))
              .withColumn("_stats_letters", _letter_tokens(body)))
    counted = staged.withColumns({
        "_stats_tokens": F.regexp_count(body, F.lit(TOKEN)),
        "_stats_words": F.regexp_count(body, F.lit(WORD)),
        "_stats_runs": F.regexp_count("_stats_letters", F.lit("[aeiouy]+")),
        "_stats_silent": F.regexp_count("_stats_letters", F.lit(_SILENT_E_AFTER_VOWEL)),
        "_stats_vowel": F.regexp_count("_stats_letters", F.lit("[aeiouy][a-z]*")),
        "_stats_sentences": _sentences(F.col(body)),
    })
    w = F.col("_stats_words")
    total = F.col("_stats_runs") - F.col("_stats_silent") + (w - F.col("_stats_vowel"))
    value = 0.39 * w / F.col("_stats_sentences") + 11.8 * total / w - 15.59
    out = counted.withColumns({
        words: F.col("_stats_tokens").cast("bigint"),
        grade: F.when(w == 0, F.lit(0.0)).otherwise(value).cast("double"),
    })
    return out.drop(body, "_stats_letters", "_stats_tokens", "_stats_words", "_stats_runs",
                    "_stats_silent", "_stats_vowel", "_stats_sentences")
