"""Small made-up tables for the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, row string"


def prose(words: int, seed: int, letters: str = "aeioustrnl") -> str:
    """Invented prose: the same seed gives the same text."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts, with odd rows and extra columns whose names
    clash with those that operators use."""
    def build(texts, langs=None):
        rows = [(i, t, (langs or {}).get(i, "en"), "s", len(t) if t else 0, "x", "y") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)
    return build


ODD = [None, "", " \n\t ", "a", "é", "!!! ??? 123"]
