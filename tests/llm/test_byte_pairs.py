"""Byte pairs against the tokenizers library, and back."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from signalscope.llm import byte_pairs

from .conftest import ODD, prose

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PARTS = ["a", "b", " ", "  ", "\n", "\t", "'s", "'ll", "é", "漢", "🙂", "12", "!", "...", "the", "ing", "-" * 9, "\x1c", "\x85", "　",
         "<|endoftext|>", "<|", "�", "́", "࢏", "\U000323b5", "A" * 5, " " * 7]


@pytest.fixture(scope="module")
def vocab():
    return byte_pairs.vocabulary(FILE)


def test_ids_are_the_librarys(documents, vocab):
    draw = random.Random(2)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 30))) for _ in range(3000)] + ODD * 2
    texts += [prose(30_000, 3), "ab" * 50_000, "=-" * 20_000]  # very long texts and words
    library = Tokenizer.from_file(FILE)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    docs = documents(texts)
    encoded = byte_pairs.encode(docs, vocab, ["doc_id", "score"])
    assert [r.ids for r in encoded.orderBy("doc_id").collect()] == want
    back = byte_pairs.decode(encoded, vocab, ["doc_id"]).orderBy("doc_id").collect()
    assert [r.text for r in back] == [t or "" for t in texts]
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    found = byte_pairs.there_and_back(docs, vocab).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [
        (i, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
        for i, ids in enumerate(want)]
    assert byte_pairs.there_and_back(docs.limit(0), vocab).count() == 0
