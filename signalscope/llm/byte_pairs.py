"""Byte-pair encoding by backtracking over longest matches, and decoding by table.

An automaton over all tokens finds the longest one from each byte of a word.  The encoder
takes it if it can stand beside the token before it; else it tries the next shorter one, and
when none is left it takes back the token before.  Two tokens can stand side by side when no
merge would ever join bytes across their border, which their own merges tell.  If that holds
for all neighbours, the tokens are the ones that merging pair by pair would give, found in
time that grows with the word's length only.

The vocabulary comes from a byte-level BPE file of the ``tokenizers`` library, and the ids are
the ones this library gives, its added tokens included.  Null texts count as empty and have no
tokens.  Decoding gives back every text exactly.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SEEN_WORDS = 500_000
SEEN_LENGTH = 64
LAST = 1 << 62  # later than any merge


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: printable Latin-1 characters for
    themselves, the other bytes in order from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def newer_letters() -> list[tuple[int, int]]:
    """First and last code points of characters that are a letter or number to ``regex`` and
    not yet to the tokenizers library, because their Unicode versions differ.  Without any, the
    last code point stands in, which is never assigned."""
    unsure = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000 and unicodedata.category(chr(c)) == "Cn")
    unsure = regex.findall(r"[\p{L}\p{N}]", unsure)
    parts = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str("\n".join(f"{c}!" for c in unsure))
    joined = {a for _, (a, b) in parts if b - a == 2}  # a sign stays with the sign behind it
    newer = np.array([ord(c) for i, c in enumerate(unsure) if 3 * i in joined], int)
    edge = np.flatnonzero(np.diff(newer) > 1)
    return list(zip(newer[np.append(0, edge + 1)].tolist(), newer[np.append(edge, -1)].tolist())) if len(newer) else [(0x10FFFF, 0x10FFFF)]


@dataclass
class Vocabulary:
    """Tokens by id, and what encoding looks up.

    ``stands`` has the bytes of each token, ``halves`` the two tokens it is merged from and
    ``rank`` when (-1: a single byte); ``merges`` the rank of each pair; ``shorter`` the next
    shorter token that each begins with (-1: none); ``longest`` finds tokens, read backwards.
    """

    stands: list[bytes]
    halves: list[tuple[int, int]]
    rank: list[int]
    merges: dict[tuple[int, int], int]
    added: dict[str, int]
    newer: list[tuple[int, int]]
    shorter: list[int] = field(default_factory=list)
    longest: ahocorasick.Automaton = None

    def apart(self, a: int, b: int, until: int = LAST) -> bool:
        """Whether no merge before ``until`` joins bytes across the border of a and b.

        Undoes the merges beside the border, the latest first.  The pair at the border is
        merged if it comes before the next merge on either side; of equal ones, the pair
        further left comes first.
        """
        until_a = until_b = until
        while True:
            m = self.merges.get((a, b), LAST)
            if m < until_a and m <= until_b:
                return False
            if self.rank[a] < 0 and self.rank[b] < 0:
                return True
            if self.rank[a] >= self.rank[b]:
                until_a, a = self.rank[a], self.halves[a][1]
            else:
                until_b, b = self.rank[b], self.halves[b][0]


def vocabulary(file: str) -> Vocabulary:
    """The vocabulary of a byte-level BPE file."""
    with open(file, encoding="utf-8") as f:
        stored = json.load(f)
    ids, letters = stored["model"]["vocab"], byte_letters()
    added = {t["content"]: t["id"] for t in stored["added_tokens"]}
    size = max([*ids.values(), *added.values()]) + 1
    stands, halves, rank, merges = [b""] * size, [(-1, -1)] * size, [-1] * size, {}
    for token, i in ids.items():
        stands[i] = bytes(letters[c] for c in token)
    for n, pair in enumerate(stored["model"]["merges"]):
        left, right = pair if isinstance(pair, list) else pair.split(" ")
        both = ids[left + right]
        if rank[both] >= 0:
            raise ValueError(f"two merges make the token {left + right!r}")
        merges[ids[left], ids[right]] = rank[both] = n
        halves[both] = ids[left], ids[right]
    vocab = Vocabulary(stands, halves, rank, merges, added, newer_letters())

    vocab.longest = ahocorasick.Automaton()
    made = {}
    for i in sorted(ids.values(), key=lambda i: rank[i]):  # halves come before what they make
        if len(stands[i]) == 1 or {*halves[i]} <= made.keys() and vocab.apart(*halves[i], rank[i]):
            made[i] = stands[i]
            vocab.longest.add_word(stands[i][::-1].decode("latin-1"), i)
    vocab.longest.make_automaton()
    by_bytes = {s: i for i, s in made.items()}
    vocab.shorter = [-1] * size
    for i, s in made.items():
        vocab.shorter[i] = next((by_bytes[s[:n]] for n in range(len(s) - 1, 0, -1) if s[:n] in by_bytes), -1)
    for token, i in added.items():
        stands[i] = token.encode()
    return vocab


class Encoder(dict):
    """Words to their ids (as bytes of 32-bit numbers).  Keeps short words that it has met, up
    to ``SEEN_WORDS``, and the pairs of tokens that it has compared."""

    def __init__(self, vocab: Vocabulary):
        self.vocab, self.pairs, self.length = vocab, {}, [len(s) for s in vocab.stands]
        self.added = re.compile("(" + "|".join(map(re.escape, sorted(vocab.added, key=len, reverse=True))) + ")") if vocab.added else None
        self.newer = re.compile("[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in vocab.newer) + "]")
        self.high = re.compile(f"[{chr(vocab.newer[0][0])}-{chr(0x10FFFF)}]")

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.tokens(word.encode("utf-8", "surrogatepass"))).tobytes()
        if len(word) <= SEEN_LENGTH:
            if len(self) >= SEEN_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def beside(self, a: int, b: int) -> bool:
        fits = self.pairs.get((a, b))
        if fits is None:
            if len(self.pairs) >= 2 * SEEN_WORDS:
                self.pairs.clear()
            fits = self.pairs[a, b] = self.vocab.apart(a, b)
        return fits

    def tokens(self, word: bytes) -> list[int]:
        """The tokens of one word."""
        shorter, length, n = self.vocab.shorter, self.length, len(word)
        longest = [-1] * n
        for end, token in self.vocab.longest.iter(word[::-1].decode("latin-1")):
            if longest[n - 1 - end] < 0:  # the longest comes first
                longest[n - 1 - end] = token
        out, at, blocked = [], 0, bytearray(n + 1)
        token = longest[0]
        while at < n:
            while token >= 0 and (blocked[at + length[token]] or out and not self.beside(out[-1], token)):
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at += length[token]
                token = longest[at] if at < n else -1
            else:
                blocked[at] = 1
                token = out.pop()
                at -= length[token]
                token = shorter[token]
        return out

    def words(self, text: str) -> list[str]:
        """The words that are encoded each by itself; together they are the text."""
        if not text.isascii() and self.high.search(text) and self.newer.search(text):
            return [text[m.start():m.end()] for m in WORDS.finditer(self.newer.sub("!", text))]
        return WORDS.findall(text)

    def ids(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        parts = self.added.split(text) if self.added else [text]
        found = [array("i", [self.vocab.added[p]]).tobytes() if i % 2 else b"".join(map(self.__getitem__, self.words(p)))
                 for i, p in enumerate(parts)]
        return np.frombuffer(b"".join(found), np.int32)


class Table:
    """The bytes that each id stands for, one after the other, and where they begin."""

    def __init__(self, stands: list[bytes]):
        self.data = np.frombuffer(b"".join(stands), np.uint8)
        self.offsets = np.cumsum([0, *map(len, stands)])

    def joined(self, ids: np.ndarray) -> bytes:
        begin = self.offsets[ids]
        n = self.offsets[ids + 1] - begin
        ends = np.cumsum(n)
        return self.data[np.repeat(begin - ends + n, n) + np.arange(ends[-1] if len(n) else 0)].tobytes()


def _fields(df: DataFrame, keep: list[str]) -> str:
    return "".join(f"`{c}` {df.schema[c].dataType.simpleString()}, " for c in keep)


def encode(docs: DataFrame, vocab: Vocabulary, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the ``ids`` of ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocab)
        for batch in batches:
            ids = [encoder.ids(t.as_py() or "") for t in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ids, pa.list_(pa.int32()))], [*keep, "ids"])

    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(run, f"{_fields(docs, keep)}ids array<int>")


def decode(encoded: DataFrame, vocab: Vocabulary, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the ``text`` that ``ids`` stand for (null: empty)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Table(vocab.stands)
        for batch in batches:
            texts = [table.joined(np.array(ids.as_py() or [], np.int64)).decode("utf-8", "replace") for ids in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*keep, "text"])

    return encoded.select(*keep, F.col("ids").alias("_ids")).mapInArrow(run, f"{_fields(encoded, keep)}text string")


def there_and_back(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """doc_id, the number of ids of each text, the hash of the ids (decimal, joined by commas)
    and the hash of the text that they decode to.

    Each text goes to Python once, and only hashes come back.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bytes_of = Encoder(vocab), Table(vocab.stands)
        digits_of = Table([f"{i},".encode() for i in range(len(vocab.stands))])
        for batch in batches:
            count, written, back = [], [], []
            for text in batch.column(1):
                ids = encoder.ids(text.as_py() or "")
                count.append(len(ids))
                written.append(sha256(digits_of.joined(ids)[:-1]).hexdigest())
                back.append(sha256(bytes_of.joined(ids).decode("utf-8", "replace").encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(count, pa.int64()), pa.array(written, pa.string()), pa.array(back, pa.string())],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, f"{_fields(docs, ['doc_id'])}n_tokens long, ids_sha256 string, decoded_sha256 string")
