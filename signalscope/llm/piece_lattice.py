"""SentencePiece encoding and decoding over a lattice of pieces.

A text's words are looked at once for each distinct word of a block.  Their substrings,
up to the longest piece, are joined to the piece table by hash; what matches are the edges
of a word's lattice.  Which path through the lattice is right depends on the vocabulary:
for merge vocabularies (BPE) it is the one that always joins the neighbours whose union
scores best, so the edges are folded in that order.  Characters without a piece become
byte pieces.  The ids are those that the SentencePiece library gives.

The vocabulary is a parameter: a model file, whose pieces are few enough for every task.
Null texts give null, empty texts no pieces; decoding gives back
the text exactly, save that a SPACE character in it comes back as a blank.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalscope.llm.shared import RollingHash, slices, utf8

SPACE = "▁"
_SPACE_BYTES = np.frombuffer(SPACE.encode(), np.uint8)
BLOCK_BYTES = 1 << 20


@dataclass
class Vocabulary:
    """Pieces by id, with what each stands for, and a hash table of all their prefixes."""

    data: np.ndarray
    offsets: np.ndarray
    byte_ids: np.ndarray
    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray  # by id, and for no piece (-1) at the end
    slots: list[np.ndarray]

    def find(self, h: np.ndarray) -> np.ndarray:
        """The entry of each hash, or -1."""
        out = np.full(len(h), -1, np.int32)
        for k, slot in enumerate(self.slots):
            at = slot[(h >> np.uint64(2 + 20 * k)) & np.uint64(len(slot) - 1)]
            hit = (at >= 0) & (self.keys[at] == h)
            out[hit] = at[hit]
        return out


def vocabulary(model_file: str) -> Vocabulary:
    """The pieces of a SentencePiece BPE model with byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(len(model))]
    plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in range(len(model))]
    byte_ids = np.full(256, model.unk_id(), np.int32)
    stands, entries = [], {}
    for i, piece in enumerate(pieces):
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            stands.append(bytes([int(piece[3:5], 16)]))
            continue
        stands.append(piece.replace(SPACE, " ").encode() if plain[i] else b"")
        if plain[i]:
            for n in range(1, len(piece)):
                entries.setdefault(piece[:n], -1)
            entries[piece] = i
    raw = [p.encode() for p in entries]
    ends = np.cumsum([0] + [len(r) for r in raw])
    keys = RollingHash(np.frombuffer(b"".join(raw), np.uint8)).of(ends[:-1], ends[1:])
    slots, left = [], np.arange(len(keys), dtype=np.int32)
    while len(left):
        slot = np.full(1 << 21, -1, np.int32)
        where = (keys[left] >> np.uint64(2 + 20 * len(slots))) & np.uint64(len(slot) - 1)
        slot[where] = left
        left = left[slot[where] != left]
        slots.append(slot)
    scores = np.array([model.get_score(i) if p else -np.inf for i, p in enumerate(plain)] + [-np.inf], np.float32)
    return Vocabulary(np.frombuffer(b"".join(stands), np.uint8), np.cumsum([0] + [len(s) for s in stands]), byte_ids,
                      keys, np.array(list(entries.values()), np.int32), scores, slots)


def _edges(vocab: Vocabulary, rolling: RollingHash, bounds: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Ids of the pieces from each character on, by length in characters (-1: none).

    ``bounds`` has the byte at which each character starts (and the end), ``room`` how
    many characters its word still has.
    """
    ids = []
    active, n = np.arange(len(room)), 1
    while len(active):
        entry = vocab.find(rolling.of(bounds[active], bounds[active + n]))
        known = entry >= 0
        ids.append(np.full(len(room), -1, np.int32))
        active, entry = active[known], entry[known]
        ids[-1][active] = vocab.ids[entry]
        n += 1
        active = active[room[active] >= n]
    return np.array(ids)


def _fold(ids: np.ndarray, scores: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character and length of the symbols left when no neighbours can be joined.

    Every step joins, in each word, the neighbours with the best union (leftmost first;
    further equal ones too unless they touch).
    """
    at, size, done = np.arange(len(word)), np.ones(len(word), np.int64), []
    longest = len(ids)
    while len(at):
        both = size[:-1] + size[1:]
        can = (word[at[:-1]] == word[at[1:]]) & (both <= longest)
        union = np.full(len(at), -np.inf, np.float32)
        left = np.flatnonzero(can)
        union[left] = scores[ids[both[left] - 1, at[left]]]
        own = word[at]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        best = np.maximum.reduceat(union, first)
        count = np.diff(np.append(first, len(at)))
        best = np.repeat(best, count)
        open_ = best > -np.inf
        if not open_.all():
            done.append((at[~open_], size[~open_]))
            at, size, union, best = at[open_], size[open_], union[open_], best[open_]
        join = np.flatnonzero(union == best)
        if len(join) > 1:
            run = np.append(True, (np.diff(join) > 2) | (word[at[join[1:]]] != word[at[join[:-1]]]))
            join = join[run]
        if not len(join):
            break
        size[join] += size[join + 1]
        keep = np.ones(len(at), bool)
        keep[join + 1] = False
        at, size = at[keep], size[keep]
    if not done:
        return at, size
    at, size = np.concatenate([d[0] for d in done]), np.concatenate([d[1] for d in done])
    order = np.argsort(at)
    return at[order], size[order]


def encode_block(vocab: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of texts whose spaces are SPACE already, and each text's offsets."""
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    spaces = np.zeros(len(data) + 3, bool)
    spaces[:len(data) - 2] = (data[:-2] == _SPACE_BYTES[0]) & (data[1:-1] == _SPACE_BYTES[1]) & (data[2:] == _SPACE_BYTES[2])
    begins = spaces[:len(data)].copy()
    begins[3:] &= ~spaces[:len(data) - 3]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(begins)
    stop = np.append(start[1:], len(data))
    h, one, which = np.unique(RollingHash(data).of(start, stop), return_index=True, return_inverse=True)
    flat, first, by_word = _seen.pieces(vocab, h, data, start[one], stop[one])
    count = by_word[which]
    total = np.append(0, np.cumsum(count))
    out = flat[np.repeat(first[which] - total[:-1], count) + np.arange(total[-1])]
    return out, total[np.searchsorted(start, offsets)]


def _encode_words(vocab: Vocabulary, data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of words, one after the other, and how many each has."""
    length = stop - start
    shift = np.cumsum(length) - length
    text = data[np.repeat(start - shift, length) + np.arange(length.sum())]
    opens = (text & 0xC0) != 0x80
    opens[shift] = True
    bounds = np.append(np.flatnonzero(opens), len(text))
    begin = np.searchsorted(bounds, np.append(shift, len(text)))
    word = np.repeat(np.arange(len(start)), np.diff(begin))
    ids = _edges(vocab, RollingHash(text), bounds, begin[word + 1] - np.arange(len(word)))
    at, size = _fold(ids, vocab.scores, word)
    piece = ids[size - 1, at]
    n = np.where(piece >= 0, 1, bounds[at + size] - bounds[at])
    flat = np.repeat(piece, n)
    gap = np.flatnonzero(flat < 0)
    if len(gap):
        source = np.repeat(bounds[at] - (np.cumsum(n) - n), n) + np.arange(len(flat))
        flat[gap] = vocab.byte_ids[text[source[gap]]]
    return flat, np.bincount(word[at], n, len(start)).astype(np.int64)


class SeenWords:
    """The pieces of words that this process has met lately, sorted by the words' hashes.

    It starts anew with another vocabulary and when it holds more than ``LIMIT`` words, so
    it saves work without changing a result or growing with the data.
    """

    LIMIT = 500_000

    def __init__(self):
        self.mark = None
        self.clear()

    def clear(self) -> None:
        self.h, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.int32)

    def pieces(self, vocab: Vocabulary, h: np.ndarray, data: np.ndarray, start: np.ndarray, stop: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids held, and where those of each word (hashes ``h``, sorted) begin and how
        many they are."""
        mark = (len(vocab.keys), int(vocab.keys.sum()), int(vocab.ids.sum()))
        if mark != self.mark or len(self.h) > self.LIMIT:
            self.mark = mark
            self.clear()
        at = np.searchsorted(self.h, h)
        new = np.append(self.h, np.uint64(0))[at] != h
        new[at == len(self.h)] = True
        if new.any():
            flat, count = _encode_words(vocab, data, start[new], stop[new])
            first = np.cumsum(count) - count + len(self.flat)
            self.flat = np.concatenate([self.flat, flat])
            self.h = np.insert(self.h, at[new], h[new])
            self.first = np.insert(self.first, at[new], first)
            self.count = np.insert(self.count, at[new], count)
            at = np.searchsorted(self.h, h)
        return self.flat, self.first[at], self.count[at]


_seen = SeenWords()


def decode_block(vocab: Vocabulary, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that the pieces stand for, and where each piece's begin (and the end)."""
    n = np.diff(vocab.offsets)[ids]
    ends = np.append(0, np.cumsum(n))
    return vocab.data[np.repeat(vocab.offsets[ids] - ends[:-1], n) + np.arange(ends[-1])], ends


def encoded_slices(vocab: Vocabulary, text: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, ids, where each row's begin and end) in slices of texts."""
    data, offsets = utf8(text)
    for first, last in slices(offsets, BLOCK_BYTES, 1 << 14):
        part = text[first:last]
        spaced = pc.replace_substring(part, " ", SPACE)
        spaced = pc.if_else(pc.equal(pc.binary_length(part), 0), spaced, pc.binary_join_element_wise(SPACE, spaced, ""))
        yield first, last, *encode_block(vocab, *utf8(spaced))


def encode(docs: DataFrame, vocab: Vocabulary, keep: list[str], name: str = "pieces") -> DataFrame:
    """The columns ``keep`` and the piece ids of ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(len(keep))
            for first, last, ids, at in encoded_slices(vocab, text):
                pieces = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids), mask=pc.is_null(text[first:last]))
                yield pa.RecordBatch.from_arrays([*[batch.column(i)[first:last] for i in range(len(keep))], pieces], [*keep, name])

    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(run, f"{schema}`{name}` array<int>")


def texts_of(vocab: Vocabulary, ids: np.ndarray, at: np.ndarray) -> list[bytes]:
    """What the pieces of each row stand for, without the space before the first word."""
    data, ends = decode_block(vocab, ids)
    raw, at = data.tobytes(), ends[at]
    return [raw[a + 1:b] for a, b in zip(at[:-1], at[1:])]


def decode(encoded: DataFrame, vocab: Vocabulary, keep: list[str], name: str = "pieces", text: str = "text") -> DataFrame:
    """The columns ``keep`` and the text, named ``text``, from piece ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(keep))
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            rows = np.append(0, np.cumsum(sizes)).astype(np.int64)
            ids = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
            for first, last in slices(rows, 1 << 20, 1 << 14):
                texts = [t.decode("utf-8", "replace") for t in texts_of(vocab, ids[rows[first]:rows[last]], rows[first:last + 1] - rows[first])]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(i)[first:last] for i in range(len(keep))],
                     pc.if_else(pc.is_null(lists[first:last]), None, pa.array(texts, pa.string()))], [*keep, text])

    schema = "".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}, " for c in keep)
    return encoded.select(*keep, name).mapInArrow(run, f"{schema}`{text}` string")


def there_and_back(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """doc_id, pieces, and of the text decoded from them its SHA-256 and whether it equals
    the document's (``exact``).

    Each text goes to Python once, is encoded and decoded there, and does not come back.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(1)
            for first, last, ids, at in encoded_slices(vocab, text):
                part = text[first:last]
                none = pc.is_null(part)
                back = pa.array([t.decode("utf-8", "replace") for t in texts_of(vocab, ids, at)], pa.string())
                digest = pa.array([sha256(t.as_py().encode()).hexdigest() for t in back], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids), mask=none),
                     pc.if_else(none, None, digest), pc.fill_null(pc.equal(back, part), True)],
                    ["doc_id", "pieces", "decoded_sha256", "exact"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, pieces array<int>, decoded_sha256 string, exact boolean")
