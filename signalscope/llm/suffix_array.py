"""Suffix arrays by induced sorting, with numpy steps over whole buckets."""

from __future__ import annotations

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last (a sentinel) is."""
    step = np.sign(np.diff(text.astype(np.int16)))
    at = np.where(step != 0, np.arange(len(step)), len(step))
    nearest = np.minimum.accumulate(at[::-1])[::-1]
    return np.append(np.append(step, 1)[nearest] > 0, True)


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes, given the leftmost smaller ones in order.

    A suffix's place in its first letter's bucket follows from the place of the suffix
    behind it: larger suffixes are placed from the front, then smaller ones from the back.
    """
    size = np.bincount(text, minlength=256)
    end = np.cumsum(size)
    begin = end - size
    order = np.full(len(text), -1, np.int64)
    count = np.bincount(text[leftmost], minlength=256)
    letters = text[leftmost]
    back = end - count
    order[back[letters] + np.arange(len(letters)) - (np.cumsum(count) - count)[letters]] = leftmost

    def place(block: np.ndarray, free: np.ndarray, want: bool) -> None:
        """Put what stands before the suffixes of ``block`` at the free ends."""
        before = block[block > 0] - 1
        before = before[smaller[before] == want]
        letter = text[before]
        rank = np.argsort(letter, kind="stable")
        n = np.bincount(letter, minlength=256)
        place_ = np.arange(len(rank)) - (np.cumsum(n) - n)[letter[rank]]
        if want:
            order[free[letter[rank]] - 1 - place_] = before[rank]
            free -= n
        else:
            order[free[letter[rank]] + place_] = before[rank]
            free += n

    used, front = np.flatnonzero(size), begin.copy()
    for c in used:
        at = begin[c]
        while at < front[c]:
            at, block = front[c], order[at:front[c]]
            place(block, front, False)
        place(order[back[c]:end[c]], front, False)
    rear = end.copy()
    for c in used[::-1]:
        at = end[c]
        while at > rear[c]:
            at, block = rear[c], order[rear[c]:at][::-1]
            place(block, rear, True)
        place(order[begin[c]:front[c]][::-1], rear, True)
    order[0] = len(text) - 1
    return order


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data`` (values up to 254) in the order of their suffixes.

    Suffixes that agree on ``depth`` values may stand in any order among themselves.
    """
    text = np.append(data + np.uint8(1), np.uint8(0))
    smaller = _smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        draft = _induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")])
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        found = draft[is_leftmost[draft]]
        length = np.zeros(len(text), np.int64)
        length[leftmost] = np.diff(np.append(leftmost, len(text) - 1)) + 1
        name = np.zeros(len(text), np.int64)
        name[found] = np.cumsum(np.append(True, ~_same(text, found[:-1], found[1:], length)))
        rank, reach = name[leftmost], 1
        while reach < depth and len(np.unique(rank)) < len(rank):
            ahead = np.append(rank[reach:], np.zeros(min(reach, len(rank)), np.int64))
            pairs = rank * (len(rank) + 2) + ahead
            rank = np.unique(pairs, return_inverse=True)[1] + 1
            reach *= 2
        leftmost = leftmost[np.argsort(rank, kind="stable")]
    return _induce(text, smaller, leftmost)[1:]


def _same(text: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the substrings of ``length`` that begin at a and b are equal."""
    same = length[a] == length[b]
    left, step = np.flatnonzero(same), 0
    while len(left):
        equal = text[a[left] + step] == text[b[left] + step]
        same[left[~equal]] = False
        step += 1
        left = left[equal & (length[a[left]] > step)]
    return same


def common_prefix_reaches(data: np.ndarray, order: np.ndarray, depth: int, ranges) -> np.ndarray:
    """For each position, whether a neighbour in ``order`` shares ``depth`` values with it.

    ``ranges`` hashes byte ranges of ``data``; positions nearer to the end than ``depth``
    share nothing.
    """
    fits = order[order + depth <= len(data)]
    h = ranges.of(fits, fits + depth)
    same = h[1:] == h[:-1]
    out = np.zeros(len(data), bool)
    out[fits[1:][same]] = out[fits[:-1][same]] = True
    return out
