"""Suffix arrays by induced sorting, for byte strings that are joined into one text.

Induction runs letter by letter: all suffixes that start with one letter are
placed at once, so the work is linear and stays in array operations.
"""

from __future__ import annotations

import numpy as np

LETTERS = 258


def _joined(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes as numbers from 2, a 1 after each string and a 0 at the end; where each string begins."""
    size = np.array([len(s) + 1 for s in strings], np.int64)
    text = np.frombuffer(b"".join(s + b"\0" for s in strings) + b"\0", np.uint8).astype(np.int16) + 2
    start = np.cumsum(size) - size
    text[start + size - 1] = 1
    text[-1] = 0
    return text, start


def _smaller(text: np.ndarray) -> np.ndarray:
    """Classify suffixes: whether each is smaller than the one that starts a letter later."""
    rise = np.append(np.sign(np.diff(text)), 1)
    last = np.where(rise != 0, np.arange(len(text)), len(text))
    return rise[np.minimum.accumulate(last[::-1])[::-1]] > 0


def _append(array: np.ndarray, at: np.ndarray, text: np.ndarray, suffixes: np.ndarray, step: int) -> None:
    """Put suffixes, in their order, into the buckets of their first letters; `at` moves on by `step` for each."""
    letters = text[suffixes]
    order = np.argsort(letters, kind="stable")
    n = np.bincount(letters, minlength=LETTERS)
    within = np.arange(len(letters)) - np.repeat(np.cumsum(n) - n, n)
    array[at[letters[order]] + step * within] = suffixes[order]
    at += step * n


def _induced(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost smaller ones in order."""
    place = np.int32 if len(text) < 1 << 31 else np.int64  # half the memory to move
    n = np.bincount(text, minlength=LETTERS)
    begin, end = np.cumsum(n) - n, np.cumsum(n)
    first = text[leftmost]
    by_letter = leftmost[np.argsort(first, kind="stable")].astype(place)
    bound = np.searchsorted(np.sort(first, kind="stable"), np.arange(LETTERS + 1))
    array = np.empty(len(text), place)

    def spread(chunk: np.ndarray, letter: int, at: np.ndarray, step: int, of_type: bool) -> np.ndarray:
        """Place the suffixes one letter longer; return those that start with the same letter."""
        longer = chunk[chunk > 0] - 1
        longer = longer[smaller[longer] == of_type]
        same = longer[text[longer] == letter]
        _append(array, at, text, longer, step)
        return same

    head = begin.copy()
    for letter in np.flatnonzero(n):
        chunk = array[begin[letter] : head[letter]].copy()
        while len(chunk):
            chunk = spread(chunk, letter, head, 1, False)
        spread(by_letter[bound[letter] : bound[letter + 1]], letter, head, 1, False)
    tail = end - 1
    array[0] = len(text) - 1
    tail[0] -= 1
    for letter in np.flatnonzero(n)[::-1]:
        chunk = array[tail[letter] + 1 : end[letter]][::-1].copy()
        while len(chunk):
            chunk = spread(chunk, letter, tail, -1, True)
        spread(array[begin[letter] : head[letter]][::-1].copy(), letter, tail, -1, True)
    return array


def _named(text: np.ndarray, leftmost: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Equal numbers for equal substrings between leftmost smaller suffixes, in text order."""
    length = np.zeros(len(text), np.int64)
    length[leftmost] = np.append(np.diff(leftmost) + 1, 1)
    a, b = ordered[:-1], ordered[1:]
    same = length[a] == length[b]
    open_ = np.flatnonzero(same)
    depth = 0
    while len(open_ := open_[length[a[open_]] > depth]):
        differs = text[a[open_] + depth] != text[b[open_] + depth]
        same[open_[differs]] = False
        open_ = open_[~differs]
        depth += 1
    names = np.empty(len(text), np.int64)
    names[ordered] = np.append(0, np.cumsum(~same))
    return names[leftmost]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the text's suffixes in order; the text must end with its only 0."""
    smaller = _smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(leftmost):
        leftmost = np.array([len(text) - 1])
    ordered = _induced(text, smaller, leftmost)
    chosen = np.zeros(len(text), bool)
    chosen[leftmost] = True
    names, reach = _named(text, leftmost, ordered[chosen[ordered]]), 1
    # The substrings' names are a text again: name pairs of them until all differ.
    while names.max() + 1 < len(names):
        after = np.append(names[reach:] + 1, np.zeros(min(reach, len(names)), np.int64))
        names = np.unique(names * (len(names) + 1) + after, return_inverse=True)[1]
        reach *= 2
    return _induced(text, smaller, leftmost[np.argsort(names)])


def common_prefixes(text: np.ndarray, array: np.ndarray) -> np.ndarray:
    """For each place in the suffix array, how many letters the suffix shares with the one before it.

    In text order the number falls by one from each suffix to the next, unless
    the letters before the two suffixes differ; only then letters are compared.
    """
    before = np.empty(len(text), np.int64)
    before[array[1:]], before[array[0]] = array[:-1], -1
    place = np.arange(len(text))
    fresh = (place == 0) | (before <= 0) | (text[place - 1] != text[before - 1])
    starts = np.flatnonzero(fresh)
    shared = np.zeros(len(text), np.int64)
    active, depth = starts[before[starts] >= 0], 0
    while len(active):
        active = active[text[active + depth] == text[before[active] + depth]]
        depth += 1
        shared[active] = depth
    last = np.maximum.accumulate(np.where(fresh, place, 0))
    return (shared[last] - (place - last))[array]


def smallest_owner(strings: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each place in the joined strings, the smallest owner of the `length` bytes that begin there; where each string begins."""
    text, start = _joined(strings)
    if not strings:
        return np.full(len(text), np.iinfo(np.int64).max), start
    array = suffix_array(text)
    new = common_prefixes(text, array) < length
    new[0] = True
    owner = np.repeat(np.append(owners, np.iinfo(np.int64).max), np.append(np.diff(np.append(start, len(text) - 1)), 1))
    least = np.minimum.reduceat(owner[array], np.flatnonzero(new))
    out = np.empty(len(text), np.int64)
    out[array] = least[np.cumsum(new) - 1]
    return out, start
