"""Hashes of words and word runs for whole batches of texts, with numpy.

A word is a run of bytes other than the ASCII white space `[\\x20\\x09-\\x0D]`; A to Z
count as a to z. Texts are joined into one byte array, so that the work per word is
done by array operations and not by a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


# Random odd factors by position in a word; longer words use them again, each time round scaled.
_FACTORS = mix(np.arange(1, 4097, dtype=np.uint64)) | np.uint64(1)


@dataclass
class Words:
    """Words of a batch of texts: hash, first byte and end in `data`, and the text of each."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    counts: np.ndarray


def split_words(texts: list[bytes]) -> Words:
    """All words of the texts in order. Words never span two texts."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    gap = _SPACE[data]
    edges = np.flatnonzero(np.diff(gap, prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    bounds = np.cumsum([len(t) + 1 for t in texts]) if texts else np.zeros(0, np.int64)
    owner = np.searchsorted(bounds, starts, side="right")
    counts = np.bincount(owner, minlength=len(texts))
    if not len(starts):
        return Words(data, np.zeros(0, np.uint64), starts, ends, owner, counts)
    size = ends - starts
    place = np.arange(len(data), dtype=np.int64)
    place -= np.repeat(np.append(0, starts), np.diff(np.append(np.append(0, starts), len(data))))
    value = (_LOWER[data].astype(np.uint64) + np.uint64(1)) * _FACTORS[place & 4095]
    if size.max() > 4096:
        value *= (place >> 12).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    value[gap] = 0
    sums = np.add.reduceat(value, starts)
    return Words(data, mix(sums + size.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), starts, ends, owner, counts)


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) of every run of `width` words; a text with fewer words gives one run of all of them."""
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(min(width, n)):
        total[: n - i] += words.hashes[i:] * _FACTORS[i]
    firsts = np.cumsum(words.counts) - words.counts
    keep = np.ones(n, bool)
    for i in range(1, width):  # the last words of a text begin no whole run
        keep[(firsts + words.counts - i)[words.counts >= i]] = False
    for t in np.flatnonzero((words.counts > 0) & (words.counts < width)):
        first, count = firsts[t], words.counts[t]
        total[first] = (words.hashes[first : first + count] * _FACTORS[:count]).sum() + np.uint64(count)
        keep[first] = True
    return mix(total[keep]), words.texts[keep]


def slices(texts: list[bytes], most: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into parts of about `most` bytes, small enough for the processor's cache."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= most:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text in turn, ascending."""
    for first, last in slices(texts):
        hashes, owner = shingle_hashes(split_words(texts[first:last]), width)
        bounds = np.searchsorted(owner, np.arange(last - first + 1))
        for i in range(last - first):
            part = np.sort(hashes[bounds[i] : bounds[i + 1]])
            yield part[np.append(True, part[1:] != part[:-1])] if len(part) else part
