"""Hashed sets of word 5-grams, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

WINDOW = 5
_CHUNK_BYTES = 4 << 20
_random = np.random.default_rng(20240229)
_LETTERS = _random.integers(1, 1 << 63, 256, np.uint64)
_LETTERS[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1]  # only A-Z are lower-cased
_PLACES = _random.integers(1, 1 << 63, WINDOW, np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word in ``data`` and where it begins."""
    inside = np.flatnonzero(~_SPACE[data])
    if not len(inside):
        return np.empty(0, np.uint64), inside
    first = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
    lengths = np.diff(first, append=len(inside))
    powers = np.cumprod(np.full(lengths.max(), _STEP))
    place = np.arange(len(inside)) - np.repeat(first, lengths)
    return _mixed(np.add.reduceat(_LETTERS[data[inside]] * powers[place], first)), inside[first]


def shingle_sets(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """The sorted distinct 5-gram hashes of each UTF-8 text.

    A text with one to four words has its whole word sequence as the only element, a text without
    words has none.
    """
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size > _CHUNK_BYTES:
            yield from _sets(held)
            held, size = [], 0
    yield from _sets(held)


def _sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    words, begins = _word_hashes(np.frombuffer(b" ".join(texts), np.uint8))
    ends = np.cumsum([len(text) + 1 for text in texts])
    upto = np.searchsorted(begins, ends)
    grams = _mixed(sum(words[k:len(words) - WINDOW + 1 + k] * _PLACES[k] for k in range(WINDOW))) if len(words) >= WINDOW else words[:0]
    start = 0
    for end in upto:
        if end - start >= WINDOW:
            yield np.unique(grams[start:end - WINDOW + 1])
        elif end > start:
            yield _mixed(np.add.reduce(words[start:end] * _PLACES[:end - start], keepdims=True) + np.uint64(end - start))
        else:
            yield words[:0]
        start = end
