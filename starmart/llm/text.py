"""Words and word shingles of many texts at once, as NumPy arrays of 64-bit hashes."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

WORD = re.compile(r"\w+")
# Texts handed to one vectorised step hold about this many characters together.
CHUNK_CHARS = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """The finaliser of SplitMix64: a bijection of 64-bit integers that scatters their bits."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: Sequence[str | None], chars: int = CHUNK_CHARS, least: int = 0) -> Iterator[slice]:
    """Slices of ``texts`` holding about ``chars`` characters each, and at least one text. A text counts as ``least``
    characters or more, for steps in which short texts take room as well."""
    start = held = 0
    for i, t in enumerate(texts):
        held += max(len(t or ""), least)
        if held >= chars:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts in order, and the number of words of each
    text. A missing text has no words."""
    words, counts = [], np.zeros(len(texts), np.int64)
    for i, t in enumerate(texts):
        if t:
            found = WORD.findall(t.lower())
            counts[i] = len(found)
            words += found
    if not words:
        return np.zeros(0, np.uint64), counts
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    return pd.util.hash_array(distinct, categorize=False)[codes], counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and the index of the text of each.

    A text of fewer words has one shingle made of all of them; a text without words has none.
    """
    ends = np.cumsum(counts)
    of = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(words))
    left = ends[of] - at
    first = left == counts[of]
    starts = (left >= size) | (first & (left > 0))
    h = np.zeros(int(starts.sum()), np.uint64)
    begin, room = at[starts], np.minimum(left[starts], size)
    for k in range(size):
        inside = room > k
        h[inside] = mix(h[inside] ^ words[begin[inside] + k])
    return h, of[starts]


def count_cells(shingles: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Turn a multiset of shingles per text into a set of unit cells.

    A shingle found ``w`` times in a text becomes ``w`` cells numbered from 0, so two texts
    share ``min(w1, w2)`` cells of it and the plain Jaccard similarity of the cells is the
    weighted Jaccard similarity of the shingle counts.
    """
    order = np.lexsort((shingles, of))
    s, o = shingles[order], of[order]
    new = np.ones(len(s), bool)
    new[1:] = (s[1:] != s[:-1]) | (o[1:] != o[:-1])
    run = np.flatnonzero(new)
    number = np.arange(len(s)) - np.repeat(run, np.diff(np.append(run, len(s))))
    cells = np.empty(len(s), np.uint64)
    cells[order] = mix(s ^ mix(number.astype(np.uint64)))
    return cells
