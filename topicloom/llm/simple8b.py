"""Simple-8b coding of unsigned integers in 64-bit words, vectorised with NumPy.

The top four bits of a word select how many values share its other 60 bits.
Values of 60 bits or more are kept in a list of their own; an escape word holds
the place in that list. Values are coded in blocks, and the word at which each
block begins is kept, so blocks can be encoded and decoded side by side.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
ESCAPE = 0
#: Values in a word, by selector 1 to 14; each value gets an equal share of 60 bits.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
WIDTHS = 60 // COUNTS
_LIMITS = np.uint64(1) << np.sort(WIDTHS[1:]).astype(np.uint64)
_CLASS_OF_SMALL = np.searchsorted(_LIMITS, np.arange(1 << 16, dtype=np.uint64), "right").astype(np.uint8)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(words, block_starts, escaped)``, all uint64 but the starts (int64)."""
    values = np.asarray(values, dtype=np.uint64)
    n = len(values)
    if n == 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint64)
    # Class k: the value fits the k-th smallest width; 14: it fits none.
    fits = _CLASS_OF_SMALL[values] if values.max() < 1 << 16 else np.searchsorted(_LIMITS, values, "right").astype(np.uint8)
    selector = np.where(fits < 14, 1, ESCAPE).astype(np.uint8)
    place = np.arange(n) % BLOCK
    widest, reach = fits, 1
    for s in range(2, 15):
        count = int(COUNTS[s])
        if count > n:
            break
        step = count - reach
        widest = np.maximum(widest[: n - count + 1], widest[step : step + n - count + 1])
        reach = count
        np.copyto(selector[: n - count + 1], s, where=(widest <= 14 - s) & (place[: n - count + 1] <= BLOCK - count))
    starts = np.zeros(n, dtype=bool)
    at = np.arange(0, n, BLOCK)
    ends = np.minimum(at + BLOCK, n)
    while len(at):
        starts[at] = True
        at = at + COUNTS[selector[at]]
        going = at < ends
        at, ends = at[going], ends[going]
    first = np.flatnonzero(starts)
    chosen = selector[first]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        which = np.flatnonzero(chosen == s)
        if s == ESCAPE:
            words[which] = np.arange(len(which), dtype=np.uint64)
            continue
        for j in range(COUNTS[s]):
            words[which] |= values[first[which] + j] << np.uint64(j * WIDTHS[s])
    return words, np.flatnonzero(first % BLOCK == 0), values[first[chosen == ESCAPE]]


def decode(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The values of whole blocks (one, some or all of them)."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    ends = np.cumsum(counts)
    out = np.empty(int(ends[-1]) if len(ends) else 0, dtype=np.uint64)
    for s in np.unique(selector):
        which = np.flatnonzero(selector == s)
        to = ends[which] - counts[which]
        if s == ESCAPE:
            out[to] = escaped[words[which].astype(np.int64)]
            continue
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for j in range(COUNTS[s]):
            out[to + j] = (words[which] >> np.uint64(j * WIDTHS[s])) & mask
    return out
