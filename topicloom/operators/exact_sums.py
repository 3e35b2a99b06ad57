"""Exact sums of vectors of doubles, whatever their order.

Rounding makes a sum of doubles depend on the order of its terms, and so on how Spark
deals them out. Here a vector is written as digits to the base 2**30, each a whole
number; digit ``i`` counts units of 2**(30 * i), and ``i`` may be negative. Digits add up
without rounding, so equal terms give equal sums in any order and partition.

Partial sums travel as ``[weight, lowest digit's i, digits ...]``, all exact in double
precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BITS = 30
#: Rows added at once, few enough to stay in the processor's cache.
ROWS = 256


def _scaled(values: np.ndarray, power: int) -> np.ndarray:
    """``values * 2**power``, also where ``2**power`` itself is out of range."""
    return values * 2.0**power if abs(power) < 1000 else np.ldexp(values, power)


def _split(values: np.ndarray):
    """``(i, digit)`` of finite values, from the highest digit down to the last that isn't zero.

    Digits are whole numbers below 2**30, given as doubles.
    """
    rest = values
    i = int(np.frexp(max(rest.max(initial=0.0), -rest.min(initial=0.0)))[1]) // BITS
    while rest.any():
        whole = _scaled(rest, -i * BITS)
        np.trunc(whole, out=whole)
        yield i, whole
        rest = rest - _scaled(whole, i * BITS)
        i -= 1


def _carry(digits: np.ndarray) -> np.ndarray:
    """The same numbers with every digit but the highest from 0 to 2**30 - 1."""
    for i in range(len(digits) - 1):
        over = digits[i] >> BITS
        digits[i] -= over << BITS
        digits[i + 1] += over
    return digits


class SplitRows:
    """Vectors that are added many times, split into digits once."""

    def __init__(self, vectors: np.ndarray):
        self.digits = list(_split(vectors))

    def take(self, rows: np.ndarray):
        return ((i, digit[rows]) for i, digit in self.digits)


class ExactSums:
    """Weighted sums of vectors by key."""

    def __init__(self, dim: int):
        self.dim, self.slots, self.weights = dim, {}, np.zeros(0, dtype=np.int64)
        self.lowest, self.digits = 0, np.zeros((1, 0, dim), dtype=np.int64)

    def _at(self, keys: np.ndarray) -> np.ndarray:
        """The keys' places; new keys get one."""
        for key in keys.tolist():
            self.slots.setdefault(key, len(self.slots))
        more = len(self.slots) - len(self.weights)
        if more > 0:
            more = max(more, len(self.weights))
            self.weights = np.pad(self.weights, (0, more))
            self.digits = np.pad(self.digits, ((0, 0), (0, more), (0, 0)))
        return np.array([self.slots[key] for key in keys.tolist()], dtype=np.int64)

    def _add_digit(self, i: int, places: np.ndarray, digit: np.ndarray) -> None:
        below, above = max(0, self.lowest - i), max(0, i - self.lowest - len(self.digits) + 1)
        if below or above:
            self.digits = np.pad(self.digits, ((below, above), (0, 0), (0, 0)))
            self.lowest -= below
        self.digits[i - self.lowest, places] += digit

    def add(
        self, keys: np.ndarray, vectors: np.ndarray | SplitRows, weights: np.ndarray | None = None, chosen: np.ndarray | None = None
    ) -> None:
        """Add rows to the sums of their keys; weights are whole numbers.

        With ``chosen`` row ``n`` is ``vectors``' row ``chosen[n]``.
        """
        order = np.argsort(keys, kind="stable")
        for begin in range(0, len(order), ROWS):
            rows = order[begin : begin + ROWS]
            own, weight = keys[rows], np.ones(len(rows), dtype=np.int64) if weights is None else weights[rows].astype(np.int64)
            starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
            places, total = self._at(own[starts]), np.add.reduceat(weight, starts)
            self.weights[places] += total
            # A product with the weights adds up the rows of each key; its sums are exact below 2**53.
            exact = total.max() < 1 << 53 - BITS
            summing = np.zeros((len(starts), len(rows)), dtype=np.float64 if exact else np.int64)
            summing[np.repeat(np.arange(len(starts)), np.diff(starts, append=len(rows))), np.arange(len(rows))] = weight
            taken = rows if chosen is None else chosen[rows]
            for i, digit in vectors.take(taken) if isinstance(vectors, SplitRows) else _split(vectors[taken]):
                self._add_digit(i, places, (summing @ (digit if exact else digit.astype(np.int64))).astype(np.int64))

    def add_partial(self, keys: np.ndarray, partial: pa.ListArray) -> None:
        """Add partial sums as ``encoded`` writes them."""
        lengths, values = partial.value_lengths().to_numpy(), partial.flatten().to_numpy()
        begins = np.cumsum(lengths) - lengths
        layouts = np.stack([lengths, values[begins + 1].astype(np.int64)], axis=1)
        for length, lowest in np.unique(layouts, axis=0):
            rows = np.flatnonzero((layouts == (length, lowest)).all(axis=1))
            rows = rows[np.argsort(keys[rows], kind="stable")]
            cells = values[begins[rows][:, None] + np.arange(length)].astype(np.int64)
            own = keys[rows]
            starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
            places, sums = self._at(own[starts]), np.add.reduceat(cells, starts, axis=0)
            self.weights[places] += sums[:, 0]
            for i in range((length - 2) // self.dim):
                self._add_digit(int(lowest) + i, places, sums[:, 2 + i * self.dim : 2 + (i + 1) * self.dim])

    def keys(self) -> np.ndarray:
        return np.fromiter(self.slots, dtype=np.int64, count=len(self.slots))

    def split_off(self, key: int) -> ExactSums:
        """Take ``key`` out into sums of its own."""
        own, at = ExactSums(self.dim), self.slots.pop(key)
        own.slots, own.lowest = {key: 0}, self.lowest
        own.weights, own.digits = self.weights[[at]], self.digits[:, [at]]
        return own

    def _used(self) -> tuple[np.ndarray, np.ndarray]:
        places = np.fromiter(self.slots.values(), dtype=np.int64, count=len(self.slots))
        return self.weights[places], _carry(self.digits[:, places])

    def encoded(self) -> pa.Array:
        """Each key's sum as a list of doubles."""
        weights, digits = self._used()
        flat = digits.transpose(1, 0, 2).reshape(len(weights), -1)
        cells = np.concatenate([weights[:, None], np.full((len(weights), 1), self.lowest), flat], axis=1).astype(np.float64)
        return pa.FixedSizeListArray.from_arrays(pa.array(cells.ravel()), cells.shape[1]).cast(pa.list_(pa.float64()))

    def means(self) -> np.ndarray:
        """Each key's mean; it depends on the exact sum and the weight alone."""
        weights, digits = self._used()
        negative = digits[-1] < 0
        digits = _carry(np.where(negative, -digits, digits))
        total = np.zeros(digits.shape[1:])
        for i, digit in enumerate(digits):
            total += _scaled(digit.astype(np.float64), (self.lowest + i) * BITS)
        return np.where(negative, -total, total) / weights[:, None]

    def is_mean(self, key: int, vectors: np.ndarray) -> np.ndarray:
        """Which rows of ``vectors`` are exactly the mean of ``key``?"""
        own = ExactSums(self.dim)
        rows = own._at(np.arange(len(vectors)))
        at = self.slots[key]
        for i, digit in _split(vectors):
            own._add_digit(i, rows, digit.astype(np.int64) * self.weights[at])
        for i, digit in enumerate(self.digits[:, at]):
            own._add_digit(self.lowest + i, rows, np.broadcast_to(-digit, (len(rows), self.dim)))
        return ~_carry(own.digits[:, rows]).any(axis=(0, 2))
