"""Plans how pieces of bounded length fill sequences, from counts per length alone.

Linear grouping: large lengths are split into groups of equal cardinality and
rounded up to the longest of their group. For these few sizes the best mix of
configurations (which sizes share a sequence) is found by column generation.
Real lengths then take the places, longest first, and the small and left-over
ones are added by best fit. The plan's size depends on the sequence length and
the number of groups, never on the number of pieces.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GROUPS = 96
#: Lengths above this part of a sequence count as large.
LARGE_PART = 1 / 3


@dataclass(frozen=True)
class Plan:
    """Places for runs of pieces: the r-th piece of a length goes where the last
    run that starts at or before ``(length, r)`` says."""

    keys: np.ndarray  # length << 40 | first rank of the run, ascending
    sequences: np.ndarray
    offsets: np.ndarray
    n_sequences: int

    def place(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(sequence, offset)`` of the pieces with these lengths and ranks from 0."""
        at = np.searchsorted(self.keys, (lengths.astype(np.int64) << 40) | ranks, side="right") - 1
        return self.sequences[at] + ranks - (self.keys[at] & ((1 << 40) - 1)), self.offsets[at]


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Configurations (columns) and how often each is used in the best fractional packing.

    Starts with sequences of one size each and swaps in the configuration that
    the current prices value most, until none is worth more than a sequence.
    """
    m = len(sizes)
    basis = np.diag((capacity // sizes).astype(float))
    most = int(capacity // sizes.min())
    left = np.arange(capacity + 1)[:, None] - sizes[None, :]
    for _ in range(40 * m):
        use = np.linalg.solve(basis, demand.astype(float))
        price = np.linalg.solve(basis.T, np.ones(m))
        worth, picks = np.zeros(capacity + 1), []
        for _ in range(most):
            options = np.where(left >= 0, worth[np.maximum(left, 0)] + np.maximum(price, 0), 0.0)
            picks.append(options.argmax(axis=1))
            worth = np.maximum(worth, options.max(axis=1))
            picks[-1][options.max(axis=1) < worth - 1e-12] = -1
        if worth[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(m), capacity
        for pick in reversed(picks):
            if pick[room] >= 0 and left[room, pick[room]] >= 0 and price[pick[room]] > 0:
                column[pick[room]] += 1
                room = left[room, pick[room]]
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, use / np.maximum(change, 1e-9), np.inf)
        basis[:, ratio.argmin()] = column
    return basis.astype(int), np.linalg.solve(basis, demand.astype(float))


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> Plan:
    """Plan ``counts`` (pieces by length, 1 to ``capacity``) into few sequences."""
    remaining = {int(k): int(n) for k, n in counts.items() if n}
    next_rank = dict.fromkeys(remaining, 0)
    runs: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset
    free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # (first sequence, how many) by room left
    used = 0

    def put(length: int, n: int, sequence: int, offset: int) -> None:
        runs.append((length, next_rank[length], sequence, offset))
        next_rank[length] += n
        remaining[length] -= n

    # Linear grouping of the large lengths, longest first.
    large = sorted((k for k in remaining if capacity * LARGE_PART < k < capacity), reverse=True)
    total = sum(remaining[k] for k in large)
    members: list[list[int]] = []  # by group: [longest length, how many]
    per_group, room = -(-total // groups) if total else 0, 0
    for length in large:
        n = remaining[length]
        while n:
            if not room:
                members.append([length, 0])
                room = per_group
            take = min(n, room)
            members[-1][1] += take
            n, room = n - take, room - take
    if members:
        sizes, inverse = np.unique([longest for longest, _ in members], return_inverse=True)
        demand = np.bincount(inverse, weights=[n for _, n in members])
        columns, use = configurations(sizes, demand, capacity)
        here = np.zeros(capacity + 1, dtype=np.int64)
        for length in large:
            here[length] = remaining[length]
        for column, times in zip(columns.T, np.floor(use + 1e-6).astype(int)):
            planned = [int(sizes[i]) for i in reversed(range(len(sizes))) for _ in range(column[i])]
            while times > 0:
                # The longest real pieces for the planned places; the last may use all the room left.
                chosen, room = [], capacity
                for i, size in enumerate(planned):
                    fitting = np.flatnonzero(here[: (room if i == len(planned) - 1 else min(size, room)) + 1])
                    if not len(fitting):
                        break
                    chosen.append(int(fitting[-1]))
                    here[chosen[-1]] -= 1
                    room -= chosen[-1]
                for length in chosen:
                    here[length] += 1
                if len(chosen) < len(planned):
                    break
                n = min(times, *(int(here[length]) // chosen.count(length) for length in chosen))
                offset = 0
                for length in chosen:
                    put(length, n, used, offset)
                    here[length] -= n
                    offset += length
                free[room].append((used, n))
                used += n
                times -= n

    # Best fit for what is left, longest first: the fullest sequence with room.
    for length in sorted(remaining, reverse=True):
        room = length
        while remaining[length]:
            while room <= capacity and not free[room]:
                room += 1
            if room > capacity:
                opened = -(-remaining[length] // (capacity // length))
                free[capacity].append((used, opened))
                used += opened
                room = length
                continue
            sequence, n = free[room].pop()
            take = min(n, remaining[length])
            if take < n:
                free[room].append((sequence + take, n - take))
            put(length, take, sequence, capacity - room)
            free[room - length].append((sequence, take))
            if room - length >= length:
                room = room - length
    runs.sort()
    table = np.array(runs, dtype=np.int64).reshape(-1, 4)
    return Plan((table[:, 0] << 40) | table[:, 1], table[:, 2], table[:, 3], used)
