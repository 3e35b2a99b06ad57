"""An independent NumPy statement of the clustering loop, for tests.

Written from the definitions alone: exact Euclidean distances, rounded to
9 decimals, ties to the lowest centre id.
"""

from __future__ import annotations

import hashlib

import numpy as np


def h(text: str) -> int:
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)


def seed_ids(ids: list[int], draws: int = 1000, seed: int = 42) -> list[int]:
    ordered = sorted(ids)
    if not ordered:
        return []
    return sorted({ordered[h(f"{seed}:{j}") % len(ordered)] for j in range(draws)})


def assign(ids: np.ndarray, X: np.ndarray, centres: list[int], by_id: dict[int, int]) -> np.ndarray:
    if not centres:
        return np.full(len(ids), -1, dtype=np.int64)
    C = X[[by_id[c] for c in centres]]
    labels = np.empty(len(ids), dtype=np.int64)
    for i in range(len(ids)):
        d = np.round(np.sqrt(((C - X[i]) ** 2).sum(axis=1)), 9)
        labels[i] = centres[int(np.flatnonzero(d == d.min())[0])]
    return labels


def update(ids: np.ndarray, X: np.ndarray, labels: np.ndarray, rule: str) -> list[int]:
    out = []
    for centre in sorted(set(labels.tolist())):
        members = np.flatnonzero(labels == centre)
        mean = X[members].mean(axis=0)
        d = np.sqrt(((X[members] - mean) ** 2).sum(axis=1))
        if rule == "nearest":
            r = np.round(d, 9)
            best = members[r == r.min()]
            out.append(int(ids[best].min()))
        else:
            nonzero = members[np.round(d, 9) > 0]
            if len(nonzero):
                out.append(int(ids[nonzero].max()))
    return sorted(set(out))


def run(ids: list[int], X: np.ndarray, seeds: list[int], rounds: int = 12, rule: str = "nearest"):
    ids_arr = np.asarray(ids, dtype=np.int64)
    by_id = {int(i): k for k, i in enumerate(ids)}
    centres = sorted(set(seeds))
    history = []
    labels = assign(ids_arr, X, centres, by_id)
    history.append(labels)
    for _ in range(2, rounds + 1):
        centres = update(ids_arr, X, labels, rule)
        labels = assign(ids_arr, X, centres, by_id)
        history.append(labels)
    return history
