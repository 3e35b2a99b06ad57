"""Removing passages that an earlier document already has, byte by byte.

Every string of ``LENGTH`` bytes holds at least one anchor: a shorter string whose
hash is the smallest of its neighbourhood, wherever the text stands. Equal strings
have equal anchors in equal places, so each string is looked for only under its own
anchor, and only around anchors that occur in more than one document.

An anchor that stands in very many places is not gathered in one task: its strings are
dealt out one by one, and each task first settles those that its own texts settle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.storage import stored, with_lookup

LENGTH = 50
ANCHOR = 16
#: Places that an anchor can have in a string that holds it.
PLACES = LENGTH - ANCHOR + 1
#: Bits of the table that tells which anchors may be shared; a full table costs time, not results.
FILTER_BITS = 26
#: Hash bits by which anchors are counted and, from the other end, dealt out. All 64 would only make
#: the shuffled rows larger: a chance meeting costs time, not results.
KEY_BITS = 40
#: Places from which on an anchor's strings are dealt out one by one.
CROWD = 20_000
_BASE = 0x9E3779B97F4A7C15 | 1
_power = lambda n: np.uint64(pow(_BASE, n, 1 << 64))


def _hashes(data: np.ndarray, lengths: tuple[int, ...]) -> dict[int, np.ndarray]:
    """Hashes of all strings along the last axis, for powers of two up to those in ``lengths``."""
    found, n = {1: data.astype(np.uint64) + np.uint64(1)}, 1
    while 2 * n <= max(lengths):
        found[2 * n] = found[n][..., :-n] * _power(n) + found[n][..., n:]
        n *= 2
    return found


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    n = 1
    while n < size:
        step = min(n, size - n)
        values, n = pick(values[:-step], values[step:]), n + step
    return values


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of a text of at least ``LENGTH`` bytes.

    The last array has a row for each place in the text: the hashes of the anchors of
    the ``PLACES`` strings that hold it, 0 for strings that would leave the text.
    """
    hashes = _hashes(data, (ANCHOR,))[ANCHOR]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(29))) | np.uint64(1 << 63)
    edge = np.zeros(PLACES - 1, dtype=np.uint64)
    smallest = np.concatenate([edge, _sliding(hashes, PLACES, np.minimum), edge])
    places = np.flatnonzero(hashes == _sliding(smallest, PLACES, np.maximum))
    return places, hashes[places].view(np.int64), np.lib.stride_tricks.sliding_window_view(smallest, PLACES).view(np.int64)


def _string_hashes(surroundings: np.ndarray) -> np.ndarray:
    """For each row, the hashes of the ``PLACES`` strings that hold its anchor."""
    part = _hashes(surroundings, (32,))
    p = PLACES
    return (part[32][:, :p] * _power(16) + part[16][:, 32 : 32 + p]) * _power(2) + part[2][:, 48 : 48 + p]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = np.frombuffer(text.as_py(), dtype=np.uint8)
            if len(data) >= LENGTH:
                yield doc_id, data


def _keys(around: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Hashes of the strings around each anchor, by place, within the row's group."""
    keys = _string_hashes(around) * np.uint64(0x94D049BB133111EB) ^ (group.view(np.uint64) * np.uint64(_BASE))[:, None]
    return keys + np.arange(PLACES, dtype=np.uint64)


def _bits(row: np.ndarray, place: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows, a number with the bits of its places set; no place repeats."""
    return np.bincount(row, weights=np.exp2(place), minlength=n).astype(np.int64)


def _run_bits(runs: np.ndarray) -> np.ndarray:
    """The set bits of runs of places, each written as ``first << 6 | n``."""
    return (np.int64(1) << (runs & 63)) - 1 << (runs >> 6)


def _places(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, place)`` of every set bit."""
    return np.nonzero((bits[:, None] >> np.arange(PLACES)) & 1)


def _anchor_filters(texts: DataFrame) -> np.ndarray:
    """Two bits for each value of the low hash bits: may such an anchor be in several texts, and be crowded?"""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data in _texts(batches):
            low = anchors(data)[1] & ((1 << KEY_BITS) - 1)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(low, return_counts=True)], names=["anchor", "n"])

    counts = texts.mapInArrow(count, "anchor bigint, n bigint").groupBy("anchor").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("n"))
    low = counts.where("texts > 1").select(F.col("anchor").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).cast("int").alias("low"), "n")
    bit = F.expr("shiftleft(1L, low & 31)")
    words = low.groupBy(F.expr("shiftright(low, 5)")).agg(F.bit_or(bit), F.bit_or(F.when(F.col("n") > CROWD, bit).otherwise(0)))
    rows = words.toArrow()
    table = np.zeros((2, 1 << (FILTER_BITS - 5)), dtype="<u4")
    for i in range(2):
        table[i, rows.column(0).to_numpy()] = rows.column(i + 1).to_numpy()
    return table


def _dealt_by_string(doc_id: np.ndarray, start: np.ndarray, asked: np.ndarray, anchor: np.ndarray, around: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows of crowded anchors, one for each string that no smaller id among them has.

    The other strings are settled here; their rows carry the answer and no bytes.
    """
    keys, (row, place) = _keys(around, anchor), _places(_run_bits(asked))
    strings, which = np.unique(keys[row, place], return_inverse=True)
    smallest = np.full(len(strings), np.iinfo(np.int64).max)
    np.minimum.at(smallest, which, doc_id[row])
    again = smallest[which] < doc_id[row]
    known = _bits(row[again], place[again], len(doc_id))
    settled = np.flatnonzero(known)
    spread = doc_id[settled] * 0x9E3779B1 + start[settled]
    yield spread, doc_id[settled], start[settled], np.zeros(len(settled), np.int64), known[settled], np.zeros((len(settled), around.shape[1]), np.uint8)
    row, place, own = row[~again], place[~again], strings[which[~again]]
    yield own.view(np.int64), doc_id[row], start[row], place << 6 | 1, np.zeros(len(row), np.int64), around[row]


def repeated_strings(texts: DataFrame) -> DataFrame:
    """``doc_id, start, places``: strings that also start in a text with a smaller id.

    Bit ``i`` of ``places`` stands for the string that starts at ``start + i``.
    ``texts`` has ``doc_id`` and ``data`` (binary).
    """
    table = texts.sparkSession.sparkContext.broadcast(_anchor_filters(texts))
    width = PLACES - 1 + LENGTH

    def rows_of(columns: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        key, doc_id, start, asked, known, around = columns
        numbers = key, doc_id, start << 12 | asked, known
        data = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(around), [None, pa.py_buffer(np.ascontiguousarray(around))])
        return pa.RecordBatch.from_arrays([*map(pa.array, numbers), data.cast(pa.binary())], names=["key", "doc_id", "start_asked", "known", "around"])

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crowds = []
            for doc_id, data in _texts([batch]):
                places, hashes, anchor_of = anchors(data)
                low = hashes & ((1 << FILTER_BITS) - 1)
                shared, crowded = (table.value[:, low >> 5] >> (low & 31).astype(np.uint32)) & 1 == 1
                places, hashes, crowded = places[shared], hashes[shared], crowded[shared]
                if not len(places):
                    continue
                # The strings of an anchor start one after the other; bytes outside them aren't sent.
                own = anchor_of[places] == hashes[:, None]
                hashes = hashes >> (64 - KEY_BITS) << (64 - KEY_BITS)
                first, n = own.argmax(axis=1)[:, None], own.sum(axis=1)[:, None]
                padded = np.concatenate([np.zeros(PLACES, np.uint8), data, np.zeros(LENGTH, np.uint8)])
                around = np.lib.stride_tricks.sliding_window_view(padded, width)[places + 1]
                around = around * ((np.arange(width) >= first) & (np.arange(width) < first + n + LENGTH - 1))
                asked = (first << 6 | n)[:, 0]
                start, docs = places - PLACES + 1, np.full(len(places), doc_id)
                if crowded.any():
                    crowds.append([x[crowded] for x in (docs, start, asked, hashes, around)])
                alone = ~crowded
                yield rows_of((hashes[alone], docs[alone], start[alone], asked[alone], np.zeros(alone.sum(), np.int64), around[alone]))
            if crowds:
                yield from map(rows_of, _dealt_by_string(*map(np.concatenate, zip(*crowds))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_strings, seen_docs, seen_key = np.empty(0, np.uint64), np.empty(0, np.int64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, doc_id, start_asked, known = (batch.column(i).to_numpy() for i in range(4))
            start, asked = start_asked >> 12, _run_bits(start_asked & 4095)
            around = np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            row, place = _places(asked)
            # Rows come by key and id, so the first row with a string has its smallest id.
            carried = len(seen_strings) if seen_key == key[0] else 0
            every = np.concatenate([seen_strings[:carried], _keys(around, key)[row, place]])
            docs = np.concatenate([seen_docs[:carried], doc_id[row]])
            strings, first, which = np.unique(every, return_index=True, return_inverse=True)
            again = docs[first][which[carried:]] < doc_id[row]
            places = known | _bits(row[again], place[again], len(key))
            found = np.flatnonzero(places)
            yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (doc_id, start, places)], names=["doc_id", "start", "places"])
            last = np.concatenate([np.full(carried, key[0]), key[row]])[first] == key[-1]
            seen_strings, seen_docs, seen_key = strings[last], docs[first][last], key[-1]

    near = texts.mapInArrow(surroundings, "key bigint, doc_id bigint, start_asked bigint, known bigint, around binary")
    dealt = near.repartition("key").sortWithinPartitions("key", "doc_id")
    return dealt.mapInArrow(compare, "doc_id bigint, start bigint, places bigint")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, kept, spans`` for every row of ``docs``.

    ``spans`` (``begin, end``) are the maximal runs of UTF-8 bytes covered by a string
    of ``LENGTH`` bytes that also starts in a document with a smaller ``doc_id``;
    ``kept`` is the rest. Strings are judged on the texts as given, and none crosses
    from one document to another.

    A null text counts as empty; short texts stay whole. Rows that repeat an id are
    treated alike, and rows without one stay whole and match nothing. Other columns
    are ignored. A text that an earlier document has whole is found by its digest.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8").alias("data"))
    digests = stored(rows.where(F.col("doc_id").isNotNull()).select("doc_id", F.sha2("data", 256).alias("digest")), "digests")
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = stored(digests.join(firsts, "digest").where("doc_id > first").select("doc_id", F.lit(True).alias("copy")).distinct(), "copies")
    flagged = with_lookup(rows, copies, ["doc_id"])
    texts = flagged.where(F.col("copy").isNull() & F.col("doc_id").isNotNull()).select("doc_id", "data")
    marks = repeated_strings(texts).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("places").alias("places"))
    # Only texts that can have marks are shuffled to them.
    others = flagged.where(F.col("copy").isNotNull() | F.col("doc_id").isNull())
    marked = texts.join(marks, "doc_id", "left").unionByName(others, allowMissingColumns=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, data, starts, places, copy in zip(batch.column(0).to_pylist(), *(batch.column(i) for i in range(1, 5))):
                data = data.as_py()
                change = np.zeros(len(data) + 1, dtype=np.int64)
                if copy.as_py() and len(data) >= LENGTH:
                    change[0], change[-1] = 1, -1
                elif starts.is_valid:
                    held = (places.values.to_numpy()[:, None] >> np.arange(PLACES)) & 1 == 1
                    at = np.unique((starts.values.to_numpy()[:, None] + np.arange(PLACES))[held])
                    np.add.at(change, at, 1)
                    np.add.at(change, at + LENGTH, -1)
                gone = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
                begins, ends = np.flatnonzero(~gone[:-1] & gone[1:]), np.flatnonzero(gone[:-1] & ~gone[1:])
                kept = np.frombuffer(data, np.uint8)[~gone[1:-1]].tobytes()
                out.append((doc_id, len(data), kept, [{"begin": int(a), "end": int(b)} for a, b in zip(begins, ends)]))
            if out:
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))]
                yield pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(zip(*out), kinds)], names=["doc_id", "n_bytes", "kept", "spans"])

    ready = marked.select("doc_id", "data", "starts", "places", F.coalesce("copy", F.lit(False)).alias("copy"))
    return ready.mapInArrow(cut, "doc_id bigint, n_bytes bigint, kept binary, spans array<struct<begin:bigint,end:bigint>>")
