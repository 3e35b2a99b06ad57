"""Token ids of whole texts, computed in Arrow batches.

Byte-level BPE first cuts a text into runs of letters, of digits, of other marks and
of white space, and never merges across their ends. Texts are cut into words by Arrow, so that
Python sees each different word of a batch once. A word's runs repeat even more often: each
worker keeps the ids of those it has seen lately, and only new ones go to the tokenizer's
merge model. Words with characters whose
kind depends on the version of Unicode, or with a mark that has an id of its own, go
through the whole tokenizer.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
#: Runs after which a worker's memory starts a new generation; it holds two of them.
CACHED_RUNS = 500_000
LONGEST_CACHED_RUN = 80
#: Bytes of text whose words are told apart at once; a longer text is taken whole.
PART_BYTES = 16 << 20
#: Words whose runs are looked up at once, and what stands between them and between their ids.
WORDS_AT_ONCE = 1024
WORD_END, ID_END = "\0", b"\xff" * 4
#: Unicode's white space, inside a character class.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level vocabularies write each byte; those that can't be shown follow the others.
_HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = "".join(chr(256 + _HIDDEN.index(byte) if byte in _HIDDEN else byte) for byte in range(256))

_gap = re.compile(r"(?<=\S) (?=\S)")
_encoders: dict[int, WordEncoder] = {}


def _kinds() -> dict[str, str]:
    """Character classes (their insides) of letters ``L``, digits ``N`` and unclear characters ``?``.

    A character is clear if Unicode 3.2 already had it and its kind is still the same.
    """

    def kind(data, char: str) -> str:
        category = data.category(char)
        return "?" if category in ("Cn", "Co", "Cs") else category[0] if category[0] in "LNZ" else "other"

    ranges: dict[str, list[list[int]]] = {"L": [], "N": [], "Z": [], "other": [], "?": [[0x10000, 0x10FFFF]]}
    last = ""
    for code in range(0x10000):
        now = kind(unicodedata, chr(code))
        now = now if now == kind(unicodedata.ucd_3_2_0, chr(code)) else "?"
        if now != last:
            ranges[now].append([code, code])
        ranges[now][-1][1] = code
        last = now
    return {now: "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in found) for now, found in ranges.items()}


class _Known(dict):
    """Ids of runs; those of a missing one come from the merge model."""

    def __init__(self, merge: Callable[[str], list], older: dict[str, bytes]):
        self.merge, self.older = merge, older

    def __missing__(self, run: str) -> bytes:
        ids = self.older.get(run)
        if ids is None:
            tokens = self.merge(codecs.charmap_decode(run.encode(), "strict", BYTE_LETTERS)[0])
            ids = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        if len(run) <= LONGEST_CACHED_RUN:
            self[run] = ids
        return ids


class WordEncoder:
    """Turns texts into ids (little-endian uint32 bytes)."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        settings, kinds = json.loads(tokenizer_json), _kinds()
        letters, digits = kinds["L"], kinds["N"]
        self.runs = re.compile(
            f"'(?:s|t|re|ve|m|ll|d)| ?[{letters}]+| ?[{digits}]+| ?[^{WHITE}{letters}{digits}{WORD_END}]+"
            f"|[{WHITE}]+(?![^{WHITE}{WORD_END}])|[{WHITE}]+|{WORD_END}"
        )
        cut = settings["pre_tokenizer"] or {}
        cuts_runs = not settings["normalizer"] and cut == {**cut, "type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        #: Found in what only the whole tokenizer reads: everything, if it cuts texts in another way.
        self.unclear = re.compile(f"[{kinds['?']}]" if cuts_runs else "")
        self.marks = [token["content"] for token in settings["added_tokens"]]
        self.known = _Known(self.tokenizer.model.tokenize, older={WORD_END: ID_END})
        #: First bytes of characters that surely are visible and start no mark: a word may begin there.
        self.opens = np.array([33 <= byte < 127 or byte >= 0xC3 and byte not in (0xE1, 0xE2, 0xE3) for byte in range(256)])
        self.opens[[mark.encode()[0] for mark in self.marks]] = False

    def _is_clear(self, text: str, word_ends: int = 0) -> bool:
        return text.count(WORD_END) == word_ends and not self.unclear.search(text) and not any(mark in text for mark in self.marks)

    def _ids_of_runs(self, text: str) -> bytes:
        if len(self.known) > CACHED_RUNS:
            self.known = _Known(self.known.merge, older={WORD_END: ID_END, **self.known})
        return b"".join(map(self.known.__getitem__, self.runs.findall(text)))

    def _encode(self, part: str) -> bytes:
        if self._is_clear(part):
            return self._ids_of_runs(part)
        first, *others = _gap.split(part)
        if others:
            return b"".join(map(self._encode, [first, *(" " + word for word in others)]))
        ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _ids_of_words(self, words: list[str]) -> pa.Array:
        parts = []
        for begin in range(0, len(words), WORDS_AT_ONCE):
            some = words[begin : begin + WORDS_AT_ONCE]
            joined = WORD_END.join(some)
            if self._is_clear(joined, len(some) - 1):
                parts.append(self._ids_of_runs(joined))
            else:
                parts.append(ID_END.join(map(self._encode, some)))
        ids = np.frombuffer(ID_END.join([*parts, b""]), "<u4")
        is_end = ids == 0xFFFFFFFF
        ends = np.flatnonzero(is_end)
        offsets = np.concatenate([[0], ends - np.arange(len(ends))]) * 4
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids[~is_end])])

    def ids(self, text: str | None) -> bytes:
        """The ids of one whole text; a null text counts as empty."""
        return next(self.each(pa.array([text], type=pa.string())))

    def each(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of every whole text, in order; a null text counts as empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        part = np.cumsum(pc.binary_length(texts).to_numpy()) // PART_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for begin, end in zip(edges, edges[1:]):
            yield from self._ids_of_part(texts[begin:end])

    def _ids_of_part(self, texts: pa.Array) -> Iterator[bytes]:
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        first, size = int(ends[0]), int(ends[-1] - ends[0])
        if not size:
            yield from [b""] * len(texts)
            return
        ends, held = ends - first, texts.buffers()[2].slice(first, size)
        data = np.frombuffer(held, np.uint8)
        spaces = np.flatnonzero(data[1:-1] == 32) + 1
        is_start = np.zeros(size + 1, dtype=bool)
        is_start[spaces[self.opens[data[spaces + 1]] & (data[spaces - 1] > 32)]] = True
        is_start[ends[1:] - 1] = False  # the visible character after it is in the next text
        is_start[ends] = True
        starts = np.flatnonzero(is_start)
        words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), held).dictionary_encode()
        ids = self._ids_of_words(words.dictionary.to_pylist()).take(words.indices)
        id_ends = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(starts, ends)].tolist()
        found = memoryview(ids.buffers()[2])
        for begin, end in zip(id_ends, id_ends[1:]):
            yield bytes(found[begin:end])


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file as text, so that workers need no file of their own.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as source:
        return source.read()


def word_encoder(json_text: str) -> WordEncoder:
    """This worker's encoder for the tokenizer, with the runs it has seen so far."""
    key = hash(json_text)
    if key not in _encoders:
        _encoders[key] = WordEncoder(json_text)
    return _encoders[key]
