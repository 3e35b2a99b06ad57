"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in at most three bits differ in at most one
bit in one of their halves. So each half is looked up in a table of halves under
every value one bit away, and the full distance is checked for what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.components import smallest_reachable
from topicloom.llm.grouped import whole_groups
from topicloom.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Table entries under one value that a lookup task compares with at once.
SLICE = 4096


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash over the word shingles of a text, repeats included; 0 without words.

    A-Z are lower-cased and words end at ASCII white space. A bit is set if more
    than half of the shingles' XXH64 hashes have it. A text with fewer words than a
    shingle has one shingle, all its words.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, column: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with each whole text's fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn(column, fingerprints(F.col("text").cast("string")))


def _spanning_links(probes: np.ndarray, entries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join whatever ``probes`` and ``entries`` within ``max_bits`` would join.

    Every probe and entry is compared, but a probe's other matches are linked
    through the first entry that each of them is known to reach, so there are
    never more links than fingerprints.
    """
    group = np.arange(len(entries))  # entries already joined share a group
    links_a, links_b = [], []
    for probe in probes:
        near = np.flatnonzero(np.bitwise_count(entries ^ probe) <= max_bits)
        if not len(near):
            continue
        groups, first = np.unique(group[near], return_index=True)
        links_a.append(np.full(len(groups), probe))
        links_b.append(entries[near[first]])
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]
    empty = np.empty(0, dtype=np.uint64)
    return np.concatenate([empty, *links_a]), np.concatenate([empty, *links_b])


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints, enough to join all within ``max_bits``.

    ``prints`` has one column, ``fingerprint``, without repeats. ``max_bits`` may
    be at most 3. Table entries under a crowded value are dealt over slices, each
    of which meets all lookups of that value.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one bit of play find up to 3 differing bits")
    halves = prints.select("fingerprint", F.posexplode(F.array(
        F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    )).alias("half", "value"))
    crowded = halves.groupBy("half", "value").count().where(F.col("count") > SLICE).select(
        "half", "value", F.ceil(F.col("count") / SLICE).cast("int").alias("slices")
    )
    crowded = stored(crowded, "crowded-halves")
    ball = F.array(F.lit(0).cast("bigint"), *[F.lit(1 << bit) for bit in range(32)])
    lookups = halves.select("half", F.explode(F.transform(ball, lambda flip: F.col("value").bitwiseXOR(flip))).alias("value"), "fingerprint")
    one = F.coalesce("slices", F.lit(1))
    entries = halves.join(crowded, ["half", "value"], "left").select(
        "half", "value", F.pmod(F.xxhash64("fingerprint"), one).cast("int").alias("slice"), "fingerprint", F.lit(False).alias("lookup")
    )
    probes = lookups.join(crowded, ["half", "value"], "left").select(
        "half", "value", F.explode(F.sequence(F.lit(0), one - 1)).alias("slice"), "fingerprint", F.lit(True).alias("lookup")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins, ends in whole_groups(batches, keys=3):
            prints, lookup = (table.column(i).to_numpy() for i in (3, 4))
            # Only groups with an entry and a lookup by another fingerprint can hold a link.
            n_lookups = np.add.reduceat(lookup.astype(np.int64), begins)
            useful = (n_lookups > 1) & (n_lookups < ends - begins)
            for a, b in zip(begins[useful], ends[useful]):
                own, asks = prints[a:b].view(np.uint64), lookup[a:b]
                found = _spanning_links(own[asks], own[~asks], max_bits)
                different = found[0] != found[1]
                yield pa.RecordBatch.from_arrays([pa.array(x[different].view(np.int64)) for x in found], names=["a", "b"])

    order = ["half", "value", "slice"]
    dealt = entries.unionByName(probes).repartition(*order).sortWithinPartitions(*order)
    return dealt.mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint`` (signed), ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits, the document itself included. Texts without words
    (null, empty, blank) have fingerprint zero and link like any other. Rows that
    repeat an id are kept; rows without one get their component's smallest id, or
    null if it has none. Other columns are ignored.

    Equal fingerprints are one node of the graph, however many documents share them.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    prints = stored(with_fingerprint(rows, "fingerprint", shingle_words).drop("text"), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    reached = smallest_reachable(near_links(nodes.select("fingerprint"), max_bits))
    joined = nodes.join(reached, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = stored(joined.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint-classes")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
