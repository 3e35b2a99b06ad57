
import random
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import documents, texts_by_id
from topicloom.llm import passages, simhash
from topicloom.llm.components import smallest_reachable
from topicloom.llm.line_dedup import remove_boilerplate


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int]) -> dict[int, int]:
    """Smallest reachable id of each document by comparing all pairs."""
    found = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(found[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
            if low < found[a]:
                found[a], changed = low, True
    return found


def test_near_duplicates_match_all_pairs(spark):
    docs = documents(spark)
    got = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts_by_id(docs)}
    reached = components(prints)
    assert got == {i: (prints[i], reached[i]) for i in prints}
    assert len(set(reached.values())) < len(reached) - 15
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_links_of_crowded_halves_lose_no_component(spark, monkeypatch):
    """Fingerprints that share a half, in chains of three bits, spread over several slices."""
    monkeypatch.setattr(simhash, "SLICE", 16)
    rng = np.random.default_rng(2)
    prints = {int(x) for x in rng.integers(0, 1 << 12, 90)} | {int(x) << 40 for x in rng.integers(0, 1 << 11, 60)}
    rows = spark.createDataFrame([(x,) for x in prints], "fingerprint long")
    got = {r["node"]: r["component"] for r in smallest_reachable(simhash.near_links(rows)).collect()}
    want = components({x: x for x in prints})
    assert {x: got.get(x, x) for x in prints} == want


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("id * 10 % 301 AS a", "(id + 1) * 10 % 301 AS b")
    got = {r["node"]: r["component"] for r in smallest_reachable(links).collect()}
    assert got == dict.fromkeys(range(301), 0)


@pytest.mark.parametrize("crowd", [passages.CROWD, 2])
def test_repeated_passages_match_all_strings(spark, monkeypatch, crowd):
    """Also with nearly every shared anchor counted as crowded."""
    monkeypatch.setattr(passages, "CROWD", crowd)
    docs = documents(spark)
    often = "a phrase that stands in many texts, and very often in some of them "  # made up
    docs = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.repeat(F.lit(often), (F.col("doc_id") % 5).cast("int")), "text")).otherwise(F.col("text")))
    got = {r["doc_id"]: r for r in passages.remove_repeats(docs).collect()}
    seen: set[bytes] = set()
    removed = 0
    for doc_id, text in texts_by_id(docs):
        data = text.encode()
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data) + 2, dtype=bool)
        for i, string in enumerate(strings):
            if string in seen:
                gone[i + 1 : i + 51] = True
        seen.update(strings)
        kept = bytes(b for b, g in zip(data, gone[1:]) if not g)
        assert got[doc_id]["kept"] == kept and got[doc_id]["n_bytes"] == len(data)
        edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2)
        assert [(s["begin"], s["end"]) for s in got[doc_id]["spans"]] == [tuple(e) for e in edges.tolist()]
        removed += int(gone.sum())
    assert removed > 2000
    assert passages.remove_repeats(docs.limit(0)).count() == 0


def test_boilerplate_lines_go_and_others_stay(spark):
    header = "Home | News | Contact"  # made-up page header
    rows = [(i, f"{header}\nonly on page {i}, with more words than the header has\n\nshared by two {i // 2}", "a") for i in range(40)]
    rows += [(100 + i, f"{header}\nsmall site {i}", "b") for i in range(3)]
    rows += [(200, None, "a"), (201, "", "a"), (202, header, "a"), (203, header + "\nx", None), (204, header + "\nshort", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'k' AS site", "'k' AS removed")
    got = {r["doc_id"]: r for r in remove_boilerplate(docs).collect()}
    for doc_id, text, _ in rows:
        cut = doc_id < 200 or doc_id in (202, 204)
        assert got[doc_id]["text"] == (text.removeprefix(header).removeprefix("\n") if cut else text)
        assert got[doc_id]["lines_removed"] == int(cut) and got[doc_id]["site"] == "k"
    assert remove_boilerplate(docs.limit(0)).count() == 0


def test_boilerplate_equals_a_plain_count_on_sites_of_any_size(spark):
    """Made-up sites of 2 to 50 pages, each with lines on a few or many of its pages."""
    rng = random.Random(8)
    rows = []
    for pages in (2, 3, 4, 7, 19, 20, 21, 39, 40, 41, 50):
        for page in range(pages):
            shared = [f"line {n} of site {pages}" for n in range(1, 9) if page < n or rng.random() < 0.02]
            rows.append((len(rows), "\n".join([*shared, f"page {page} of site {pages} alone"]), f"site{pages}"))
    got = {r["doc_id"]: r["text"] for r in remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    for doc_id, text, site in rows:
        own = {t for _, t, s in rows if s == site}
        kept = [line for line in text.split("\n") if not (n := sum(line in t.split("\n") for t in own)) > 1 or n <= 0.05 * len(own)]
        assert got[doc_id] == "\n".join(kept)


def test_runs_of_places_are_written_in_twelve_bits():
    for first in range(passages.PLACES):
        for n in range(passages.PLACES - first + 1):
            run = np.array([first << 6 | n])
            assert run[0] < 1 << 12 and passages._places(passages._run_bits(run))[1].tolist() == list(range(first, first + n))
