"""Merkle-tree fingerprints of documents.

A text is cut into sections (at empty lines), paragraphs (at line feeds) and pieces:
runs of a few words that end with a sentence or after a word whose hash says so.
Pieces are hashed, and each level above hashes the hashes below it. Where a piece ends
depends on its own words only, so an edit leaves the pieces before and after it alone.
Equal roots mean equal texts; where roots differ, following the branches that differ
leads to the edit. No cut loses a character, so unequal texts have unequal trees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION, PARAGRAPH, WORD = "\n\n", "\n", "(?<= )"
#: A piece ends after one word in so many, besides those that end a sentence.
PIECE_WORDS = 2
#: Ends of pieces: marks set for them, ends of sentences without one, and places before a word that repeats.
PIECE = r"\n|(?<=[.!?] )(?!\n)|(?<= )(?=(\S++ )\1)"


def _node(children: Column) -> Column:
    return F.sha2(F.array_join(children, ","), 256)


def _pieces(paragraph: Column) -> Column:
    """The paragraph's pieces; line feeds can mark their ends, because no paragraph holds one."""
    ends = lambda word: word.endswith(" ") & (F.pmod(F.xxhash64(word), F.lit(PIECE_WORDS)) == 0)
    marked = F.transform(F.split(paragraph, WORD), lambda word: F.when(ends(word), F.concat(word, F.lit("\n"))).otherwise(word))
    return F.split(F.array_join(marked, ""), PIECE)


def tree(text: Column) -> Column:
    """``array<section: array<paragraph: array<hash of a piece>>>``; null counts as empty."""
    return F.transform(
        F.split(F.coalesce(text.cast("string"), F.lit("")), SECTION),
        lambda section: F.transform(
            F.split(section, PARAGRAPH),
            lambda paragraph: F.transform(_pieces(paragraph), lambda piece: F.sha2(piece, 256)),
        ),
    )


def paragraphs(tree: Column) -> Column:
    """Hashes of the paragraphs by section."""
    return F.transform(tree, lambda section: F.transform(section, _node))


def root(tree: Column) -> Column:
    """The fingerprint of the whole text, 64 hexadecimal digits."""
    return _node(F.transform(paragraphs(tree), _node))


def likeness(a: Column, b: Column) -> Column:
    """Part of the two trees' distinct pieces that both have, 0 to 1 (1 for equal texts)."""
    a, b = (F.array_distinct(F.flatten(F.flatten(t))) for t in (a, b))
    return 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def first_change(a: Column, b: Column) -> Column:
    """Place of the first differing paragraph, counted from 0 over all sections; null for equal texts."""
    differs = F.zip_with(F.flatten(paragraphs(a)), F.flatten(paragraphs(b)), lambda x, y: ~x.eqNullSafe(y))
    return F.nullif(F.array_position(differs, True), F.lit(0)) - 1


def compare_versions(texts: DataFrame) -> DataFrame:
    """Fingerprint ``text``, ``edited`` and ``next`` of every row and say how alike they are.

    Null texts count as empty, and every row gives one row. Returns ``doc_id``, both
    fingerprints, ``near_edited``, ``near_next`` and ``first_change`` (the paragraph
    where the edit begins).
    """
    trees = texts.select("doc_id", tree(F.col("text")).alias("own"), tree(F.col("edited")).alias("edited"), tree(F.col("next")).alias("next"))
    return trees.select(
        "doc_id",
        root(F.col("own")).alias("fingerprint"),
        root(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
        first_change(F.col("own"), F.col("edited")).alias("first_change"),
    )
