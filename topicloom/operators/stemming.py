"""Rule-based Korean stemming: normalise, tokenise, stem.

Text is put in Unicode NFC form (so decomposed Hangul equals composed),
lower-cased and split into letter runs. A token the lexicon lists takes its
lemma and tag. An unlisted token loses the longest trailing particle that
leaves at least one letter, and counts as a noun. Particles are learned from
the lexicon itself: the endings by which its noun forms differ from their
lemmas, plus the Hangul entries it tags as particles (``Josa``).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from topicloom.functions.text import letter_runs
from topicloom.operators.joins import lookup_join
from topicloom.operators.tokens import LEXICON_BROADCAST_ROWS

# A particle must end at least this many lexicon forms to be learned.
MIN_PARTICLE_FORMS = 10


@F.pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC normal form of each string (null stays null)."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def particles(lexicon: DataFrame, min_forms: int = MIN_PARTICLE_FORMS) -> list[str]:
    """Particle endings learned from the lexicon, longest first."""
    lex = lexicon.select(nfc("surface").alias("surface"), nfc("lemma").alias("lemma"), "pos")
    endings = lex.where(
        (F.col("pos") == "Noun") & (F.col("surface") != F.col("lemma"))
        & F.col("surface").startswith(F.col("lemma"))
    ).select(F.expr("substring(surface, length(lemma) + 1)").alias("p"))
    josa = lex.where((F.col("pos") == "Josa") & F.col("surface").rlike(r"^\p{IsHangul}+$")).select(
        F.col("surface").alias("p")
    )
    counted = endings.groupBy("p").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_forms)
    found = counted.select("p").unionByName(josa).where(F.col("p").rlike(r"^\p{L}+$")).distinct()
    rows = found.orderBy(F.length("p").desc(), "p").collect()
    return [r["p"] for r in rows]


def stem_tokens(pages: DataFrame, lexicon: DataFrame, id_col: str = "id", text_col: str = "body") -> DataFrame:
    """``(id, token_no, surface, stem, pos)`` for every token of every body."""
    ends = particles(lexicon)
    tokens = pages.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"),
        F.posexplode(letter_runs(nfc(F.col(text_col)))).alias("token_no", "surface"),
    )
    lex = lexicon.select(
        nfc("surface").alias("surface"), F.struct(nfc("lemma").alias("lemma"), "pos").alias("entry")
    ).where(F.col("surface").rlike(r"^\p{L}+$")).groupBy("surface").agg(F.min("entry").alias("entry")).select(
        "surface", F.col("entry.lemma").alias("lex_lemma"), F.col("entry.pos").alias("lex_pos")
    )
    tagged = lookup_join(tokens, lex, "surface", how="left", max_broadcast_rows=LEXICON_BROADCAST_ROWS)
    if ends:
        pattern = "^(\\p{L}+?)(" + "|".join(ends) + ")$"
        stripped = F.when(F.col("surface").rlike(pattern), F.regexp_extract("surface", pattern, 1))
        unlisted = F.coalesce(stripped, F.col("surface"))
    else:
        unlisted = F.col("surface")
    return tagged.select(
        "id",
        "token_no",
        "surface",
        F.coalesce("lex_lemma", unlisted).alias("stem"),
        F.coalesce("lex_pos", F.lit("Noun")).alias("pos"),
    )
