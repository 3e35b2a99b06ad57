"""Text expressions: sentence pieces and letter-run tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentence-ending marks: full stop, question mark, exclamation mark.
SENTENCE_MARKS = "[.?!]"

# A token is a maximal run of Unicode letters (general category L).
LETTER_RUN = r"(\p{L}+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentence_pieces(text: Column | str) -> Column:
    """Split text into sentences, as an array of strings.

    Line feeds are deleted (not replaced), so words on adjacent lines fuse.
    The run of marks at the very end is dropped; if that leaves nothing of a
    non-empty text there are no sentences. The rest is split at every single
    mark, keeping empty pieces and trimming nothing, so ``"a..b"`` gives
    ``["a", "", "b"]`` and ``""`` gives ``[""]``. Null text gives null.
    """
    joined = F.translate(_col(text), "\n", "")
    stripped = F.regexp_replace(joined, SENTENCE_MARKS + r"+\z", "")
    pieces = F.split(stripped, SENTENCE_MARKS, -1)
    only_marks = (F.length(joined) > 0) & (F.length(stripped) == 0)
    return F.when(only_marks, F.array().cast("array<string>")).otherwise(pieces)


def letter_runs(text: Column | str) -> Column:
    """Lower-case the text and return its maximal letter runs, in order.

    Lower-casing is Unicode-aware with no normalisation, so composed and
    decomposed forms stay different; digits, marks, punctuation, symbols and
    white space all separate tokens.
    """
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(LETTER_RUN), 1)
