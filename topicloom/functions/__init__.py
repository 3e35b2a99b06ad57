"""Column expressions shared by the operators. All run inside the JVM."""

from topicloom.functions.hashing import md5_prefix_hash, seed_key
from topicloom.functions.text import letter_runs, sentence_pieces
from topicloom.functions.vectors import euclidean_distance, squared_distance

__all__ = [
    "euclidean_distance",
    "letter_runs",
    "md5_prefix_hash",
    "seed_key",
    "sentence_pieces",
    "squared_distance",
]
