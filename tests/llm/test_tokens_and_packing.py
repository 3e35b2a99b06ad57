import os

import numpy as np
import pytest

from tests.llm.rows import documents, texts_by_id
from topicloom.llm import simple8b
from topicloom.llm.bin_plan import plan_sequences
from topicloom.llm.packing import pack_documents
from topicloom.llm.token_files import read_token_files, write_token_files
from topicloom.llm.tokens import WordEncoder, tokenizer_json


@pytest.fixture(scope="module")
def whole_ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_cached_words_give_the_ids_of_the_whole_text(whole_ids):
    encoder = WordEncoder(tokenizer_json())
    texts = ["", " ", "a", " a", "a ", "a  b", "a   b\n", "\n  x", "x\n y", "it's we'll 12 345,6", "a b  c", "x\t \ty", "ß🙂 🙂🙂  é", "a\x1c b", "\r\n\r\n z", "a <|endoftext|> b", "x<|endoftext|>y  <|endoftext|>"]
    for text in texts:
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == whole_ids(text)[:-1], repr(text)
    letters = "".join(chr(c) for c in range(0x250) if chr(c).isalpha())
    for text in (letters, " ".join(letters), f"x {letters}.", " ".join(f"a{c}...b z{c}?!" for c in letters)):
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == whole_ids(text)[:-1]
    assert np.frombuffer(encoder.ids("a <|endoftext|>"), "<u4")[-1] == 50256


def test_a_word_is_merged_once_whatever_stands_around_it():
    encoder, merged = WordEncoder(tokenizer_json()), []
    merge = encoder.known.merge
    encoder.known.merge = lambda run: merged.append(run) or merge(run)
    encoder.ids("the river, a river. (a river) my river's\nold river; river\u2019s")
    assert merged.count("\u0120river") == 1 and len(merged) == len(set(merged))


def test_a_word_is_cut_into_runs_once_for_all_texts_of_a_batch(whole_ids):
    import pyarrow as pa

    encoder, looked_up = WordEncoder(tokenizer_json()), []
    ids_of_runs = encoder._ids_of_runs
    encoder._ids_of_runs = lambda text: looked_up.append(text) or ids_of_runs(text)
    texts = ["one river, one road ", "", None, "road one  ", "one river,", " ", "  <|endoftext|> one", "a\0b \0 one", "\u3000 one\xa0 road"] * 50
    found = list(encoder.each(pa.array(texts)[3:]))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [whole_ids(text or "")[:-1] for text in texts[3:]]
    assert sum(text.count("river") for text in looked_up) == 1


def test_unusual_characters_give_the_ids_of_the_whole_text(whole_ids):
    """Characters that Unicode added or moved later, and white space of every kind, between plain words."""
    encoder = WordEncoder(tokenizer_json())
    odd = [*"\u02b9\u2183\u200b\u1e9e\u20bd\ua7ae\x1c\x85\xa0\u2003\u3000\t\n", "\U0001f642", "\U00020000", "<|endoftext|>", "'ll", "12", "  "]
    for a in odd:
        for b in odd:
            text = f"one {a}two{b} three{b}{a} {a} {b}"
            assert np.frombuffer(encoder.ids(text), "<u4").tolist() == whole_ids(text)[:-1], repr(text)


@pytest.mark.parametrize("top", [1, 2, 60, 50_000, 2**31, 2**60, 2**64 - 1])
def test_simple8b_round_trip(top):
    rng = np.random.default_rng(top % 1000)
    for n in (0, 1, 59, 1024, 5000):
        values = (rng.random(n) ** 4 * top).astype(np.uint64)
        values[: n // 9] = 0
        if n:
            values[n // 2] = top
        words, blocks, escaped = simple8b.encode(values)
        assert (simple8b.decode(words, escaped) == values).all()
        if n == 5000:
            assert (simple8b.decode(words[blocks[1] : blocks[2]], escaped) == values[1024:2048]).all()


def test_plan_fills_sequences_without_gaps():
    rng = np.random.default_rng(3)
    for lengths in (rng.integers(1, 1025, 3000), np.full(50, 1024), np.full(70, 400), np.array([7])):
        lengths = np.sort(lengths)
        ranks = np.arange(len(lengths)) - np.searchsorted(lengths, lengths)
        plan = plan_sequences(dict(zip(*np.unique(lengths, return_counts=True))), 1024)
        sequences, offsets = plan.place(lengths, ranks)
        total = 0
        for sequence in np.unique(sequences):
            own = np.flatnonzero(sequences == sequence)
            own = own[np.argsort(offsets[own])]
            assert offsets[own].tolist() == [0, *np.cumsum(lengths[own])[:-1]]
            assert lengths[own].sum() <= 1024
            total += 1
        assert total == plan.n_sequences <= 1.02 * max(lengths.sum() / 1024, (lengths > 512).sum()) + 12


def test_packing_keeps_every_id_once(spark, whole_ids):
    docs = documents(spark)
    packed = pack_documents(docs, tokenizer_json()).toPandas()
    for doc_id, text in texts_by_id(docs):
        own = packed[packed.doc_id == doc_id].sort_values("piece")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == whole_ids(text)
        assert len(own) == -(-len(whole_ids(text)) // 1024)
    placed = packed.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 1024
    assert pack_documents(docs.limit(0), tokenizer_json()).count() == 0


def test_token_files_round_trip(spark, scratch, whole_ids):
    docs = documents(spark)
    write_token_files(docs, f"{scratch}/files", tokenizer_json())
    start = 0
    read = sorted(read_token_files(spark, f"{scratch}/files").collect())
    for row, (doc_id, text) in zip(read, texts_by_id(docs), strict=True):
        assert (row["doc_id"], row["start"]) == (doc_id, start)
        assert np.frombuffer(row["ids"], "<u4").tolist() == whole_ids(text)
        start += len(whole_ids(text))
    write_token_files(docs.limit(0), f"{scratch}/none", tokenizer_json())
    assert read_token_files(spark, f"{scratch}/none").count() == 0
