"""Token ids and decoded texts equal those of the tokenizer's own library."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyfold.llm.subword_encoding import Lexicon, compile_lexicon, decode_ids, encode_texts

#: Made up for the tests: special strings, signs, control characters, letters that change when made small.
TEXTS = [
    None,
    "",
    " \n\t ",
    "The cat, the CAT and the catalogue!",
    "it's we'll <|endoftext|>x<|startoftext|><|endof text|>",
    "a\x1cb\x00c d e\x85f",
    "Σας ΟΔΟΣ İstanbul Å é ﬁ 北京大学 ½ ٣ 🙂👍🏽",
    "'s'''s..'t 12345 x" + "y" * 3000,
    "the cat " * 30_000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("lexicon_words", [0, 3, 1000])
def test_equals_the_library(spark, vocabulary, lexicon_words):
    docs = spark.createDataFrame([(k if k % 3 else None, text, "x") for k, text in enumerate(TEXTS * 2)], "doc_id long, text string, ids string")
    library = Tokenizer.from_file(vocabulary)
    rows = decode_ids(encode_texts(docs, vocabulary, lexicon_words=lexicon_words), vocabulary).collect()
    assert len(rows) == len(TEXTS) * 2
    got = sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist(), r.text, r.n_tokens) for r in rows)
    wanted = []
    for k, text in enumerate(TEXTS * 2):
        ids = library.encode(text or "", add_special_tokens=False).ids
        wanted.append((k if k % 3 else 0, ids, library.decode(ids, skip_special_tokens=False), len(ids)))
    assert got == sorted(wanted)


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(docs, vocabulary), vocabulary).count() == 0


def test_lexicon_shares_endings_and_knows_only_its_words(tmp_path):
    stems, endings = ["walk", "talk", "jump", "w"], ["", "s", "ed", "ing"]
    entries = {(s + e).encode(): bytes([len(s), 0, 0, 0] * (1 + len(e))) for s in stems for e in endings}
    path = tmp_path / "lexicon"
    path.write_bytes(compile_lexicon(entries))
    lexicon = Lexicon(str(path))
    assert {word: lexicon.get(word) for word in entries} == entries
    assert [lexicon.get(w) for w in (b"", b"wal", b"walking ", b"x", b"jumpe")] == [None] * 5
    assert len(lexicon.finals) < 16  # a tree without shared endings has 31 states
