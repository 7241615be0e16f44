"""Ids and decoded texts equal those of the tokenizer run on whole texts."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from launchframe.llm import word_tokens
from launchframe.llm.word_tokens import decode_documents, encode_documents

TEXTS = [None, "", "  \n", "It's A Test, test.", "É é x\x1cy é \u0085 ΣΑΣ ǅ İ", "日本語1234 ½", "<|endoftext|> a<|startoftext|>b",
         "long " * 4000, "x" * 3000, "tab\tand\r\nlines\x0b\x0cend"]


def test_equal_to_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choice("aB é́ 'st1.,\n<|>") for _ in range(rng.randrange(60))) for _ in range(800)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, TEXTS[3], "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    got = decode_documents(encode_documents(docs, path), path).collect()
    whole = Tokenizer.from_file(path)
    want = {i: whole.encode(t or "", add_special_tokens=False).ids for i, t, _ in rows}
    assert len(got) == len(rows)
    for row in got:
        assert row.ids == want[row.doc_id], texts[row.doc_id]
        assert row.decoded == whole.decode(row.ids, skip_special_tokens=False)


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_documents(encode_documents(docs, path), path).count() == 0


def test_shared_words_stay_known_when_others_are_forgotten(monkeypatch):
    monkeypatch.setattr(word_tokens, "_KEPT_WORDS", 2)
    table = word_tokens.WordCache(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), {b"shared": b"1234"})
    assert table.encode(b"one two  three " + b"x" * 100) == b"".join(table[w] for w in [b"one", b"two", b"three", b"x" * 100])
    assert len(table) <= 3 and b"x" * 100 not in table
    assert table[b"shared"] == b"1234"
