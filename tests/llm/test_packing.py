"""Packing loses no id, leaves no gap and pads at most one sequence per partition."""

from __future__ import annotations

import os
import random
import zlib

import pytest
from tokenizers import Tokenizer

from launchframe.llm.byte_tokens import ByteEncoder
from launchframe.llm.packing import LevelPacker, pack_documents

SPECIAL = {"<|endoftext|>": 50256}
TEXTS = ["", None, "a", "one  two", "one   two", "x \n y", "tail \n ", "\n\n a", "it's 12,5 €", "日本語 テキスト",
         "a<|endoftext|> b", " lead", "x\t \tz", "word " * 5000, "é ² Ⅷ ½"]


def _folder():
    return os.environ["TOKENIZER_DIR"]


def test_word_cache_gives_the_tokenizers_ids():
    encoder = ByteEncoder(os.path.join(_folder(), "byte_bpe_50k.tiktoken"), SPECIAL, os.path.join(_folder(), "byte_bpe_50k.json"))
    whole = Tokenizer.from_file(os.path.join(_folder(), "byte_bpe_50k.json"))
    rng = random.Random(3)
    made = ["".join(rng.choice("ab \n\t'sé1.") for _ in range(rng.randrange(40))) for _ in range(3000)]
    made += [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b"]  # more white space than the fast encoder can take
    for text in [t for t in TEXTS if t is not None] + made:
        want = b"".join(i.to_bytes(4, "little") for i in whole.encode(text, add_special_tokens=False).ids)
        assert encoder.encode(text) == want, repr(text[:99])


@pytest.mark.parametrize("count", [0, 1, 7, 900])
def test_every_id_lies_in_one_piece(count):
    rng, packer, texts = random.Random(count), LevelPacker(64), {}
    for doc in range(count):
        texts[doc] = b"".join(rng.randrange(99).to_bytes(4, "little") for _ in range(rng.choice([1, 5, 40, 64, 200])))
        packer.add(doc, texts[doc])
    packer.finish()
    covered, filled = {d: [] for d in texts}, {}
    for doc, start, length, crc, total, sequence, offset in packer.rows:
        assert zlib.crc32(texts[doc][start * 4:(start + length) * 4]) == crc and total * 4 == len(texts[doc])
        covered[doc].append((start, length))
        filled.setdefault(sequence, []).append((offset, length))
    for parts, size in [(p, len(texts[d]) // 4) for d, p in covered.items()] + [(p, None) for p in filled.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at and length > 0
            at += length
        assert size in (None, at)
    lengths = [sum(n for _, n in p) for p in filled.values()]
    assert sum(n < 64 for n in lengths) <= 1 and all(n <= 64 for n in lengths)


def test_odd_rows(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, "", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    ranks, whole = (os.path.join(_folder(), f"byte_bpe_50k.{kind}") for kind in ["tiktoken", "json"])
    got = pack_documents(docs, ranks, SPECIAL, whole).collect()
    assert {r.doc_id for r in got} == {*range(len(TEXTS)), None}
    assert [r.doc_tokens for r in got if r.doc_id == 0] == [1, 1]
    assert pack_documents(docs.limit(0), ranks, SPECIAL, whole).count() == 0
