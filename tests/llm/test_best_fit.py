"""Whole documents in few sequences: nothing lost, nothing cut without need, close to the least number."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from launchframe.llm.best_fit import OpenBins, pack_whole


@pytest.mark.parametrize("most", [1, 3, 50])
def test_each_piece_goes_to_the_fullest_bin_with_room(most):
    rng, bins, used, open_bins = random.Random(most), OpenBins(20, most), {}, {}
    for _ in range(2000):
        length = rng.randrange(1, 21)
        fitting = [used[b] for b in open_bins if used[b] + length <= 20]
        found, offset = bins.place(length)
        assert offset == max(fitting, default=0) == used.get(found, 0)
        used[found] = offset + length
        if not fitting and len(open_bins) == most and length < 20:
            fullest = max(used[b] for b in open_bins)
            closed = next(b for b in open_bins if used[b] == fullest and b not in {x for level in bins.bins for x in level})
            del open_bins[closed]
        open_bins[found] = None
        if used[found] == 20:
            del open_bins[found]
        assert len(open_bins) == bins.open <= most


def _packed(docs, **options):
    return pack_whole(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), **options)


def test_documents_come_back_whole(spark):
    tokenizer, rng = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), random.Random(1)
    texts = [None, "", " \n", "It's É日本", "word " * 63, "word " * 64, "word " * 1000, "x" * 5000]
    texts += [" ".join(rng.choice(["some", "words,", "12", "ünd"]) for _ in range(rng.randrange(90))) for _ in range(500)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = _packed(spark.createDataFrame(rows, "doc_id long, text string, piece string").repartition(2), size=64).collect()
    for i, text, _ in rows:
        pieces = sorted((r.piece, r.start, r.length, bytes(r.ids)) for r in got if r.doc_id == i)
        ids = np.frombuffer(b"".join(p[3] for p in pieces), "<i4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [p[:3] for p in pieces] == [(k, k * 64, min(64, len(ids) - k * 64)) for k in range(len(pieces))]
    sequences: dict = {}
    for row in got:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in sequences.values():
        assert [offset for offset, _ in sorted(parts)] == np.cumsum([0, *(n for _, n in sorted(parts))])[:-1].tolist()
        assert sum(n for _, n in parts) <= 64
    assert len(sequences) <= 1.03 * sum(r.length for r in got) / 64 + 2


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "same"), (1, "same"), (None, "no id")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.length) for r in _packed(docs).collect()) == [(0, 3), (1, 2), (1, 2)]
    assert _packed(docs.limit(0)).count() == 0
