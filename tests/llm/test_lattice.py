"""Scores against a count of every segmentation, and on texts that were not trained on."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest

from launchframe.llm import lattice


def _every_way(text, pieces):
    if not text:
        return 1.0
    return sum(10 ** pieces[text[:k]] * _every_way(text[k:], pieces) for k in range(1, len(text) + 1) if text[:k] in pieces)


def test_word_probability_is_the_sum_over_segmentations():
    rng = random.Random(1)
    names = ["▁", "a", "b", "ab", "ba", "▁a", "▁ab", "aab", "bb"]
    pieces = {name: math.log10(rng.random() / 9) for name in names}
    score = lattice.Lattice(pieces | {f"<0x{b:02X}>": -3.0 for b in range(256)})
    for word in ["a", "b", "abab", "bbaabba", "aabaab"]:
        assert score(word) == pytest.approx(math.log10(_every_way("▁" + word, pieces)))
    assert score("é") == pytest.approx(pieces["▁"] - 6) and math.isfinite(score("ab" * 5000))


@pytest.mark.parametrize("share", [lattice.TABLE_SHARE, 5])
def test_scores(spark, monkeypatch, share):
    monkeypatch.setattr(lattice, "TABLE_SHARE", share)
    rng = random.Random(2)
    common = ["the", "house", "garden", "walking", "Water", "tables", "é", "a b"]
    texts = [" ".join(rng.choices(common, k=rng.randrange(1, 30)) + [f"x{i}"]) for i in range(300)] + [None, "", "the " * 20_000]
    noise = len(texts)
    texts += ["".join(rng.choice("qxzjkvw ") for _ in range(80)) for _ in range(20)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = lattice.score_texts(docs, model).collect()
    tokens = [(i, re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"]) for i, t, _ in rows]
    counts = Counter(w for i, words in tokens if not lattice.held_out(i) for w in words)
    total, want = sum(counts.values()), dict(tokens)
    assert len(got) == len(rows)
    for row in got:
        words = want[row.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            lattice.held_out(row.doc_id), len(words), sum(counts[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    per_char = {r.doc_id: r.score / len(texts[r.doc_id]) for r in got if r.held_out and r.doc_id is not None and texts[r.doc_id]}
    assert min(v for k, v in per_char.items() if k < noise) > max(v for k, v in per_char.items() if k >= noise)
    assert lattice.score_texts(docs.limit(0), model).count() == 0
