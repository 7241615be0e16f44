"""Likeness from peeled tables equals that of the passages themselves."""

from __future__ import annotations

import random
import re

import pytest

from launchframe.llm.fingerprints import compare_texts


def _passages(text):
    return set(re.split(r"(?<=\n)|(?<=[.!?] )", text or "")) - {""}


def test_likeness(spark):
    rng = random.Random(6)
    texts = [None, "", "a", "One. Two. Three.", "same\n" * 500]
    texts += ["".join(f"s{rng.randrange(10**6)}{rng.choice(['. ', chr(10), '! '])}" for _ in range(n)) for n in (5, 30, 60, 60, 400, 1500)]
    rows = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in texts for b in texts)]
    rows += [(len(rows) + k, texts[-3], texts[-3][:cut] + texts[-4][cut:]) for k, cut in enumerate(range(0, 300, 50))]
    got = compare_texts(spark.createDataFrame(rows, "doc_id long, text string, other string").repartition(8), "text", ["other"]).collect()
    prints = {}
    for row in got:
        _, text, other = rows[row.doc_id]
        a, b = _passages(text), _passages(other)
        want = 2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0
        assert row.other_likeness == pytest.approx(want)
        for version, found in ((text, row.text_fingerprint), (other, row.other_fingerprint)):
            assert prints.setdefault(version, found) == found
    assert len(got) == len(rows) and len(set(prints.values())) == len(prints) - 1  # null and empty are equal
