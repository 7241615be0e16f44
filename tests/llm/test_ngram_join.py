"""Components against a comparison of every pair."""

from __future__ import annotations

import random
import re

import pytest

from launchframe.llm import ngram_join
from launchframe.llm.shingles import shingle_sets


def _plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def _plain_components(texts):
    sets, label = [_plain_set(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return sets, label


def _texts(count):
    rng, vocabulary = random.Random(4), [f"w{i}é" for i in range(4000)]
    passage, texts = " ".join(rng.choices(vocabulary, k=60)), []
    while len(texts) < count:
        words = rng.choices(vocabulary, k=rng.choice([3, 8, 40, 150, 600]))
        if rng.random() < 0.4:
            words[5:5] = [passage]
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = " ".join(words).split()
            for _ in range(rng.randrange(1 + len(copy) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy).upper() if rng.random() < 0.1 else "\n".join(copy))
    return texts + [None, "", " \t", "one", "ONE", "É", "é", "a b c d e f", "a b c d e f g"]


def test_sets_have_one_element_for_each_gram():
    texts = _texts(300) + ["same " * 900, "x" * 100_000]
    for text, found in zip(texts, shingle_sets([(t or "").encode() for t in texts]), strict=True):
        assert len(found) == len(_plain_set(text))


@pytest.mark.parametrize("tile", [1000, 5])
def test_components(spark, monkeypatch, tile):
    monkeypatch.setattr(ngram_join, "_TILE", tile)
    texts = _texts(500)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    sets, label = _plain_components(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs.repartition(5)).collect()}
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, label))}


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "A b c d e f", "x"), (None, "a b c d e f", "x"), (3, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars string")
    assert sorted((r.doc_id or 0, r.component_id) for r in ngram_join.near_duplicates(docs).collect()) == [(0, None), (1, 1), (1, 1), (2, 1), (3, 3)]
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3]
    assert ngram_join.near_duplicates(docs.limit(0)).count() == 0
