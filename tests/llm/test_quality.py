"""Measurements against a plain count, and what the failure bits decide."""

from __future__ import annotations

import random
import re
from collections import Counter

from launchframe.llm.quality import MEASURES, RULES, ablations, keep_good, quality_ledger


def _plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def _docs(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "one", "a b c d e", "a a a a a a", "x y é\n\né\né ", "w " * 30_000,
             "||| ## <b>" * 20, "z" * 5000]
    texts += ["".join(rng.choice(["a", "b", "c ", " ", "\n", "#", "é "]) for _ in range(rng.randrange(120))) for _ in range(400)]
    texts += [" ".join(f"word{i}" for i in range(40))] * 2
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    return texts, spark.createDataFrame(rows, "doc_id long, text string, n_words string, failures long")


def test_measurements(spark):
    texts, docs = _docs(spark)
    for row in quality_ledger(docs).collect():
        assert tuple(row[m] for m in MEASURES) == _plain(texts[row.row.doc_id]), texts[row.row.doc_id]


def test_verdicts_and_ablations(spark):
    texts, docs = _docs(spark)
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert {len(texts) - 1, len(texts) - 2} <= {r.doc_id for r in kept.collect()}
    ledger = quality_ledger(docs)
    bits = [r.failures for r in ledger.collect()]
    want = {name: (sum(b >> k & 1 for b in bits), sum(b == 1 << k for b in bits)) for k, name in enumerate(RULES)}
    assert {r.rule: (r.failed, r.only_this) for r in ablations(ledger).collect()} == want
    assert keep_good(docs.limit(0)).count() == 0
