"""The stages take effect one after the other. The credential is made up for the test."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, tmp_path):
    clean = [" ".join(f"word{doc}x{i}" for i in range(60)) for doc in range(4)]
    rows = [(0, clean[0]), (1, clean[1]), (2, clean[1] + " more"), (3, "too short"), (4, None), (5, ""),
            (6, clean[2] + " password=made-up-value"), (7, "again and again so " * 50), (None, clean[3]), (0, clean[0])]
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed if r.start == 0} == {0, 1, 6, None}
    assert sum(r.doc_id == 0 and r.start == 0 for r in packed) == 1
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert {r.doc_id: r.text.endswith("[secret]") for r in docs.collect()}[6]
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
