"""Each stage of the corpus pipeline on odd rows made up for the test: nulls, repeated ids, blank texts, clashing names."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, had_text string, cluster string, mark string, copy_id long"
PROSE = " ".join(f"w{i}" for i in range(60))
LINE = "Subscribe to our weekly letter for more stories like this one"
TEXTS = [
    (1, PROSE),
    (1, "a wholly different text of its own under the same number"),
    (1, PROSE),
    (2, f"{PROSE} tail"),
    (3, None),
    (4, ""),
    (None, PROSE),
    (5, f"{LINE}\nfive has this"),
    (6, f"\t\n{LINE}\n "),
    (7, " \n"),
]
KEPT = {
    "toxicity": TEXTS,
    "repeated lines": [t for t in TEXTS if t[0] != 6],
    "near copies": [t for t in TEXTS if t[0] != 2],
    "personal data": TEXTS,
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_on_odd_rows(spark, tmp_path, name, stage):
    spark.createDataFrame([(1, 1, 0), (5, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(*t, "en", "s", 1, "h", "c", "m", 7) for t in TEXTS], SCHEMA)
    kept = stage(spark, docs, str(tmp_path)).collect()
    if name in KEPT:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == sorted((i or 0, text or "") for i, text in KEPT[name])
    else:
        assert sorted(r["doc_id"] or 0 for r in kept) == sorted(i or 0 for i, _ in TEXTS)
    assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
