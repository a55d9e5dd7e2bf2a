"""The corpus pipeline on a small made-up corpus."""

import random

import corpus_pipeline

from changeyard.llm import toxicity


def test_stages_take_effect(spark, tmp_path):
    draw = random.Random(9)
    rows = []
    for i in range(400):
        words = [f"w{draw.randrange(3000)}" for _ in range(draw.randrange(20, 300))]
        rows.append((i, " ".join(words + ["louts"] * (i % 10 == 0)), None, f"s{i % 3}", 0))
    rows += [(1000 + i, rows[i][1], "en", None, 0) for i in range(1, 9)] + [(None, None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for (name, stage), ids in zip(corpus_pipeline.STAGES[:2], [{*range(400), *range(1001, 1009)}, set(range(400))]):
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} - {None} == {i for i in ids if i % 10 or i > 999}, name
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} <= {r.doc_id for r in kept.collect()}
    assert toxicity.THRESHOLD < 1 and all(len(r.ids) == 4 * r.length for r in packed)
