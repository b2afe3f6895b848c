"""The corpus pipeline on a small table with odd rows.  All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    draw = random.Random(1)
    vocabulary = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(900)]

    def prose(n):
        return " ".join(draw.choices(vocabulary, k=n))

    item = prose(40)
    clean = [(k, prose(200), "en", "s", 1) for k in range(8)]
    odd = [(20, None, None, None, None), (21, "", "en", None, 0), (22, "too short", "en", "s", 9), clean[3]]
    copies = [(30, clean[0][1], "en", "t", 1), (31, clean[1][1] + " more", None, "t", 1)]
    leak = (40, f"{prose(90)} {item} {prose(90)}", "en", "s", 1)
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([*clean, *odd, *copies, leak], schema)
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = docs
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, kept, str(tmp_path)).write.parquet(str(tmp_path / f"stage{k}"))
        kept = spark.read.parquet(str(tmp_path / f"stage{k}"))
        assert kept.columns == docs.columns, name
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(8))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(range(8))
