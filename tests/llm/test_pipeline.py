"""The whole pipeline on the smallest tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from flightlens.llm.mixing import TARGETS


def test_every_stage_takes_effect(spark, data_root):
    folder = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        sizes.append(docs.count())
    assert before >= sizes[0] > sizes[1] >= sizes[2] and sizes[3] >= sizes[2]
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_mixing_reaches_the_target_shares(spark, data_root):
    folder = str(data_root / "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    words = corpus_pipeline.mix_languages(spark, docs, folder).groupBy("lang").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()
    total = sum(r["n"] for r in words)
    assert all(abs(r["n"] / total - TARGETS[r["lang"]]) < 0.015 for r in words), words
