"""The pipeline's stages on a small table: what each must drop, change and keep."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from fleetlens.llm.tables import read_texts
from tests.llm.test_jaccard_join import shingles


def test_stages(spark, small_dir):
    docs = read_texts(spark, small_dir, "documents")
    item = read_texts(spark, small_dir, "benchmark").orderBy("item_id").first()["text"]
    clean, other = [t for (t,) in docs.select("text").where("lang = 'en' and n_chars > 3000").orderBy("doc_id").collect() if "%%%" not in t][:2]
    clean = clean[:2500]
    extra = spark.createDataFrame([  # made up for the test, the credential included
        (-9, None, "en", "s", None), (-8, "", None, None, 0), (-7, "12 34", "en", "s", 5), (-6, f"{other} made up {item}", "en", "s", 1),
        (-5, clean.upper() + " password = Zx81kkQ2p0", "en", "s", 1), (-4, clean + " password = Zx81kkQ2p0", "en", "s", 1)], docs.schema)
    docs = docs.unionByName(extra)
    for name, stage in pipeline.STAGES[:-1]:
        before, docs = docs, pipeline.store(stage(spark, docs, small_dir), "stage")
        assert docs.columns == before.columns
        left = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
        if name == "language ID":
            assert not {-9, -8, -7} & set(left) and {-6, -5, -4} <= set(left) and len(left) > 150
        elif name == "n-gram Jaccard join":
            assert -5 in left and -4 not in left
        elif name == "benchmark decontamination":
            assert -6 not in left and not any(shingles(item) <= shingles(t) for t in left.values())
        else:
            assert len(left) == before.count() and left[-5].endswith("[SECRET]")
            assert docs.where((F.length("text") != F.col("n_chars")) & F.col("text").contains("[SECRET]")).count() == 0
    packed = pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == len(left)


def test_run(spark, small_dir):
    assert pipeline.run(spark, small_dir).groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


def stage_result(spark, name, rows, data_dir):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return sorted((r.doc_id, r.text) for r in dict(pipeline.STAGES)[name](spark, docs, data_dir).collect())


def test_documents_without_language_labels_stay(spark, small_dir):
    rows = [(i, f"some plain words of text number {i}", None, "s", None) for i in range(5)]
    assert stage_result(spark, "language ID", rows, small_dir) == [r[:2] for r in rows]


def test_repeated_rows_and_shared_ids(spark, small_dir):
    long = " ".join(f"w{i}" for i in range(80))
    other = " ".join(f"v{i}" for i in range(80))
    rows = [(7, long, "en", "s", 1)] * 3 + [(9, long + " more", "en", "s", 1), (9, other, "en", "s", 1), (8, None, "en", "s", 1), (8, None, "en", "s", 1)]
    assert stage_result(spark, "n-gram Jaccard join", rows, small_dir) == [(7, long), (8, None), (9, other)]
    item = read_texts(spark, small_dir, "benchmark").first()["text"]
    rows = [(1, f"before {item} after", "en", "s", 1), (1, other, "en", "s", 1)]
    assert stage_result(spark, "benchmark decontamination", rows, small_dir) == [(1, other)]
