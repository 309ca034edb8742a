"""From raw documents to packed training sequences, in five stages.

Each stage reads all documents that the one before kept.  ``run`` writes every
stage's result to the shared folder and reads it back, so that a failure costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import decontamination, jaccard_join, language_id, packing, secret_scan
from fleetlens.llm.tables import read_texts, small_side, store


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a digest of id and text, so that texts sharing an id are judged apart."""
    key = "row_key"
    while key in docs.columns:
        key += "_"
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def _without(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``key`` is a doc_id of ``dropped``, an operator's result."""
    dropped = store(dropped.select(F.col("doc_id").alias(key)).distinct(), "dropped")
    return docs.join(small_side(dropped), key, "left_anti").drop(key)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text has no language or is torn between several.

    Where no document names its language there is nothing to learn from, and all stay.
    """
    model = language_id.train_on_documents(docs)
    if not model.languages:
        return docs
    docs, key = _keyed(docs)
    found = language_id.identify(docs, model, id_col=key)
    return _without(docs, key, found.where((F.col("lang_pred") == language_id.UNKNOWN) | F.col("ambiguous")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of exact and near copies.

    Of rows that repeat an id with the same text, one stays.
    """
    docs, key = _keyed(docs)
    rows = jaccard_join.near_duplicates(docs, id_col=key).groupBy("doc_id").agg(F.min("component_id").alias("component"), F.count("*").alias("copies"))
    ids = docs.select(F.col(key).alias("doc_id"), F.col("doc_id").alias("id")).distinct()
    rows = store(rows.join(ids, "doc_id"), "copies")
    first = rows.groupBy("component").agg(F.min(F.struct("id", "doc_id"))["doc_id"].alias("doc_id"))
    repeated = store(first.join(rows.where("copies > 1"), "doc_id", "left_semi").select(F.col("doc_id").alias(key)), "repeated")
    once = _without(docs, key, rows.join(first, "doc_id", "left_anti").select("doc_id").union(repeated))
    return once.union(docs.join(small_side(repeated), key, "left_semi").dropDuplicates([key]).select(once.columns))


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    docs, key = _keyed(docs)
    return _without(docs, key, decontamination.find_items(docs, read_texts(spark, data_dir, "benchmark"), id_col=key))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark and keep the documents."""
    found = secret_scan.find_secrets(docs.withColumn("row", F.struct(*docs.columns)), secret_scan.train_on_documents(docs), id_col="row")
    text = secret_scan.redact_pieces(F.col("pieces"))
    changed = {"text": F.when(F.col("doc_id.text").isNotNull(), text), "n_chars": F.when(F.size("spans") > 0, F.length(text).cast("long")).otherwise(F.col("doc_id.n_chars"))}
    return found.select(*(changed.get(c, F.col(f"doc_id.{c}")).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_documents),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table of documents and return the packed pieces."""
    docs = read_texts(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), "stage")
    return docs
