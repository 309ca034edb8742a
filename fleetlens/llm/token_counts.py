"""Token counts of documents from a cache of content digests.

A count is stored under the digest of the content and the digest of the
tokenizer file, so a new version of either never finds an old count.  A run
looks all contents up, encodes each distinct missing one once, appends it to
the cache and answers from there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import work_path
from fleetlens.llm.tables import plain_columns, read_texts
from fleetlens.llm.tokens import ByteCounts, tokenizer_json
from fleetlens.llm.words import batches_by_size

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

CACHE = "content binary, tokenizer string, n_tokens long"


def read_cache(spark: SparkSession, path: str, tokenizer: str) -> DataFrame:
    """The stored counts of one tokenizer version; none where nothing was stored yet."""
    try:
        stored = spark.read.schema(CACHE).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE)
    return stored.where(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def _count(content):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ByteCounts(content.value)
        for batch in batches:
            for part in batches_by_size(batch, "text"):
                yield pa.record_batch([part.column("content"), pa.array(counts.count(part.column("text").to_pylist()), pa.int64())], ["content", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, cache_path: str, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer: str = TOKENIZER, folder: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Tokens of every whole text, special strings read as the tokenizer reads them.

    Returns one row per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and
    over_limit.  Null texts count as empty, with 0 tokens.  Other columns of
    ``docs`` are ignored.  Contents are normalised only in that respect,
    because this kind of tokenizer tells all other texts apart.
    """
    spark = docs.sparkSession
    content = tokenizer_json(tokenizer, folder)
    version = hashlib.sha256(content.encode()).hexdigest()
    docs = (plain_columns(docs, doc_id=id_col, text=F.coalesce(F.col(text_col), F.lit("")))
            .withColumn("content", F.unhex(F.sha2("text", 256))))
    missing = (docs.select("content", "text").join(read_cache(spark, cache_path, version), "content", "left_anti")
               .groupBy("content").agg(F.first("text").alias("text")))
    (missing.mapInArrow(_count(spark.sparkContext.broadcast(content)), "content binary, n_tokens long")
     .select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_path))
    return (docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content")
            .join(read_cache(spark, cache_path, version), "content")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the whole table of documents, with a cache for this table."""
    return count_tokens(read_texts(spark, data_dir, "documents"), work_path(spark, "token-counts", data_dir))
