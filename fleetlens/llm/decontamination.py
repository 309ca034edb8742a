"""Benchmark items inside training documents.

An item is short and a document can be long, so their overall similarity says
little.  Items are therefore partitioned by size, and for each size class every
document is read as overlapping windows twice as long as the class's largest
item: an item that occurs anywhere lies in one window and makes up a good part
of it.  MinHash values of items and windows are joined within their class; each
of the ``HASHES`` values alone makes a candidate, so that an exact copy is missed
with a chance below 1 in 10 million.  Candidates are then verified: the share of
the item's distinct shingles that the whole document contains is counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.bitmaps import build_filter, may_hold
from fleetlens.llm.tables import plain_columns, read_texts, small_side, store
from fleetlens.llm.words import SHINGLE_WORDS, batches_by_size, distinct_shingles, find_words, hash_words, mix, shingle_hashes, text_bytes

HASHES = 64
CONTAINMENT = 0.8

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _keys(size_class: int, band: int, least: np.ndarray) -> np.ndarray:
    return mix(least.astype(np.uint64) << np.uint64(16) | np.uint64(size_class << 8 | band))


def _sign_items(size: int):
    """Per item its size class and MinHash keys, and its distinct shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batches_by_size(batch, "text"):
                hashes, bounds = distinct_shingles(part.column("text"), size)
                for item, a, b in zip(part.column("item_id").to_pylist(), bounds[:-1], bounds[1:]):
                    if a == b:
                        continue
                    size_class = int(b - a - 1).bit_length()
                    keys = [_keys(size_class, k, ((hashes[a:b] * f) >> np.uint64(32)).min(keepdims=True)) for k, f in enumerate(_FACTORS)]
                    for kind, values in (("window", np.concatenate(keys)), ("shingle", hashes[a:b])):
                        n = len(values)
                        yield pa.record_batch([pa.array([item] * n, pa.int64()), pa.array([size_class] * n, pa.int32()), pa.array([int(b - a)] * n, pa.int64()),
                                               pa.array([kind] * n), pa.array(values.view(np.int64))], ["item_id", "size_class", "n_shingles", "kind", "key"])
    return run


def _window_keys(bits, classes: list[int], size: int):
    """MinHash keys of each document's windows that some item may have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batches_by_size(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                words = find_words(data, offsets)
                hashes, text_of = shingle_hashes(hash_words(words), words.first, size)
                if not len(hashes):
                    continue
                place = np.arange(len(hashes)) - np.searchsorted(text_of, text_of)
                blocks = {c: np.flatnonzero(place % (1 << c) == 0) for c in classes}
                found = []
                for band, factor in enumerate(_FACTORS):
                    mixed = ((hashes * factor) >> np.uint64(32)).astype(np.uint32)
                    for c, starts in blocks.items():
                        least = np.minimum.reduceat(mixed, starts)
                        owner = text_of[starts]
                        joined = owner[1:] == owner[:-1]
                        least[:-1][joined] = np.minimum(least[:-1], least[1:])[joined]
                        keys = _keys(c, band, least)
                        hit = may_hold(bits.value, keys)
                        found.append(np.stack([owner[hit], keys[hit].view(np.int64)]))
                owner, keys = np.unique(np.concatenate(found, axis=1), axis=1)
                yield pa.record_batch([part.column("doc_id").take(pa.array(owner)), pa.array(keys)], ["doc_id", "key"])
    return run


def _known_shingles(bits, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batches_by_size(batch, "text"):
                hashes, bounds = distinct_shingles(part.column("text"), size)
                owner = np.repeat(np.arange(part.num_rows), np.diff(bounds))
                hit = may_hold(bits.value, hashes)
                yield pa.record_batch([part.column("doc_id").take(pa.array(owner[hit])), pa.array(hashes[hit].view(np.int64))], ["doc_id", "key"])
    return run


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text",
               containment: float = CONTAINMENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``containment``.

    Returns doc_id, item_id, n_shared, n_shingles (of the item) and containment,
    one row per pair.  Items without words are never found; an item with fewer
    than ``shingle_words`` words is found in texts of just these words.  Null
    texts are empty, rows without an id are left out, and other columns of
    either table are ignored.
    """
    spark = docs.sparkSession
    docs = plain_columns(docs, doc_id=F.col(id_col).cast("long"), text=text_col).where("doc_id is not null")
    items = plain_columns(items, item_id=F.col(item_id_col).cast("long"), text=item_text_col).where("item_id is not null").distinct()
    signed = store(items.mapInArrow(_sign_items(shingle_words), "item_id long, size_class int, n_shingles long, kind string, key long"), "items")
    windows, shingles = (signed.where(F.col("kind") == kind) for kind in ("window", "shingle"))
    classes = sorted(r[0] for r in signed.select("size_class").distinct().collect())
    share = spark.sparkContext.broadcast

    seen = docs.mapInArrow(_window_keys(share(build_filter(windows, "key")), classes, shingle_words), "doc_id long, key long")
    candidates = store(seen.join(windows.select("key", "item_id"), "key").select("doc_id", "item_id").distinct(), "candidates")

    chosen = store(candidates.select("doc_id").distinct(), "chosen")
    held = (docs.join(small_side(chosen), "doc_id", "left_semi")
            .mapInArrow(_known_shingles(share(build_filter(shingles, "key")), shingle_words), "doc_id long, key long").distinct())
    shared = (held.join(shingles.select("key", "item_id", "n_shingles"), "key")
              .groupBy("doc_id", "item_id").agg(F.count("*").alias("n_shared"), F.max("n_shingles").alias("n_shingles")))
    return (shared.withColumn("containment", F.col("n_shared") / F.col("n_shingles")).where(F.col("containment") >= containment)
            .join(candidates, ["doc_id", "item_id"], "left_semi"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the whole table of documents."""
    return find_items(read_texts(spark, data_dir, "documents"), read_texts(spark, data_dir, "benchmark"))
