"""Near-duplicate documents by an exact Jaccard join of their word shingles.

A document's set holds its distinct five-word shingles.  Two sets are linked
when they share at least ``percent`` of their union.  The join finds every
link's component without comparing all pairs, by two relations between sets:

* Index lists: every set is listed under its rarest shingles, as many as
  linked sets must have one of in common.  An entry carries its place in the
  set's order; entries whose places leave too few shingles to reach the
  threshold are skipped without looking at the sets.
* Answers of similar sets: each set is first compared with the head of its
  lists only, the set with the earliest place, which is the least changed of a
  group of copies.  A set linked to its head takes over the head's component,
  so later only entries of other components are left to compare.  A group of
  thousands of copies needs about one comparison each.

The order "rarest first" comes from counts of all shingles of all documents in
a table of ``SLOTS`` counters.  Shingles that share a counter only change the
order, never the result.  Sets are known by a 64-bit digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.tables import plain_columns, read_texts, small_side, store
from fleetlens.llm.words import SHINGLE_WORDS, batches_by_size, distinct_shingles, group_sums, mix

SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
BLOCK = 1 << 14
PERCENT = 80


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return mix(group_sums(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), bounds)).view(np.int64)


def _describe(size: int):
    """Per document its set's digest and size, and per task the counts of all shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for part in batches_by_size(batch, "text"):
                hashes, bounds = distinct_shingles(part.column("text"), size)
                counts += np.bincount(_slots(hashes), minlength=SLOTS)
                n = part.num_rows
                yield pa.record_batch([part.column("doc_id"), pa.array(_set_ids(hashes, bounds)), pa.array(np.diff(bounds)),
                                       pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], ["doc_id", "set_id", "n_shingles", "block", "counts"])
        used = [b for b in range(SLOTS // BLOCK) if counts[b * BLOCK:(b + 1) * BLOCK].any()]
        none = pa.nulls(len(used), pa.int64())
        yield pa.record_batch([none, none, none, pa.array(used, pa.int32()),
                               pa.array([counts[b * BLOCK:(b + 1) * BLOCK].tobytes() for b in used], pa.binary())],
                              ["doc_id", "set_id", "n_shingles", "block", "counts"])
    return run


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
            sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["block", "counts"])


def _total_counts(described: DataFrame) -> np.ndarray:
    """The counters summed over all tasks: SLOTS numbers, whatever the input's size."""
    parts = (described.where("block is not null").select("block", "counts").repartition(SLOTS // BLOCK, "block")
             .mapInArrow(_add_blocks, "block int, counts binary"))
    total = np.zeros(SLOTS, np.int64)
    for block, counts in parts.collect():
        total[block * BLOCK:(block + 1) * BLOCK] += np.frombuffer(counts, np.int64)
    return total


def _index_entries(counts, size: int, percent: int):
    """The rarest shingles of each set, with the set's size and their places in its order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in batches_by_size(batch, "text"):
                hashes, bounds = distinct_shingles(part.column("text"), size)
                out = [], [], [], []
                for k, set_id in enumerate(_set_ids(hashes, bounds).tolist()):
                    own = hashes[bounds[k]:bounds[k + 1]]
                    if not len(own) or set_id in seen:
                        continue
                    seen.add(set_id)
                    n = len(own) - -(-percent * len(own) // 100) + 1
                    own = own[np.argsort(counts.value[_slots(own)], kind="stable")[:n]]
                    out[0].append(own)
                    out[1].append(np.full(n, set_id, np.int64))
                    out[2].append(np.full(n, bounds[k + 1] - bounds[k], np.int32))
                    out[3].append(np.arange(n, dtype=np.int32))
                if out[0]:
                    yield pa.record_batch([pa.array(np.concatenate(x).view(t)) for x, t in zip(out, (np.int64, np.int64, np.int32, np.int32))],
                                          ["shingle", "set_id", "size", "place"])
    return run


def _contents(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batches_by_size(batch, "text"):
                hashes, bounds = distinct_shingles(part.column("text"), size)
                yield pa.record_batch([pa.array(_set_ids(hashes, bounds)), pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                                      ["set_id", "shingles"])
    return run


def _count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = ([np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(c)] for c in ("left", "right"))
        shared = []
        for x, y in zip(left, right):
            both = np.concatenate([x, y])
            both.sort()
            shared.append(int(np.count_nonzero(both[1:] == both[:-1])))
        yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(shared, pa.int64()), pa.array([len(x) + len(y) for x, y in zip(left, right)], pa.int64())],
                              ["a", "b", "shared", "sizes"])


def _linked(docs: DataFrame, sets: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that reach the threshold, compared in full."""
    pairs = store(pairs.distinct(), "pairs")
    needed = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    chosen = store(sets.join(needed, "set_id", "left_semi").select("set_id", F.col("first_doc").alias("doc_id")), "compared")
    contents = store(docs.join(small_side(chosen), "doc_id").select("text").mapInArrow(_contents(size), "set_id long, shingles binary")
                     .dropDuplicates(["set_id"]), "contents")
    both = (pairs.join(contents.select(F.col("set_id").alias("a"), F.col("shingles").alias("left")), "a")
            .join(contents.select(F.col("set_id").alias("b"), F.col("shingles").alias("right")), "b"))
    return (both.select("a", "b", "left", "right").mapInArrow(_count_shared, "a long, b long, shared long, sizes long")
            .where(f"100 * shared >= {percent} * (sizes - shared)").select("a", "b"))


def _reachable(left: str, right: str, percent: int) -> F.Column:
    """False where the places of a common shingle leave too few others for a link."""
    size, place = (lambda s: F.col(f"{s}.size")), (lambda s: F.col(f"{s}.place"))
    least = F.ceil((size(left) + size(right)) * percent / (100 + percent) - 1e-9)
    return (place(left) <= size(left) - least) & (place(right) <= size(right) - least)


def _pair(left: str, right: str) -> list[F.Column]:
    return [f(f"{left}.set_id", f"{right}.set_id").alias(n) for f, n in ((F.least, "a"), (F.greatest, "b"))]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Returns one row per row of ``docs``: doc_id, n_shingles and component_id,
    the smallest doc_id of its group.  Words are compared with A-Z lower-cased.
    A text with fewer than ``shingle_words`` words counts as one shingle; null
    texts and texts without words have no shingles and form groups of their
    own.  Other columns of ``docs`` are ignored.
    """
    docs = plain_columns(docs, doc_id=F.col(id_col).cast("long"), text=text_col)
    described = store(docs.mapInArrow(_describe(shingle_words), "doc_id long, set_id long, n_shingles long, block int, counts binary"), "described")
    of_doc = described.where("block is null").select("doc_id", "set_id", "n_shingles")
    sets = of_doc.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_doc"))
    counts = docs.sparkSession.sparkContext.broadcast(_total_counts(described))

    entries = docs.mapInArrow(_index_entries(counts, shingle_words, percent), "shingle long, set_id long, size int, place int")
    lists = store(entries.selectExpr("*", "min(set_id) over (partition by shingle) as low", "max(set_id) over (partition by shingle) as high")
                  .where("low < high").select("shingle", "set_id", "size", "place").distinct(), "lists")

    heads = lists.groupBy("shingle").agg(F.min(F.struct("place", "set_id", "size")).alias("head")).select("shingle", "head.*")
    to_head = (lists.alias("x").join(heads.alias("y"), "shingle").where("x.set_id != y.set_id")
               .where(_reachable("x", "y", percent)).select(*_pair("x", "y")))
    links = store(_linked(docs, sets, to_head, shingle_words, percent), "links")

    known = connected_components(links)
    grouped = store(lists.join(known.withColumnRenamed("vertex", "set_id"), "set_id", "left")
                    .withColumn("component", F.coalesce("component", "set_id")), "grouped")
    largest = (grouped.groupBy("shingle", "component").count().groupBy("shingle")
               .agg(F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("components")).where("components > 1")
               .select("shingle", F.col("top.component").alias("main")))
    others = grouped.join(largest, "shingle").where("component != main")
    across = (others.alias("x").join(grouped.alias("y"), "shingle").where("x.component != y.component")
              .where(_reachable("x", "y", percent)).select(*_pair("x", "y")))
    links = links.union(_linked(docs, sets, across, shingle_words, percent))

    groups = connected_components(links)
    placed = sets.join(groups.withColumnRenamed("vertex", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    named = placed.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    names = placed.join(named, "component").select("set_id", "component_id")
    return (of_doc.join(names, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole table of documents."""
    return near_duplicates(read_texts(spark, data_dir, "documents"))
