"""Best-fit packing of tokenised documents into sequences of fixed length.

Packing proceeds in bulk-synchronous rounds.  A round sorts the unplaced
documents and the gaps of the open sequences by length, and one sweep gives
every document its successor, the smallest gap that it fits.  Where several
want one gap, the first by rank gets it and the others try the next gap or
wait.  Then the gaps are updated and the next round begins; new sequences are
opened when a round's documents fit no gap.

Documents of equal length are interchangeable, so the sweeps work on runs (a
length and how many have it).  There are at most as many lengths as tokens in
a sequence, however large the corpus.  The documents themselves stay
distributed: they are numbered within their length, in buckets that keep
common lengths from landing in one task, and look up their place by number.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import plain_columns, read_texts, store
from fleetlens.llm.tokens import WORD_IDS, tokenizer_json, word_ids
from fleetlens.llm.words import batches_by_size

TOKENIZER = "word_bpe_49k.json"
CAPACITY = 4096
END_OF_DOCUMENT = 1
RANK_BUCKETS = 256
ENCODED_BYTES = 2_000_000  # more text at once repeats more of its words

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = ("length", "low", "high", "sequence", "offset")


def _cut(content, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(content.value)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for part in batches_by_size(batch, "text", ENCODED_BYTES, uses=WORD_IDS):
                out = [], [], [], [], []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), words.encode(part.column("text"))):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at:at + 4 * capacity]
                        for column, value in zip(out, (doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own))):
                            column.append(value)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                                      ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def token_pieces(docs: DataFrame, tokenizer: str = TOKENIZER, folder: str | None = None,
                 capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Each document's ids, closed by ``end_id`` and cut into pieces of at most ``capacity``."""
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer, folder))
    return docs.mapInArrow(_cut(content, capacity, end_id), PIECES)


def _sweep(lengths: list[int], waiting: Counter, gaps: list[tuple[int, int, int]]) -> tuple[list[tuple[int, int, int, int]], list[tuple[int, int, int]]]:
    """One round: fills (length, how many, first sequence, gap before) and the gaps after it.

    From the longest document down, each takes its successor among the gaps,
    the smallest one it fits.  A gap takes one document a round.
    """
    free, fills, filled = sorted(gaps), [], []
    for length in lengths:
        while waiting[length] and (at := bisect_left(free, (length,))) < len(free):
            gap, first, n = free.pop(at)
            used = min(n, waiting[length])
            waiting[length] -= used
            fills.append((length, used, first, gap))
            if gap > length:
                filled.append((gap - length, first, used))
            if n > used:
                free.insert(at, (gap, first + used, n - used))
    return fills, free + filled


def plan_places(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the documents of each length go: rows (length, low, high, sequence, offset).

    The documents numbered low to high - 1 of a length go to consecutive
    sequences from ``sequence`` on, each at ``offset``.  A round takes the
    documents of more than half the longest waiting length, so that short ones
    don't use up gaps that longer ones need.
    """
    waiting, numbered = Counter(counts), Counter()
    places, gaps, opened = [], [], 0
    while waiting := +waiting:
        longest = max(waiting)
        lengths = sorted((k for k in waiting if 2 * k > longest), reverse=True)
        tokens = sum(k * waiting[k] for k in lengths)
        fills, gaps = _sweep(lengths, waiting, gaps)
        if not fills:
            more = -(-tokens // capacity)
            gaps.append((capacity, opened, more))
            opened += more
        for length, n, sequence, gap in fills:
            places.append((length, numbered[length], numbered[length] + n, sequence, capacity - gap))
            numbered[length] += n
    return places


def _numbered(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, without gathering a common length in one task."""
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BUCKETS)))
    before = (pieces.groupBy("length", "bucket").count()
              .selectExpr("length", "bucket", "sum(count) over (partition by length order by bucket) - count as earlier"))
    within = pieces.selectExpr("*", "row_number() over (partition by length, bucket order by doc_id, piece, ids_crc32) - 1 as place")
    return within.join(before, ["length", "bucket"]).withColumn("number", F.col("earlier") + F.col("place"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces with a length of 1 to ``capacity``.

    The pieces of a sequence follow one another without gaps from offset 0.
    Repeated rows are separate pieces.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    columns = list(zip(*plan_places(counts, capacity))) or [()] * len(PLACES)
    places = pieces.sparkSession.createDataFrame(pa.table({name: pa.array(column, pa.int64()) for name, column in zip(PLACES, columns)}))
    return (_numbered(pieces).join(F.broadcast(places), "length").where("number >= low and number < high")
            .withColumn("sequence_id", F.col("sequence") + F.col("number") - F.col("low"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **tokenizer) -> DataFrame:
    """Tokenise and pack documents; a null or empty text is a piece of its end id alone.

    Returns one row per piece with its place, see ``token_pieces`` and ``pack``.
    Other columns of ``docs`` are ignored.
    """
    docs = plain_columns(docs, doc_id=F.col(id_col).cast("long"), text=text_col)
    return pack(store(token_pieces(docs, **tokenizer), "pieces"), tokenizer.get("capacity", CAPACITY))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole table of documents packed into sequences of 4096 tokens."""
    return pack_documents(read_texts(spark, data_dir, "documents"))
