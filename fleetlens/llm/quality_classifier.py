"""Text quality learned from labelled documents: naive Bayes features, linear classifier.

A text is the set of its tokens and of its pairs of neighbouring tokens.  Each
such n-gram weighs as much as its log-count ratio, the logarithm of how much more
often good texts hold it than bad ones.  A linear classifier with hinge loss then
learns from the weighted sets by dual coordinate descent: one example at a time,
its multiplier is set to the best value between 0 and ``COST``.  Margins become
scores between 0 and 1 by a logistic curve, fitted to margins of examples that
the classifier had not seen.

Tokens are runs of letters, of digits or of marks, and line ends.  A token that
repeats the one before counts as a repeat, whatever it says.  The model learns
from at most ``SAMPLE_ROWS`` labelled texts with ``SAMPLE_GRAMS`` n-grams in all,
picked evenly; every text is scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import bounded_sample, plain_columns, read_texts, store
from fleetlens.llm.words import batches_by_size, distinct_in_groups, group_sums, hash_spans, mix, text_bytes

SAMPLE_ROWS = 20_000
SAMPLE_GRAMS = 8_000_000
BIN_BITS = 20
BINS = 1 << BIN_BITS
COST = 1.0
PASSES = 10
GOOD = 0.7

_KIND = np.full(256, 3, np.uint8)  # 0 space, 1 letters, 2 digits, 3 marks, 4 line end
_KIND[[0x20, 0x09, 0x0B, 0x0C, 0x0D]] = 0
_KIND[0x0A] = 4
_KIND[0x30:0x3A] = 2
_KIND[0x41:0x5B] = _KIND[0x61:0x7B] = _KIND[0x80:] = 1
_REPEAT = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class QualityModel:
    """``weights`` holds each n-gram's part in the margin, and in the squared length of a text's set."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def scores(self, bins: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        part, length = (group_sums(w[bins].astype(np.float64), bounds) for w in self.weights)
        margins = (part + self.bias) / np.sqrt(length + 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -500, 500)))


def text_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as sorted bins, and n + 1 bounds into them."""
    data, offsets = text_bytes(column)
    kind = _KIND[data]
    begins = np.ones(len(data), bool)
    begins[1:] = kind[1:] != kind[:-1]
    begins[offsets[offsets < len(data)]] = True
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(data))
    token = kind[start] > 0
    start, end = start[token], end[token]
    hashes, first = hash_spans(data, start, end), np.searchsorted(start, offsets)

    follows = np.ones(len(hashes), bool)
    follows[first[:-1][first[:-1] < len(hashes)]] = False
    again = np.flatnonzero(follows[1:] & (hashes[1:] == hashes[:-1])) + 1
    hashes[again] = _REPEAT
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])[follows[1:]]
    owner = np.repeat(np.arange(len(column)), np.diff(first))
    owners = np.concatenate([owner, owner[1:][follows[1:]]])
    order = np.argsort(owners, kind="stable")
    bins = (np.concatenate([hashes, pairs]) >> np.uint64(64 - BIN_BITS)).astype(np.int32)[order]
    return distinct_in_groups(bins, np.searchsorted(owners[order], np.arange(len(column) + 1)))


def _descend(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """Weights of the linear classifier; every example has length 1."""
    weights, multipliers = np.zeros(BINS + 1), np.zeros(len(examples))
    order = np.random.default_rng(1)
    for _ in range(PASSES):
        for i in order.permutation(len(examples)).tolist():
            at, values = examples[i]
            best = min(max(multipliers[i] + 1 - labels[i] * (weights[at] @ values), 0.0), COST)
            if best != multipliers[i]:
                weights[at] += (best - multipliers[i]) * labels[i] * values
                multipliers[i] = best
    return weights


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the curve that gives each margin's chance of a good text, by Newton's method.

    Margins of a handful of examples may not rise with quality; then they count as they are.
    """
    n = np.count_nonzero(good)
    target = np.where(good, (n + 1) / (n + 2), 1 / (len(good) - n + 2))
    x = np.stack([margins, np.ones(len(margins))])
    curve = np.array([0.0, np.log((n + 1) / (len(good) - n + 1))])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-curve @ x))
        step = np.linalg.solve((x * chance * (1 - chance)) @ x.T + 1e-6 * np.eye(2), x @ (target - chance))
        curve += np.clip(step, -2, 2)
    return (float(curve[0]), float(curve[1])) if curve[0] > 0 or not len(good) else (1.0, 0.0)


def fit(grams: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Learn from the distinct bins of each example and whether it is good."""
    counts = [np.bincount(np.concatenate([g for g, own in zip(grams, good) if own == side] or [np.zeros(0, int)]), minlength=BINS) for side in (True, False)]
    n = np.count_nonzero(good), len(good) - np.count_nonzero(good)
    rates = [(c + 1) / (k + 2) for c, k in zip(counts, n)]
    ratios = np.where(counts[0] + counts[1] > 0, np.log(rates[0] / rates[1]), 0.0)
    examples = []
    for own in grams:
        values = np.append(ratios[own], 1.0)
        examples.append((np.append(own, BINS), values / np.sqrt(values @ values)))
    labels = np.where(good, 1.0, -1.0)

    half, margins = np.where(good, np.cumsum(good), np.cumsum(~good)) % 2, np.zeros(len(grams))
    for side in (0, 1):
        weights = _descend([e for e, h in zip(examples, half) if h != side], labels[half != side])
        for i in np.flatnonzero(half == side):
            margins[i] = weights[examples[i][0]] @ examples[i][1]
    slope, shift = _logistic(margins, good)
    weights = _descend(examples, labels)
    return QualityModel(np.stack([weights[:-1] * ratios, ratios ** 2]).astype(np.float32), float(weights[-1]), slope, shift)


def _example_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batches_by_size(batch, "text"):
            bins, bounds = text_grams(part.column("text"))
            yield pa.record_batch([part.column("doc_id"), part.column("good"), pa.array([bins[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                                  ["doc_id", "good", "bins"])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          most_rows: int = SAMPLE_ROWS, most_grams: int = SAMPLE_GRAMS) -> QualityModel:
    """Learn from the texts whose id ``labels`` marks as good (1) or bad (0).

    Other labels and ids without a text row are ignored, and repeated rows count
    once.  An id with both labels is an example of each.  Without examples every
    text scores one half.
    """
    labels = plain_columns(labels, doc_id=F.col(id_col).cast("long"), good=F.col(label_col) == 1).where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).distinct()
    docs = plain_columns(docs, doc_id=F.col(id_col).cast("long"), text=text_col)
    picked = F.broadcast(bounded_sample(labels, "doc_id", most_rows))  # some 10 bytes a row
    grams = store(docs.join(picked, "doc_id").select("doc_id", "good", "text").mapInArrow(_example_grams, "doc_id long, good boolean, bins binary"), "grams").distinct()
    rows, total = grams.agg(F.count("*"), F.sum(F.octet_length("bins") / 4)).first()
    share = min(1.0, most_rows / max(1, rows), most_grams / max(1, total or 0))
    found = sorted((r.doc_id, r.good, bytes(r.bins)) for r in grams.where(F.pmod(F.xxhash64("bins"), F.lit(1_000_000)) < share * 1_000_000).collect())
    return fit([np.frombuffer(bins, np.int32) for _, _, bins in found], np.array([good for _, good, _ in found], bool))


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batches_by_size(batch, "text"):
                yield pa.record_batch([part.column("doc_id"), pa.array(shared.value.scores(*text_grams(part.column("text"))))], ["doc_id", "score"])
    return run


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text", good: float = GOOD) -> DataFrame:
    """The chance that each whole text is good: doc_id, score (0 to 1) and predicted (1 from ``good`` on).

    Null and empty texts have no n-grams; their score follows from the classifier's
    bias alone.  Other columns of ``docs`` are ignored.
    """
    docs = plain_columns(docs, doc_id=F.col(id_col).cast("long"), text=text_col)
    return (docs.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(model)), "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= good).cast("int")))


def is_held_out(id_col: str = "doc_id") -> F.Column:
    """A fixed quarter of the documents, kept out of training to measure accuracy."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the whole table of documents, learned from three quarters of the labels."""
    docs = read_texts(spark, data_dir, "documents")
    model = train(docs, read_texts(spark, data_dir, "labels").where(~is_held_out()))
    return score_quality(docs, model).select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
