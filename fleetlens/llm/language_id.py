"""Language identification with error-correcting output codes.

Every language has a codeword of bits, and one binary classifier per bit tells
from a text's letter sequences whether that bit is set.  A wrong bit rarely
decides the result, because codewords differ in half of their bits.  Decoding
adds up each bit's logistic loss against every codeword, weighted by how well
the bit's classifier separates its two sides, and picks the codeword with the
least.  The share of the best codeword against all others is the score; below
``CLEAR_SCORE`` a text counts as ambiguous.

The classifiers compare how often byte trigrams occur on either side.  They
learn from a bounded sample of labelled texts (``SAMPLE_ROWS``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import bounded_sample, plain_columns, read_texts
from fleetlens.llm.words import batches_by_size, group_sums, text_bytes

SAMPLE_ROWS = 20_000
BINS = 1 << 16
EVIDENCE_GRAMS = 60
CLEAR_SCORE = 0.6
UNKNOWN = "und"

_LETTER = np.full(256, 0x20, np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    languages: list[str]
    codewords: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # bins x bits
    separation: np.ndarray  # bits


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bins of all trigrams that hold a letter, and each text's bounds among them."""
    data, offsets = text_bytes(column)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    x = _LETTER[data].astype(np.uint32)
    grams = (x[:-2] << np.uint32(16)) | (x[1:-1] << np.uint32(8)) | x[2:]
    used = grams != 0x202020
    for cut in (1, 2):  # none runs over the end of a text
        at = offsets[offsets >= cut] - cut
        used[at[at < len(used)]] = False
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum(used, out=before[1:len(used) + 1])
    before[len(used) + 1:] = before[len(used)]
    return ((grams[used] * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64), before[offsets]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in batches_by_size(batch, "text"):
            bins, bounds = _grams(part.column("text"))
            for language, a, b in zip(part.column("lang").to_pylist(), bounds[:-1], bounds[1:]):
                np.add.at(counts.setdefault(language, np.zeros(BINS, np.int64)), bins[a:b], 1)
    for language, n in counts.items():
        used = np.flatnonzero(n)
        yield pa.record_batch([pa.array([language] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(n[used])], ["lang", "bin", "n"])


def codewords(languages: int) -> np.ndarray:
    """Rows of a Hadamard matrix: any two differ in half of their bits.

    Row r has at column c the parity of r & c.  The rows with the fewest bits
    set come first, each single bit among them, so that no two columns split
    the languages alike.  Up to five languages get every possible split.
    """
    size = 1
    while size < min(2 * languages, 2 ** (languages - 1)):
        size *= 2
    rows = sorted(range(size), key=lambda r: (r.bit_count(), r))[:languages]
    return np.array([[1 - 2 * ((r & c).bit_count() % 2) for c in range(1, size)] for r in rows], int)


def train(samples: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", most: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit the bit classifiers to about ``most`` labelled texts, picked evenly by their ids."""
    samples = plain_columns(samples, doc_id=id_col, text=text_col, lang=lang_col).where("text is not null and lang is not null")
    picked = bounded_sample(samples, "doc_id", most)
    counts = picked.select("text", "lang").mapInArrow(_count_grams, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    rates = np.full((len(languages), BINS), 0.5)
    for k, language in enumerate(languages):
        own = counts[counts["lang"] == language]
        rates[k, own["bin"]] += own["n"]
    rates /= rates.sum(axis=1, keepdims=True)
    words = codewords(len(languages)) if languages else np.ones((0, 0), int)
    sides = [[rates[words[:, b] == side].mean(axis=0) for side in (1, -1)] for b in range(words.shape[1])]
    weights = np.array([np.log(yes / no) for yes, no in sides]).reshape(-1, BINS).T
    separation = np.array([((yes - no) * np.log(yes / no)).sum() for yes, no in sides])
    return LanguageModel(languages, words, np.ascontiguousarray(weights, np.float32), separation)


def _decode(model: LanguageModel, evidence: np.ndarray) -> np.ndarray:
    """Each language's share, from the bits' evidence (texts x bits)."""
    loss = np.logaddexp(0, -evidence[:, None, :] * model.codewords[None])
    loss = (loss * model.separation / max(model.separation.mean(), 1e-9) if len(model.separation) else loss).sum(axis=2)
    share = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return share / share.sum(axis=1, keepdims=True)


def _classify(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared.value
        for batch in batches:
            for part in batches_by_size(batch, "text"):
                bins, bounds = _grams(part.column("text"))
                sums = np.stack([group_sums(w[bins].astype(np.float64), bounds) for w in model.weights.T], axis=1) if model.weights.size else np.zeros((part.num_rows, 0))
                n = np.maximum(1, np.diff(bounds))[:, None]
                share = _decode(model, sums / n * np.minimum(n, EVIDENCE_GRAMS)) if model.languages else np.zeros((part.num_rows, 1))
                best, score = share.argmax(axis=1), share.max(axis=1)
                known = [bool(model.languages) and t is not None and any(map(str.isalpha, t)) for t in part.column("text").to_pylist()]
                yield pa.record_batch([part.column("doc_id"), pa.array([model.languages[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                                       pa.array(np.where(known, score, 0.0)), pa.array(np.array(known, bool) & (score < CLEAR_SCORE))],
                                      ["doc_id", "lang_pred", "score", "ambiguous"])
    return run


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: doc_id, lang_pred, score (0 to 1) and ambiguous.

    Null texts and texts without a letter are ``und`` with score 0, as is every
    text if the model has learned no language.  Other columns are ignored.
    """
    docs = plain_columns(docs, doc_id=F.col(id_col).cast("long"), text=text_col)
    return docs.mapInArrow(_classify(docs.sparkSession.sparkContext.broadcast(model)), "doc_id long, lang_pred string, score double, ambiguous boolean")


def is_held_out(id_col: str = "doc_id") -> F.Column:
    """A fixed fifth of the documents, kept out of training to measure accuracy."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_on_documents(docs: DataFrame) -> LanguageModel:
    return train(docs.where(~is_held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the whole table of documents, learned from four fifths of their labels."""
    docs = read_texts(spark, data_dir, "documents")
    found = identify(docs, train_on_documents(docs))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
