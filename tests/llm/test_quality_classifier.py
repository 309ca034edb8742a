"""Quality scores: accuracy on held-out labels, n-grams against plain Python, odd rows."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from fleetlens.llm import quality_classifier as classifier
from fleetlens.llm.tables import read_texts

TEXTS = ["One two, two two.\nEnd", "", None, "Été 12ab --- ---", "same same same same", "\n\n", "a"]


def plain_grams(text: str | None) -> int:
    """How many distinct tokens and pairs a text has."""
    tokens = re.findall(r"[A-Za-z\u0080-\U0010FFFF]+|[0-9]+|\n+|[^\s0-9A-Za-z\u0080-\U0010FFFF]+", text or "")
    marked = [None if i and t == tokens[i - 1] else t for i, t in enumerate(tokens)]
    return len(set(marked)) + len(set(zip(marked, marked[1:])))


def test_grams_of_each_text():
    bins, bounds = classifier.text_grams(pa.array(TEXTS))
    assert np.diff(bounds).tolist() == [plain_grams(t) for t in TEXTS]
    for k, text in enumerate(TEXTS):
        alone, _ = classifier.text_grams(pa.array([text], pa.string()))
        assert alone.tolist() == bins[bounds[k]:bounds[k + 1]].tolist()


def test_held_out_accuracy(spark, medium_dir):
    found = classifier.document_quality_scores(spark, medium_dir)
    labels = read_texts(spark, medium_dir, "labels")
    held = found.where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r for r in held if r.quality == q] for q in (1, 0))
    assert len(good) > 50 and len(bad) > 5
    assert sum(r.predicted for r in good) >= 0.95 * len(good)
    assert sum(r.predicted for r in bad) <= 0.35 * len(bad)
    assert found.count() == read_texts(spark, medium_dir, "documents").count()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "fine words here", 5.0), (1, "fine words here", 5.0), (2, "%%% ### %%%", 5.0), (3, None, 5.0), (None, "x", 5.0), (4, "", 5.0), (5, "%%% " * 200_000, 5.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (9, 1), (3, None), (None, 1), (4, 7)], "doc_id long, quality int")
    model = classifier.train(docs, labels)
    scores = {(r.doc_id, r.score, r.predicted) for r in classifier.score_quality(docs, model).collect()}
    assert len(scores) == 6 and all(0 <= s <= 1 and p == (s >= 0.7) for _, s, p in scores)
    by_id = {i: s for i, s, _ in scores}
    assert by_id[1] > by_id[2] and by_id[3] == by_id[4]

    untrained = classifier.train(docs, labels.limit(0))
    assert {r.score for r in classifier.score_quality(docs, untrained).collect()} == {0.5}
    assert classifier.score_quality(docs.limit(0), model).count() == 0
