"""Language identification: held-out accuracy and odd texts."""

from __future__ import annotations

import numpy as np

from fleetlens.llm.language_id import codewords, document_languages, identify, train
from fleetlens.llm.tables import read_texts


def test_codewords_differ_in_half_of_their_bits():
    for n in (2, 3, 4, 9, 40):
        words = codewords(n)
        least = min((words[a] != words[b]).sum() for a in range(n) for b in range(a))
        assert 2 * least >= words.shape[1] - 1


def test_no_two_bits_split_the_languages_alike():
    for n in (2, 3, 4, 5, 9, 40):
        words = codewords(n)
        splits = np.unique(words * words[0], axis=1)
        assert splits.shape == words.shape and not (splits == 1).all(axis=0).any()
    assert codewords(4).shape == (4, 7)


def test_held_out_accuracy(spark, medium_dir):
    found = document_languages(spark, medium_dir)
    right, n = (found.where("held_out").join(read_texts(spark, medium_dir, "documents"), "doc_id")
                .selectExpr("count_if(lang = lang_pred)", "count(*)").first())
    assert n > 100 and right >= 0.97 * n


def test_odd_texts(spark):
    samples = spark.createDataFrame([("the cat and the dog", "en", 1), ("der hund und die katze", "de", 2), (None, "fr", 3), ("x", None, 4)], "text string, lang string, doc_id int")
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "the dog"), (5, "ß"), (6, "der " * 50_000), (None, "the cat")], "doc_id long, text string")
    model = train(samples)
    found = {r.doc_id: r for r in identify(docs, model).collect()}
    assert [found[k].lang_pred for k in (1, 2, 3, 4, 6, None)] == ["und", "und", "und", "en", "de", "en"]
    assert found[5].lang_pred in ("en", "de") and all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in identify(docs, train(samples.limit(0))).collect()} == {"und"}
    assert {r.lang_pred for r in identify(docs.where("doc_id = 4"), train(samples.where("lang = 'en'"))).collect()} == {"en"}
    assert identify(docs.limit(0), model).collect() == []
