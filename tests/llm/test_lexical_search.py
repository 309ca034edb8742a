"""Ranked search against scoring every document in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest

from fleetlens.llm import lexical_search
from fleetlens.llm.tables import read_texts

SCHEMA = "doc_id long, text string, score string"


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs: list[tuple], items: list[tuple], best: int = 20) -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs]
    N, L = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        asked = Counter(terms(text))
        scores = []
        for i, c in counts:
            m = 75 + 25 * sum(c.values()) * N // max(1, L)
            score = sum(k * math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t, k in asked.items() if c[t])
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(rows)


def made_up_documents() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(2)
    words = [f"w{k}" for k in range(400)]
    common = [1 / (k + 1) for k in range(400)]
    docs = [(k, " ".join(rng.choices(words, common, k=rng.choice([3, 20, 80, 300])))) for k in range(700)]
    docs += [(k + 1000, docs[5][1]) for k in range(30)] + [(5, docs[5][1]), (900, None), (901, ""), (902, "--- !!"), (903, "W1 w1,W1;w2 été ÉTÉ"), (904, "w3 " * 50_000)]
    items = [(k, " ".join(rng.choices(words, common, k=rng.choice([1, 5, 40])))) for k in range(40)]
    return docs, items + [(50, docs[5][1]), (51, "été été"), (52, None), (53, "unknown words"), (54, "w1")]


@pytest.mark.parametrize("query_terms", [lexical_search.QUERY_TERMS, 100])
def test_ranks_equal_brute_force(spark, monkeypatch, query_terms):
    docs, items = made_up_documents()
    monkeypatch.setattr(lexical_search, "HEAPS_AT_ONCE", 2)
    table = spark.createDataFrame([(i, t, "clash") for i, t in docs], SCHEMA).repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = lexical_search.search(table, asked, query_terms=query_terms)
    assert sorted(map(tuple, found.collect())) == brute_force(docs, items)


def test_table_of_documents(spark, small_dir):
    docs, items = (sorted(map(tuple, read_texts(spark, small_dir, n).select(i, "text").collect())) for n, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, lexical_search.ranked_documents(spark, small_dir).collect())) == brute_force(docs, items)


def test_heaps_over_many_segments(monkeypatch):
    """One task's heaps are the same however its documents are cut into segments and blocks."""
    docs, items = made_up_documents()
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCUMENTS", 50)
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    asked = pa.record_batch([[i for i, _ in items], [t for _, t in items]], ["item_id", "text"])
    rows = [SimpleNamespace(**r) for batch in lexical_search._query_terms(iter([asked])) for r in batch.to_pylist()]
    queries = SimpleNamespace(value=lexical_search._read_queries(rows))
    batch = pa.record_batch([[i for i, _ in docs], pa.array([t for _, t in docs])], ["doc_id", "text"])
    counted = {r["place"]: r["n"] for r in next(lexical_search._count(queries)(iter([batch]))).to_pylist()}
    corpus = lexical_search.Corpus(counted[-1], counted[-2], lexical_search._weights(counted, len(queries.value.terms)))
    found = [tuple(r.values()) for b in lexical_search._search(queries, corpus, 20)(iter([batch])) for r in b.to_pylist()]
    assert sorted(found) == sorted((item, i, s) for item, _, i, s in brute_force(docs, items))


def test_empty_tables(spark):
    _, items = made_up_documents()
    none = spark.createDataFrame([], SCHEMA)
    asked = spark.createDataFrame(items + [(None, "w1")], "item_id long, text string")
    assert lexical_search.search(none, asked).collect() == []
    assert lexical_search.search(spark.createDataFrame([(1, "w1", ""), (None, "w1", "")], SCHEMA), asked.limit(0)).collect() == []
    found = lexical_search.search(spark.createDataFrame([(1, "w1", ""), (None, "w1", "")], SCHEMA), asked.where("item_id = 54")).collect()
    assert [r.doc_id for r in found] == [1]
