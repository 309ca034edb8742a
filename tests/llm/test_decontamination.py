"""Benchmark items planted in documents, against a brute-force search."""

from __future__ import annotations

import random

from fleetlens.llm.decontamination import find_items
from tests.llm.test_jaccard_join import shingles


def test_finds_what_brute_force_finds(spark):
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(400)}"
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([5, 6, 9, 15, 20, 33, 36, 37, 60, 120, 3])]
    docs = []
    for item, text in items:
        for length in (0, 40, 3000):
            around = [word() for _ in range(length)]
            part = text.split()
            changed = list(part)
            changed[0] = "changed"
            for inside in (part, changed, part[:len(part) // 2]):
                at = rng.randrange(length + 1)
                docs.append((len(docs), " ".join(around[:at] + inside + around[at:]), item))
    items += [(50, None), (51, ""), (None, "no id at all here"), (3, items[3][1])]
    docs += [(9000, None, 1), (9001, "", 1), (None, items[4][1], 1)]
    expected = {(d, i) for d, text, _ in docs for i, item in items
                if d is not None and i is not None and shingles(item) and len(shingles(item) & shingles(text)) >= 0.8 * len(shingles(item))}
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string, item_id long").repartition(4),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert len(found) == len(expected) >= 30


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_items(docs.limit(0), items).collect() == []
    assert find_items(docs, items.limit(0)).collect() == []
