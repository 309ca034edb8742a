"""Word shingles of very short texts, alone in their batch or table."""

from __future__ import annotations

import pyarrow as pa
import pytest

from fleetlens.llm.decontamination import find_items
from fleetlens.llm.jaccard_join import near_duplicates
from fleetlens.llm.line_quality import clean_lines
from fleetlens.llm.words import distinct_shingles

WORDS = "hello big world with few words".split()


@pytest.mark.parametrize("n", range(7))
def test_shingles_do_not_depend_on_the_batch(n):
    text = " ".join(WORDS[:n])
    alone, bounds = distinct_shingles(pa.array([text]))
    among, places = distinct_shingles(pa.array(["some other text of seven words here", text, "more text"]))
    assert bounds.tolist() == [0, max(min(n, 1), n - 4)]
    assert alone.tolist() == among[places[1]:places[2]].tolist()


@pytest.mark.parametrize("n", [2, 3])
def test_tables_of_one_short_text(spark, n):
    docs = spark.createDataFrame([(1, " ".join(WORDS[:n]))], "doc_id long, text string").coalesce(1)
    assert [tuple(r) for r in near_duplicates(docs).collect()] == [(1, 1, 1)]
    assert clean_lines(docs).count() == 1
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert [r.containment for r in find_items(docs, items).collect()] == [1.0]
