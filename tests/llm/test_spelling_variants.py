"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fleetlens.llm import spelling_variants as spelling

SCHEMA = "doc_id long, text string, word string, n long"
ALPHABET = "abeéß"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def brute_force(texts: list[str | None]) -> dict[str, tuple]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), "\n".join(t or "" for t in texts))
    n = {w: k for w, k in Counter(re.findall("[a-zÀ-ÿ]+", lowered)).items() if len(w) >= 6 and k >= 5}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        forms[w] = best if best and n[best] >= 5 * n[w] else None
    found = {}
    for w in n:
        root = w
        while forms[root]:
            root = forms[root]
        found[w] = (forms[w], root, n[w], len(near[w]), n.get(forms[w]))
    return found


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices(ALPHABET, k=rng.randint(5, 8))) for _ in range(300)]
    words += [w[:3] + rng.choice(["", "a", "ab"]) + w[4:] for w in words] + ["x" * 3_000, "x" * 3_001]
    texts = [" ".join([w] * rng.choice([1, 4, 5, 6, 30, 150, 800])) for w in words]
    return [*texts, None, "", "É" * 6 + " " + "é" * 6, "éÉéÉéÉ " * 5, "one23two " * 9, "ABCDEF, abcdef; " * 3, "abcdéf×ghijkl " * 5]


@pytest.mark.parametrize("tile", [spelling.TILE_LETTERS, 60])
def test_variants_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE_LETTERS", tile)
    texts = made_up_texts()
    docs = spark.createDataFrame([(k % 50 or None, t, "clash", 1) for k, t in enumerate(texts)], SCHEMA)
    expected = brute_force(texts)
    assert sum(v[0] is not None for v in expected.values()) > 20 and any(v[0] != v[1] for v in expected.values() if v[0])
    found = spelling.spelling_variants(docs).collect()
    assert {r.word: tuple(r)[1:] for r in found} == {w: v for w, v in expected.items()} and len(found) == len(expected)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(1, None, "x", 1), (2, "short words", "x", 1)], SCHEMA)).collect() == []
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
