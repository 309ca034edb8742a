"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from fleetlens.llm.jaccard_join import near_duplicates

SCHEMA = "doc_id long, text string, set_id string"


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def brute_force(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(text) for i, text, _ in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_documents() -> list[tuple]:
    """Copies with a growing number of changed words around three texts, and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows: list[tuple] = []
    for length in (12, 60, 150):
        base = [rng.choice(words) for _ in range(length)]
        for k in range(30):
            copy = list(base)
            for _ in range(k // 6):
                copy[rng.randrange(length)] = rng.choice(words)
            rows.append((len(rows) + 100, " ".join(copy), "x"))
    passage = " ".join(rng.choice(words) for _ in range(20))
    for k in range(20):
        rows.append((len(rows) + 100, passage + " " + " ".join(rng.choice(words) for _ in range(60)), "y"))
    odd = [None, "", " \t\n", "one", "One", "one two", "a b c d", "a b c d e", "A  b\nc\td e", "Été a b c d", "été a b c d",
           "a b c", "long " * 30_000, "long " * 20]
    return rows + [(i, t, None) for i, t in enumerate(odd)]


def test_groups_equal_brute_force(spark):
    rows = made_up_documents()
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows)
    assert len(found) == len(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
