"""Spelling variants: frequent words and their rare neighbours one letter away.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  A word's letters, counted, are a vector; near words have a squared
distance of one or two, and lengths that differ by one at most.  So words are
kept in blocks, and the product of two blocks' count matrices gives the distances
of all their pairs at once.  Only pairs within a distance of two are compared
letter by letter.

A block holds the words of one length with equally many letters of each of
``GROUPS``.  One edit moves a word to one of few neighbouring blocks, so most
blocks never meet.  Large blocks are cut into tiles of ``TILE_LETTERS`` letters,
which bounds the memory of a task whatever the words.  Of each pair of tiles only
a word's number of neighbours and its most frequent one are passed on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import plain_columns, small_side, store

LEAST_LETTERS = 6
LEAST_COUNT = 5
TIMES_MORE_FREQUENT = 5
TILE_LETTERS = 16_384
LATIN = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = LATIN.lower() + "".join(map(chr, range(0xC0, 0x100)))
GROUPS = [LETTERS[k::4] for k in range(4)]
COUNTED = 64  # letters whose codes end in the same six bits are counted together
PAIRS_AT_ONCE = 100_000
BROADCAST_WORDS = 400_000  # pairs of words, some 20 MB

_BLOCK = ["size", *(f"in{k}" for k in range(len(GROUPS) - 1))]
_PARTIAL = "word string, n_near long, near_n long, near string"


def words_of(docs: DataFrame) -> DataFrame:
    """Every run of at least ``LEAST_LETTERS`` Latin letters: doc_id and run, A-Z lower-cased."""
    lowered = F.translate("text", LATIN, LATIN.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(f"[a-zÀ-ÿ]{{{LEAST_LETTERS},}}+"), 0)).alias("run"))


def count_words(words: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """A stored table of the distinct words of at least ``LEAST_LETTERS`` letters with ``least`` occurrences or more: word and n."""
    counts = store(words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least), "words")
    return counts.where(F.length("word") >= LEAST_LETTERS)


def _letters(words: list[str], size: int) -> np.ndarray:
    return np.array(words, f"U{size}").view(np.uint32).reshape(len(words), size)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    n = len(letters)
    places = (letters & (COUNTED - 1)) + COUNTED * np.arange(n, dtype=np.uint32)[:, None]
    return np.bincount(places.ravel(), minlength=n * COUNTED).reshape(n, COUNTED).astype(np.float32 if letters.shape[1] < 2_000 else np.float64)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` is one edit away from that of ``b``, which is as long or one letter longer."""
    if a.shape[1] == b.shape[1]:
        return np.count_nonzero(a != b, axis=1) == 1
    first, last = a != b[:, :-1], (a != b[:, 1:])[:, ::-1]
    size = a.shape[1]
    common = [np.where(d.any(axis=1), d.argmax(axis=1), size) for d in (first, last)]
    return common[0] + common[1] >= size


def near_pairs(left: list[str], right: list[str] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of near words between two lists, or within one.

    The words of a list are equally long, those of ``right`` as long as those of
    ``left`` or one letter longer.
    """
    a = _letters(left, len(left[0]))
    b = a if right is None else _letters(right, len(right[0]))
    x = _letter_counts(a)
    y = x if right is None else _letter_counts(b)
    squared = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1)[None] - 2 * (x @ y.T)
    i, j = np.nonzero(squared <= 2)
    if right is None:
        i, j = i[i < j], j[i < j]
    parts = [slice(k, k + PAIRS_AT_ONCE) for k in range(0, len(i), PAIRS_AT_ONCE)]
    near = np.concatenate([_one_edit(a[i[p]], b[j[p]]) for p in parts]) if parts else np.zeros(0, bool)
    return i[near], j[near]


def _best(own: np.ndarray, other: np.ndarray, words: list[str], counts: np.ndarray) -> Iterator[tuple[int, int, int, str]]:
    """Of each word in ``own`` its number of near words and the most frequent one of them."""
    names = np.array([words[k] for k in other.tolist()])
    order = np.lexsort((names, -counts[other], own))
    places, first, n = np.unique(own[order], return_index=True, return_counts=True)
    for place, k, near in zip(places.tolist(), order[first].tolist(), n.tolist()):
        yield place, near, int(counts[other[k]]), words[other[k]]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [], [], [], []
        for row in range(batch.num_rows):
            one = batch.slice(row, 1)
            left, right = (one.column(c)[0].as_py() for c in ("words", "other_words"))
            n, m = (np.array(one.column(c)[0].as_py() or [], np.int64) for c in ("counts", "other_counts"))
            i, j = near_pairs(left, right)
            if not len(i):
                continue
            if right is None:
                sides = [(np.concatenate([i, j]), np.concatenate([j, i]), left, left, n)]
            else:
                sides = [(i, j, left, right, m), (j, i, right, left, n)]
            for own, other, words, others, frequency in sides:
                for place, *values in _best(own, other, others, frequency):
                    for column, value in zip(found, (words[place], *values)):
                        column.append(value)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(found, (pa.string(), pa.int64(), pa.int64(), pa.string()))], ["word", "n_near", "near_n", "near"])


def _tiles(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Words and counts as lists, one a tile, and the number of tiles of each block."""
    inside = [F.length("word") - F.length(F.translate("word", letters, "")) for letters in GROUPS[:-1]]
    words = words.select("word", "n", F.length("word").alias("size"), *(c.alias(name) for c, name in zip(inside, _BLOCK[1:])))
    blocks = words.groupBy(_BLOCK).agg(F.ceil(F.count("*") * F.col("size") / TILE_LETTERS).alias("tiles"))
    blocks = store(blocks, "blocks")
    tiles = (words.join(small_side(blocks), _BLOCK).withColumn("tile", F.pmod(F.xxhash64("word"), F.col("tiles")))
             .groupBy(*_BLOCK, "tile").agg(F.collect_list(F.struct("word", "n")).alias("list")))
    return tiles.select(*_BLOCK, "tile", F.col("list.word").alias("words"), F.col("list.n").alias("counts")), blocks


def _steps() -> list[list[int]]:
    """How one edit can change a block's columns: a letter more in one group, or from one group to another."""
    groups = len(GROUPS)
    more = [[1, *(int(k == g) for k in range(groups - 1))] for g in range(groups)]
    moved = [[0, *((k == b) - (k == a) for k in range(groups - 1))] for a, b in combinations(range(groups), 2)]
    return more + moved


def near_words(words: DataFrame) -> DataFrame:
    """For every word with near ones: word, n_near, and near with near_n, the most frequent of them.

    ``words`` has distinct values of word, with n.  Of equally frequent near words
    the first in code point order counts.
    """
    tiles, blocks = _tiles(words)
    tiles = store(tiles, "tiles")
    steps = F.explode(F.array(*(F.array(*map(F.lit, s)) for s in _steps()))).alias("step")
    moved = tiles.select("*", steps).select(*((F.col(c) + F.col("step")[k]).alias(c) for k, c in enumerate(_BLOCK)), "words", "counts")
    others = moved.join(blocks, _BLOCK).select(*_BLOCK, F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"), "words", "counts")
    same = tiles.join(blocks, _BLOCK).where("tile < tiles - 1").select(*_BLOCK, F.explode(F.sequence(F.col("tile") + 1, F.col("tiles") - 1)).alias("tile"), "words", "counts")
    met = others.union(same).join(tiles.select(*_BLOCK, "tile", F.col("words").alias("other_words"), F.col("counts").alias("other_counts")), [*_BLOCK, "tile"])
    alone = tiles.select("words", "counts", F.lit(None).cast("array<string>").alias("other_words"), F.lit(None).cast("array<long>").alias("other_counts"))
    found = alone.union(met.select(alone.columns)).mapInArrow(_compare, _PARTIAL)
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to their end.  Each step multiplies the frequency, so chains are short and have no circles."""
    roots = store(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.join(small_side(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), BROADCAST_WORDS), "root", "left")
        further = store(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if further.where("moved").isEmpty():
            return further.select("word", "root")
        roots = further.select("word", "root")


def variants(words: DataFrame, times: int = TIMES_MORE_FREQUENT) -> DataFrame:
    """Group the words of ``words`` (word, n; distinct) by spelling.

    Returns every word with form, its most frequent near word if that is at least
    ``times`` as frequent, and root, the last form that forms lead to (the word
    itself if it has none); and n, n_near and form_n, the form's n.
    """
    near = store(near_words(words), "near").withColumn("is_form", F.lit(True))
    found = store(words.join(near, "word", "left").withColumn("is_form", F.coalesce(F.col("near_n") >= times * F.col("n"), F.lit(False)))
                  .select("word", F.when(F.col("is_form"), F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                          F.when(F.col("is_form"), F.col("near_n")).alias("form_n")), "variants")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spelling variants among the words of whole texts, see ``variants``.

    Null texts have no words; repeated rows count again; other columns of ``docs``
    are ignored.
    """
    runs = words_of(plain_columns(docs, doc_id=id_col, text=text_col))
    return variants(count_words(runs.select(F.col("run").alias("word"))))
