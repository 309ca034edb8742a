"""Line-first cleaning of documents.

Every line is judged on its own: lines of navigation, of symbols or shouting,
lines without punctuation, lines already seen in the document and boilerplate
(rights, licenses, cookies, subscriptions) are removed.  So are menus with one
item per line, which show only as several short lines in a row.
A document that loses more than ``MOST_LOST`` of its text that way is rejected,
as is one with too few words or too many repeated passages.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import plain_columns, read_texts
from fleetlens.llm.words import batches_by_size, find_words, group_sums, hash_spans, hash_words, mix, shingle_hashes, text_bytes

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
MOST_LOST = 0.5
SYMBOLS_PER_WORD = 0.3
SHOUTED_SHARE = 0.7
LONG_LINE_WORDS = 8
WINDOW = 5
MENU_LINES = 3
MENU_ITEM_WORDS = 3
WORDS_PER_PHRASE = 25  # a longer line needs more boilerplate phrases, so that prose may mention one

# In English, German, French and Spanish.
BOILERPLATE = "|".join([
    r"all rights reserved|alle rechte vorbehalten|tous droits réservés|(todos los )?derechos reservados|(©|\(c\)|copyright) *(©|\(c\))? *(19|20)\d\d",
    r"(licen[sc]ed|released|available|distributed) under (the|a|an|cc|gnu|mit|apache|bsd|creative)\b.{0,60}(licen[sc]e|\d\.\d)|lizenziert unter|unter der .{0,40}lizenz|sous licence|bajo (la |una )?licencia",
    r"\buses? (of )?cookies|(accept|reject|allow|manage) (all )?cookies|cookies? (policy|settings|preferences|notice)|(verwende[nt]|nutz(en|t)) (wir )?cookies|cookies (akzeptieren|ablehnen|zulassen)"
    r"|cookie-(einstellungen|richtlinie)|utilis(e|ons|ent) des cookies|(accepter|refuser|gérer) (tous )?les cookies|(usa|usamos|utiliza|utilizamos) cookies|(aceptar|rechazar) (todas )?(las )?cookies|política de cookies",
    r"subscribe (now|today|to (our|the|this))\b|(sign up|register) (for|to) (our|the) (\w+ )?(newsletter|mailing list|updates)|newsletter (abonnieren|bestellen)|abonnieren sie|abonnez-vous|inscrivez-vous à (la|notre) newsletter"
    r"|suscríb(ete|ase)",
    r"terms (of (use|service)|and conditions)|privacy policy|datenschutzerklärung|nutzungsbedingungen|politique de confidentialité|conditions d['’]utilisation|política de privacidad|(términos|condiciones) de uso",
])


def _class(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOL = _class(b"#*$%&|<>")
_DIGIT = _class(b"0123456789")

_LETTER, _UPPER, _PUNCTUATION = 1, 2, 4
_MARKS = re.compile("FULL STOP|COMMA|COLON|QUESTION MARK|EXCLAMATION MARK|ELLIPSIS|DANDA|SHAD|KHAN|LITTLE SECTION|SIGN SECTION")

COLUMNS = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(),
           "n_lines": pa.int64(), "n_lines_removed": pa.int64(), "lost_share": pa.float64()}


def _repeated_words(hashes: np.ndarray, text_of: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the words in windows that it holds twice or more."""
    own = hashes ^ mix(text_of.astype(np.uint64))
    in_order = np.sort(own)
    twice = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(twice):
        return np.zeros(len(first) - 1, np.int64)
    at = np.flatnonzero(np.isin(own, twice))
    start = first[text_of[at]] + at - np.searchsorted(text_of, text_of[at])
    covered = np.zeros(first[-1] + 1, np.int64)
    np.add.at(covered, start, 1)
    np.add.at(covered, np.minimum(start + WINDOW, first[text_of[at] + 1]), -1)
    return group_sums((np.cumsum(covered)[:-1] > 0).astype(np.int64), first)


@lru_cache(1)
def _character_kinds() -> np.ndarray:
    """For every code point, whether it is a letter, upper-case, or punctuation of sentences.

    Thai and Lao end sentences without a mark, so their letters count as punctuation too.
    """
    kinds = np.zeros(sys.maxunicode + 1, np.uint8)
    for k in range(sys.maxunicode + 1):
        category = unicodedata.category(chr(k))
        if category[0] == "L":
            kinds[k] = _LETTER | _UPPER * (category == "Lu") | _PUNCTUATION * (0x0E00 <= k < 0x0F00)
        elif category == "Po" and _MARKS.search(unicodedata.name(chr(k))):
            kinds[k] = _PUNCTUATION
    return kinds


def _kinds(data: np.ndarray) -> np.ndarray:
    """The kinds of each character at its first byte, 0 at the others."""
    if not len(data) or data.max() < 0x80:
        return _character_kinds()[data]
    kinds = np.zeros(len(data), np.uint8)
    kinds[(data & 0xC0) != 0x80] = _character_kinds()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    return kinds


def _boilerplate_phrases(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per line, how often BOILERPLATE matches; only white space may lie between two lines."""
    lines = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
    return pc.count_substring_regex(lines, BOILERPLATE, ignore_case=True).to_numpy()


def _in_menus(short: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Whether each line is one of MENU_LINES or more short lines in a row."""
    changed = np.ones(len(short), bool)
    changed[1:] = (short[1:] != short[:-1]) | (text_of[1:] != text_of[:-1])
    run = np.cumsum(changed) - 1
    return short & (np.bincount(run)[run] >= MENU_LINES)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batches_by_size(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            words = find_words(data, offsets)
            visible = np.ones(len(data) + 1, np.int64)
            visible[:-1] = (data & 0xC0) != 0x80
            inside = np.zeros(len(data) + 1, np.int64)
            np.add.at(inside, words.start, 1)
            np.add.at(inside, words.end, -1)
            visible[:-1] *= np.cumsum(inside)[:-1]
            symbol = _SYMBOL[data].astype(np.int64)

            feeds = np.flatnonzero(data == 0x0A)
            starts = np.unique(np.concatenate([offsets[:-1], feeds + 1]))
            starts = starts[starts < len(data)]
            text_of = np.searchsorted(offsets, starts, "right") - 1
            ends = np.minimum(np.append(feeds, len(data))[np.searchsorted(feeds, starts)], offsets[text_of + 1])
            bounds = np.searchsorted(words.start, np.stack([starts, ends]))
            used = bounds[1] > bounds[0]
            starts, ends, text_of, bounds = starts[used], ends[used], text_of[used], bounds[:, used]
            total = lambda x: np.concatenate([[0], np.cumsum(x)])
            within = lambda x: (lambda s: s[ends] - s[starts])(total(x))

            line = hash_spans(data, starts, ends) ^ mix(text_of.astype(np.uint64))
            _, earliest = np.unique(line, return_index=True)
            repeated = np.ones(len(line), bool)
            repeated[earliest] = False

            n_words, chars = bounds[1] - bounds[0], within(visible[:-1])
            kinds = _kinds(data)
            letters, upper, marks = (within((kinds & kind) > 0) for kind in (_LETTER, _UPPER, _PUNCTUATION))
            unpunctuated = marks == 0
            item = unpunctuated & (n_words <= MENU_ITEM_WORDS) & (within(_DIGIT[data]) == 0)
            removed = (repeated | (_boilerplate_phrases(data, starts) * WORDS_PER_PHRASE >= n_words) | _in_menus(item, text_of) | (within(symbol) >= SYMBOLS_PER_WORD * n_words)
                       | ((upper >= SHOUTED_SHARE * letters) & (letters > 0) & (n_words > 1))
                       | ((n_words >= LONG_LINE_WORDS) & unpunctuated))

            lines = np.searchsorted(text_of, np.arange(len(offsets)))
            n_chars = group_sums(visible[:-1], offsets)
            lost = group_sums(chars * removed, lines)
            hashes, owner = shingle_hashes(hash_words(words, lower=False), words.first, WINDOW)
            found = {"n_words": words.counts, "word_chars": n_chars, "n_symbols": group_sums(symbol, offsets),
                     "n_dup_lines": group_sums(repeated.astype(np.int64), lines), "n_repeat_words": _repeated_words(hashes, owner, words.first),
                     "n_lines": np.diff(lines), "n_lines_removed": group_sums(removed.astype(np.int64), lines), "lost_share": lost / np.maximum(1, n_chars)}
            left = [b"\n".join(data[starts[k]:ends[k]].tobytes() for k in range(a, b) if not removed[k]).decode() for a, b in zip(lines[:-1], lines[1:])]
            yield pa.record_batch([part.column("doc_id"), pa.array(left, pa.string()), *(pa.array(v, COLUMNS[k]) for k, v in found.items())],
                                  ["doc_id", "text", *found])


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every whole text by its lines.

    Returns one row per row of ``docs``: doc_id, text (the lines left), the
    counts in ``COLUMNS``, base_failed (too few words, or too many of them in
    repeated passages) and kept.  Null texts are empty and fail.  Lines without
    words are never left.  Other columns of ``docs`` are ignored.
    """
    docs = plain_columns(docs, doc_id=F.col(id_col).cast("long"), text=text_col)
    kinds = ", ".join(f"{k} {'double' if v == pa.float64() else 'long'}" for k, v in COLUMNS.items())
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (docs.mapInArrow(_judge, f"doc_id long, text string, {kinds}").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= MOST_LOST)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line rules and their verdict for the whole table of documents."""
    return clean_lines(read_texts(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lines", "n_lines_removed", "lost_share")
