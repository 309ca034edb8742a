"""Token ids and counts of whole texts from public tokenizer files.

Encoding a long text again and again splits it into the same words.  The
encoders here cut texts where the tokenizer's own rules never join the two
sides, encode each distinct part once per task and put the results together.
They remember ``KNOWN_WORDS`` words or twice ``MEMO_PARTS`` parts at most, and
those of the texts at hand.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from fleetlens.llm.words import shared_values

MEMO_PARTS = 120_000
KNOWN_WORDS = 120_000
ENCODED_AT_ONCE = 2_000
WORDS_A_LINE = 50

_INNER_SPACE = re.compile(r"\s \s|\s \Z")
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_LATIN = "[A-Za-zÀ-ÖØ-öø-ÿ]"
# Byte-level vocabularies write bytes as Latin-1 characters, but for those that are no
# visible ones; of these, small Latin letters hold the last bytes of three letters.
_RENAMED = [(c.encode()[1:].decode("latin-1"), ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0][1]) for c in "ßàí"]
_MARKS_AFTER_WORD = f"({_LATIN})([-!#$%&*+,./:;=?~]+)( |$)"  # no mark that ends a special string


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The content of tokenizer file ``name``; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Memo:
    """Values of text parts, worked out in batches for parts that are new."""

    def __init__(self, encode: Callable[[list[str]], Iterable]):
        self.values: dict = {}
        self.older: dict = {}
        self.encode = encode

    def lookup(self, parts: list[list[str]]) -> Callable:
        """A function that gives the value of any part in ``parts``."""
        if len(self.values) > MEMO_PARTS:  # common parts come back from the older half
            self.older, self.values = self.values, {}
        missing = set().union(*parts).difference(self.values)
        self.values.update((part, self.older[part]) for part in missing if part in self.older)
        new = [part for part in missing if part not in self.older]
        self.values.update(zip(new, self.encode(new)))
        return self.values.__getitem__


def _load(content: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encodings(tokenizer: Tokenizer, texts: list[str], at_once: int = ENCODED_AT_ONCE) -> Iterator[Encoding]:
    for at in range(0, len(texts), at_once):
        yield from tokenizer.encode_batch_fast(texts[at:at + at_once], add_special_tokens=False)


def _byte_strings(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Cut 32-bit ids behind each of ``ends``."""
    offsets = np.zeros(len(ends) + 1, np.int64)
    offsets[1:] = 4 * ends
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])


class WordIds:
    """Ids of texts under a tokenizer that drops white space between words.

    Texts are cut at spaces and line feeds and before the marks that end a word;
    each part's ids are those it has anywhere, so joined they are the ids of the
    whole text.  Words of Latin letters need none of the tokenizer's steps before
    the merges but lower-casing.  They are encoded many at a time; the tokens
    that close a word tell where the next one begins.

    Cutting, looking up and joining work on Arrow columns, so that a word costs
    Python time only when it is new.  The ``KNOWN_WORDS`` last seen are remembered.
    """

    def __init__(self, content: str):
        self.tokenizer = _load(content)
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        vocabulary = self.merges.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith(self.tokenizer.model.end_of_word_suffix)]] = True
        self.known, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def _whole(self, words: list[str]) -> pa.Array:
        found = [np.array(e.ids, np.uint32) for e in _encodings(self.tokenizer, words)]
        return _byte_strings(np.concatenate([np.zeros(0, np.uint32), *found]), np.cumsum([len(ids) for ids in found], dtype=np.int64))

    def _letters(self, words: list[str]) -> pa.Array:
        joined = "\n".join(" ".join(words[at:at + WORDS_A_LINE]) for at in range(0, len(words), WORDS_A_LINE)).encode().decode("latin-1")
        for byte, written in _RENAMED:
            joined = joined.replace(byte, written)
        encodings = _encodings(self.merges, joined.split("\n"), ENCODED_AT_ONCE // WORDS_A_LINE)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encodings), np.uint32)
        return _byte_strings(ids, np.flatnonzero(self.closes[ids]) + 1)

    def _lookup(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words."""
        latin = pc.match_substring_regex(words, f"^{_LATIN}+$")
        spelled = pc.if_else(latin, pc.utf8_lower(words), words).dictionary_encode()
        words = spelled.dictionary
        latin = pc.match_substring_regex(words, f"^{_LATIN}+$").to_numpy(zero_copy_only=False)
        place = pc.index_in(words, self.known).fill_null(-1).to_numpy().astype(np.int64)
        new, ids, n = place < 0, [self.ids], len(self.known)
        unused = np.ones(n, bool)
        unused[place[~new]] = False
        for rows, encode in ((np.flatnonzero(new & latin), self._letters), (np.flatnonzero(new & ~latin), self._whole)):
            place[rows] = n + np.arange(len(rows))
            ids.append(encode(words.take(pa.array(rows)).to_pylist()))
            n += len(rows)
        ids = pa.concat_arrays(ids).take(pa.array(place))
        room = max(0, KNOWN_WORDS - len(words))
        self.known, self.ids = (pa.concat_arrays([now.slice(0, KNOWN_WORDS), before.filter(pa.array(unused)).slice(0, room)])
                                for now, before in ((words, self.known), (ids, self.ids)))
        return ids.take(spelled.indices)

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text (null: none)."""
        texts = pc.replace_substring(pa.array(texts).cast(pa.large_string()).fill_null(""), "\n", " ")
        parts = pc.split_pattern(pc.replace_substring_regex(texts, _MARKS_AFTER_WORD, r"\1 \2\3"), " ")
        words = parts.flatten().dictionary_encode()
        _, offsets, data = self._lookup(words.dictionary).take(words.indices).buffers()
        ends = np.frombuffer(offsets, np.int64)[parts.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]


WORD_IDS = "word ids"


def word_ids(content: str) -> WordIds:
    """The encoder of this process; tasks that follow one another share what it remembers."""
    kept = shared_values.get(WORD_IDS)
    if kept is None or kept[0] != content:
        kept = shared_values[WORD_IDS] = content, WordIds(content)
    return kept[1]


class ByteCounts:
    """Token counts under a byte-level tokenizer that joins a space to the word after it.

    Texts are cut before single spaces between two words.  A space inside a
    longer run of white space stays with its neighbours.
    """

    def __init__(self, content: str):
        tokenizer = _load(content)
        count = lambda texts: map(len, _encodings(tokenizer, texts))
        self.first = Memo(count)
        self.later = Memo(lambda new: count([" " + p for p in new]))

    def count(self, texts: list[str]) -> list[int]:
        parts = [(_SAFE_SPACE.split(t) if _INNER_SPACE.search(t) else t.split(" ")) for t in texts]
        heads = [p.pop(0) for p in parts]
        first, later = self.first.lookup([heads]), self.later.lookup(parts)
        return [first(h) + sum(map(later, p)) for h, p in zip(heads, parts)]
