"""Packing and token counts against the tokenizer library on whole texts."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlens.llm import tokens
from fleetlens.llm.packing import CAPACITY, pack_documents, plan_places
from fleetlens.llm.token_counts import count_tokens
from fleetlens.llm.tokens import ByteCounts, WordIds, tokenizer_json

ODD = [None, "", " ", "\n\n", "a", "A  b", "a   b", "a\n b", "a \n b\n  c \n\n d ", "end ", "end  ", "\t tab\tx", "it's they'll",
       "x<|endoftext|>y <|endoftext|> z<|startoftext|>", "é ́a   b c\x1cd", "日本語 のテキスト。", "😀 😀😀 1234 12 3", "Σ ΟΔΟΣ İ",
       "word " * 20_000, "x" * 5_000]


def whole(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def made_up_texts() -> list[str]:
    """Random mixtures of words and white space, made up for the test."""
    rng = random.Random(3)
    parts = ["the", "and", "x1", "don't", " ", " ", " ", "\n", "\t", "  ", ".", ",", "É", " ", "<|", "endoftext|>"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(3000)]


@pytest.mark.parametrize("texts", [[t or "" for t in ODD], made_up_texts()])
def test_parts_give_what_whole_texts_give(texts):
    words, counts = whole("word_bpe_49k.json"), whole("byte_bpe_50k.json")
    assert [np.frombuffer(b, "<u4").tolist() for b in WordIds(tokenizer_json("word_bpe_49k.json")).encode(texts)] == [
        e.ids for e in words.encode_batch(texts, add_special_tokens=False)]
    assert ByteCounts(tokenizer_json("byte_bpe_50k.json")).count(texts) == [len(e.ids) for e in counts.encode_batch(texts, add_special_tokens=False)]


def test_known_words_are_not_encoded_again(monkeypatch):
    given, encodings = Counter(), tokens._encodings

    def counted(tokenizer, texts, *at_once):
        given.update(word for text in texts for word in text.split())
        return encodings(tokenizer, texts, *at_once)

    monkeypatch.setattr(tokens, "_encodings", counted)
    words = WordIds(tokenizer_json("word_bpe_49k.json"))
    for texts in (["Harbour lights, harbour 42", "HARBOUR"], ["Lights 42,", "lights harbour,"]):
        words.encode(texts)
    assert given == dict.fromkeys(["harbour", "lights", "42", "42,", ","], 1)


@pytest.mark.parametrize("most", [0, 1, 5])
def test_forgotten_words_keep_their_ids(monkeypatch, most):
    monkeypatch.setattr(tokens, "KNOWN_WORDS", most)
    words, texts = WordIds(tokenizer_json("word_bpe_49k.json")), [t or "" for t in ODD] + made_up_texts()[:200]
    found = [ids for at in range(0, len(texts), 3) for ids in words.encode(texts[at:at + 3])]
    assert len(words.known) == len(words.ids) <= most
    assert [np.frombuffer(b, "<u4").tolist() for b in found] == [
        e.ids for e in whole("word_bpe_49k.json").encode_batch(texts, add_special_tokens=False)]


def test_packing_round_trip(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(100, "again", "x"), (100, "again", "x"), (None, "no id", "x")]
    found = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, sequence_id string").repartition(3)).collect()
    tokenizer = whole("word_bpe_49k.json")
    expected = Counter()
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), CAPACITY)):
            own = ids[at:at + CAPACITY]
            expected[doc_id, piece, at, len(own), zlib.crc32(np.array(own, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= CAPACITY


def test_few_sequences_for_many_lengths():
    rng = random.Random(1)
    for draw in (lambda: rng.randint(1, 4096), lambda: min(4096, int(rng.lognormvariate(6.5, 1.2)) + 1), lambda: rng.choice([1024, 2560, 500, 7])):
        counts = Counter(draw() for _ in range(30_000))
        places = plan_places(counts, 4096)
        assert Counter({k: sum(h - lo for n, lo, h, _, _ in places if n == k) for k in counts}) == counts
        used = max(s + h - lo for _, lo, h, s, _ in places)
        least = max(-(-sum(k * n for k, n in counts.items()) // 4096), sum(n for k, n in counts.items() if k > 2048))
        assert used <= 1.02 * least + 1


def test_empty_tables(spark, scratch_dir):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(none).collect() == []
    assert count_tokens(none, f"{scratch_dir}/cache").collect() == []


def test_counts_come_from_the_cache(spark, scratch_dir):
    path = f"{scratch_dir}/cache"
    rows = [(i, t, 7) for i, t in enumerate(ODD + ODD[:6])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, content int")
    tokenizer = whole("byte_bpe_50k.json")
    expected = {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows}
    for _ in range(2):
        found = count_tokens(docs, path).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found} == expected and len(found) == len(rows)
        assert all(r.over_limit == (r.n_tokens > 512) for r in found)
    assert spark.read.parquet(path).count() == len({t or "" for t in ODD})
