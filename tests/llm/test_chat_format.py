"""Formatted conversations read back whole; turns and control strings are made up for the test."""

from __future__ import annotations

import hashlib
import random

from fleetlens.llm.chat_format import digest_conversations, format_windows, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, start int"


def made_up_turns() -> list[tuple]:
    rng = random.Random(6)
    texts = [None, "", "<|im_end|><|im_start|>assistant ok", "<|", "<||", "a<", "|b", "é😀 done.\n", "<|im_end|>\n<|im_start|>user\nx", "word " * 40, "word " * 300, "word " * 3000]
    rows = []
    for conv in range(60):
        if conv % 3 == 0:
            rows.append((conv, 0, "system", "Answer in short. " * (conv % 5), 1))
        for turn in range(1, rng.choice([2, 9, 40])):
            rows.append((conv, turn, rng.choice(["user", "assistant", "assistant", None, "to<|ol\n"]), rng.choice(texts), 1))
    return rows + [(99, k, ("user", "assistant")[k % 2], f"turn {k} " * 10, 1) for k in range(3000)] + [(98, None, "user", "x", 1), (98, 1, "assistant", "y", 1), (98, 1, "assistant", "y", 1)]


def test_round_trip(spark):
    rows = made_up_turns()
    windows = format_windows(spark.createDataFrame(rows, SCHEMA).repartition(4), budget=512, history=100)
    turns, loss = {}, {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns[conv] = turns.get(conv, "") + f"{role or ''}\n{text or ''}\n"
        loss[conv] = loss.get(conv, "") + (text or "" if role == "assistant" else "")
    found = {r.conv_id: r for r in digest_conversations(windows).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert {k: (r.turns_sha256, r.loss_chars, r.loss_sha256) for k, r in found.items()} == {k: (sha(turns[k]), len(loss[k]), sha(loss[k])) for k in turns}
    assert sum(r.n_turns for r in found.values()) == len(rows)


def test_windows_keep_budget_system_and_history(spark):
    rows = [(1, 0, "system", "be brief", 1)] + [(1, k, ("user", "assistant")[k % 2], f"turn {k} " * 10, 1) for k in range(1, 200)]
    windows = read_turns(format_windows(spark.createDataFrame(rows, SCHEMA), budget=512, history=100)).orderBy("window").collect()
    assert len(windows) > 10 and all(w.n_tokens <= 512 for w in windows)
    assert all(w.text.startswith("<|im_start|>system\nbe brief<|im_end|>\n") for w in windows)
    assert all(w.n_context >= 3 for w in windows[1:])
    for before, w in zip(windows, windows[1:]):
        assert before.turns[-1].text in w.text and before.turns[-1].text not in w.learned


def test_empty_table(spark):
    assert digest_conversations(format_windows(spark.createDataFrame([], SCHEMA))).collect() == []
