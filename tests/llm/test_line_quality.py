"""Counts by line and window against plain Python; verdicts on made-up pages."""

from __future__ import annotations

import random
import re
from collections import Counter

from fleetlens.llm.line_quality import clean_lines


def by_hand(text: str | None) -> tuple[int, ...]:
    text = text or ""
    find = lambda s: re.findall(r"[^\x20\x09-\x0D]+", s)
    words = find(text)
    lines = [x for x in text.split("\n") if find(x)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_python(spark):
    rng = random.Random(8)
    parts = ["a", "b", "é😀", "c.", "|", "##", "\n", "\n", "\r\n", " ", "  ", "same line here\n", "x" * 9, "\t"]
    texts = [None, "", "\n", " \n\n ", "a", "a\n", "\na\na", "a b c d e a b c d e", "w " * 50_000, "\n".join(["line"] * 3000)]
    texts += ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(80))) for _ in range(1500)]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    found = clean_lines(spark.createDataFrame(rows, "doc_id long, text string, n_words int")).collect()
    assert len(found) == len(rows)
    for r in found:
        counts = r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words
        assert counts == by_hand(texts[r.doc_id]), texts[r.doc_id]
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0]) and not (r.base_failed and r.kept)


def test_lines_decide(spark):
    prose = "The first line says something, at some length, about nothing much.\nThe second one goes on in the same way and ends."
    rows = [(1, prose), (2, prose + "\nHome | About | Contact | Login"), (3, "Home | About | News | Sport | Contact | Login | Imprint\nBuy now."),
            (4, "\n".join("SALE TODAY ONLY IN ALL OUR SHOPS NUMBER %d!" % i for i in range(9)))]
    found = {r.doc_id: r for r in clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k].kept for k in (1, 2, 3, 4)] == [True, True, False, False]
    assert found[1].text == found[2].text == prose
    assert clean_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_boilerplate_and_menus_go(spark):
    prose = "The first line says something, at some length, about nothing much.\nThe second one goes on in the same way and ends."
    boilerplate = ["All rights reserved.", "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.", "Released under the MIT License.",
                   "Licensed under the Apache License, Version 2.0.", "We use cookies to improve your visit.", "Subscribe to our newsletter!", "Alle Rechte vorbehalten.", "© 2024 Example Ltd."]
    kept = ["She baked cookies, and he ate them.", "They reserved all the rooms.", "Salt\nPepper", "The board said, after " + "a long and careful talk, " * 9 + "that the privacy policy would change."]
    texts = [f"{prose}\n{line}" for line in boilerplate] + [f"Home\nAbout us\n\nContact\n{prose}"] + [f"{prose}\n{line}" for line in kept] + ["\n".join(["Home", "News", "Contact", *boilerplate])]
    found = {r.doc_id: r for r in clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i].text for i in range(10)] == [prose] * 10
    assert [found[i].text for i in range(10, 14)] == texts[10:14]
    assert found[14].text == "" and not found[14].base_failed and not found[14].kept


def test_lines_in_other_scripts(spark):
    kept = ["Компания IBM сегодня представила новый компьютер для школ и университетов страны.", "Η εταιρεία IBM παρουσίασε σήμερα έναν νέο υπολογιστή για τα σχολεία.",
            "きょう IBM は 新しい 計算機 を 学校 の ために 発表 しました。", "यह कंपनी आज नए स्कूलों के लिए एक नया कंप्यूटर लेकर आई है।",
            "บริษัท นี้ เปิดตัว คอมพิวเตอร์ ใหม่ สำหรับ โรงเรียน และ มหาวิทยาลัย ทั่วประเทศ"]
    removed = ["РАСПРОДАЖА ТОЛЬКО СЕГОДНЯ ВО ВСЕХ НАШИХ МАГАЗИНАХ И НА САЙТЕ КОМПАНИИ!", "यह कंपनी आज नए स्कूलों के लिए एक नया कंप्यूटर लेकर आई है"]
    found = {r.doc_id: r for r in clean_lines(spark.createDataFrame(list(enumerate(kept + removed)), "doc_id long, text string")).collect()}
    assert [found[i].text for i in range(7)] == kept + ["", ""]
    assert [found[i].kept for i in range(7)] == [True] * 5 + [False] * 2
