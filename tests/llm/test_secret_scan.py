"""Secret spans against Python's regular expressions; all credentials are made up for the test."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import functions as F

from fleetlens.llm import secret_scan
from fleetlens.llm.secret_scan import MARK, document_secrets, find_secrets, redact, redact_pieces, train, train_on_documents

BASE = [(re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[2]) >= 6),
        (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20), (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24)]


def base_spans(text: str | None) -> list[tuple[int, int, int]]:
    return sorted((m.start(), k, m.end()) for k, (pattern, keep) in enumerate(BASE) for m in pattern.finditer(text or "") if keep(m))


def made_up_texts() -> list[str | None]:
    rng = random.Random(2)
    parts = ["token", "Password", "API_KEY", "apikey", '"', "'", " ", " ", ":", "=", "abc", "abcdef123", "AKIA", "ABCDEFGHIJ0123456789", "0123456789abcdef" * 2,
             "é", "😀", "\n", "deadbeef", "secret=", "x" * 7]
    return [None, "", "token=token=abcdefgh", 'token = "token": abcdefgh', "AKIAAKIA" + "A" * 20] + [
        "".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(1500)] + ["token=abcdef " * 3000]


def models(spark):
    rng = random.Random(4)
    random_one = lambda: "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(30))
    ordinary = lambda: "_".join(rng.choice(["user", "account", "total", "update", "counter", "number", "find", "order"]) for _ in range(5))
    rows = [(random_one(), True) for _ in range(600)] + [(ordinary(), False) for _ in range(600)] + [(None, True), ("x", None)]
    return train(spark.createDataFrame(rows, "value string, is_secret boolean")), random_one, ordinary


def test_known_formats_equal_python(spark):
    rows = [(i, t, 0) for i, t in enumerate(made_up_texts())]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, base int"), [0.0] * 68 * 68).collect()
    assert len(found) == len(rows)
    for r in found:
        assert [(s.start, s.kind, s.end) for s in r.spans] == base_spans(rows[r.doc_id][1])


def test_random_strings_stand_out(spark):
    ratios, random_one, ordinary = models(spark)
    rows = [(i, f"é {random_one() if i % 2 else ordinary()} end") for i in range(400)]
    found = {r.doc_id: r.spans for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), ratios).collect()}
    assert sum(bool(found[i]) for i in range(1, 400, 2)) >= 190
    assert sum(bool(found[i]) for i in range(0, 400, 2)) <= 2


def test_bare_keys_in_documents(spark, tmp_path):
    """Keys without a known form are found, though one source holds a thousand of them; identifiers are not."""
    rng = random.Random(6)
    forms = [(string.ascii_letters + string.digits, 40), (string.ascii_letters + string.digits + "+/", 44), (string.ascii_lowercase + string.digits, 32)]
    key = lambda form: "".join(rng.choices(form[0], k=form[1]))
    names = ["internationalization", "MAX_CONNECTION_RETRY_COUNT", "getElementsByClassName", "/articles/2024/05/how-to-configure-your-router", "-" * 30, "x" * 24]
    texts = [f"The value is {key(forms[i % 3])} here." for i in range(1300)] + [f"The name is {name} here." for name in names] + ["The token = " + "0a" * 20] * 300
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r.spans for r in document_secrets(spark, str(tmp_path)).collect()}
    for k, form in enumerate(forms):
        assert sum(found[i] == f"random:13:{13 + form[1]}" for i in range(k, 1300, 3)) >= 425
    assert not any(found[1300 + i] for i in range(len(names)))


HARMLESS = """AbstractSingletonProxyFactoryBean 550e8400-e29b-41d4-a716-446655440000 ACGTTGCAACGTGACCTGATTGCA MKTAYIAKQRQISFVKSHFSRQLEERLGLIEVQAPILSRV
epajarjestelmallistyttamattomyydellansakaan lentokonesuihkuturbiinimoottoriapumekaanikko konstantynopolitanczykowianeczka dziewiecsetdziewiecdziesieciodziewiecio
Donaudampfschifffahrtsgesellschaft Rechtsschutzversicherungsgesellschaften anticonstitutionnellement electroencefalografista InvalidRequestParameterException
org/springframework/boot/autoconfigure 2024-05-01T12-30-45-123456 kindercarnavalsoptochtvoorbereidingswerkzaamheden ribonucleicacidpolymerase""".split()


def test_false_alarms_and_hits_of_labelled_strings(spark):
    """Names, sequences and long words of several languages against made-up keys of many forms."""
    rng = random.Random(3)
    forms = [(string.ascii_letters + string.digits, 20), (string.ascii_letters + string.digits + "+/", 44), (string.ascii_lowercase + string.digits, 20),
             (string.ascii_uppercase + string.digits, 20), (string.digits + "ABCDEF", 32)]
    keys = ["".join(rng.choices(alphabet, k=k)) for alphabet, k in forms for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(HARMLESS + keys)), "doc_id long, text string")
    found = {r.doc_id: len(r.spans) for r in find_secrets(docs, train_on_documents(docs.limit(0))).collect()}
    assert sum(found[i] > 0 for i in range(len(HARMLESS))) <= 1
    assert sum(found[i] > 0 for i in range(len(HARMLESS), len(found))) >= 0.97 * len(keys)


def test_long_texts_in_pieces(spark):
    """Spans and redaction of texts that are cut into many pieces."""
    rng = random.Random(9)
    parts = ["token = abcdef1", "password:  'x1y2z3w4'", "secret=", "0a" * 15, "word", "é😀", ",", "\n", " ", " ", "= ", ": ", "AKIA" + "Q" * 20]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(2_000)) for _ in range(20)] + ["0a" * 4_000, "word " * 900 + "token = " + "b" * 3_000]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), [0.0] * 68 * 68)
    for r in found.select("*", redact(F.col("text"), F.col("spans")).alias("whole"), redact_pieces(F.col("pieces")).alias("joined")).collect():
        assert [(s.start, s.kind, s.end) for s in r.spans] == base_spans(texts[r.doc_id])
        assert r.joined == r.whole


def test_redaction_keeps_the_rest(spark):
    docs = spark.createDataFrame([(1, "é token = abcdef1 and " + "0a" * 12 + "."), (2, "token=" + "0a" * 12), (3, "nothing"), (4, None)], "doc_id long, text string")
    found = find_secrets(docs, [0.0] * 68 * 68).select("doc_id", redact(F.col("text"), F.col("spans")).alias("text")).collect()
    assert dict(found) == {1: f"é token = {MARK} and {MARK}.", 2: f"token={MARK}", 3: "nothing", 4: ""}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert find_secrets(none, train(spark.createDataFrame([], "value string, is_secret boolean"))).collect() == []


def test_training_strings_stay_out_of_plans(spark, monkeypatch, capsys):
    docs = spark.createDataFrame([(1, "some plain words"), (2, "other plain words")], "doc_id long, text string")
    strings = []
    monkeypatch.setattr(secret_scan, "train", strings.append)
    secret_scan.train_on_documents(docs)
    strings[0].explain(True)
    assert len(capsys.readouterr().out) < 10_000 < strings[0].count()
