"""Secrets in texts: known formats by pattern, others by how random they look.

Three patterns find credentials of known form.  For all other long strings two
character Markov models are compared: one of random strings, one of ordinary
identifiers and words.  A string whose characters follow one another as random
ones do, by a log-likelihood ratio of at least ``RANDOM_RATIO``, is a secret too.

Both models learn from labelled strings: made-up keys over every alphabet that
keys are written in, and identifiers built from words that several documents
share.  A long string found in a text is never an example itself, as it may be a
key.  Everything runs as Spark expressions; positions count Unicode code points.
"""

from __future__ import annotations

import math
import random

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import bounded_sample, plain_columns, read_texts

# Kinds in the order in which spans with the same start are listed: pattern,
# the group that holds the secret itself, and its least length.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Long texts are searched in pieces of about a thousand characters.  They end after a
# character that no secret holds, or a space that is not beside a colon or equals sign.
PIECE = r"""(?s).{1000}.*?(?:[^A-Za-z0-9+/_.=\-"'\x20:]|(?<![:=\x20])\x20(?![:=\x20]))|.+"""
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_LOWER, _UPPER, _DIGITS = ALPHABET[:26], ALPHABET[26:52], ALPHABET[52:62]
KEY_ALPHABETS = (_DIGITS + "abcdef", _DIGITS + "ABCDEF", _LOWER + _DIGITS, _UPPER + _DIGITS, ALPHABET[:62], ALPHABET[:62] + "+/", ALPHABET[:62] + "_-")
KEYS_EACH = 500
KEY_LENGTH = 40
# Whole words in one case, shorter than a candidate.
WORD = r"(?<![A-Za-z0-9+/_=-])(?:[A-Z]?[a-z]{2,18}+|[A-Z]{2,19}+)(?![A-Za-z0-9+/_=-])"
# Ordinary even where documents share few words.
COMMON_WORDS = """about account address after align application article before between build button cache change channel check class
client column config connection content controller count create current customer data date default delete description directory
document download element english error event example exception field file filter find first folder format function general group
handler header height history home image index information input install interface international item key language length level
library line list local location login manager message method model module name network news number object option order output
package page parameter path picture position process product project property public query question read record report request
response result return search section security select server service session setting simple source standard start state status
string style summary support system table template test text time title total type update upload user value version video view
water website width window with world write year""".split()
# Parts of syllables in European languages.
ONSETS = "b c d f g h j k l m n p r s t v w z br ch cz dr fr gr kl kr pl pr rz sch sk st str sz tr th qu".split() + [""] * 6
VOWELS = "a e i o u y aa ee ii oo uu ai au ei ie io ou".split() + list("aeiou") * 3
CODAS = "l m n r s t k ck ll mm nn rr ss tt nt nd st rt ng".split() + [""] * 25
MOST_WORDS = 5_000
RANDOM_RATIO = 12.0
SAMPLE_ROWS = 20_000
PRIOR = 10  # examples that a character's overall frequency counts for
MARK = "[SECRET]"

_SPAN = "struct<start:int,kind:int,end:int,secret:int>"


def _find(text: Column, kind: int, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Spans of the leftmost non-overlapping matches whose group has ``least`` characters or more."""
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    before = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    steps = F.zip_with(before, found, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.length(match).alias("size"),
        F.length(F.regexp_extract(match, pattern, group) if group else match).alias("own")))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + step["size"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), (end - step["own"]).alias("secret"))
        return F.struct(end.alias("at"), F.when(step["own"] >= least, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(f"array<{_SPAN}>")
    spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _pairs(value: Column) -> Column:
    """A number for each two neighbouring characters of a string over ALPHABET."""
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    return F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes)), lambda a, b: a * (len(ALPHABET) + 1) + b)


def _pieces(text: Column) -> Column:
    """The text as pieces with their starts, cut only where no secret can lie across."""
    add = lambda state, piece: F.struct((state["at"] + F.length(piece)).alias("at"), F.array_append(
        state["pieces"], F.struct(piece.alias("text"), state["at"].alias("start"))).alias("pieces"))
    none = F.array().cast("array<struct<text:string,start:int>>")
    return F.aggregate(F.regexp_extract_all(text, F.lit(PIECE), 0), F.struct(F.lit(0).alias("at"), none.alias("pieces")), add, lambda state: state["pieces"])


def random_strings() -> list[str]:
    """Made-up keys over each of KEY_ALPHABETS, the same in every run."""
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=KEY_LENGTH)) for alphabet in KEY_ALPHABETS for _ in range(KEYS_EACH)]


def shared_words(docs: DataFrame, most: int = MOST_WORDS) -> list[str]:
    """The words that most documents hold, two at least, in lower case."""
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(WORD), 0), F.lower))
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return [r.word for r in counts.where("n > 1").orderBy(F.desc("n"), "word").limit(most).collect()]


def syllable_words(rng: random.Random, n: int) -> list[str]:
    """Made-up words of consonants and vowels, as long compounds and inflected forms have them."""
    syllable = lambda: rng.choice(ONSETS) + rng.choice(VOWELS) + rng.choice(CODAS)
    return ["".join(syllable() for _ in range(8)) for _ in range(n)]


def ordinary_strings(words: list[str]) -> list[str]:
    """Identifiers, compounds, paths, times, numbers and rules made of ``words``; syllables, ids with dashes and sequences of few letters."""
    rng = random.Random(1)
    invented = syllable_words(rng, 2 * KEYS_EACH)
    uuids = ["-".join("".join(rng.choices(KEY_ALPHABETS[0], k=k)) for k in (8, 4, 4, 4, 12)) for _ in range(KEYS_EACH)]
    sequences = ["".join(rng.choices(alphabet, k=2 * KEY_LENGTH)) for alphabet in ("ACGT", "ACGU", "ACDEFGHIKLMNPQRSTVWY") for _ in range(KEYS_EACH)]
    pairs = lambda: zip(words, rng.sample(words, len(words)))
    built = [a.title() + b.title() for _ in range(3) for a, b in pairs()] + [a + b for a, b in pairs()]
    for sign in ALPHABET[62:]:
        for a, b in pairs():
            number = str(rng.randrange(10 ** 4))
            built += [a + sign + b + number, f"{a}{sign}{b}".upper(), b.title() + sign + number + 4 * sign + a.title(), f"{number}{sign}{number}T{number}Z"]
    built += invented + [w.title() for w in invented] + uuids + sequences
    return built + ["".join(3 * c for c in form) for a in words for form in (a, a.upper())]


def train(strings: DataFrame) -> list[float]:
    """The log-likelihood ratio, random over ordinary, of each character after another.

    ``strings`` has columns value and is_secret.  After a character with few
    examples, the others count as likely as they are anywhere in such strings;
    without any examples every ratio is 0.
    """
    width = len(ALPHABET) + 1
    counts = {(r.is_secret, r.pair): r.n for r in strings.where("value is not null and is_secret is not null")
              .select("is_secret", F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("is_secret", "pair").agg(F.count("*").alias("n")).collect()}
    rates = {}
    for label in (True, False):
        n = [[counts.get((label, a * width + b), 0) for b in range(width)] for a in range(width)]
        seen = [sum(column) + 0.5 for column in zip(*n)]
        for a, row in enumerate(n):
            rates[label, a] = [(x + PRIOR * s / sum(seen)) / (sum(row) + PRIOR) for x, s in zip(row, seen)]
    return [math.log(r / o) for a in range(width) for r, o in zip(rates[True, a], rates[False, a])]


def find_secrets(docs: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All secrets of every whole text: doc_id, text, and spans sorted by start and kind.

    A span has start, kind (a place in PATTERNS, or the one after them for
    random strings), end (exclusive) and secret, where the secret itself
    begins.  A column ``pieces`` holds the same by piece of text, for
    :func:`redact_pieces`.  Null texts count as empty.  Other columns of ``docs`` are ignored.
    """
    docs = plain_columns(docs, doc_id=id_col, text=F.coalesce(F.col(text_col), F.lit("")))
    table = F.split(F.lit(",".join(f"{r:.6g}" for r in ratios)), ",").cast("array<double>")
    ratio = lambda value: F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + F.element_at(table, pair + 1))

    def stands_out(piece: Column, span: Column) -> Column:
        known = F.exists(piece["base"], lambda y: (span["start"] < y["end"]) & (y["start"] < span["end"]))
        return ~known & (ratio(F.substring(piece["text"], span["start"] + 1, span["end"] - span["start"])) >= RANDOM_RATIO)

    # Each step names what the next one reads several times.
    found = F.transform(_pieces(F.col("text")), lambda p: F.struct(
        p["text"].alias("text"), p["start"].alias("start"), F.concat(*[_find(p["text"], k, *rule) for k, rule in enumerate(PATTERNS.values())]).alias("base"),
        _find(p["text"], len(PATTERNS), CANDIDATE).alias("long")))
    found = F.transform(found, lambda p: F.struct(
        p["text"].alias("text"), p["start"].alias("start"), F.array_sort(F.concat(p["base"], F.filter(p["long"], lambda x: stands_out(p, x)))).alias("spans")))
    moved = lambda p: F.transform(p["spans"], lambda s: F.struct(
        (s["start"] + p["start"]).alias("start"), s["kind"].alias("kind"), (s["end"] + p["start"]).alias("end"), (s["secret"] + p["start"]).alias("secret")))
    return docs.withColumn("pieces", found).select("doc_id", "text", F.flatten(F.transform("pieces", moved)).alias("spans"), "pieces")


def redact_pieces(pieces: Column, mark: str = MARK) -> Column:
    """The whole text with every secret replaced by ``mark``."""
    return F.array_join(F.transform(pieces, lambda p: redact(p["text"], p["spans"], mark)), "")


def redact(text: Column, spans: Column, mark: str = MARK) -> Column:
    """The text with every secret replaced by ``mark``; overlapping secrets share one."""
    def add(state: Column, span: Column) -> Column:
        fresh = F.concat(state["out"], F.substring(text, state["at"] + 1, span["secret"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(span["secret"] >= state["at"], fresh).otherwise(state["out"]).alias("out"))

    whole = F.aggregate(F.array_sort(F.transform(spans, lambda s: F.struct(s["secret"].alias("secret"), s["end"].alias("end")))),
                        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add,
                        lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def _labelled(spark: SparkSession, secret: list[str], ordinary: list[str]) -> DataFrame:
    """Strings as rows with their label.  They are data, not literals: plans are kept as text, with all that is written in them."""
    labels = [True] * len(secret) + [False] * len(ordinary)
    return spark.createDataFrame(pa.table({"value": pa.array(secret + ordinary, pa.string()), "is_secret": pa.array(labels, pa.bool_())}))


def train_on_documents(docs: DataFrame, most: int = SAMPLE_ROWS) -> list[float]:
    """Fit the models to random keys and to the words of about ``most`` documents."""
    words = shared_words(bounded_sample(docs.select("doc_id", "text").where("text is not null"), "doc_id", most))
    return train(_labelled(docs.sparkSession, random_strings(), ordinary_strings(sorted({*COMMON_WORDS, *words}))))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of the whole table of documents: counts by kind and all spans.

    Spans are written as kind:start:end.  base_sha256 is a digest of those of
    known formats, to compare runs without showing where secrets are.
    """
    docs = read_texts(spark, data_dir, "documents")
    found = find_secrets(docs, train_on_documents(docs))
    names = F.array(*map(F.lit, [*PATTERNS, "random"]))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
    of_kind = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", *(of_kind(k).alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)),
                        F.sha2(written(F.filter("spans", lambda s: s["kind"] < len(PATTERNS))), 256).alias("base_sha256"), written("spans").alias("spans"))
