"""The column expressions agree with plain-Python versions on random text."""

import random

import regex
from pyspark.sql import functions as F

from linecraft.functions import ascii_words, clean_token, parse_int, tokens

WORD = r"[\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\u200C\u200D]"
# Characters of made-up random test lines, separators and marks included.
ALPHABET = list("abcXYZ09_ .,;:!?'\"()-$") + ["\t", "\u000b", "\f", " ", "　", " ", "\u0085",
                                             "é", "é", "ß", "Ω", "д", "٣", "Ⅻ", "‍", "😀", "\r"]


def py_tokens(line):
    return regex.findall(r"[^ \t\n\r\f]+", line)


def py_clean(token):
    chars = [c for c in token]
    idx = [i for i, c in enumerate(chars) if regex.fullmatch(WORD, c)]
    return "".join(chars[idx[0]: idx[-1] + 1]) if len(idx) >= 2 else ""


def py_ascii_words(line):
    return [p for p in line.split(" ") if p and all(c.isascii() and (c.isalnum() or c == "_") for c in p)]


def test_text_functions_match_python(spark):
    rnd = random.Random(11)
    lines = ["".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 40))) for _ in range(400)]
    df = spark.createDataFrame([(x,) for x in lines], "line string").select(
        "line", tokens("line").alias("t"), F.transform(tokens("line"), clean_token).alias("c"),
        ascii_words("line").alias("w"))
    for r in df.collect():
        assert r.t == py_tokens(r.line)
        assert r.c == [py_clean(t) for t in py_tokens(r.line)]
        assert r.w == py_ascii_words(r.line)


def test_parse_int_is_strict(spark):
    cases = {"5": 5, "+5": 5, "-0": 0, "007": 7, " 5": None, "5.0": None, "": None, "NA": None,
             "−5": None, "2147483647": 2147483647, "2147483648": None, "-2147483648": -2147483648,
             "12345678901": None, "٣": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", parse_int(F.col("s")).alias("v"))
    assert {r.s: r.v for r in df.collect()} == cases
