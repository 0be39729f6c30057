"""Frequent phrases, spelling variants and next-word chances against plain Python."""

import random
from collections import Counter, defaultdict

import pytest

from linecraft.operators.next_word import learn_next_words, next_word_chances, seen_triples
from linecraft.operators.phrases import frequent_phrases
from linecraft.operators.spelling import spelling_variants
from linecraft.operators.text import clean_tokens
from linecraft.plans import text
from tests.helpers import corpus


def counted_phrases(tokens, least):
    """All phrases of words at neighbouring positions, from (line, position, word)."""
    lines, found = defaultdict(dict), Counter()
    for line, pos, word in tokens:
        lines[line][pos] = word
    for words in lines.values():
        for start in words:
            phrase = [words[start]]
            while start + len(phrase) in words:
                phrase.append(words[start + len(phrase)])
                found[" ".join(phrase), len(phrase)] += 1
    return {key: n for key, n in found.items() if n >= least}


def phrases_of(df):
    rows = df.collect()
    assert len(rows) == len({r["phrase"] for r in rows})
    return {(r["phrase"], r["words"]): r["n"] for r in rows}


def test_frequent_phrases_of_any_length(spark):
    rng = random.Random(5)
    repeated = " ".join(f"w{i}" for i in range(23))
    lines = [" ".join(rng.choice(["aa", "bb", "aa,", "(cc", "-", "é1", "x"]) for _ in range(rng.randrange(12))) for _ in range(150)]
    lines += [repeated] * 4 + [f"aa {repeated} - bb", "", "--", "one", "aa " * 40]
    table = corpus(spark, lines)
    tokens = [(r["byte_offset"], r["pos"], r["token"]) for r in clean_tokens(table).collect()]
    expected = counted_phrases(tokens, 5)
    assert phrases_of(frequent_phrases(table, 5)) == expected and max(words for _, words in expected) >= 36
    assert frequent_phrases(corpus(spark, ["", "one"]), 1).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_frequent_phrases_of_the_tables(spark, data_root, folder):
    tokens = [((r["file_name"], r["byte_offset"]), r["pos"], r["token"]) for r in text.clean_tokens(spark, f"{data_root}/{folder}").collect()]
    assert phrases_of(text.frequent_phrases(spark, f"{data_root}/{folder}")) == counted_phrases(tokens, 20)


def one_slip(a, b):
    """By changing ``a`` in every possible way."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        differ = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
        return len(differ) == 1 or len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected_variants(counts):
    found = {}
    for word, n in counts.items():
        meant = [(-m, other.encode(), other) for other, m in counts.items() if len(word) >= 5 and m >= 10 * n and one_slip(word, other)]
        if meant:
            found[word] = n, min(meant)[2], -min(meant)[0]
    return found


def test_spelling_variants(spark):
    # Made-up words over few letters, so slips of every kind occur.
    rng = random.Random(9)
    counts = {"".join(rng.choice("abé\U0001f600") for _ in range(rng.randrange(3, 8))): rng.choice([1, 2, 3, 20, 30, 300]) for _ in range(500)}
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {r["word"]: (r["n"], r["meant"], r["n_meant"]) for r in got.collect()} == expected_variants(counts)


def test_spelling_variants_of_the_tables(spark, data_root):
    counts = Counter()
    for r in text.clean_word_count(spark, f"{data_root}/sf0.001").collect():
        counts[r["word"].lower()] += r["n"]
    got = {r["word"]: (r["n"], r["meant"], r["n_meant"]) for r in text.spelling_variants(spark, f"{data_root}/sf0.001").collect()}
    frequent = {word: n for word, n in counts.items() if n >= 10}
    expected = {}
    for word, n in counts.items():
        expected |= {word: found[word] for found in [expected_variants({word: n} | frequent)] if word in found} if len(word) >= 5 and len(expected) < 50 else {}
    assert expected and expected.items() <= got.items()


def test_next_word_chances_add_up_to_one(spark):
    rng = random.Random(4)
    lines = [" ".join(rng.choice("abcde") for _ in range(rng.randrange(7))) for _ in range(60)]
    model = learn_next_words(corpus(spark, lines))
    seen = {(r["first"], r["second"], r["next"]): r["p"] for r in seen_triples(model).collect()}
    thirds = sorted({key[2] for key in seen})
    contexts = [("a", "b"), ("b", "b"), ("zz", "a"), ("a", "zz"), ("e", "d")]
    asked = spark.createDataFrame([(a, b, c) for a, b in contexts for c in [*thirds, "never"]], "first string, second string, next string")
    got = {(r["first"], r["second"], r["next"]): r["p"] for r in next_word_chances(model, asked).collect()}
    for a, b in contexts:
        assert sum(got[a, b, c] for c in thirds) == pytest.approx(1) and got[a, b, "never"] == 0
    assert all(got[key] == pytest.approx(p) for key, p in seen.items() if key in got) and all(p > 0 for key, p in got.items() if key[2] != "never")
    assert seen_triples(learn_next_words(corpus(spark, ["a b", ""]))).count() == 0
