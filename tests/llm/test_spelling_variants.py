"""Spelling variants against a comparison of all pairs of words."""

import numpy as np
from pyspark.sql import functions as F

from quire.llm import spelling_variants as variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def invented_words():
    rng = np.random.default_rng(5)
    words = {"".join(rng.choice(list("abé"), rng.integers(1, 8))) for _ in range(400)}
    return sorted(words | {"a" * 3000, "a" * 3001, "a" * 2999 + "b", "häuser", "hauser"})


def test_near_words_equal_brute_force(spark):
    words = invented_words()
    table = spark.createDataFrame([(w, 1) for w in words], "word string, base int")
    expected = {frozenset((a, b)) for i, a in enumerate(words) for b in words[:i] if one_edit(a, b) and min(len(a), len(b)) > 1}
    for group in (variants.GROUP, 6):  # the second one fixes more letters of nearly all groups
        pairs = [frozenset(p) for p in variants.near_words(table, group).collect()]
        assert len(pairs) == len(set(pairs))
        assert {p for p in pairs if min(map(len, p)) > 1} == expected


def test_forms_and_roots(spark):
    counts = {"colour": 40, "color": 16, "colors": 8, "colorz": 3, "colours": 20, "house": 3, "mouse": 3, "rare!": 2, "four": 9}
    words = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x"), ("", "x")]
    table = spark.createDataFrame(words, "token string, n string")
    out = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in variants.spelling_variants(table, "token").collect()}
    assert out == {
        "colour": (40, 2, None, None, "colour"),
        "color": (16, 3, "colour", 40, "colour"),
        "colors": (8, 3, "colours", 20, "colour"),
        "colorz": (3, 2, "color", 16, "colour"),
        "colours": (20, 2, "colour", 40, "colour"),
        "house": (3, 1, None, None, "house"),
        "mouse": (3, 1, None, None, "mouse"),
    }
    assert variants.spelling_variants(table.filter("false"), "token").count() == 0


def test_letter_runs(spark):
    texts = spark.createDataFrame([("It's 3 Ärzte--OK ÉTÉ",), ("",), (None,)], "text string")
    runs = [r["r"] for r in texts.select(variants.letter_runs(F.col("text")).alias("r")).collect()]
    assert runs == [["it", "s", "Ärzte", "ok", "ÉtÉ"], [], None]
