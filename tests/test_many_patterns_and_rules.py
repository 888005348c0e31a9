"""Dictionaries and rule lists too long to be compiled into expressions."""

import re

import numpy as np
from pyspark.sql import functions as F

from quire.operators import rewrite, topics


def invented(rng, n, letters="abcde", most=9):
    return ["".join(rng.choice(list(letters), rng.integers(1, most))) for _ in range(n)]


def test_ten_thousand_wildcard_patterns(spark):
    rng = np.random.default_rng(8)
    words = sorted({*invented(rng, 300), "a_b", "a%b", "axb", "Élan", "x" * 3000})
    patterns = {"*", "?", "??", "*a*b*", "a_?", "a%*", "é*", "*x", "*lan", "a*", "*d?"}
    patterns |= {w[:3] + "*" + w[5:] for w in invented(rng, 20_000, "abcdefghijkl", 12)}
    terms = spark.createDataFrame([("d", "t", p) for p in sorted(patterns)], "dictionary string, topic string, pattern string")
    dictionary = topics.build_dictionary(terms)
    assert dictionary.filter("is_glob").count() > 10_000
    found = topics.pattern_matches(spark.createDataFrame([(w,) for w in words], "word string"), dictionary).collect()
    expected = set()
    for p in patterns:
        rx = re.compile("".join({"*": ".*", "?": "."}.get(c, re.escape(c)) for c in p))
        expected |= {(w, p) for w in words if rx.fullmatch(w.lower())}
    assert len(found) == len(expected) and {(r["word"], r["pattern"]) for r in found} == expected


def test_long_rule_lists_equal_compiled_ones(spark, monkeypatch):
    rng = np.random.default_rng(9)
    rules = [(i, [None, "red", "blue"][i % 3], "repair", i // 3, p, q) for i, (p, q) in enumerate(zip(invented(rng, 90, most=4), invented(rng, 90, most=3)))]
    table = spark.createDataFrame(rules, "rule_id long, corpus string, stage string, rule_no int, pattern string, replacement string")
    units = spark.createDataFrame([(i, ["red", "blue", "green", None][i % 4], t) for i, t in enumerate([*invented(rng, 60, most=40), None, ""])], "id int, party string, text string")
    short = rewrite.load_rules(table, "repair")
    monkeypatch.setattr(rewrite, "COMPILED_RULES", 10)
    long = rewrite.load_rules(table, "repair")
    assert short.long is None and long.long is not None
    same = lambda a, b: sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    assert same(rewrite.apply_rules(units, short), rewrite.apply_rules(units, long))
    filled = units.filter("text is not null")
    assert same(rewrite.rule_firings(filled, [short, short]), rewrite.rule_firings(filled, [short, long]))


def test_twenty_thousand_rules(spark):
    rules = spark.range(20_001).select(F.col("id").alias("rule_id"), F.lit(None).cast("string").alias("corpus"), F.lit("repair").alias("stage"), F.col("id").cast("int").alias("rule_no"), F.format_string("<%d>", "id").alias("pattern"), F.format_string("<%d>", F.col("id") + 1).alias("replacement"))
    units = spark.createDataFrame([("red", "a<0>b"), ("red", "<20000>")], "party string, text string")
    fixed = rewrite.apply_rules(units, rewrite.load_rules(rules, "repair"))
    assert [r["text"] for r in fixed.collect()] == ["a<20001>b", "<20001>"]
