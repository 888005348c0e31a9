"""The blocked running sum equals a plain per-group row number."""

import random

from pyspark.sql import functions as F

from quire.operators.ordering import running_sum


def test_running_sum_matches_row_number_with_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    # one made-up hot group holding most rows, several small ones, gaps in the order key
    for g, n in [(1, 500), (2, 3), (3, 40), (4, 1)]:
        keys = rnd.sample(range(10 * n), n)
        rows += [(g, k, rnd.randint(0, 3)) for k in keys]
    df = spark.createDataFrame(rows, "g long, k long, v long")
    got = running_sum(df, ["g"], "k", ["k"], F.col("v"), "cum", total="tot", block_size=16).collect()
    expected = {}
    for g in {r[0] for r in rows}:
        acc = 0
        mine = sorted(r for r in rows if r[0] == g)
        total = sum(r[2] for r in mine)
        for _, k, v in mine:
            acc += v
            expected[(g, k)] = (acc, total)
    assert {(r["g"], r["k"]): (r["cum"], r["tot"]) for r in got} == expected
