"""Trimming removes every white-space character of Unicode at both ends, and only there."""

import sys

import regex
from pyspark.sql import functions as F

from quire.functions import text as tx


def test_trimming(spark):
    every = "".join(chr(i) for i in range(sys.maxunicode + 1) if not 0xD800 <= i < 0xE000)
    spaces = regex.findall(r"[\t\n\x0b\f\r\x85\p{Z}]", every)
    assert sorted(spaces) == sorted(tx.WHITE_SPACE_CHARACTERS)
    rows = [(f"{s}{s}a{s}b{s}",) for s in spaces] + [("",), ("  \t",), ("\u200bx",), (None,)]
    got = spark.createDataFrame(rows, "t string").select("t", tx.trim_white_space(F.col("t")).alias("trimmed")).collect()
    assert [r["trimmed"] for r in got] == [t if t is None else t.strip("".join(spaces)) for t, in rows]
