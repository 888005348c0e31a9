"""Removal of line passages that already occurred earlier in the corpus.

Every three consecutive non-blank lines of a document form a window, and
windows overlap.  Windows are hashed and grouped over the whole corpus; each
occurrence of a window after its first one (by document id, then position)
marks the lines it covers, and the union of the marked stretches is cut out.
A removed line therefore always has an equal line earlier in the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import ensure_checkpoint_dir

WINDOW = 3


def _windows(text: Column, width: int) -> Column:
    """Array of (first line, last line, two 64-bit hashes), one per run of ``width`` non-blank lines."""
    numbered = F.transform(F.split(text, "\n", -1), lambda line, i: F.struct(i.alias("i"), line.alias("line")))
    filled = F.filter(numbered, lambda x: F.trim(x["line"]) != "")

    def window(lines: Column, i: Column) -> Column:
        parts = [F.get(lines, i + k)["line"] for k in range(width)]
        return F.struct(
            F.get(lines, i)["i"].alias("top"),
            F.get(lines, i + (width - 1))["i"].alias("bottom"),
            F.xxhash64(*parts).alias("h1"),
            F.xxhash64(F.lit(width), *parts).alias("h2"),
        )

    # a one-element array lets the filtered lines be computed once and named
    return F.flatten(
        F.transform(
            F.array(filled),
            lambda lines: F.when(
                F.size(lines) >= width,
                F.transform(F.sequence(F.lit(0), F.size(lines) - width), lambda i: window(lines, i)),
            ).otherwise(F.array()),
        )
    )


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WINDOW
) -> DataFrame:
    """Return ``docs`` with ``text_col`` stripped of repeated passages.

    All columns and rows stay; only the text changes.  Null and empty texts
    and documents with fewer than ``width`` non-blank lines are unchanged.
    A text that consists of repeats only becomes empty.  Rows equal in id
    and text count as one document and get the same result; a null id sorts
    before all others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col(text_col)
    key = [F.col(id_col).alias("id"), F.xxhash64(text).alias("version")]
    windows = docs.select(*key, F.explode(_windows(text, width)).alias("w")).select("id", "version", "w.*").checkpoint()
    place = F.struct("id", "version", "top")
    repeated = (
        windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    later = windows.join(repeated, ["h1", "h2"]).filter(~place.eqNullSafe(F.col("first")))

    # union of the covered stretches: sorted by start they are sorted by end as well, so one
    # stretch of the union starts and ends where neighbours leave a gap
    spans = later.groupBy("id", "version").agg(F.array_sort(F.collect_set(F.struct("top", "bottom"))).alias("s"))
    opens = F.filter("s", lambda x, i: F.coalesce(F.get("s", i - 1)["bottom"] + 1 < x["top"], F.lit(True)))
    closes = F.filter("s", lambda x, i: F.coalesce(F.get("s", i + 1)["top"] > x["bottom"] + 1, F.lit(True)))
    spans = spans.select(
        F.col("id").alias("cut_id"),
        F.col("version").alias("cut_version"),
        F.transform(opens, lambda x: x["top"]).alias("tops"),
        F.transform(closes, lambda x: x["bottom"]).alias("bottoms"),
    )

    held = docs.select(F.struct("*").alias("row"), *key)
    joined = held.join(
        spans, F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("version") == F.col("cut_version")), "left"
    )

    def between_cuts(lines: Column, k: Column) -> Column:
        first = F.coalesce(F.get("bottoms", k - 1) + 1, F.lit(0))
        return F.slice(lines, first + 1, F.coalesce(F.get("tops", k), F.size(lines)) - first)

    kept = F.transform(
        F.array(F.split(F.col("row")[text_col], "\n", -1)),
        lambda lines: F.flatten(F.transform(F.sequence(F.lit(0), F.size("tops")), lambda k: between_cuts(lines, k))),
    )
    new_text = F.when(F.col("tops").isNull(), F.col("row")[text_col]).otherwise(F.array_join(F.get(kept, F.lit(0)), "\n"))
    return joined.select(
        *[(new_text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns]
    )


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text after removal of repeated passages, and its old and new length."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("chars_before", F.coalesce(F.length("text"), F.lit(0)))
    return remove_repeated_lines(docs).withColumn("chars_after", F.coalesce(F.length("text"), F.lit(0)))
