"""Raw loaded lines to the current line table.

The raw table holds exact repeats (a file loaded twice) and corrected
re-sends (a newer row for the same ``(doc_id, line_no)``).  The current
version of a line is the row with the latest ``ingested_at``, ties going to
the larger ``line_id``.  Picking it is a ``row_number() == 1`` filter, which
Spark plans as a partial group limit before the shuffle, so only one row per
key and input partition crosses the network.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import first_field, is_blank

LINE_KEY = ["doc_id", "line_no"]
LINE_COLUMNS = ["doc_id", "line_no", "line_id", "text", "ingested_at"]


def latest_versions(lines: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per key: the latest ``ingested_at``, ties to the larger ``line_id``."""
    keys = keys or LINE_KEY
    w = Window.partitionBy(*keys).orderBy(F.col("ingested_at").desc(), F.col("line_id").desc())
    return lines.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def latest_by_document(lines: DataFrame) -> DataFrame:
    """:func:`latest_versions` of numbered lines, each document dealt to one task.

    Steps that then gather whole documents move no row again.  For documents
    that fit a task.
    """
    w = Window.partitionBy("doc_id").orderBy("line_no", F.col("ingested_at").desc(), F.col("line_id").desc())
    numbered = lines.filter(F.col("line_no").isNotNull())
    older = F.lag("line_no").over(w).eqNullSafe(F.col("line_no"))
    return numbered.withColumn("_older", older).filter(~F.col("_older")).drop("_older")


def with_first_field(lines: DataFrame) -> DataFrame:
    """Replace ``text`` by its first tab-separated field."""
    return lines.withColumn("text", first_field("text"))


def current_lines(
    lines: DataFrame, register: DataFrame, latest: Callable[[DataFrame], DataFrame] = latest_versions
) -> DataFrame:
    """Current, usable line versions of registered manifestos.

    The current version is chosen among all rows first; if it is blank or
    null, the line has no output row (an older usable version does not come
    back).  ``text`` is the first tab field with case and spacing kept.
    """
    usable = with_first_field(latest(lines)).filter(~is_blank("text"))
    return usable.join(register.select("doc_id"), "doc_id", "left_semi").select(*LINE_COLUMNS)


def classify(lines: DataFrame, register: DataFrame) -> DataFrame:
    """Every raw row with the ``reason`` that keeps it out of the current table, or null.

    Reasons: ``repeat`` (an exact copy of an earlier row), ``superseded``
    (an older version), ``unregistered`` (doc_id not in the register),
    ``null_text`` and ``blank_text`` (the current version has no usable text).
    Copies share their line key, so one shuffle serves both rankings.
    """
    newest = Window.partitionBy(*LINE_KEY).orderBy(F.col("ingested_at").desc(), F.col("line_id").desc())
    copies = Window.partitionBy(*LINE_KEY, "line_id").orderBy("ingested_at")
    ranked = lines.withColumn("_version", F.dense_rank().over(newest)).withColumn("_copy", F.row_number().over(copies))
    registered = register.select("doc_id", F.lit(True).alias("_reg"))
    reason = (
        F.when(F.col("_copy") > 1, "repeat")
        .when(F.col("_version") > 1, "superseded")
        .when(F.col("_reg").isNull(), "unregistered")
        .when(F.col("text").isNull(), "null_text")
        .when(is_blank(first_field("text")), "blank_text")
    )
    return ranked.join(registered, "doc_id", "left").select(
        "line_id", "doc_id", "line_no", "text", "ingested_at", reason.alias("reason")
    )


def quarantine(classified: DataFrame) -> DataFrame:
    """The rows of :func:`classify` that are kept out of the current table."""
    return classified.filter(F.col("reason").isNotNull())


def load_counts(classified: DataFrame) -> DataFrame:
    """One-row summary of a load: raw rows and quarantined rows by reason."""
    reasons = ["repeat", "superseded", "unregistered", "null_text", "blank_text"]
    return classified.agg(F.count("*").alias("raw_rows"), *[F.count_if(F.col("reason") == r).alias(r) for r in reasons])
