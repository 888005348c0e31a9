"""Documents, pages and sentences from current lines.

A document's text is its lines in ``line_no`` order joined by single spaces.
Pages and sentences are pieces of that text.  Most documents are small: their
lines are moved once, joined and cut (:func:`pages_of_texts`,
:func:`sentences_of_texts`).  Documents of more than ``WHOLE_TEXT`` bytes would
put too much into one row and one task, so we cut them line by line instead:

* each line is split at the boundaries that fall inside it (page markers,
  or sentence ends found with one character of look-ahead into the next
  line, fetched with an equi-join on the gapless line index);
* every segment either starts a piece or continues the previous one, and
  pieces are numbered by a blocked running count (see
  :mod:`quire.operators.ordering`);
* the segments of one piece are grouped and concatenated in order.

Only one page or sentence of them is ever gathered into one row.  A piece spanning
several lines always contains the joining space, so only pieces inside one
line can be empty or blank, which makes the drop rules local too.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions import text as tx
from quire.operators.ordering import line_positions, running_sum

#: Bytes of text up to which a document is joined and cut as one text.
WHOLE_TEXT = 1 << 20


def large_documents(lines: DataFrame) -> DataFrame:
    """``doc_id`` of the documents whose lines hold more than ``WHOLE_TEXT`` bytes."""
    size = F.sum(F.octet_length("text") + 1)
    return lines.groupBy("doc_id").agg(size.alias("_size")).filter(F.col("_size") > WHOLE_TEXT).select("doc_id")


def assemble_documents(lines: DataFrame) -> DataFrame:
    """One row per document: its lines in order joined by one space.

    ``lines`` has ``doc_id, line_no, text`` and optionally ``party``.  This
    gathers a whole document into one row, so it is meant for exporting or
    inspecting documents; the page and sentence operators below never need it.
    """
    keys = ["doc_id", "party"] if "party" in lines.columns else ["doc_id"]
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "text")))
    return lines.groupBy(*keys).agg(
        F.count("*").alias("n_lines"),
        F.array_join(F.transform(ordered, lambda x: x["text"]), " ").alias("text"),
    )


def _numbered(texts: DataFrame, pieces: Column, number: str) -> DataFrame:
    return texts.select("doc_id", "party", F.posexplode(pieces).alias("_pos", "text")).select(
        "doc_id", (F.col("_pos") + 1).cast("long").alias(number), "party", F.lower("text").alias("text")
    )


def pages_of_texts(texts: DataFrame, marker: str = tx.PAGE_MARKER) -> DataFrame:
    """:func:`split_pages` for whole texts (``doc_id, party, text``)."""
    return _numbered(texts, F.filter(F.split("text", re.escape(marker), -1), lambda s: s != ""), "page_no")


def sentences_of_texts(texts: DataFrame) -> DataFrame:
    """:func:`split_sentences` for whole texts (``doc_id, party, text``)."""
    spaced = F.regexp_replace("text", tx.SENTENCE_SPACE, " ")
    marked = F.regexp_replace(F.regexp_replace(spaced, tx.SENTENCE_EXCLAIM, "$1\n"), tx.SENTENCE_PERIOD, "$1\n$2")
    return _numbered(texts, F.filter(F.split(marked, "\n", -1), lambda s: F.ltrim(s) != ""), "sentence_no")


def assemble_pieces(segments: DataFrame, blank: Callable[[Column], Column]) -> DataFrame:
    """Group line segments into numbered pieces.

    ``segments`` has ``doc_id, party, line_idx, n_lines, k, m, seg``: segment
    ``k`` (0-based) of the ``m + 1`` segments of line ``line_idx``.  Segment
    0 of a line continues the piece of the previous line; the others start a
    new piece.  A piece that lies inside one segment is dropped when
    ``blank(seg)`` holds.  Output: ``doc_id, party, piece_no, text`` with
    ``piece_no`` the 1-based position among kept pieces.
    """
    k, m = F.col("k"), F.col("m")
    starts = (k >= 1) | (F.col("line_idx") == 1)
    continues = (k == m) & (F.col("line_idx") < F.col("n_lines"))
    dropped = starts & ~continues & blank(F.col("seg"))
    kept = segments.filter(~dropped).withColumn("_start", starts.cast("int"))
    numbered = running_sum(kept, ["doc_id"], "line_idx", ["line_idx", "k"], F.col("_start"), "piece_no")
    ordered = F.array_sort(F.collect_list(F.struct("line_idx", "k", "seg")))
    return numbered.groupBy("doc_id", "party", "piece_no").agg(
        F.array_join(F.transform(ordered, lambda x: x["seg"]), "").alias("text")
    )


def _explode_segments(lines: DataFrame, pieces: Column) -> DataFrame:
    with_arr = lines.withColumn("_segs", pieces).withColumn("m", F.size("_segs") - 1)
    return with_arr.select(
        "doc_id", "party", "line_idx", "n_lines", "m", F.posexplode("_segs").alias("k", "seg")
    )


def _positioned(lines: DataFrame) -> DataFrame:
    if "line_idx" in lines.columns and "n_lines" in lines.columns:
        return lines
    if "party" not in lines.columns:
        lines = lines.withColumn("party", F.lit(None).cast("string"))
    return line_positions(lines.select("doc_id", "line_no", "party", "text"))


def positioned_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``line_idx`` (gapless 1-based position) and ``n_lines`` per document."""
    return _positioned(lines)


def split_pages(lines: DataFrame, marker: str = tx.PAGE_MARKER) -> DataFrame:
    """Pages of each document, cut at every literal ``marker``.

    ``lines`` has ``doc_id, line_no, party, text``, optionally already with
    the ``line_idx`` and ``n_lines`` of :func:`positioned_lines`.

    The marker is removed and the rest of the tag stays at the start of the
    next page; zero-length pages are dropped, white-space-only pages are
    kept; text before the first marker is page 1.  Output:
    ``doc_id, page_no, party, text`` with the page text lower-cased.
    """
    pos = _positioned(lines)
    joined = F.when(F.col("line_idx") < F.col("n_lines"), F.concat("text", F.lit(" "))).otherwise(F.col("text"))
    segs = _explode_segments(pos, F.split(joined, re.escape(marker), -1))
    pieces = assemble_pieces(segs, lambda s: s == "")
    return pieces.select(
        "doc_id", F.col("piece_no").alias("page_no"), "party", F.lower("text").alias("text")
    )


def count_markers(lines: DataFrame, marker: str = tx.PAGE_MARKER) -> DataFrame:
    """``doc_id, markers``: occurrences of ``marker`` in each document's text.

    Lines are joined with a space, so a marker never spans two lines and the
    count is a sum of per-line counts.
    """
    return lines.groupBy("doc_id").agg(F.sum(tx.count_occurrences("text", marker)).alias("markers"))


def split_sentences(lines: DataFrame) -> DataFrame:
    """Sentences of each document, found by punctuation and capitals.

    On the joined text: white space becomes a space; a run of '!' or '?'
    (then any of '.!?') followed by spaces ends a sentence; a '.' followed by
    spaces and an upper-case letter ends a sentence, the letter starting the
    next one.  The spaces at a boundary are removed and empty or all-space
    pieces are dropped.  Output: ``doc_id, sentence_no, party, text`` with
    the text lower-cased.

    Boundaries inside a line are marked on the line alone.  Whether the
    join between line i and i+1 is a boundary depends only on how line i
    ends (a '!'/'?' run, or a '.') and whether line i+1 starts with an
    upper-case letter, so each line needs three flags of its neighbours,
    gathered by one aggregation on ``(doc_id, line_idx)``.
    """
    pos = _positioned(lines).withColumn("text", F.regexp_replace("text", tx.SENTENCE_SPACE, " "))
    flags = pos.select(
        "doc_id",
        "line_idx",
        F.col("text").rlike(r"[!?][.!?]* *\z").alias("_ex"),
        F.col("text").rlike(r"\. *\z").alias("_dot"),
        F.col("text").rlike(r"\A *\p{Lu}").alias("_up"),
    )
    none = F.lit(None).cast("boolean")
    to_prev = flags.select(
        "doc_id", (F.col("line_idx") - 1).alias("line_idx"), F.col("_up").alias("_next_up"),
        none.alias("_prev_ex"), none.alias("_prev_dot"),
    )
    to_next = flags.select(
        "doc_id", (F.col("line_idx") + 1).alias("line_idx"), none.alias("_next_up"),
        F.col("_ex").alias("_prev_ex"), F.col("_dot").alias("_prev_dot"),
    )
    neighbours = to_prev.unionByName(to_next).groupBy("doc_id", "line_idx").agg(
        F.max("_next_up").alias("_next_up"), F.max("_prev_ex").alias("_prev_ex"), F.max("_prev_dot").alias("_prev_dot")
    )
    x = pos.join(neighbours, ["doc_id", "line_idx"], "left")
    t = F.col("text")
    last = F.col("line_idx") >= F.col("n_lines")
    ends_excl = t.rlike(r"[!?][.!?]* *\z")
    ends_dot = t.rlike(r"\. *\z")
    starts_upper = t.rlike(r"\A *\p{Lu}")
    tail = ~last & (ends_excl | (ends_dot & F.coalesce("_next_up", F.lit(False))))
    head = F.coalesce("_prev_ex", F.lit(False)) | (F.coalesce("_prev_dot", F.lit(False)) & starts_upper)
    marked = F.regexp_replace(F.regexp_replace(t, tx.SENTENCE_EXCLAIM, "$1\n"), tx.SENTENCE_PERIOD, "$1\n$2")
    own = (
        F.when(last, marked)
        .when(tail, F.regexp_replace(marked, r" *\n?\z", "\n"))
        .otherwise(F.concat(marked, F.lit(" ")))
    )
    y = x.withColumn("text", F.when(head, F.regexp_replace(own, r"\A +", "")).otherwise(own))
    segs = _explode_segments(y, F.split("text", "\n", -1))
    pieces = assemble_pieces(segs, lambda s: s.rlike(r"\A *\z"))
    return pieces.select(
        "doc_id", F.col("piece_no").alias("sentence_no"), "party", F.lower("text").alias("text")
    )
