"""Bounded-memory summaries: frequent words with a guaranteed error.

:func:`frequent_words` is a distributed Misra-Gries summary.  Each task
folds its Arrow batches into at most ``m`` counters (exact batch counts are
added, then the ``(m+1)``-th largest counter is subtracted from all and the
non-positive ones dropped).  The per-task summaries, at most ``m`` rows
each, are merged the same way on the shuffle side.  ``D``, the sum of all
subtracted amounts, bounds every undercount and is at most ``T / (m + 1)``
for ``T`` tokens (Agarwal et al., *Mergeable summaries*, 2012), so
``counter + D`` is an upper estimate off by at most ``T / (m + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import materialize

SUMMARY_SCHEMA = "word string, c long, d long, n long"


def _merge(counts: pd.Series, m: int) -> tuple[pd.Series, int]:
    if len(counts) <= m:
        return counts, 0
    cut = int(counts.nlargest(m + 1).iloc[-1])
    kept = counts - cut
    return kept[kept > 0], cut


def _summarise(m: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        dropped = 0
        total = 0
        for batch in batches:
            words = batch["word"].dropna()
            total += len(words)
            summary = summary.add(words.value_counts(), fill_value=0).astype("int64")
            summary, cut = _merge(summary, m)
            dropped += cut
        rows = pd.DataFrame({"word": summary.index.astype(object), "c": summary.values.astype("int64")})
        rows["d"] = 0
        rows["n"] = 0
        tail = pd.DataFrame({"word": [None], "c": [0], "d": [dropped], "n": [total]})
        yield pd.concat([rows, tail], ignore_index=True)

    return run


def frequent_words(tokens: DataFrame, k: int, m: int | None = None) -> DataFrame:
    """Words with at least ``T / k`` occurrences, with upper estimates of their counts.

    Guarantees for ``m >= 2k - 1`` (default ``4k``): every word with count
    >= T/k is returned; none with count < T/(2k); each ``n_estimate`` is
    within ``[count, count + T/(m+1)]``.
    """
    m = m or 4 * k
    parts = materialize(tokens.select("word").mapInPandas(_summarise(m), SUMMARY_SCHEMA), "word_summaries")
    totals = parts.filter(F.col("word").isNull()).agg(F.sum("d").alias("D"), F.sum("n").alias("T"))
    sums = parts.filter(F.col("word").isNotNull()).groupBy("word").agg(F.sum("c").alias("c"))
    row = totals.collect()[0]
    partial_d, t = int(row["D"] or 0), int(row["T"] or 0)
    cut_rows = sums.orderBy(F.col("c").desc()).offset(m).limit(1).collect()
    cut = int(cut_rows[0]["c"]) if cut_rows else 0
    dropped = partial_d + cut
    est = F.col("c") - F.lit(cut) + F.lit(dropped)
    return (
        sums.filter(F.col("c") > cut)
        .select("word", est.cast("long").alias("n_estimate"))
        .filter(F.col("n_estimate") * F.lit(k) >= F.lit(t))
    )
